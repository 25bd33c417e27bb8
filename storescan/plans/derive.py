"""Jobs that rebuild the derived tables.

Each job overwrites its table, so reruns are idempotent, late-arriving rows correct earlier results,
and the previous version stays readable until the new one is complete. When `since` is given, jobs
for date-partitioned tables recompute and overwrite only the partitions from that date onward.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, sha2

from storescan.functions.domains import store_id_of
from storescan.functions.times import to_utc_datetime
from storescan.models import embeddings, evaluation, product_types, store_labels
from storescan.operators.brands import extract_brands, with_snapshot_details
from storescan.operators.business import extract_business_info, extract_page_links
from storescan.operators.demand import (
    BEST_SELLER_COUNT,
    best_sellers,
    with_best_sellers,
)
from storescan.operators.products import (
    PRICE_BUCKET_EDGES,
    catalog_summaries,
    product_changes,
    roll_up_store_categories,
)
from storescan.operators.relational import collect_distinct_dates
from storescan.operators.snapshots import get_observations_with_baseline
from storescan.operators.stacks import build_search_cache
from storescan.operators.tool_trends import tool_changes
from storescan.plans.reporting import log_report
from storescan.signatures import DEFAULT_PLATFORM, Platform
from storescan.sources import schemas
from storescan.sources.warehouse import Table, Warehouse


def build_jobs(
    run_time: datetime | None = None, since: date | None = None
) -> dict[str, Callable[[Warehouse], object]]:
    """Return the job for each derived table, keyed by table name, in dependency order."""
    return {
        schemas.SEARCH_CACHE.name: partial(refresh_search_cache, run_time=run_time),
        schemas.PRODUCT_SUMMARY.name: partial(
            summarize_catalogs, since=since, run_time=run_time
        ),
        schemas.STORE_CATEGORIES.name: categorize_stores,
        schemas.TOOL_CHANGE_LOG.name: partial(log_tool_changes, since=since),
        schemas.PRODUCT_CHANGE_LOG.name: partial(log_product_changes, since=since),
        schemas.SIZE_PREDICTIONS.name: classify_store_sizes,
        schemas.SCORE_PREDICTIONS.name: score_sophistication,
        schemas.TYPE_PREDICTIONS.name: classify_products,
        schemas.PRODUCT_EMBEDDINGS.name: embed_products,
        schemas.STORE_SIMILARITY.name: find_similar_stores,
        schemas.STORE_PROJECTIONS.name: map_stores,
    }


def refresh_search_cache(
    warehouse: Warehouse, *, run_time: datetime | None = None
) -> None:
    """Rebuild the one-row-per-store table that serves store search."""
    inputs = (schemas.STORES, schemas.SNAPSHOTS, schemas.DETECTIONS, schemas.CHANGES)
    search_cache = build_search_cache(
        *map(warehouse.read, inputs), to_utc_datetime(run_time).date()
    )
    warehouse.table(schemas.SEARCH_CACHE).replace(search_cache)


def summarize_catalogs(
    warehouse: Warehouse,
    *,
    price_edges: Sequence[float] = PRICE_BUCKET_EDGES,
    sellers: int = BEST_SELLER_COUNT,
    since: date | None = None,
    run_time: datetime | None = None,
) -> None:
    """Rebuild the catalog summary for each store and date.

    `sellers` limits the best-seller list. If it is 0, the list is null and no catalogs are compared.
    """
    products = warehouse.read(schemas.PRODUCTS)
    recent_products = (
        products.filter(col("snapshot_date") >= since) if since else products
    )
    summaries = catalog_summaries(recent_products, price_edges).withColumn(
        "record_id", _build_record_id()
    )
    if sellers:
        summaries = with_best_sellers(
            summaries, best_sellers(products, sellers, since=since)
        )
    _replace_partitions_since(
        warehouse.table(schemas.PRODUCT_SUMMARY), summaries, since, run_time
    )


def categorize_stores(warehouse: Warehouse) -> None:
    """Rebuild each store's categories from its current products."""
    categories = roll_up_store_categories(warehouse.read(schemas.PRODUCTS))
    warehouse.table(schemas.STORE_CATEGORIES).replace(categories)


def build_store_brands(
    warehouse: Warehouse, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return each storefront's brand from the loaded crawls, enriched from any snapshots."""
    brands = extract_brands(warehouse.read(schemas.RECORDS), platform)
    if not warehouse.has(schemas.SNAPSHOTS):
        return brands
    return with_snapshot_details(brands, warehouse.read(schemas.SNAPSHOTS))


def record_business_info(
    warehouse: Warehouse,
    pages: DataFrame | None = None,
    *,
    platform: Platform = DEFAULT_PLATFORM,
    run_time: datetime | None = None,
) -> None:
    """Append each storefront's business record for the run date, by default from all loaded crawls.

    Profiles and contacts come from the links in `pages`, and the brand from `build_store_brands`.
    A fetcher may also write to this table, so rows are appended, at most once per store and day.
    """
    run_time = to_utc_datetime(run_time)
    pages = (
        extract_page_links(warehouse.read(schemas.RECORDS), platform)
        if pages is None
        else pages
    )
    key_cols = {
        "store_id": store_id_of("domain"),
        "snapshot_date": lit(run_time.date()),
    }
    business_info = extract_business_info(pages, platform).withColumns(key_cols)
    if warehouse.has(schemas.RECORDS):
        business_info = business_info.join(
            build_store_brands(warehouse, platform), "domain", "left"
        )
    business_info = business_info.withColumn("record_id", _build_record_id())
    warehouse.table(schemas.BUSINESS_INFO).append_new(
        business_info, ["snapshot_date", "domain"], run_time
    )


def log_tool_changes(warehouse: Warehouse, *, since: date | None = None) -> None:
    """Rebuild the log of tools that stores added and removed."""
    changes = tool_changes(
        get_observations_with_baseline(warehouse.read(schemas.DETECTIONS), since)
    )
    _replace_partitions_since(warehouse.table(schemas.TOOL_CHANGE_LOG), changes, since)


def log_product_changes(warehouse: Warehouse, *, since: date | None = None) -> None:
    """Rebuild the log of changes to products, prices and stock."""
    changes = product_changes(
        get_observations_with_baseline(warehouse.read(schemas.PRODUCTS), since)
    )
    _replace_partitions_since(
        warehouse.upgraded(schemas.PRODUCT_CHANGE_LOG), changes, since
    )


def classify_store_sizes(warehouse: Warehouse) -> evaluation.EvaluationResult:
    """Write a predicted size class for every fetched store and report the holdout accuracy."""
    table = warehouse.table(schemas.SIZE_PREDICTIONS)
    stores = warehouse.read(schemas.STORES)
    snapshots = warehouse.read(schemas.SNAPSHOTS)
    table.replace(store_labels.predict_sizes(stores, snapshots))
    return log_report(evaluation.evaluate_accuracy(table.read()))


def score_sophistication(warehouse: Warehouse) -> evaluation.EvaluationResult:
    """Write a sophistication score for every store with tools and report the holdout RMSE."""
    table = warehouse.table(schemas.SCORE_PREDICTIONS)
    stores = warehouse.read(schemas.STORES)
    detections = warehouse.read(schemas.DETECTIONS)
    table.replace(store_labels.predict_scores(stores, detections))
    return log_report(evaluation.evaluate_rmse(table.read()))


def classify_products(warehouse: Warehouse) -> evaluation.EvaluationResult:
    """Write a predicted type for every product and report the holdout accuracy."""
    table = warehouse.table(schemas.TYPE_PREDICTIONS)
    table.replace(product_types.predict_types(warehouse.read(schemas.PRODUCTS)))
    return log_report(evaluation.evaluate_accuracy(table.read()))


def embed_products(warehouse: Warehouse) -> None:
    """Rebuild the text embeddings of the current products."""
    product_embeddings = embeddings.build_product_embeddings(
        warehouse.read(schemas.PRODUCTS)
    )
    warehouse.table(schemas.PRODUCT_EMBEDDINGS).replace(product_embeddings)


def find_similar_stores(warehouse: Warehouse) -> None:
    """Rebuild each store's nearest neighbors from the stored product embeddings."""
    neighbors = embeddings.store_neighbors(_build_store_embeddings(warehouse))
    warehouse.table(schemas.STORE_SIMILARITY).replace(neighbors)


def map_stores(warehouse: Warehouse) -> None:
    """Rebuild each store's PCA projection from the stored product embeddings."""
    projections = embeddings.compute_store_pca(_build_store_embeddings(warehouse))
    warehouse.table(schemas.STORE_PROJECTIONS).replace(projections)


def _build_store_embeddings(warehouse: Warehouse) -> DataFrame:
    product_embeddings = warehouse.read(schemas.PRODUCT_EMBEDDINGS)
    return embeddings.build_store_embeddings(
        product_embeddings, warehouse.read(schemas.STORES)
    )


def _build_record_id() -> Column:
    return sha2(concat_ws(":", "store_id", "snapshot_date"), 256)


def _replace_partitions_since(
    table: Table, df: DataFrame, since: date | None, run_time: datetime | None = None
) -> None:
    if since is None:
        table.replace(df, run_time)
        return
    date_col = table.layout.day_column
    table.replace_days(
        df,
        collect_distinct_dates(table.read().filter(col(date_col) >= since), date_col),
        run_time,
    )
