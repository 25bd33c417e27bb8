"""Queries on product catalogs, prices and product images."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline_outer

from storescan.operators import changes, demand, images, products
from storescan.plans.derive import (
    categorize_stores,
    log_product_changes,
    summarize_catalogs,
)
from storescan.plans.views import register_view
from storescan.queries.inputs import RUN_TIME, TODAY, read
from storescan.sources.schemas import (
    CHANGES,
    IMAGES,
    PRODUCT_CHANGE_LOG,
    PRODUCT_SUMMARY,
    PRODUCTS,
    STORE_CATEGORIES,
)
from storescan.sources.trial import TrialWarehouse
from storescan.sources.warehouse import Warehouse


def keyword_sellers(
    spark: SparkSession, data_dir: str, keyword: str = "wallet"
) -> DataFrame:
    """Return the stores that sell products matching `keyword`, most matches first."""
    return products.keyword_sellers(*read(spark, data_dir, PRODUCTS), keyword)


def product_text_search(
    spark: SparkSession, data_dir: str, words: Sequence[str] = ("leather", "wallet")
) -> DataFrame:
    """Return current products whose combined title and description contain all of `words`."""
    return products.search_product_text(*read(spark, data_dir, PRODUCTS), words)


def sold_out_products(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the products that are sold out in today's catalog snapshots."""
    return products.find_sold_out_products(*read(spark, data_dir, PRODUCTS), today)


def significant_price_changes(
    spark: SparkSession,
    data_dir: str,
    percent: float = changes.SIGNIFICANT_CHANGE_PERCENT,
) -> DataFrame:
    """Return logged price changes that exceed the `percent` threshold, newest first."""
    return changes.get_significant_price_changes(
        *read(spark, data_dir, CHANGES), percent
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles per product type across all stores."""
    return products.estimate_price_quantiles(*read(spark, data_dir, PRODUCTS))


def store_product_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the stored catalog size, price, stock and new arrival metrics per store and date."""
    dry_run = TrialWarehouse(spark, data_dir)
    summarize_catalogs(dry_run, sellers=0, run_time=run_time)
    size_cols = ("total_products", "total_variants")
    price_cols = ("price_min", "price_max", "price_avg", "price_median")
    count_cols = ("in_stock_count", "out_of_stock_count", "new_arrivals_count")
    return dry_run.read(PRODUCT_SUMMARY).select(
        "store_id", "snapshot_date", *size_cols, *price_cols, *count_cols
    )


def store_price_buckets(
    spark: SparkSession,
    data_dir: str,
    edges: Sequence[float] = products.PRICE_BUCKET_EDGES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the most common currency and the price histogram per store and date."""
    dry_run = TrialWarehouse(spark, data_dir)
    summarize_catalogs(
        dry_run, price_edges=list(map(float, edges)), sellers=0, run_time=run_time
    )
    summary_df = dry_run.read(PRODUCT_SUMMARY)
    return summary_df.select("store_id", "snapshot_date", "currency", "price_buckets")


def store_best_sellers(
    spark: SparkSession,
    data_dir: str,
    count: int = demand.BEST_SELLER_COUNT,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return each catalog's low-stock count and its best sellers, if any, ranked by sell-outs."""
    dry_run = TrialWarehouse(spark, data_dir)
    summarize_catalogs(dry_run, sellers=count, run_time=run_time)
    best_seller_cols = inline_outer("best_sellers")
    summary_df = dry_run.read(PRODUCT_SUMMARY)
    return summary_df.select(
        "store_id", "snapshot_date", "low_stock_count", best_seller_cols
    )


def store_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each store's product types at every hierarchy level and flag the primary ones."""
    dry_run = TrialWarehouse(spark, data_dir)
    categorize_stores(dry_run)
    return dry_run.read(STORE_CATEGORIES)


def product_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of product additions, removals, price changes and stock changes."""
    dry_run = TrialWarehouse(spark, data_dir)
    log_product_changes(dry_run)
    return dry_run.read(PRODUCT_CHANGE_LOG).drop("previous_snapshot_date")


def similar_products(
    spark: SparkSession, data_dir: str, domain: str = "", phash: str = ""
) -> DataFrame:
    """Return cross-store product pairs sharing an image; if unfiltered, also register a view."""
    if domain or phash:
        return images.similar_products(*read(spark, data_dir, IMAGES), domain, phash)
    return register_view(Warehouse(spark, data_dir), "similar_products")


def shared_image_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return images shared by multiple stores, with one row per image rather than per pair."""
    return images.find_shared_images(*read(spark, data_dir, IMAGES))


def store_image_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the image overlap per store pair to detect resellers and copied catalogs."""
    return images.compute_image_overlap(*read(spark, data_dir, IMAGES))


def near_duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate images, such as recompressed or lightly edited copies."""
    return images.find_near_duplicates(*read(spark, data_dir, IMAGES))


def image_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster images into connected components of near-duplicates."""
    return images.cluster_images(*read(spark, data_dir, IMAGES))


def approx_similar_stores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = images.CATALOG_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find store pairs with similar catalogs, by Jaccard similarity of their image hashes."""
    return images.find_stores_with_similar_images(
        *read(spark, data_dir, IMAGES), threshold
    )
