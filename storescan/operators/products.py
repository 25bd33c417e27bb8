"""Search, summaries and change detection for product catalogs.

The table can be heavily skewed by store, so no step moves a whole catalog into one partition.
"""

import re
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    mode,
    percentile_approx,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from storescan.functions.numbers import nan_as_null
from storescan.functions.text import empty_as_null, words
from storescan.functions.times import utc_date
from storescan.operators.changes import PRICE_CHANGE
from storescan.operators.relational import (
    TIGHT_BOUNDS_ROWS,
    exact_median,
    join_lookup,
    approx_median_bounds,
    prefilter_by_keys,
    with_column_computed_once,
)
from storescan.operators.snapshots import (
    STORE_DAY_KEY,
    get_current_rows,
    build_store_calendar,
)
from storescan.sources.scratch import materialize

NEW_ARRIVAL_DAYS = 30
LOW_STOCK_SHARE = 0.25
PRICE_BUCKET_EDGES = (10, 25, 50, 100, 250, 500, 1000)
QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9}
QUANTILE_ACCURACY = 1000

_PRODUCT_DAY_KEY = [*STORE_DAY_KEY, "product_id"]


def normalize_product_type() -> Column:
    """Trim and lowercase the product type."""
    return lower(trim("product_type"))


def keyword_sellers(products: DataFrame, keyword: str) -> DataFrame:
    """Count, per domain, the catalog rows with the keyword as a tag or in their type or title."""
    matches_keyword = (
        array_contains("tags", keyword)
        | lower("product_type").contains(keyword.lower())
        | lower("title").contains(keyword.lower())
    )
    return (
        products.filter(matches_keyword)
        .groupBy("domain")
        .agg(F.count("*").alias("matching_products"))
        .orderBy(desc("matching_products"), "domain")
    )


def find_sold_out_products(products: DataFrame, today: date) -> DataFrame:
    """Return today's catalog rows that have variants, none of which are available."""
    is_sold_out = (col("total_variants") > 0) & (col("available_variants") == 0)
    is_today = col("snapshot_date") == lit(today)
    return products.filter(is_today & is_sold_out).select("domain", "handle", "title")


def search_product_text(products: DataFrame, search_words: Sequence[str]) -> DataFrame:
    """Count `occurrences` in current products whose title and description contain every word."""
    terms = sorted({word.lower() for word in search_words})
    if not terms:
        raise ValueError("Give at least one search word")
    text = concat_ws(" ", "title", "description_text")
    # Tokenizing is expensive, so prefilter to texts that contain every term as a substring.
    contains_all_terms = reduce(
        and_, [text.rlike(f"(?iu){re.escape(word)}") for word in terms]
    )
    matched_words = F.filter(words(text), lambda word: word.isin(terms))
    return (
        with_column_computed_once(
            get_current_rows(products).filter(contains_all_terms),
            "found",
            matched_words,
        )
        .filter(size(array_distinct("found")) == len(terms))
        .groupBy("store_id", "product_id")
        .agg(F.max(size("found")).cast("bigint").alias("occurrences"))
    )


def estimate_price_quantiles(products: DataFrame) -> DataFrame:
    """Compute approximate quantiles of current prices per currency and product type."""
    price = col("price_min")
    quantiles = percentile_approx(price, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        get_current_rows(products)
        .filter(price.isNotNull() & ~isnan(price))
        .select("currency", normalize_product_type().alias("product_type"), price)
        .fillna("", ["currency", "product_type"])
        .groupBy("currency", "product_type")
        .agg(
            F.count("*").alias("price_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def _aggregate_product_states(grouped_products: GroupedData) -> DataFrame:
    """Aggregate to one state per store, date and product, as a catalog may contain duplicates."""
    return grouped_products.agg(
        bool_or(lit(True)).alias("listed"),
        F.min("domain").alias("domain"),
        F.min(nan_as_null("price_min")).alias("price"),
        F.max(nan_as_null("price_max")).alias("top_price"),
        F.min(empty_as_null("currency")).alias("currency"),
        F.max("total_variants").alias("variants"),
        F.max("available_variants").alias("available"),
        F.min("product_created_at").alias("created_at"),
        bool_or("is_available").alias("in_stock"),
    )


def _build_price_histogram(edges: Sequence[float]) -> Column:
    """Build an aggregate that counts prices per [low, high) bucket, omitting empty buckets."""
    price, buckets = col("price"), []
    bounds = (lit(edge).cast("double") for edge in (None, *sorted(set(edges)), None))
    for low, high in pairwise(bounds):
        in_bucket = (low.isNull() | (price >= low)) & (high.isNull() | (price < high))
        count = F.count(when(in_bucket, price)).alias("product_count")
        buckets.append(struct(low.alias("bucket_min"), high.alias("bucket_max"), count))
    return F.filter(array(buckets), lambda bucket: bucket.product_count > 0)


def catalog_summaries(
    products: DataFrame, price_edges: Sequence[float] = PRICE_BUCKET_EDGES
) -> DataFrame:
    """Summarize size, most common currency, prices, stock and new arrivals per store and date.

    A product is low on stock if the available share of its variants is above zero and at most
    `LOW_STOCK_SHARE`. Only large catalogs need a second aggregation pass for an exact median.
    """
    is_low_stock = col("available").between(1, LOW_STOCK_SHARE * col("variants"))
    is_new_arrival = utc_date("created_at") >= date_sub(
        "snapshot_date", NEW_ARRIVAL_DAYS
    )
    summaries = materialize(
        _aggregate_product_states(products.groupBy(_PRODUCT_DAY_KEY))
        .groupBy(STORE_DAY_KEY)
        .agg(
            F.min("domain").alias("domain"),
            F.count("*").alias("total_products"),
            coalesce(F.sum("variants"), lit(0)).alias("total_variants"),
            F.min("price").alias("price_min"),
            F.max("top_price").alias("price_max"),
            avg("price").alias("price_avg"),
            count_if("in_stock").alias("in_stock_count"),
            count_if(~col("in_stock")).alias("out_of_stock_count"),
            count_if(is_low_stock).alias("low_stock_count"),
            count_if(is_new_arrival).alias("new_arrivals_count"),
            mode("currency", deterministic=True).alias("currency"),
            _build_price_histogram(price_edges).alias("price_buckets"),
            approx_median_bounds("price").alias("middle"),
        )
    )
    large_catalogs = summaries.filter(col("total_products") > TIGHT_BOUNDS_ROWS)
    prices = _aggregate_product_states(
        prefilter_by_keys(products, large_catalogs, *STORE_DAY_KEY).groupBy(
            _PRODUCT_DAY_KEY
        )
    )
    exact_medians = (
        join_lookup(
            prices,
            large_catalogs.select(*STORE_DAY_KEY, "middle"),
            STORE_DAY_KEY,
            "inner",
        )
        .groupBy(STORE_DAY_KEY)
        .agg(exact_median("price", "middle").alias("price_median"))
    )
    median = coalesce("price_median", col("middle")[0] / 2 + col("middle")[1] / 2)
    with_medians = summaries.join(exact_medians, STORE_DAY_KEY, "left").withColumn(
        "price_median", median
    )
    return with_medians.drop("middle")


def roll_up_store_categories(products: DataFrame) -> DataFrame:
    """Roll up each current catalog along its product type hierarchy, such as 'Home > Lamps'.

    `share` is a category's fraction of all the store's products. `is_primary` marks the largest
    category at each `depth`.
    """
    parts = transform(split(lower("product_type"), ">"), lambda part: trim(part))
    category_path = concat_ws(" > ", F.slice("levels", 1, col("depth")))
    product_categories = materialize(
        get_current_rows(products)
        .select("store_id", "product_id", array_remove(parts, "").alias("levels"))
        .select("*", posexplode_outer("levels"))
        .withColumn("depth", col("pos") + 1)
        .select("store_id", "product_id", "depth", category_path.alias("category"))
        .distinct()
    )
    catalog_sizes = product_categories.groupBy("store_id").agg(
        count_distinct("product_id").alias("products")
    )
    category_counts = (
        product_categories.filter(isnotnull("depth"))
        .groupBy("store_id", "depth", "category")
        .count()
    )
    largest_category = min_by("category", struct(-col("count"), "category")).alias(
        "largest"
    )
    depth_stats = (
        category_counts.groupBy("store_id", "depth")
        .agg(largest_category)
        .join(catalog_sizes, "store_id")
    )
    return join_lookup(
        category_counts, depth_stats, ["store_id", "depth"], "inner"
    ).select(
        "store_id",
        "category",
        col("depth").cast("bigint"),
        col("count").alias("product_count"),
        (col("count") / col("products")).alias("share"),
        (col("category") == col("largest")).alias("is_primary"),
    )


def product_changes(products: DataFrame) -> DataFrame:
    """Detect additions, removals, price changes and stock changes between consecutive catalogs.

    Each catalog row is used in two comparisons: as the new side on its own date and as the old
    side on its store's next date. A single pivot by product computes the states of both sides.
    """

    def build_side(name: str, earlier_date_col: str, later_date_col: str) -> Column:
        return struct(
            lit(name).alias("side"),
            col(earlier_date_col).alias("previous_snapshot_date"),
            col(later_date_col).alias("change_date"),
        )

    sides = build_side("new", "previous_date", "snapshot_date"), build_side(
        "old", "snapshot_date", "next_date"
    )
    date_cols = ["change_date", "previous_snapshot_date"]
    # The calendar has one row per key, so use a shuffle hash join to avoid sorting the catalogs.
    calendar = build_store_calendar(products).hint("shuffle_hash")
    pivoted_states = _aggregate_product_states(
        join_lookup(products, calendar, STORE_DAY_KEY, "inner")
        .select("*", inline(array(*sides)))
        .dropna(subset=date_cols)
        .groupBy("store_id", *date_cols, "product_id")
        .pivot("side", ["old", "new"])
    )
    old_price = col("old_price")
    new_price = col("new_price")
    change_conditions = {
        "product_added": isnull("old_listed"),
        "product_removed": isnull("new_listed"),
        PRICE_CHANGE: old_price != new_price,
        "out_of_stock": col("old_in_stock") & ~col("new_in_stock"),
        "back_in_stock": ~col("old_in_stock") & col("new_in_stock"),
    }
    change_types = array_compact(
        array(
            *[
                when(condition, change_type)
                for change_type, condition in change_conditions.items()
            ]
        )
    )
    change_percent = when(
        col("change_type") == PRICE_CHANGE,
        try_divide(100 * (new_price - old_price), old_price),
    )
    return pivoted_states.withColumn("change_type", explode(change_types)).select(
        "store_id",
        "change_date",
        "product_id",
        "change_type",
        old_price,
        new_price,
        change_percent.alias("change_percent"),
        "previous_snapshot_date",
    )
