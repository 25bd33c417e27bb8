"""Estimate product demand from changes in variant availability between catalog snapshots.

Catalogs contain no sales data, so a variant that becomes unavailable is treated as sold out.
Windows are partitioned by store and product, so a very large catalog is spread across all tasks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    last,
    least,
    row_number,
    sort_array,
    struct,
    try_subtract,
    unix_date,
    when,
)

from storescan.functions.numbers import nan_as_null
from storescan.operators.snapshots import STORE_DAY_KEY

BEST_SELLER_COUNT = 10
DEMAND_WINDOW_DAYS = 30


def compute_stock_movements(
    products: DataFrame, days: int = DEMAND_WINDOW_DAYS
) -> DataFrame:
    """Count variants `sold_out` and `restocked` per product and date over a rolling `days` window.

    Each product is compared with its previous snapshot with valid stock data, if that is at most
    `days` days old. Removed variants do not count as sold out, nor new ones as restocked. Duplicate
    products within a catalog are deduplicated by taking their maximum variant counts.
    """
    epoch_day = unix_date("snapshot_date")
    product_window = Window.partitionBy("store_id", "product_id").orderBy(epoch_day)
    available_variants = F.max("available_variants")
    total_variants = F.max("total_variants")
    stock = struct(
        epoch_day.alias("day"),
        available_variants.alias("available"),
        try_subtract(total_variants, available_variants).alias("gone"),
    )
    daily_stock = (
        # Repartition up front so the aggregation and the windows share a single shuffle.
        products.repartition("store_id", "product_id")
        .groupBy(*STORE_DAY_KEY, "product_id")
        .agg(
            F.min("handle").alias("handle"),
            F.min("title").alias("title"),
            F.min(nan_as_null("price_min")).alias("price"),
            when(
                (available_variants >= 0) & (available_variants <= total_variants),
                stock,
            ).alias("now"),
        )
    )
    preceding_window = product_window.rowsBetween(Window.unboundedPreceding, -1)
    lagged_stock = daily_stock.withColumn(
        "before", last("now", ignorenulls=True).over(preceding_window)
    )
    current, previous = col("now"), col("before")

    def count_transitions(from_state: str, to_state: str) -> Column:
        count = least(
            previous[from_state] - current[from_state],
            current[to_state] - previous[to_state],
        )
        valid_count = when(
            (count > 0) & (current["day"] - previous["day"] <= days), count
        ).otherwise(0)
        return F.sum(valid_count).over(product_window.rangeBetween(1 - days, 0))

    movements = {
        "sold_out": count_transitions("available", "gone"),
        "restocked": count_transitions("gone", "available"),
    }
    return lagged_stock.withColumns(movements).drop("now", "before")


def best_sellers(
    products: DataFrame,
    count: int = BEST_SELLER_COUNT,
    days: int = DEMAND_WINDOW_DAYS,
    since: date | None = None,
) -> DataFrame:
    """Return each catalog's top `count` products by sold-out variants, with a 1-based `position`.

    Ties are broken by most restocks, then by smallest id. Products with no sold-out variants are
    excluded. If `since` is given, only catalogs on or after that date are ranked, and only the
    history they need is read. Each task computes a partial top-N before the final shuffle.
    """
    if count < 1 or days < 1:
        raise ValueError("Rank at least one product over at least one day")
    snapshot_date = col("snapshot_date")
    if since:
        products = products.filter(snapshot_date > since - timedelta(days=2 * days))
    candidates = compute_stock_movements(products, days).filter(col("sold_out") > 0)
    sort_cols = desc("sold_out"), desc("restocked"), "product_id"
    position = row_number().over(Window.partitionBy(*STORE_DAY_KEY).orderBy(*sort_cols))
    ranked = (
        candidates.filter(snapshot_date >= since) if since else candidates
    ).withColumn("position", position)
    top_products = ranked.filter(col("position") <= count)
    return top_products.withColumn("position", col("position").cast("bigint"))


def with_best_sellers(summaries: DataFrame, best_sellers: DataFrame) -> DataFrame:
    """Add a `best_sellers` array, ordered by position and possibly empty, to each catalog summary."""
    seller = struct("product_id", "handle", "title", "price", "position").alias(
        "seller"
    )
    sorted_sellers = sort_array(collect_list(struct("position", seller)))["seller"]
    sellers_by_catalog = best_sellers.groupBy(*STORE_DAY_KEY).agg(
        sorted_sellers.alias("best_sellers")
    )
    joined = summaries.join(sellers_by_catalog, STORE_DAY_KEY, "left")
    return joined.withColumn("best_sellers", coalesce("best_sellers", array()))
