"""Change log queries: store change velocity, refresh scheduling and significant changes."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    desc,
    isnan,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from storescan.functions.times import utc_date, to_utc_datetime, is_within_last_days
from storescan.operators.registry import is_open, queue_id
from storescan.operators.relational import (
    left_join_skewed,
    join_lookup,
    with_membership_flag,
)

TOOL_ADDED = "tool_added"
TOOL_REMOVED = "tool_removed"
PRICE_CHANGE = "price_change"
SIGNIFICANT_CHANGE_PERCENT = 10.0

# Lookback windows, the monthly change threshold for daily refreshes, and each cadence's interval.
MONTH_DAYS = 30
WEEK_DAYS = 7
HIGH_ACTIVITY_THRESHOLD = 3
REFRESH_INTERVAL_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}


def with_change_counts(
    stores: DataFrame, changes: DataFrame, today: date, count_col: str | None = None
) -> DataFrame:
    """Add each store's change counts for the last 30 and 7 days. Older log dates are not read.

    Each row counts as one change, unless `count_col` names a column of pre-aggregated counts.
    """
    count = col(count_col) if count_col else lit(1)
    count_7d = when(is_within_last_days("change_date", WEEK_DAYS, today), count)
    counts = (
        changes.filter(is_within_last_days("change_date", MONTH_DAYS, today))
        .groupBy("store_id")
        .agg(
            F.sum(count).alias("change_count_30d"),
            F.sum(count_7d).alias("change_count_7d"),
        )
    )
    return join_lookup(stores, counts, ["store_id"]).fillna(
        0, ["change_count_30d", "change_count_7d"]
    )


def with_cadence(change_counts: DataFrame, watched: DataFrame) -> DataFrame:
    """Add `is_watched`, `refresh_cadence` and `refresh_interval_days` to the change counts."""
    count_30d = col("change_count_30d")
    cadence = (
        when(col("is_watched") | (count_30d >= HIGH_ACTIVITY_THRESHOLD), "daily")
        .when(count_30d > 0, "weekly")
        .otherwise("monthly")
    )
    intervals = map_from_arrays(
        lit(list(REFRESH_INTERVAL_DAYS)), lit(list(REFRESH_INTERVAL_DAYS.values()))
    )
    return (
        with_membership_flag(
            change_counts, watched.filter("is_active"), "store_id", "is_watched"
        )
        .withColumn("refresh_cadence", cadence)
        .withColumn(
            "refresh_interval_days", intervals[col("refresh_cadence")].cast("bigint")
        )
    )


def store_change_velocity(
    stores: DataFrame,
    changes: DataFrame,
    watched: DataFrame,
    fetch_state: DataFrame,
    today: date,
) -> DataFrame:
    """Return active registry rows with their change counts, cadence and domain fetch state."""
    store_cols = ["store_id", "domain", "is_active"]
    fetch_cols = [
        "last_fetch_at",
        "last_status",
        "consecutive_direct_success",
        "needs_proxy",
    ]
    active_stores = stores.filter("is_active").select(store_cols)
    stores_with_state = left_join_skewed(
        active_stores, fetch_state.select("domain", *fetch_cols), ["domain"]
    )
    return with_cadence(
        with_change_counts(stores_with_state, changes, today), watched
    ).select(
        *store_cols,
        "change_count_30d",
        "change_count_7d",
        "is_watched",
        "refresh_cadence",
        "refresh_interval_days",
        *fetch_cols,
    )


def find_stores_due_for_refresh(
    stores: DataFrame,
    changes: DataFrame,
    watched: DataFrame,
    fetch_state: DataFrame,
    queue: DataFrame,
    today: date,
) -> DataFrame:
    """Return active stores with no open queue item that are due for refresh or never fetched."""
    active_stores = stores.filter("is_active").select("store_id", "domain").distinct()
    queued_ids = queue.filter(is_open()).select("store_id").distinct()
    unqueued_stores = join_lookup(active_stores, queued_ids, ["store_id"], "left_anti")
    stores_with_cadence = with_cadence(
        with_change_counts(unqueued_stores, changes, today), watched
    )
    last_fetches = fetch_state.groupBy("domain").agg(
        F.max("last_fetch_at").alias("last_fetch_at")
    )
    due_date = date_add(
        utc_date("last_fetch_at"), col("refresh_interval_days").cast("int")
    )
    return (
        join_lookup(stores_with_cadence, last_fetches, ["domain"])
        .select("store_id", "domain", "refresh_cadence", due_date.alias("due_date"))
        .filter(isnull("due_date") | (col("due_date") <= lit(today)))
    )


def build_refresh_items(due_stores: DataFrame, run_time: datetime) -> DataFrame:
    """Build one queue row per store from the output of `find_stores_due_for_refresh`.

    A store with several due domains uses the lexicographically smallest. Fetchers only support
    daily and weekly refresh types, so stores on a monthly cadence use the weekly type.
    """
    is_daily = col("refresh_cadence") == "daily"
    stores = due_stores.groupBy("store_id", "refresh_cadence").agg(
        F.min("domain").alias("domain")
    )
    return stores.select(
        queue_id("store_id", "refresh", run_time),
        "store_id",
        "domain",
        lit("http").alias("enrichment_tier"),
        when(is_daily, "daily").otherwise("weekly").alias("snapshot_type"),
        when(is_daily, "daily_monitor").otherwise("weekly_refresh").alias("reason"),
        lit(to_utc_datetime(run_time)).alias("scheduled_at"),
    )


def _is_tool_change() -> Column:
    return col("change_type").isin(TOOL_ADDED, TOOL_REMOVED)


def get_tool_adoption_changes(
    changes: DataFrame, today: date, days: int = MONTH_DAYS
) -> DataFrame:
    """Return tool additions and removals from the last `days` days, newest first."""
    return (
        changes.filter(
            _is_tool_change() & is_within_last_days("change_date", days, today)
        )
        .select("domain", "change_type", "entity_name", "change_date")
        .orderBy(desc("change_date"), "domain", "entity_name")
    )


def compute_tool_wins_losses(changes: DataFrame) -> DataFrame:
    """Count the stores that added or removed each tool per day, with a running net total."""
    change_type = col("change_type")
    cumulative_window = Window.partitionBy("entity_id").orderBy("change_date")
    return (
        changes.filter(_is_tool_change() & isnotnull("entity_id"))
        .select("change_date", "entity_id", "change_type", "store_id")
        .distinct()
        .groupBy("change_date", "entity_id")
        .agg(
            count_if(change_type == TOOL_ADDED).alias("wins"),
            count_if(change_type == TOOL_REMOVED).alias("losses"),
        )
        .withColumn("net", col("wins") - col("losses"))
        .withColumn("running_net", F.sum("net").over(cumulative_window))
    )


def _is_significant_price_change(percent: float) -> Column:
    change_percent = col("change_percent")
    exceeds_threshold = (
        (change_percent > percent) | (change_percent < -percent)
    ) & ~isnan(change_percent)
    return (col("change_type") == PRICE_CHANGE) & exceeds_threshold


def get_significant_price_changes(
    changes: DataFrame, percent: float = SIGNIFICANT_CHANGE_PERCENT
) -> DataFrame:
    """Return price changes of more than `percent` in either direction, newest first."""
    return (
        changes.filter(_is_significant_price_change(percent))
        .select(
            "domain",
            col("entity_name").alias("product"),
            col("old_numeric_value").alias("old_price"),
            col("new_numeric_value").alias("new_price"),
            "change_percent",
            "change_date",
        )
        .orderBy(desc("change_date"), "domain", "product")
    )


def get_unnotified_price_changes(
    changes: DataFrame, percent: float = SIGNIFICANT_CHANGE_PERCENT
) -> DataFrame:
    """Return significant price changes with no notification sent. Supports streaming input."""
    is_unnotified = ~col("notification_sent").eqNullSafe(True)
    return (
        changes.filter(_is_significant_price_change(percent) & is_unnotified)
        .withColumnRenamed("entity_name", "product")
        .select(
            "change_id",
            "store_id",
            "domain",
            "product",
            "change_percent",
            "change_date",
        )
    )


def filter_watched_stores(df: DataFrame, watched: DataFrame) -> DataFrame:
    """Keep only rows for actively watched stores."""
    watched_ids = watched.filter("is_active").select("store_id").distinct()
    return join_lookup(df, watched_ids, ["store_id"], "left_semi").select(df.columns)
