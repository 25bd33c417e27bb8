"""The current tech stack of each store.

A store's current state is its detections on its latest snapshot date, across all detection types.
Arrays hold distinct tools, so the tool catalog bounds their size regardless of detection volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    sort_array,
    when,
)

from storescan.operators.changes import with_change_counts
from storescan.operators.duplicates import survivors
from storescan.operators.relational import (
    greatest_per_key,
    join_lookup,
    prefilter_by_keys,
)
from storescan.operators.snapshots import STORE_DAY_KEY, get_latest_dates, store_latest
from storescan.sources.schemas import SEARCH_CACHE

APP = "app"
PIXEL = "pixel"

# Output column -> tool category. Apps produce boolean flags and pixels produce counts.
APP_FLAGS = {
    "has_email_tool": "email",
    "has_sms_tool": "sms",
    "has_support_tool": "support",
    "has_subscription_tool": "subscriptions",
    "has_reviews_tool": "reviews",
    "has_loyalty_tool": "loyalty",
    "has_bnpl": "bnpl",
}
PIXEL_COUNTS = {
    "advertising_pixels": "advertising",
    "analytics_tools": "analytics",
    "cro_tools": "heatmap",
}


def is_detection_type(detection_type: str) -> Column:
    return col("detection_type") == detection_type


def aggregate_current_detections(
    detections: DataFrame, **aggregates: Column
) -> DataFrame:
    """Compute the named aggregates over each store's detections on its latest snapshot date.

    Aggregating by day first needs one scan and shuffles one row per store and day, whereas
    looking up the latest date first would need two scans and shuffle every detection.
    """
    daily_aggregates = detections.groupBy("store_id", "snapshot_date").agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    latest = greatest_per_key(
        daily_aggregates, ["store_id"], ["snapshot_date", *aggregates]
    )
    return latest.drop("snapshot_date")


def _with_stack(stores: DataFrame, detections: DataFrame) -> DataFrame:
    """Add the sorted names of the current `pixels` and `apps`, and their detection counts."""
    stacks = aggregate_current_detections(
        detections,
        pixels=collect_set(when(is_detection_type(PIXEL), col("entity_name"))),
        apps=collect_set(when(is_detection_type(APP), col("entity_name"))),
        pixel_count=count_if(is_detection_type(PIXEL)),
        app_count=count_if(is_detection_type(APP)),
    )
    empty_array = array().cast("array<string>")
    sorted_names = {
        name: coalesce(sort_array(name), empty_array) for name in ("pixels", "apps")
    }
    joined = join_lookup(stores, stacks, ["store_id"])
    return joined.withColumns(sorted_names).fillna(0, ["pixel_count", "app_count"])


def store_tech_stack(stores: DataFrame, detections: DataFrame) -> DataFrame:
    """Return the current pixels and apps of each active store.

    Counts are of detection rows and are multiplied by duplicate registry rows, so deduplicate
    the registry first.
    """
    active_stores = (
        stores.filter("is_active")
        .groupBy("store_id", "domain", "sophistication_score")
        .count()
    )
    counts = {name: col(name) * col("count") for name in ("pixel_count", "app_count")}
    return _with_stack(active_stores, detections).withColumns(counts).drop("count")


def stores_by_tool_category(stores: DataFrame, detections: DataFrame) -> DataFrame:
    """Return app category flags and pixel counts by category for each active domain."""

    def count_by_category(
        detection_type: str, categories: dict[str, str]
    ) -> dict[str, Column]:
        return {
            name: count_if(
                is_detection_type(detection_type) & (col("entity_category") == category)
            )
            for name, category in categories.items()
        }

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    category_counts = aggregate_current_detections(
        detections,
        **count_by_category(APP, APP_FLAGS),
        **count_by_category(PIXEL, PIXEL_COUNTS),
    )
    return (
        join_lookup(stores.filter("is_active"), category_counts, ["store_id"])
        .groupBy("domain")
        .agg(
            *[(sum_or_zero(name) > 0).alias(name) for name in APP_FLAGS],
            *[sum_or_zero(name).alias(name) for name in PIXEL_COUNTS],
        )
    )


def get_latest_detections(stores: DataFrame, detections: DataFrame) -> DataFrame:
    """Join each active registry row to its latest detections, with nulls if it has none."""
    detection_cols = [
        "detection_id",
        "snapshot_date",
        "detection_type",
        "entity_name",
        "entity_category",
    ]
    active_stores = stores.filter("is_active").select("store_id", "domain")
    latest_dates = get_latest_dates(detections)
    store_dates = join_lookup(active_stores, latest_dates, ["store_id"])
    candidates = prefilter_by_keys(
        detections.select("store_id", *detection_cols), latest_dates, *STORE_DAY_KEY
    )
    # Use an inner join because Spark cannot split a skewed key on the right side of a left join.
    matched = store_dates.join(candidates, STORE_DAY_KEY)
    unmatched = store_dates.filter(isnull("snapshot_date"))
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *active_stores.columns, *detection_cols
    )


def find_stores_using_all_apps(
    stores: DataFrame, detections: DataFrame, apps: Sequence[str]
) -> DataFrame:
    """Return the `domain` of each registry row whose store has used every app, on any dates."""
    required_apps = sorted(set(apps))
    if not required_apps:
        return stores.select("domain")
    entity_name = col("entity_name")
    matching_stores = (
        detections.filter(is_detection_type(APP) & entity_name.isin(required_apps))
        .groupBy("store_id")
        .agg(
            array(*[bool_or(entity_name == app) for app in required_apps]).alias("seen")
        )
        .filter(~array_contains("seen", False))
    )
    return join_lookup(stores, matching_stores, ["store_id"], "left_semi").select(
        "domain"
    )


def build_search_cache(
    stores: DataFrame,
    snapshots: DataFrame,
    detections: DataFrame,
    changes: DataFrame,
    today: date,
) -> DataFrame:
    """Build one row per deduplicated active store with all columns that store search filters on."""
    active_stores = (
        survivors(stores)
        .filter("is_active")
        .select("store_id", "domain", "estimated_size")
    )
    store_stacks = _with_stack(active_stores, detections).drop(
        "pixel_count", "app_count"
    )
    enriched = with_change_counts(store_latest(store_stacks, snapshots), changes, today)
    return enriched.withColumnRenamed("apps", "tools").select(SEARCH_CACHE.columns)
