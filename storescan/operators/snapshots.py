"""Latest-record lookups and change detection for dated store snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, isnotnull, lag, lead, lit

from storescan.operators.relational import (
    greatest_per_key,
    join_lookup,
    prefilter_by_keys,
    prune_by_values,
)
from storescan.sources.scratch import materialize

STORE_DAY_KEY = ["store_id", "snapshot_date"]
METRIC_COLUMNS = (
    "http_status",
    "pixel_count",
    "app_count",
    "product_count",
    "price_min",
    "price_max",
    "price_avg",
    "in_stock_products",
    "out_of_stock_products",
    "screenshot_gcs_path",
)
TRACKED_FIELDS = ("html_hash", "theme_name")
UK_COUNTRY_NAMES = ("UK", "United Kingdom")


def get_latest_dates(observations: DataFrame) -> DataFrame:
    """Return the latest `snapshot_date` per `store_id`, materialized so it is computed once."""
    latest_date = F.max("snapshot_date").alias("snapshot_date")
    return materialize(observations.groupBy("store_id").agg(latest_date))


def filter_to_store_days(
    observations: DataFrame, store_days: DataFrame, exact: bool = True
) -> DataFrame:
    """Filter to the materialized (store, date) pairs in `store_days`, pruning other dates on read.

    Callers that join on store and date later can pass `exact=False`. The rows are then shuffled
    only if there are too many pairs for `prefilter_by_keys`.
    """
    pruned = prune_by_values(observations, store_days, "snapshot_date")
    prefiltered = prefilter_by_keys(pruned, store_days, *STORE_DAY_KEY)
    if exact or prefiltered is pruned:
        return join_lookup(prefiltered, store_days, STORE_DAY_KEY, "left_semi")
    return prefiltered


def get_current_rows(observations: DataFrame) -> DataFrame:
    """Return the rows from each store's latest snapshot date."""
    return filter_to_store_days(observations, get_latest_dates(observations))


def get_observations_with_baseline(
    observations: DataFrame, since: date | None
) -> DataFrame:
    """Return observations on or after `since`, plus each store's latest ones before that date."""
    if since is None:
        return observations
    is_recent = col("snapshot_date") >= since
    return observations.filter(is_recent).unionByName(
        get_current_rows(observations.filter(~is_recent))
    )


def build_store_calendar(observations: DataFrame) -> DataFrame:
    """Return each store's distinct snapshot dates with their `previous_date` and `next_date`."""
    date_window = Window.partitionBy("store_id").orderBy("snapshot_date")
    adjacent_dates = {
        "previous_date": lag("snapshot_date").over(date_window),
        "next_date": lead("snapshot_date").over(date_window),
    }
    return observations.select(STORE_DAY_KEY).distinct().withColumns(adjacent_dates)


def get_latest_snapshots(
    snapshots: DataFrame, metric_cols: Sequence[str] = METRIC_COLUMNS
) -> DataFrame:
    """Return each store's latest snapshot of any type, breaking same-day ties by highest id."""
    return greatest_per_key(
        snapshots, ["store_id"], ["snapshot_date", "snapshot_id", *metric_cols]
    )


def store_latest(stores: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join every registry row, active or not, to the metrics of its store's latest snapshot."""
    column_renames = {
        "snapshot_date": "last_snapshot_date",
        "http_status": "current_http_status",
    }
    latest_snapshots = (
        get_latest_snapshots(snapshots)
        .drop("snapshot_id")
        .withColumnsRenamed(column_renames)
    )
    return join_lookup(stores, latest_snapshots, ["store_id"])


def find_stores_shipping_to(
    snapshots: DataFrame, country_names: Sequence[str]
) -> DataFrame:
    """Return the `domain` of each snapshot that ships to any of the given countries.

    The UK is also matched through its dedicated `ships_to_uk` flag.
    """
    ships_to_country = arrays_overlap("ships_to_countries", lit(list(country_names)))
    if any(name in UK_COUNTRY_NAMES for name in country_names):
        ships_to_country |= col("ships_to_uk")
    return snapshots.filter(ships_to_country).select("domain")


def detect_field_changes(
    snapshots: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Detect the dates on which a store's text field differs from its last non-null value.

    Null values are skipped, so a failed or shallow fetch does not count as a change. The window
    runs over one row per store, field and day.
    """
    field_values = snapshots.unpivot(
        ["store_id", "snapshot_date", "snapshot_id"], list(fields), "field", "value"
    ).filter(isnotnull("value"))
    dedup_keys = ["store_id", "field", "snapshot_date"]
    history_window = Window.partitionBy("store_id", "field").orderBy("snapshot_date")
    return (
        greatest_per_key(field_values, dedup_keys, ["snapshot_id", "value"])
        .select(
            "store_id",
            "field",
            col("snapshot_date").alias("change_date"),
            lag("snapshot_date").over(history_window).alias("previous_snapshot_date"),
            lag("value").over(history_window).alias("old_value"),
            col("value").alias("new_value"),
        )
        .filter(col("old_value") != col("new_value"))
    )
