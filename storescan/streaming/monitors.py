"""Streaming jobs that maintain hourly discovery counts, latest snapshots, cadences and alerts.

No watermarks are used, because rows can arrive weeks late and must still be counted. The only state
is one row per crawl and hour. Each batch writes only the rows it changes, and replays are idempotent.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from storescan.functions.times import utc_hour, to_utc_datetime
from storescan.operators.changes import (
    filter_watched_stores,
    get_unnotified_price_changes,
    with_cadence,
    with_change_counts,
)
from storescan.operators.registry import is_eligible
from storescan.operators.relational import prefilter_by_keys
from storescan.operators.snapshots import get_latest_snapshots
from storescan.signatures import DEFAULT_PLATFORM, Platform
from storescan.sources.schemas import (
    DAILY_CHANGES,
    LATEST_SNAPSHOTS,
    PRICE_ALERTS,
    REFRESH_CADENCES,
    STAGING_RATE,
    WATCHED_STORES,
)
from storescan.sources.scratch import materialized
from storescan.sources.warehouse import Warehouse
from storescan.streaming.runner import for_each_batch

_SNAPSHOT_METRIC_COLUMNS = (
    "http_status",
    "pixel_count",
    "app_count",
    "product_count",
    "price_min",
    "price_max",
)


def track_staging_rate(
    staging: DataFrame, warehouse: Warehouse, *, platform: Platform = DEFAULT_PLATFORM
) -> DataStreamWriter:
    """Maintain the staged and eligible row counts per crawl and UTC hour."""
    hourly_counts = (
        staging.filter(isnotnull("discovered_at"))
        .groupBy("crawl_id", utc_hour("discovered_at").alias("hour_start"))
        .agg(
            count("*").alias("staged_rows"),
            count_if(is_eligible(platform)).alias("eligible_rows"),
        )
    )
    table = warehouse.table(STAGING_RATE)

    def upsert_batch(batch: DataFrame) -> None:
        table.upsert(batch, ["crawl_id", "hour_start"])

    return for_each_batch(hourly_counts, warehouse, STAGING_RATE.name, upsert_batch)


def track_latest_snapshots(
    snapshots: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each store's latest snapshot by comparing incoming rows with the stored row."""
    table = warehouse.upgraded(LATEST_SNAPSHOTS)

    def upsert_batch(batch: DataFrame) -> None:
        with materialized(
            get_latest_snapshots(batch, _SNAPSHOT_METRIC_COLUMNS)
        ) as incoming:
            candidates = table.read_keys(incoming, ["store_id"]).unionByName(incoming)
            table.upsert(
                get_latest_snapshots(candidates, _SNAPSHOT_METRIC_COLUMNS), ["store_id"]
            )

    snapshot_metrics = snapshots.select(LATEST_SNAPSHOTS.columns)
    return for_each_batch(
        snapshot_metrics, warehouse, LATEST_SNAPSHOTS.name, upsert_batch
    )


def track_refresh_cadences(
    changes: DataFrame,
    warehouse: Warehouse,
    today: Callable[[], date] = lambda: to_utc_datetime().date(),
) -> DataStreamWriter:
    """Maintain the change counts and refresh cadence of each changed store.

    Changes are stored as daily counts per store, from which each batch recomputes its own stores.
    The first batch of a day or run also recomputes stores whose changes may have left the window.
    """
    daily_table, cadence_table = warehouse.upgraded(DAILY_CHANGES), warehouse.table(
        REFRESH_CADENCES
    )
    last_update_date = None

    def update_cadences(batch: DataFrame) -> None:
        nonlocal last_update_date
        as_of_date, keys = today(), ["batch", "store_id", "change_date"]
        with materialized(
            batch.groupBy(keys).agg(count("*").alias("changes"))
        ) as daily_counts:
            daily_table.append(daily_table.lacking(daily_counts, keys))
            stores = daily_counts.select("store_id")
            if as_of_date != last_update_date:
                recently_changed = cadence_table.read().filter(
                    col("change_count_30d") > 0
                )
                stores = stores.union(recently_changed.select("store_id"))
            history = prefilter_by_keys(
                daily_table.read_near(stores), stores, "store_id"
            )
            watched_stores = prefilter_by_keys(
                warehouse.read(WATCHED_STORES), stores, "store_id"
            )
            change_counts = with_change_counts(
                stores.distinct(), history, as_of_date, "changes"
            )
            cadences = with_cadence(change_counts, watched_stores).select(
                REFRESH_CADENCES.columns
            )
            cadence_table.upsert(cadences, ["store_id"])
        last_update_date = as_of_date

    change_dates = changes.select("store_id", "change_date")
    return for_each_batch(
        change_dates, warehouse, DAILY_CHANGES.name, update_cadences, numbered=True
    )


def emit_price_alerts(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append one alert per significant price change at a watched store, including late arrivals."""
    alerts_table = warehouse.table(PRICE_ALERTS)
    keys = sorted(PRICE_ALERTS.columns, key=lambda name: name != "change_date")

    def append_alerts(batch: DataFrame) -> None:
        watched_changes = filter_watched_stores(batch, warehouse.read(WATCHED_STORES))
        alerts_table.append_new(watched_changes.distinct(), keys)

    return for_each_batch(
        get_unnotified_price_changes(changes),
        warehouse,
        PRICE_ALERTS.name,
        append_alerts,
    )
