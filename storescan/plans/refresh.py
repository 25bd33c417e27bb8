"""Daily job that logs detected changes and enqueues stores that are due for a refresh."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql.functions import lit

from storescan.functions.times import to_utc_datetime
from storescan.operators.change_log import (
    CHANGE_KEY,
    detect_changes,
    build_change_log_rows,
)
from storescan.operators.changes import find_stores_due_for_refresh, build_refresh_items
from storescan.plans.reporting import log_report
from storescan.sources.schemas import (
    CHANGES,
    DETECTIONS,
    FETCH_STATE,
    PRODUCTS,
    QUEUE,
    SNAPSHOTS,
    STORES,
    WATCHED_STORES,
)
from storescan.sources.scratch import MaterializationScope, materialized
from storescan.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshReport:
    changes_logged: int
    items_queued: int


def daily_refresh(
    warehouse: Warehouse, *, since: date | None = None, run_time: datetime | None = None
) -> RefreshReport:
    """Log new changes, for all dates or from `since` onward, then enqueue the due refreshes.

    Changes are written first because they determine each store's refresh cadence. Both steps are
    idempotent and append only missing rows, so a rerun is a no-op or completes an interrupted run.
    """
    run_time = to_utc_datetime(run_time)
    changes_logged = log_changes(warehouse, since=since, run_time=run_time)
    return log_report(
        RefreshReport(changes_logged, queue_refreshes(warehouse, run_time=run_time))
    )


def log_changes(
    warehouse: Warehouse, *, since: date | None = None, run_time: datetime | None = None
) -> int:
    """Append new tool, product and home page changes to the change log and return the count."""
    run_time = to_utc_datetime(run_time)
    changes_table = warehouse.table(CHANGES)
    source_dfs = {
        "detections": warehouse.read(DETECTIONS),
        "products": warehouse.read(PRODUCTS),
        "snapshots": warehouse.read(SNAPSHOTS),
    }
    with MaterializationScope() as scope:
        detected_df = scope.store(detect_changes(**source_dfs, since=since))
        new_changes_df = scope.store(
            changes_table.lacking(detected_df, CHANGE_KEY), replacing=detected_df
        )
        if change_count := new_changes_df.count():
            log_df = build_change_log_rows(new_changes_df, **source_dfs).withColumn(
                "detected_at", lit(run_time)
            )
            changes_table.append(log_df, run_time)
    return change_count


def queue_refreshes(warehouse: Warehouse, *, run_time: datetime | None = None) -> int:
    """Enqueue one refresh for each due store with no open queue item and return the count."""
    run_time = to_utc_datetime(run_time)
    queue_table = warehouse.table(QUEUE)
    input_dfs = map(warehouse.read, (STORES, CHANGES, WATCHED_STORES, FETCH_STATE))
    due_stores_df = find_stores_due_for_refresh(
        *input_dfs, queue_table.read(), run_time.date()
    )
    with materialized(build_refresh_items(due_stores_df, run_time)) as items_df:
        if item_count := items_df.count():
            queue_table.append(items_df, run_time)
    return item_count
