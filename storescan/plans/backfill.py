"""Backfill late-arriving observations and correct the changes that were derived without them.

Changes come from comparing a store's observations on one date with those on its previous date. A
late row can therefore add, update or retract changes on only two dates: its own and the store's
next. Only those comparisons are recomputed, and only days whose changes differ are overwritten.
Home pages are compared with their last known value, however old, so all later dates are recomputed.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, isnotnull, lit

from storescan.functions.times import is_in_dates, to_utc_datetime
from storescan.operators.change_log import (
    CHANGE_KEY,
    amend_change_log,
    build_change_log_rows,
    detect_page_changes,
    union_changes,
)
from storescan.operators.products import product_changes
from storescan.operators.relational import (
    collect_distinct_dates,
    join_lookup,
    prefilter_by_keys,
    prune_by_values,
)
from storescan.operators.snapshots import (
    STORE_DAY_KEY,
    filter_to_store_days,
    build_store_calendar,
)
from storescan.operators.tool_trends import tool_changes
from storescan.plans.reporting import log_report
from storescan.sources.layout import Layout, LayoutError
from storescan.sources.schemas import (
    CHANGES,
    DETECTIONS,
    FETCH_METRICS,
    IMAGES,
    PRODUCT_CHANGE_LOG,
    PRODUCTS,
    SNAPSHOTS,
    TOOL_CHANGE_LOG,
)
from storescan.sources.scratch import MaterializationScope
from storescan.sources.warehouse import Table, Warehouse

ChangeDetector = Callable[[DataFrame], DataFrame]

OBSERVATION_TABLES = (SNAPSHOTS, DETECTIONS, PRODUCTS, IMAGES, FETCH_METRICS)

_CHANGE_DAY_KEY = ["store_id", "change_date"]


@dataclass(frozen=True)
class BackfillReport:
    """The number of rows added per observation table, and the days overwritten per change log.

    `changes_logged` is the number of new changes appended to `store_changes`.
    """

    rows_added: dict[str, int]
    days_replaced: dict[str, list[date]]
    changes_logged: int = 0


class _RecomputedChanges(NamedTuple):
    """The stores and dates whose comparisons are `outdated`, and their recomputed `changes`."""

    observations: DataFrame
    outdated: DataFrame
    changes: DataFrame


def backfill(
    warehouse: Warehouse,
    batch: Mapping[str, DataFrame],
    *,
    run_time: datetime | None = None,
) -> BackfillReport:
    """Append a batch of late rows, keyed by table name, and correct any existing change logs.

    A row that occurs n times in the batch is stored n times, including identical existing rows.
    The job is therefore idempotent: rerunning a batch is a no-op or completes an interrupted run.

    In `store_changes`, only rows derived by this library are updated or retracted. They are
    identified by their IDs, so rows since reassigned to another store ID are left unchanged.
    """
    if unknown_tables := sorted(
        batch.keys() - {layout.name for layout in OBSERVATION_TABLES}
    ):
        raise LayoutError(
            f"{', '.join(unknown_tables)} is no table of dated observations"
        )
    run_time = to_utc_datetime(run_time)
    has_unified_log = warehouse.has(CHANGES)
    rows_added = {}
    touched = {}
    recomputed = {}
    days_replaced = {}
    changes_logged = 0
    with MaterializationScope() as steps:
        for layout in (layout for layout in OBSERVATION_TABLES if layout.name in batch):
            table, late_rows = warehouse.table(layout), batch[layout.name]
            rows_added[layout.name], touched[layout.name] = _append_missing_rows(
                table, late_rows, run_time, steps
            )
        for source, layout, log_layout, recompute in (
            (
                "detections",
                DETECTIONS,
                TOOL_CHANGE_LOG,
                partial(_recompute_changes, tool_changes),
            ),
            (
                "products",
                PRODUCTS,
                PRODUCT_CHANGE_LOG,
                partial(_recompute_changes, product_changes),
            ),
            ("snapshots", SNAPSHOTS, None, _recompute_page_changes),
        ):
            has_source_log = log_layout is not None and warehouse.has(log_layout)
            if layout.name not in touched or not (has_source_log or has_unified_log):
                continue
            recomputed[source] = recompute(
                warehouse.read(layout), touched[layout.name], steps
            )
            if has_source_log:
                _, outdated, changes = recomputed[source]
                days_replaced[log_layout.name] = _correct_change_log(
                    warehouse.upgraded(log_layout), outdated, changes
                )
        if recomputed and has_unified_log:
            table = warehouse.table(CHANGES)
            days_replaced[CHANGES.name], changes_logged = _correct_unified_log(
                table, recomputed, run_time, steps
            )
    return log_report(BackfillReport(rows_added, days_replaced, changes_logged))


def find_outdated_comparisons(observations: DataFrame, touched: DataFrame) -> DataFrame:
    """Return `store_id`, `change_date` and `previous_date` of comparisons using a touched date."""
    store_days = prefilter_by_keys(
        observations.select(STORE_DAY_KEY), touched, "store_id"
    )
    comparisons = build_store_calendar(store_days).filter(isnotnull("previous_date"))
    compared_dates = comparisons.select(
        "store_id",
        col("snapshot_date").alias("change_date"),
        "previous_date",
        explode(array("previous_date", "snapshot_date")).alias("snapshot_date"),
    )
    return (
        compared_dates.join(touched, STORE_DAY_KEY, "left_semi")
        .drop("snapshot_date")
        .distinct()
    )


def _append_missing_rows(
    table: Table, incoming: DataFrame, run_time: datetime, steps: MaterializationScope
) -> tuple[int, DataFrame]:
    """Append rows missing from the table. Return their count and all incoming store-day keys."""
    # Omitted columns may default to the run time, so exclude them from the row comparison.
    late_rows = steps.store(table.layout.complete(incoming).select(incoming.columns))
    touched = steps.store(late_rows.select(STORE_DAY_KEY).distinct())
    existing_rows = filter_to_store_days(table.read(), touched).select(
        late_rows.columns
    )
    missing_rows = steps.store(late_rows.exceptAll(existing_rows), replacing=late_rows)
    if count := missing_rows.count():
        table.append(missing_rows, run_time)
    steps.free(missing_rows)
    return count, touched


def _recompute_changes(
    compare: ChangeDetector,
    observations: DataFrame,
    touched: DataFrame,
    steps: MaterializationScope,
) -> _RecomputedChanges:
    """Recompute outdated comparisons from only their dates, dropping any other date pairs."""
    outdated = steps.store(find_outdated_comparisons(observations, touched))
    compared_dates = explode(array("previous_date", "change_date")).alias(
        "snapshot_date"
    )
    required_days = steps.store(outdated.select("store_id", compared_dates).distinct())
    changes = join_lookup(
        compare(filter_to_store_days(observations, required_days)),
        outdated,
        _CHANGE_DAY_KEY,
        "semi",
    )
    return _RecomputedChanges(
        observations, outdated, steps.store(changes, replacing=required_days)
    )


def _recompute_page_changes(
    snapshots: DataFrame, touched: DataFrame, steps: MaterializationScope
) -> _RecomputedChanges:
    """Recompute home page changes for each touched store from its earliest touched date onward."""
    start_dates = steps.store(
        touched.groupBy("store_id").agg(F.min("snapshot_date").alias("since"))
    )
    history = join_lookup(
        prefilter_by_keys(snapshots, start_dates, "store_id"),
        start_dates,
        ["store_id"],
        "inner",
    )
    affected_snapshots = history.filter(col("snapshot_date") >= col("since"))
    outdated = steps.store(
        affected_snapshots.select(STORE_DAY_KEY).distinct().toDF(*_CHANGE_DAY_KEY)
    )
    changes = join_lookup(
        detect_page_changes(history), outdated, _CHANGE_DAY_KEY, "semi"
    )
    return _RecomputedChanges(
        snapshots, outdated, steps.store(changes, replacing=start_dates)
    )


def _correct_unified_log(
    log_table: Table,
    recomputed: Mapping[str, _RecomputedChanges],
    run_time: datetime,
    steps: MaterializationScope,
) -> tuple[list[date], int]:
    """Overwrite days with incorrect changes, then append new ones so streaming readers see them."""
    outdated_by_source = (
        result.outdated.select(*_CHANGE_DAY_KEY, lit(source))
        for source, result in recomputed.items()
    )
    by_store_day = (
        reduce(DataFrame.union, outdated_by_source)
        .toDF(*_CHANGE_DAY_KEY, "source")
        .groupBy(_CHANGE_DAY_KEY)
    )
    outdated = steps.store(by_store_day.agg(collect_set("source").alias("sources")))
    observations = {
        source: result.observations for source, result in recomputed.items()
    }
    changes = union_changes(result.changes for result in recomputed.values())
    recomputed_rows = steps.store(build_change_log_rows(changes, **observations))

    existing_rows = join_lookup(
        prune_by_values(log_table.read(), outdated, "change_date"),
        outdated,
        _CHANGE_DAY_KEY,
        "inner",
    )
    days_replaced = _correct_change_log(
        log_table,
        outdated,
        steps.store(amend_change_log(existing_rows, recomputed_rows)),
    )
    new_rows = steps.store(
        log_table.lacking(recomputed_rows, CHANGE_KEY), replacing=recomputed_rows
    )
    if count := new_rows.count():
        log_table.append(new_rows.withColumn("detected_at", lit(run_time)), run_time)
    return days_replaced, count


def _correct_change_log(
    log_table: Table, outdated: DataFrame, changes: DataFrame
) -> list[date]:
    """Replace rows of outdated comparisons with `changes`, overwriting only days that differ."""
    existing_rows = join_lookup(
        prune_by_values(log_table.read(), outdated, "change_date"),
        outdated,
        _CHANGE_DAY_KEY,
        "semi",
    )
    retractions = existing_rows.select(*changes.columns, lit(-1).alias("vote"))
    diff = (
        retractions.union(changes.withColumn("vote", lit(1)))
        .groupBy(changes.columns)
        .agg(F.sum("vote").alias("balance"))
        .filter(col("balance") != 0)
    )
    affected_days = sorted(collect_distinct_dates(diff, "change_date"))
    if affected_days:
        is_affected = is_in_dates("change_date", affected_days)
        unchanged_rows = join_lookup(
            log_table.read().filter(is_affected), outdated, _CHANGE_DAY_KEY, "left_anti"
        )
        corrected_rows = unchanged_rows.unionByName(
            changes.filter(is_affected), allowMissingColumns=True
        )
        log_table.replace_days(corrected_rows, affected_days)
    return affected_days
