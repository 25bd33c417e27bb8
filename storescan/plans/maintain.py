"""Maintenance jobs that rewrite the registry. A failed rewrite leaves the registry unchanged."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from storescan.functions.times import is_in_dates, to_utc_datetime
from storescan.operators import duplicates, registry
from storescan.operators.manifest import DEFAULT_CRAWL
from storescan.operators.monitoring import registry_stats
from storescan.operators.relational import collect_distinct_dates, join_lookup
from storescan.plans.reporting import log_report
from storescan.signatures import DEFAULT_PLATFORM, Platform
from storescan.sources.layout import Layout
from storescan.sources.schemas import (
    CHANGES,
    DETECTIONS,
    IMAGES,
    PRODUCTS,
    QUEUE,
    RETIRED_IDS,
    SNAPSHOTS,
    STAGING,
    STORES,
    WATCHED_STORES,
)
from storescan.sources.scratch import materialize
from storescan.sources.warehouse import Table, Warehouse

HISTORY_TABLES = (
    QUEUE,
    SNAPSHOTS,
    DETECTIONS,
    PRODUCTS,
    IMAGES,
    CHANGES,
    WATCHED_STORES,
)


@dataclass(frozen=True)
class DedupeReport:
    total_discovered: int
    total_stores: int


@dataclass(frozen=True)
class MergeReport:
    """Merge counts. `rows` is the merged registry plus a column with each row's merge outcome."""

    inserted: int
    updated: int
    rows: DataFrame = field(repr=False, compare=False)


@dataclass(frozen=True)
class HistoryReport:
    """Remapped row counts per table. `moves` groups them by `table_name` and new `store_id`."""

    moved_rows: dict[str, int]
    moves: DataFrame = field(repr=False, compare=False)


def dedupe_registry(
    warehouse: Warehouse, crawl_id: str = DEFAULT_CRAWL, *, delete_by_id: bool = False
) -> DedupeReport:
    """Deduplicate by canonical domain and count the crawl's staged domains and remaining stores.

    `delete_by_id` emulates a SQL DELETE on the duplicate rows' IDs, for migration checks. It can
    remove every row of a store.
    """
    stores_table = warehouse.table(STORES)
    deduplicate = (
        duplicates.survivors_of_delete_by_id if delete_by_id else duplicates.survivors
    )
    stores_table.replace(deduplicate(stores_table.read()))
    if not warehouse.has(STAGING):
        return log_report(DedupeReport(0, stores_table.read().count()))
    stats_df = registry_stats(warehouse.read(STAGING), stores_table.read(), crawl_id)
    return log_report(DedupeReport(*stats_df.first()))


def merge_history(warehouse: Warehouse) -> HistoryReport:
    """Deduplicate the registry and remap history rows from retired IDs to their successors.

    The ID mapping is persisted first and each table is then updated atomically, so the next run
    completes an interrupted one. Tables and partitions with no retired IDs are not rewritten.
    """
    stores_table = warehouse.table(STORES)
    retired_table = warehouse.table(RETIRED_IDS)
    retired_table.replace(
        duplicates.build_successor_mapping(stores_table.read(), retired_table.read())
    )
    stores_table.replace(duplicates.survivors(stores_table.read()))
    layouts = [layout for layout in HISTORY_TABLES if warehouse.has(layout)]
    remap_counts_df = materialize(
        count_rows_per_store(warehouse, layouts)
        .join(retired_table.read(), "store_id")
        .groupBy("table_name", col("successor_id").alias("store_id"))
        .agg(F.sum("row_count").alias("moved_rows"))
    )
    counts_by_table = dict(
        remap_counts_df.groupBy("table_name").sum("moved_rows").collect()
    )
    for table in (
        warehouse.table(layout) for layout in layouts if layout.name in counts_by_table
    ):
        _remap_retired_ids(table, retired_table.read())
    return log_report(HistoryReport(counts_by_table, remap_counts_df))


def _remap_retired_ids(table: Table, retired_df: DataFrame) -> None:
    """Overwrite the date partitions containing retired IDs, or the whole table if unpartitioned."""
    layout = table.layout
    df = table.read(with_day=True)
    if layout.day_column is None:
        table.replace(duplicates.remap_store_ids(df, retired_df))
        return
    dates = collect_distinct_dates(
        join_lookup(df, retired_df, ["store_id"], "left_semi"), layout.day_column
    )
    affected_df = df.filter(is_in_dates(layout.day_column, dates)).select(
        layout.columns
    )
    table.replace_days(duplicates.remap_store_ids(affected_df, retired_df))


def count_rows_per_store(warehouse: Warehouse, layouts: Sequence[Layout]) -> DataFrame:
    """Return the `row_count` for each `table_name` and `store_id`."""
    empty_df = (
        warehouse.read(STORES).select(lit("").alias("table_name"), "store_id").limit(0)
    )
    store_id_dfs = (
        warehouse.read(layout).select(lit(layout.name), "store_id")
        for layout in layouts
    )
    combined_df = reduce(DataFrame.union, store_id_dfs, empty_df)
    return combined_df.groupBy(combined_df.columns).agg(count("*").alias("row_count"))


def upsert_sightings(
    warehouse: Warehouse,
    *,
    platform: Platform = DEFAULT_PLATFORM,
    run_time: datetime | None = None
) -> MergeReport:
    """Upsert staged domains: insert new ones and advance `last_seen_at` on existing ones."""
    stores_table = warehouse.table(STORES)
    staging_df = warehouse.read(STAGING)
    merged_df = materialize(
        registry.merge_sightings(
            stores_table.read(), staging_df, to_utc_datetime(run_time), platform
        )
    )
    action = col("action")
    counts = merged_df.agg(
        count_if(action == "inserted"), count_if(action == "updated")
    ).first()
    if any(counts):
        stores_table.replace(merged_df.drop("action"))
    return log_report(MergeReport(*counts, merged_df))


def merge_status(
    warehouse: Warehouse, *, run_time: datetime | None = None
) -> MergeReport:
    """Update each store's reachability status from its fetch history."""
    stores_table = warehouse.table(STORES)
    merged_df = materialize(
        registry.merge_reachability(
            stores_table.read(), warehouse.read(SNAPSHOTS), to_utc_datetime(run_time)
        )
    )
    updated_count = merged_df.filter("changed").count()
    if updated_count:
        stores_table.replace(merged_df.drop("changed"))
    return log_report(MergeReport(0, updated_count, merged_df))
