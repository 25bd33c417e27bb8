"""Register new staged domains and enqueue their first fetch."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from storescan.functions.times import to_utc_datetime
from storescan.operators import registry
from storescan.plans.reporting import log_report
from storescan.signatures import DEFAULT_PLATFORM, Platform
from storescan.sources.schemas import (
    NEW_STORE_DOMAINS,
    NEW_STORE_EVENTS,
    QUEUE,
    SNAPSHOTS,
    STAGING,
    STORES,
)
from storescan.sources.scratch import MaterializationScope, materialized
from storescan.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ReconcileReport:
    stores_added: int
    items_queued: int


@dataclass(frozen=True)
class RepairReport:
    items_queued: int


def reconcile(
    warehouse: Warehouse,
    staging_df: DataFrame | None = None,
    *,
    announce: bool = False,
    per_crawl: bool = False,
    platform: Platform = DEFAULT_PLATFORM,
    run_time: datetime | None = None,
) -> ReconcileReport:
    """Register and enqueue new domains from `staging_df` (default: the full staging log).

    The queue is written first. If the job fails between the writes, the next run finds the same
    stores still new and their queue items already open, so no store is lost, duplicated or left
    unqueued. For a small `staging_df`, registry and queue reads are pruned to the pages that may
    contain its domains.

    `announce` first records each new domain in a table, then appends one notification per crawl
    once they are registered. If a run fails in between, its domains are included in the next
    notification, which also covers runs without `announce` since the previous notification.
    `per_crawl` inserts a domain once for each crawl that staged it, as plain SQL would, for
    migration checks.
    """
    run_time = to_utc_datetime(run_time)
    stores_table = warehouse.upgraded(STORES)
    queue_table = warehouse.upgraded(QUEUE)
    with MaterializationScope() as scope:
        if staging_df is None:
            staging_df, stores_df, queue_df = (
                warehouse.read(STAGING),
                stores_table.read(),
                queue_table.read(),
            )
        else:
            staging_df = scope.store(
                staging_df.select("domain", "crawl_id", "confidence")
            )
            pruned_dfs = stores_table.read_near(staging_df), queue_table.read_near(
                registry.derive_staged_store_ids(staging_df)
            )
            stores_df, queue_df = registry.prefilter_registry_and_queue(
                staging_df, *pruned_dfs
            )
        unregistered_df = registry.find_new_stores(
            staging_df, stores_df, platform, per_crawl
        )
        new_stores_df = scope.store(
            registry.with_queued_flag(unregistered_df, queue_df)
        )
        report = ReconcileReport(
            *new_stores_df.agg(count("*"), count_if("queued")).first()
        )
        pending_df = (
            _record_pending_announcements(warehouse, new_stores_df, run_time)
            if announce
            else None
        )
        if report.items_queued:
            queue_table.append(
                registry.build_first_fetch_items(
                    new_stores_df.filter("queued"), run_time
                ),
                run_time,
            )
        if report.stores_added:
            stores_table.append(
                registry.build_registry_rows(new_stores_df, run_time), run_time
            )
    if announce:
        events_table = warehouse.table(NEW_STORE_EVENTS)
        unannounced_df = registry.find_unannounced_stores(
            pending_df, stores_table.read(), events_table.read()
        )
        events_table.append(registry.build_new_store_notices(unannounced_df), run_time)
    return log_report(report)


def _record_pending_announcements(
    warehouse: Warehouse, new_stores_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Persist the new domains and return all domains recorded since the last notification."""
    event_count = (
        warehouse.read(NEW_STORE_EVENTS).count()
        if warehouse.has(NEW_STORE_EVENTS)
        else 0
    )
    key_cols = ["earlier_notices", "crawl_id", "domain"]
    domains_df = new_stores_df.select(
        lit(event_count).cast("bigint"), "source_crawl", "domain"
    ).toDF(*key_cols)
    domains_table = warehouse.table(NEW_STORE_DOMAINS)
    domains_table.append(domains_table.lacking(domains_df, key_cols), run_time)
    return domains_table.read().filter(col("earlier_notices") == event_count)


def repair_queue(
    warehouse: Warehouse, *, run_time: datetime | None = None
) -> RepairReport:
    """Enqueue a first fetch for active stores that have never been queued or fetched."""
    run_time = to_utc_datetime(run_time)
    queue_table = warehouse.table(QUEUE)
    unqueued_df = registry.find_unqueued_stores(
        warehouse.read(STORES), queue_table.read(), warehouse.read(SNAPSHOTS)
    )
    # Stores may share a domain here, so derive the queue item ID from store_id to keep it unique.
    with materialized(
        registry.build_first_fetch_items(unqueued_df, run_time, "store_id")
    ) as items_df:
        report = RepairReport(items_df.count())
        if report.items_queued:
            queue_table.append(items_df, run_time)
    return log_report(report)
