"""Queries on the registry and its queue, and dry runs of the jobs that maintain them."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storescan.operators import duplicates, monitoring, registry
from storescan.operators.manifest import DEFAULT_CRAWL
from storescan.operators.relational import with_membership_flag
from storescan.plans import load, maintain
from storescan.plans.discover import discover
from storescan.plans.reconcile import reconcile, repair_queue
from storescan.plans.scan import LATEST
from storescan.queries.inputs import RUN_TIME, TODAY, read
from storescan.signatures import DEFAULT_PLATFORM, Platform
from storescan.sources.crawls import CrawlTables
from storescan.sources.schemas import (
    CHANGES,
    DETECTIONS,
    FETCH_STATE,
    IMAGES,
    NEW_STORE_EVENTS,
    PRODUCTS,
    QUEUE,
    SNAPSHOTS,
    STAGING,
    STORES,
    WATCHED_STORES,
)
from storescan.sources.trial import TrialWarehouse, create_temp_warehouse
from storescan.sources.warehouse import Warehouse

_OBSERVATIONS = (SNAPSHOTS, DETECTIONS, PRODUCTS, IMAGES, CHANGES)
_REGISTRATION = ("source_crawl", "discovery_method", "is_active")


def discover_stores(
    spark: SparkSession,
    data_dir: str,
    crawl_id: str = LATEST,
    run_time: datetime = RUN_TIME,
    platform: Platform = DEFAULT_PLATFORM,
) -> DataFrame:
    """Return the registry after a full discovery run, flagging inserted and enqueued stores."""
    dry_run = TrialWarehouse(spark, data_dir)
    source = CrawlTables(dry_run.original)
    step_flags = {"with_reconciliation": True, "with_dedupe": True}
    discover(
        source, dry_run, crawl_id, **step_flags, platform=platform, run_time=run_time
    )
    stores_df = with_membership_flag(
        dry_run.read(STORES), dry_run.original.read(STORES), "domain", "was_known"
    )
    stores_df = with_membership_flag(
        stores_df, dry_run.written(QUEUE), "domain", "queued"
    )
    is_new = (~col("was_known")).alias("is_new")
    return stores_df.select(
        "domain", "store_id", *_REGISTRATION, "first_seen_at", is_new, "queued"
    )


def reconcile_registry(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    platform: Platform = DEFAULT_PLATFORM,
) -> DataFrame:
    """Return the stores inserted into the registry by reconciling the staging table."""
    dry_run = TrialWarehouse(spark, data_dir)
    reconcile(dry_run, platform=platform, run_time=run_time)
    inserted_df = dry_run.written(STORES)
    timestamp_cols = ("first_seen_at", "created_at", "updated_at")
    return inserted_df.select(
        "store_id", "domain", *_REGISTRATION, "consecutive_failures", *timestamp_cols
    )


def enqueue_new_stores(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    platform: Platform = DEFAULT_PLATFORM,
) -> DataFrame:
    """Return the initial fetches enqueued by reconciling the staging table."""
    dry_run = TrialWarehouse(spark, data_dir)
    reconcile(dry_run, platform=platform, run_time=run_time)
    worker_managed_cols = (
        "locked_by",
        "locked_at",
        "started_at",
        "completed_at",
        "last_error",
    )
    return dry_run.written(QUEUE).drop(*worker_managed_cols)


def new_store_events(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    platform: Platform = DEFAULT_PLATFORM,
) -> DataFrame:
    """Return the per-crawl new-store events that reconciliation emits for downstream services."""
    dry_run = TrialWarehouse(spark, data_dir)
    reconcile(dry_run, announce=True, platform=platform, run_time=run_time)
    return dry_run.written(NEW_STORE_EVENTS)


def reconcile_literal(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    platform: Platform = DEFAULT_PLATFORM,
) -> DataFrame:
    """Return the rows inserted by reconciling once per domain and crawl, as plain SQL would."""
    dry_run = TrialWarehouse(spark, data_dir)
    reconcile(dry_run, per_crawl=True, platform=platform, run_time=run_time)
    inserted_df = with_membership_flag(
        dry_run.written(STORES), dry_run.written(QUEUE), "domain", "queued"
    )
    return inserted_df.select("store_id", "domain", "source_crawl", "queued")


def unqueued_store_repair(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the initial fetches backfilled for registered stores an interrupted run missed."""
    dry_run = TrialWarehouse(spark, data_dir)
    repair_queue(dry_run, run_time=run_time)
    return dry_run.written(QUEUE).select(
        "queue_id",
        "store_id",
        "domain",
        "priority",
        "snapshot_type",
        "status",
        "scheduled_at",
    )


def dedupe_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry deduplicated to the latest row per canonical domain."""
    dry_run = TrialWarehouse(spark, data_dir)
    maintain.dedupe_registry(dry_run)
    return dry_run.read(STORES)


def merge_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per table and store after remapping ids removed by deduplication."""
    dry_run = TrialWarehouse(spark, data_dir)
    moved_counts_df = maintain.merge_history(dry_run).moves
    row_counts_df = maintain.count_rows_per_store(
        dry_run, list(filter(dry_run.has, maintain.HISTORY_TABLES))
    )
    return row_counts_df.join(
        moved_counts_df, ["table_name", "store_id"], "left"
    ).fillna(0)


def dedupe_registry_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after deleting duplicates by store id, as plain SQL would."""
    dry_run = TrialWarehouse(spark, data_dir)
    maintain.dedupe_registry(dry_run, delete_by_id=True)
    return dry_run.read(STORES)


def registry_sighting_upsert(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    platform: Platform = DEFAULT_PLATFORM,
) -> DataFrame:
    """Return the registry after upserting staged discoveries, with each row's merge action."""
    dry_run = TrialWarehouse(spark, data_dir)
    merge_result = maintain.upsert_sightings(
        dry_run, platform=platform, run_time=run_time
    )
    return merge_result.rows.select(
        "store_id", "domain", "last_seen_at", "updated_at", "action"
    )


def registry_status_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the registry with each store's reachability updated from its fetch history."""
    merge_result = maintain.merge_status(
        TrialWarehouse(spark, data_dir), run_time=run_time
    )
    return merge_result.rows.select(
        "store_id",
        "domain",
        "is_active",
        "last_http_status",
        "consecutive_failures",
        "changed",
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables into a new warehouse and return row counts per table and date partition."""
    layouts = (STORES, STAGING, QUEUE, *_OBSERVATIONS, FETCH_STATE)
    warehouse = create_temp_warehouse(spark)
    load.create_tables(warehouse)
    load.load_tables(Warehouse(spark, data_dir), warehouse, layouts)
    # Table creation runs on every deployment, so it must be idempotent and preserve loaded data.
    load.create_tables(warehouse)
    return load.get_partition_sizes(warehouse, layouts)


def staging_triage(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Classify each staging row as new or by the reason reconciliation would skip it."""
    return registry.classify_staging_rows(
        *read(spark, data_dir, STAGING, STORES), platform
    )


def registry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview deduplication by ranking each store's duplicate rows and identifying the survivor."""
    return duplicates.rank_duplicates(*read(spark, data_dir, STORES))


def registry_stats(
    spark: SparkSession, data_dir: str, crawl_id: str = DEFAULT_CRAWL
) -> DataFrame:
    """Count the domains staged by a crawl and the total rows in the registry."""
    return monitoring.registry_stats(*read(spark, data_dir, STAGING, STORES), crawl_id)


def registry_freshness(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Bucket active stores by time since their last deep enrichment."""
    return monitoring.registry_freshness(*read(spark, data_dir, STORES), today)


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with duplicate keys, non-canonical domains or orphaned store references."""
    warehouse = Warehouse(spark, data_dir)
    child_tables = {
        layout.name: warehouse.read(layout)
        for layout in (*_OBSERVATIONS, WATCHED_STORES)
    }
    return monitoring.check_key_integrity(
        warehouse.read(STORES), warehouse.read(QUEUE), **child_tables
    )


def discovery_funnel(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Count each crawl's domains at every funnel stage, from staging to first snapshot."""
    tables = read(spark, data_dir, STAGING, STORES, QUEUE, SNAPSHOTS)
    return monitoring.compute_discovery_funnel(*tables, platform)


def queue_monitor(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return work queue size and age metrics for a dashboard."""
    return monitoring.compute_queue_stats(*read(spark, data_dir, QUEUE), run_time)
