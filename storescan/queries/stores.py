"""Store queries: snapshots, change velocity, fetch costs and relationships between stores."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from storescan.operators import changes, monitoring, networks, snapshots
from storescan.operators.pages import parse_site_pages
from storescan.plans.derive import refresh_search_cache
from storescan.plans.refresh import daily_refresh
from storescan.plans.views import register_view
from storescan.queries.inputs import RUN_TIME, TODAY, read
from storescan.signatures import DEFAULT_PLATFORM, Platform
from storescan.sources.schemas import (
    CHANGES,
    DETECTIONS,
    FETCH_STATE,
    QUEUE,
    RECORDS,
    SEARCH_CACHE,
    SNAPSHOTS,
    STORES,
    WATCHED_STORES,
)
from storescan.sources.trial import TrialWarehouse
from storescan.sources.warehouse import Warehouse


def store_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the SQL view of every store with its latest snapshot metrics."""
    return register_view(Warehouse(spark, data_dir), "store_latest")


def store_change_velocity(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Register and return the SQL view of change counts and refresh cadence per active store."""
    return register_view(Warehouse(spark, data_dir), "store_change_velocity", today)


def refresh_due_stores(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return active stores that are due for a refresh and have no open queue entries."""
    tables = read(spark, data_dir, STORES, CHANGES, WATCHED_STORES, FETCH_STATE, QUEUE)
    return changes.find_stores_due_for_refresh(*tables, today)


def daily_refresh_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run the daily refresh and return each store's new changes, cadence and queued refresh."""
    warehouse = TrialWarehouse(spark, data_dir)
    daily_refresh(warehouse, run_time=run_time)
    active_stores = (
        warehouse.read(STORES).filter("is_active").select("store_id").distinct()
    )
    change_counts = changes.with_change_counts(
        active_stores, warehouse.read(CHANGES), run_time.date()
    )
    cadences = changes.with_cadence(change_counts, warehouse.read(WATCHED_STORES))
    added_counts = warehouse.written(CHANGES).groupBy("store_id").count()
    queued = warehouse.written(QUEUE).withColumnRenamed("domain", "queued_domain")
    summary = cadences.join(added_counts, "store_id", "full").join(
        queued, "store_id", "left"
    )
    return summary.select(
        "store_id",
        coalesce("count", lit(0)).alias("changes_added"),
        "change_count_30d",
        "refresh_cadence",
        "queued_domain",
        "snapshot_type",
        "reason",
    )


def stores_shipping_to(
    spark: SparkSession,
    data_dir: str,
    country_names: Sequence[str] = snapshots.UK_COUNTRY_NAMES,
) -> DataFrame:
    """Return stores that ship to a country under any of its names, one row per matching snapshot."""
    return snapshots.find_stores_shipping_to(
        *read(spark, data_dir, SNAPSHOTS), country_names
    )


def snapshot_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes to each store's home page or theme between snapshots."""
    return snapshots.detect_field_changes(*read(spark, data_dir, SNAPSHOTS))


def fetch_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily fetches, failures and bytes by tier and proxy flag, to tune byte budgets."""
    return monitoring.compute_fetch_costs(
        *read(spark, data_dir, SNAPSHOTS, FETCH_STATE)
    )


def store_search_cache(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the store search serving table in a dry run and return it, one row per store."""
    warehouse = TrialWarehouse(spark, data_dir)
    refresh_search_cache(warehouse, run_time=run_time)
    return warehouse.read(SEARCH_CACHE)


def shared_tracker_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores that share pixel accounts and so probably have the same owner."""
    return networks.find_tracker_networks(*read(spark, data_dir, DETECTIONS))


def store_link_authority(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Score the authority of stores and other sites with PageRank over the domain link graph."""
    records, stores = read(spark, data_dir, RECORDS, STORES)
    return networks.compute_link_authority(
        parse_site_pages(records, platform), stores, platform
    )


def redirect_resolution(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Resolve each redirecting store to its final domain."""
    return networks.resolve_redirects(*read(spark, data_dir, SNAPSHOTS), platform)
