"""Streaming discovery over a crawl that is still being ingested.

Rows are deduplicated against the target tables. This needs no state store, never drops late data,
makes batch replays idempotent, and reduces skewed domains before any shuffle.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from storescan.operators.detection import detect_page_hits, build_staging_rows
from storescan.operators.manifest import index_manifest_paths
from storescan.plans.reconcile import reconcile
from storescan.signatures import DEFAULT_PLATFORM, Platform
from storescan.sources.schemas import DATED_STAGING
from storescan.sources.scratch import materialize
from storescan.sources.warehouse import Warehouse
from storescan.streaming.runner import for_each_batch

_SIGHTING_KEY = ["crawl_id", "domain"]


def stage_arriving_records(
    records: DataFrame,
    manifest: DataFrame,
    warehouse: Warehouse,
    *,
    platform: Platform = DEFAULT_PLATFORM,
    run_time: datetime | None = None,
) -> DataStreamWriter:
    """Stage each storefront in a stream of records once for every crawl that lists its archive."""
    staging_table = warehouse.upgraded(DATED_STAGING)
    manifest_index = materialize(index_manifest_paths(manifest))

    def stage_batch(batch: DataFrame) -> None:
        staging_table.append_new(
            build_staging_rows(batch.distinct(), manifest_index, platform),
            _SIGHTING_KEY,
            run_time,
        )

    hits = detect_page_hits(records, platform).drop("record_no")
    return for_each_batch(hits, warehouse, "stage_records", stage_batch)


def reconcile_staging_stream(
    staging: DataFrame,
    warehouse: Warehouse,
    *,
    platform: Platform = DEFAULT_PLATFORM,
    run_time: datetime | None = None,
) -> DataStreamWriter:
    """Register and enqueue the new domains in each batch of staging rows."""

    def reconcile_batch(batch: DataFrame) -> None:
        reconcile(warehouse, batch, platform=platform, run_time=run_time)

    return for_each_batch(staging, warehouse, "reconcile", reconcile_batch)
