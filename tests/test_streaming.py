"""Test streaming jobs with out-of-order input, crashes, batch replay and checkpoint recovery."""

import random
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from storescan.operators.registry import prefilter_registry_and_queue
from storescan.queries import crawl_sql, registry_sql
from storescan.sources import schemas
from storescan.sources.layout import Layout
from storescan.sources.trial import TrialWarehouse
from storescan.sources.warehouse import Table
from storescan.streaming import discovery, monitors, monitors_sql
from storescan.streaming.runner import (
    read_table_stream,
    read_directory_stream,
    for_each_batch,
    run,
)
from tests.building import NOW, TODAY, days_ago, write_parquet
from tests.comparing import assert_matches_sql, get_final_plan, rows, run_sql, values


@pytest.fixture
def trial(spark, awkward_dir) -> TrialWarehouse:
    return TrialWarehouse(spark, awkward_dir)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, monkeypatch) -> Callable:
    def run_interrupted(layout: Layout, make_job: Callable, write_method: str) -> None:
        table = pq.read_table(Path(awkward_dir) / f"{layout.name}.parquet")
        row_order = random.Random(8).sample(range(len(table)), len(table))
        original_write = getattr(Table, write_method)

        def write_part_and_run(part: int) -> None:
            pq.write_table(
                table.take(row_order[part::3]), tmp_path / f"part-{part}.parquet"
            )
            run(
                make_job(
                    read_directory_stream(
                        spark, str(tmp_path), layout, files_per_batch=1
                    )
                )
            )

        def write_then_fail(*args) -> None:
            original_write(*args)
            raise InterruptedError("stopped after writing")

        write_part_and_run(0)
        with monkeypatch.context() as patch:
            patch.setattr(Table, write_method, write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped after writing"):
                write_part_and_run(1)
        write_part_and_run(2)

    return run_interrupted


def test_each_storefront_is_staged_once_per_crawl(feed, trial, warehouse, awkward_dir):
    manifest = trial.read(schemas.CRAWL_MANIFEST)
    job = partial(
        discovery.stage_arriving_records, manifest=manifest, warehouse=warehouse
    )
    feed(schemas.RECORDS, job, "append")
    hits_sql = f"""SELECT DISTINCT crawl_id, domain, method FROM ({crawl_sql.PAGE_DETECTION})
        JOIN ({crawl_sql.MANIFEST_PATHS}) ON file_path = path"""
    candidates = rows(run_sql(awkward_dir, hits_sql))
    staged = rows(
        warehouse.read(schemas.STAGING), "crawl_id", "domain", "discovery_method"
    )
    assert [row[:2] for row in staged] == sorted({row[:2] for row in candidates})
    assert set(staged) <= set(candidates)


def test_streaming_reconciliation_matches_batch_job(feed, trial, awkward_dir):
    feed(
        schemas.STAGING,
        lambda s: discovery.reconcile_staging_stream(s, trial, run_time=NOW),
        "append",
    )
    inserted = rows(trial.written(schemas.STORES), "store_id", "domain", "source_crawl")
    expected = run_sql(awkward_dir, registry_sql.RECONCILE_REGISTRY)
    assert [row[:2] for row in inserted] == rows(expected, "store_id", "domain")
    per_crawl = run_sql(awkward_dir, registry_sql.RECONCILE_LITERAL)
    assert set(inserted) <= set(rows(per_crawl, "store_id", "domain", "source_crawl"))
    expected_queue = run_sql(awkward_dir, registry_sql.ENQUEUE_NEW_STORES)
    assert rows(trial.written(schemas.QUEUE), *expected_queue.column_names) == rows(
        expected_queue
    )


def test_hourly_counts_include_late_rows_exactly_once(feed, trial, awkward_dir):
    feed(
        schemas.STAGING,
        lambda stream: monitors.track_staging_rate(stream, trial),
        "upsert",
    )
    assert_matches_sql(
        trial.read(schemas.STAGING_RATE), awkward_dir, monitors_sql.STAGING_RATE
    )


def test_late_arriving_snapshot_does_not_overwrite_newer_snapshot(
    feed, trial, awkward_dir
):
    feed(
        schemas.SNAPSHOTS,
        lambda stream: monitors.track_latest_snapshots(stream, trial),
        "upsert",
    )
    latest_df = trial.read(schemas.LATEST_SNAPSHOTS)
    assert_matches_sql(latest_df, awkward_dir, monitors_sql.LATEST_SNAPSHOTS)


def test_cadences_count_each_change_exactly_once(feed, trial, awkward_dir):
    job = partial(monitors.track_refresh_cadences, warehouse=trial, today=lambda: TODAY)
    feed(schemas.CHANGES, job, "upsert")
    cadences = trial.read(schemas.REFRESH_CADENCES)
    assert_matches_sql(cadences, awkward_dir, monitors_sql.REFRESH_CADENCES)


def test_cadences_are_recomputed_on_date_rollover(spark, warehouse, tmp_path):
    warehouse.table(schemas.WATCHED_STORES)
    input_dir, dates = tmp_path / "inbox", [TODAY]
    past_changes = [
        {"store_id": "a", "change_date": days_ago(age)} for age in (30, 30, 7)
    ]
    write_parquet(input_dir / "1.parquet", schemas.CHANGES, past_changes)
    stream = read_directory_stream(spark, str(input_dir), schemas.CHANGES)
    query = monitors.track_refresh_cadences(
        stream, warehouse, lambda: dates[-1]
    ).start()
    try:
        query.processAllAvailable()
        assert rows(warehouse.read(schemas.REFRESH_CADENCES)) == [("a", 3, 1, "daily")]
        dates.append(TODAY + timedelta(1))
        write_parquet(input_dir / "_2.parquet", schemas.CHANGES, [{"store_id": "b"}])
        (input_dir / "_2.parquet").rename(input_dir / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    cadences = rows(warehouse.read(schemas.REFRESH_CADENCES))
    assert cadences == [("a", 1, 0, "weekly"), ("b", 1, 1, "weekly")]


def test_prefilters_registry_and_queue_to_batch_without_shuffle(spark, table):
    batch_df = table(schemas.STAGING, {"domain": "WWW.www.7.example"})
    stores_df = spark.range(10_000).selectExpr(
        "concat('www.', id, '.example') AS domain"
    )
    queue_df = stores_df.selectExpr("domain", "sha2(domain, 256) AS store_id")
    for filtered_df in prefilter_registry_and_queue(batch_df, stores_df, queue_df):
        assert values(filtered_df, "domain") == ["www.7.example"]
        assert "hashpartitioning" not in get_final_plan(filtered_df)


def test_duplicate_changes_emit_single_alert(feed, trial, awkward_dir):
    feed(
        schemas.CHANGES,
        lambda stream: monitors.emit_price_alerts(stream, trial),
        "append",
    )
    alerts = trial.read(schemas.PRICE_ALERTS)
    assert not alerts.isEmpty()
    assert_matches_sql(alerts, awkward_dir, monitors_sql.PRICE_ALERTS)


def test_stream_reads_initially_empty_partitioned_table(spark, warehouse, table):
    snapshots = warehouse.table(schemas.SNAPSHOTS)
    stream = read_directory_stream(spark, snapshots.location, schemas.SNAPSHOTS)
    query = monitors.track_latest_snapshots(stream, warehouse).start()
    try:
        query.processAllAvailable()
        snapshots.append(table(schemas.SNAPSHOTS, {"http_status": 200}))
        query.processAllAvailable()
    finally:
        query.stop()
    latest_df = warehouse.read(schemas.LATEST_SNAPSHOTS)
    assert rows(latest_df, "snapshot_date", "http_status") == [(TODAY, 200)]


def test_table_stream_emits_appended_rows_exactly_once_across_rewrites(
    warehouse, table
):
    snapshots = warehouse.table(schemas.SNAPSHOTS)
    received = []

    def append_snapshots(*ages: int) -> None:
        fetches = ({"snapshot_date": days_ago(age)} for age in ages)
        snapshots.append(table(schemas.SNAPSHOTS, *fetches))

    def make_job():
        dates = read_table_stream(warehouse, schemas.SNAPSHOTS).select("snapshot_date")
        return for_each_batch(
            dates, warehouse, "seen", lambda batch: received.extend(rows(batch))
        )

    query = make_job().start()
    try:
        append_snapshots(5, 4)
        query.processAllAvailable()
        snapshots.replace_days(
            snapshots.read().filter(col("snapshot_date") == days_ago(4))
        )
        append_snapshots(4, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    append_snapshots(2)
    snapshots.replace(snapshots.read())
    append_snapshots(1)
    run(make_job())
    assert sorted(received) == [(days_ago(age),) for age in (5, 4, 4, 3, 2, 1)]


@pytest.mark.parametrize("stateful", [False, True])
def test_micro_batches_enable_aqe_for_skewed_joins(
    spark, warehouse, tmp_path, stateful
):
    for name in "ab":
        write_parquet(
            tmp_path / "inbox" / f"{name}.parquet",
            schemas.WATCHED_STORES,
            [{"store_id": name}],
        )
    stream = read_directory_stream(
        spark, str(tmp_path / "inbox"), schemas.WATCHED_STORES, files_per_batch=1
    )
    observed = []

    def record_batch(batch) -> None:
        observed.append(
            (batch.count(), batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        )

    output_df = stream.groupBy("store_id").count() if stateful else stream
    run(for_each_batch(output_df, warehouse, "counts", record_batch))
    assert observed == [(1, "true")] * 2
