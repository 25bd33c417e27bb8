"""Tests that small micro-batches scan only a fraction of large tables. All stores are synthetic."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    lit,
    pmod,
    sha2,
    timestamp_seconds,
    upper,
    xxhash64,
)

from storescan.plans.reconcile import ReconcileReport, reconcile
from storescan.sources import scratch
from storescan.sources.schemas import LATEST_SNAPSHOTS, QUEUE, STAGING, STORES
from storescan.sources.trial import TrialWarehouse
from storescan.streaming.discovery import reconcile_staging_stream
from storescan.streaming.runner import read_directory_stream, run
from tests.building import NOW, TODAY, hours_ago, write_parquet
from tests.comparing import count_scanned_rows, values

ROW_COUNT = 400_000


@pytest.fixture
def shops(spark, settings):
    """Generate many stores with a mix of plain, www-prefixed and uppercase domains.

    Shuffle partitions are coalesced so that writes produce few files, as on a cluster.
    """
    settings({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    domain = format_string("shop%d.example", "id")
    domain_variants = array(domain, concat(lit("www."), domain), upper(domain))
    return spark.range(ROW_COUNT).select(
        sha2(domain, 256).alias("store_id"),
        domain_variants[col("id") % 3].alias("domain"),
    )


def test_small_batch_scans_fraction_of_registry_and_queue(
    spark, warehouse, shops, tmp_path, monkeypatch
):
    registered_df = shops.filter("domain <> 'shop3.example'").withColumn(
        "first_seen_at", lit(NOW)
    )
    warehouse.table(STORES).append(registered_df, hours_ago(1))
    queue_df = shops.withColumns(
        {"queue_id": lit("q"), "snapshot_type": lit("new_store")}
    )
    warehouse.table(QUEUE).append(queue_df, hours_ago(1))
    domains = [
        f"shop{n}.example" for n in (*range(0, ROW_COUNT, ROW_COUNT // 8), 3, ROW_COUNT)
    ]
    write_parquet(
        tmp_path / "inbox" / "1.parquet", STAGING, [{"domain": d} for d in domains]
    )
    scanned_rows = Counter()
    original_store = scratch._store

    def spy_store(df, directory):
        scanned_rows.update(count_scanned_rows(df))
        return original_store(df, directory)

    monkeypatch.setattr(scratch, "_store", spy_store)
    staging_stream = read_directory_stream(spark, str(tmp_path / "inbox"), STAGING)
    run(reconcile_staging_stream(staging_stream, warehouse, run_time=NOW))

    is_new = col("created_at") == NOW
    assert values(warehouse.read(STORES).filter(is_new), "domain") == domains[-2:]
    assert values(warehouse.read(QUEUE).filter(is_new), "domain") == domains[-1:]
    assert 0 < scanned_rows[STORES.name] < 0.05 * ROW_COUNT
    assert 0 < scanned_rows[QUEUE.name] < 0.02 * ROW_COUNT


def test_lookup_of_more_than_ten_keys_skips_parquet_pages_after_upsert(
    warehouse, shops
):
    latest_table = warehouse.table(LATEST_SNAPSHOTS)
    snapshots_df = shops.select("store_id", lit(TODAY), "domain").toDF(
        *LATEST_SNAPSHOTS.required
    )
    latest_table.upsert(snapshots_df, ["store_id"])
    subset_df = snapshots_df.filter(col("snapshot_id").endswith("0000.example"))
    updates_df = scratch.materialize(subset_df.withColumn("http_status", lit(404)))
    latest_table.upsert(updates_df, ["store_id"])
    result_df = latest_table.read_keys(updates_df, ["store_id"])
    assert count_scanned_rows(result_df)[LATEST_SNAPSHOTS.name] < 0.04 * ROW_COUNT
    assert values(result_df, "http_status") == [404] * 26


@pytest.mark.parametrize("layout", [STORES, QUEUE], ids=lambda layout: layout.name)
def test_lookup_skips_files_without_matching_keys(warehouse, shops, layout):
    day = timestamp_seconds(pmod(xxhash64("domain"), lit(40)) * 86_400)
    source_df = shops.withColumns({"queue_id": lit("q"), "first_seen_at": day})
    partitioned_table = warehouse.table(replace(layout, partition_by="created_at"))
    partitioned_table.append(
        source_df.select(*layout.required, day.alias("created_at"))
    )
    keys_df = scratch.materialize(
        shops.filter(col("domain").rlike("(?i)^shop[0-9][.]"))
    )
    result_df = partitioned_table.read_near(keys_df)
    assert len(result_df.inputFiles()) >= 40
    assert values(result_df, "domain") == values(keys_df, "domain")
    assert count_scanned_rows(result_df)[layout.name] < 0.1 * ROW_COUNT
    # These keys fall within the min/max range of a Parquet page in every file, but match no rows.
    missing_keys_df = keys_df.select(
        *(concat(name, lit("x")).alias(name) for name in keys_df.columns)
    )
    assert (
        count_scanned_rows(partitioned_table.read_near(missing_keys_df))[layout.name]
        == 0
    )


def test_reconcile_matches_stores_in_legacy_registry_without_lookup_key(
    warehouse, table
):
    legacy_table = warehouse.table(replace(STORES, lookup_by=None))
    legacy_table.append(table(STORES, {"domain": "WWW.old.example"}))
    batch_df = table(STAGING, {"domain": "old.example"}, {"domain": "new.example"})
    reports = [reconcile(warehouse, batch_df) for _ in range(2)]
    assert reports == [ReconcileReport(1, 1), ReconcileReport(0, 0)]
    assert legacy_table.layout.lookup_by == STORES.lookup_by


def test_dry_run_finds_existing_stores_by_lookup_key(spark, warehouse, table):
    warehouse.table(STORES).append(
        table(STORES, {"domain": "WWW.a.example"}, {"domain": "b.test"})
    )
    dry_run_table = TrialWarehouse(spark, warehouse.root).table(STORES)
    result_df = dry_run_table.read_near(table(STAGING, {"domain": "a.example"}))
    assert values(result_df, "domain") == ["WWW.a.example"]
