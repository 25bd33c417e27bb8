from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, rand

from storescan.sources.layout import RUN_TIME_PLACEHOLDER as RUN_TIME
from storescan.sources.layout import Layout, LayoutError
from storescan.sources.schemas import TABLES, WATCHED_STORES
from storescan.sources.scratch import materialize, materialized, shared_folder
from storescan.sources.trial import TrialWarehouse
from storescan.sources.warehouse import Warehouse
from tests.building import NOW, TODAY, days_ago, hours_ago, write_parquet
from tests.comparing import get_final_plan, get_rewritten_partitions, rows, values

SAMPLE_LAYOUT = Layout(
    "things",
    "id string NOT NULL, size bigint, made_at timestamp",
    defaults={"size": 3, "made_at": RUN_TIME},
    partition_by="made_at",
    cluster_by=("id",),
)


@pytest.fixture
def things(warehouse, table):
    sample_table = warehouse.table(SAMPLE_LAYOUT)
    sample_table.append(table(SAMPLE_LAYOUT, {"id": "a", "size": 1, "made_at": NOW}))
    return sample_table


@pytest.mark.parametrize("layout", TABLES.values(), ids=TABLES)
def test_layouts_reference_only_declared_columns(spark, layout):
    referenced_columns = {*layout.defaults, *layout.cluster_by, layout.partition_by} - {
        None
    }
    assert referenced_columns <= set(layout.columns)


def test_new_table_is_empty_and_reopening_leaves_table_unchanged(warehouse, things):
    assert warehouse.table(WATCHED_STORES).read().collect() == []
    reopened_table = Warehouse(warehouse.spark, warehouse.root).table(
        SAMPLE_LAYOUT.with_column("other string")
    )
    assert rows(reopened_table.read()) == [("a", 1, NOW)]


def test_append_fills_missing_columns_with_defaults_and_preserves_explicit_nulls(
    spark, things
):
    things.append(spark.createDataFrame([("b",)], "id string"), NOW)
    things.append(spark.createDataFrame([(None, "c")], "size int, id string"), NOW)
    assert rows(things.read()) == [("a", 1, NOW), ("b", 3, NOW), ("c", None, NOW)]


def test_append_rejects_unknown_column(spark, things):
    with pytest.raises(LayoutError, match="no column colour"):
        things.append(spark.createDataFrame([("b", "red")], "id string, colour string"))


@pytest.mark.parametrize("write", ["append", "replace", "replace_days"])
def test_not_null_violation_fails_write_and_leaves_table_unchanged(
    things, table, write
):
    with pytest.raises(PySparkException, match="things requires a value in id"):
        getattr(things, write)(table(SAMPLE_LAYOUT, {"id": "b"}, {"id": None}))
    assert values(things.read(), "id") == ["a"]


def test_files_are_partitioned_by_utc_date_and_sorted_by_cluster_key(warehouse, table):
    sample_table = warehouse.table(SAMPLE_LAYOUT)
    timestamps = [NOW, hours_ago(23.5), None]
    unsorted_rows = [
        {"id": f"{n * 37 % 60}", "made_at": timestamps[n % 3]} for n in range(60)
    ]
    sample_table.append(table(SAMPLE_LAYOUT, *unsorted_rows))
    files = list(Path(sample_table.location).rglob("*.parquet"))
    partition_values = {path.parent.name.removeprefix("made_at_day=") for path in files}
    assert partition_values == {
        "2025-03-31",
        "2025-03-30",
        "__HIVE_DEFAULT_PARTITION__",
    }
    for path in files:
        ids = pq.ParquetFile(path).read()["id"].to_pylist()
        assert ids == sorted(ids)


def test_table_can_be_overwritten_from_itself_without_affecting_existing_readers(
    things,
):
    before_df = things.read()
    things.replace(before_df.withColumn("size", col("size") + 1))
    assert (values(before_df, "size"), values(things.read(), "size")) == ([1], [2])
    things.replace(things.read().limit(0))
    assert things.read().collect() == []


@pytest.fixture
def aged(table):
    """Return a factory that builds a sample DataFrame from ``id=age_in_days`` keyword arguments."""

    def build_df(**ages: int | None):
        timestamps = {
            row_id: None if age is None else hours_ago(24 * age)
            for row_id, age in ages.items()
        }
        return table(
            SAMPLE_LAYOUT,
            *({"id": row_id, "made_at": ts} for row_id, ts in timestamps.items()),
        )

    return build_df


def test_partition_overwrite_does_not_rewrite_other_partitions(things, aged):
    things.append(aged(b=1, c=2, d=3, undated=None))
    before_df = things.read()
    replaced_partitions = things.replace_days(aged(b2=1, e=4), [days_ago(2), None])
    assert replaced_partitions == {days_ago(1), days_ago(2), days_ago(4), None}
    assert get_rewritten_partitions(before_df, things.read()) == replaced_partitions
    assert values(things.read(), "id") == ["a", "b2", "d", "e"]
    assert values(before_df, "id") == ["a", "b", "c", "d", "undated"]


def test_read_after_multiple_overwrites_uses_single_scan_with_partition_pruning(
    things, aged
):
    for age in (1, 2):
        things.replace_days(aged(**{f"replaced{age}": age}))
        things.append(aged(**{f"appended{age}": 0}))
    things.replace_days(aged(), [days_ago(1)])
    assert values(things.read(), "id") == ["a", "appended1", "appended2", "replaced2"]
    plan = get_final_plan(
        things.read(with_day=True).filter(col("made_at_day") == TODAY)
    )
    assert plan.count("FileScan") == 1
    assert "PartitionFilters: [isnotnull(made_at_day" in plan
    things.replace_days(aged(only=0))
    assert values(things.read(), "id") == ["only", "replaced2"]


def test_old_copies_lists_only_overwritten_partitions(things, aged):
    things.append(aged(b=1))
    original_location = things.location
    things.replace_days(aged(b2=1))
    assert things.old_copies() == [f"{original_location}/made_at_day={days_ago(1)}"]
    things.replace_days(aged(a2=0))
    assert things.old_copies() == [original_location]


def test_dry_run_partition_overwrite_leaves_original_table_unchanged(
    warehouse, things, aged
):
    things.append(aged(b=1, c=2, undated=None))
    dry_run = TrialWarehouse(warehouse.spark, warehouse.root)
    dry_run.table(SAMPLE_LAYOUT).replace_days(aged(b2=1), [days_ago(2)])
    assert values(dry_run.read(SAMPLE_LAYOUT), "id") == ["a", "b2", "undated"]
    assert values(things.read(), "id") == ["a", "b", "c", "undated"]


def test_partition_overwrite_rejects_unpartitioned_table(warehouse, table):
    with pytest.raises(LayoutError, match="not kept by day"):
        warehouse.table(WATCHED_STORES).replace_days(table(WATCHED_STORES))


def test_upsert_writes_only_incoming_rows(spark, things, table):
    location = things.location
    initial_count = things.read().count()
    for size in range(2):
        things.upsert(table(SAMPLE_LAYOUT, {"id": "b", "size": size}), ["id"])
    assert rows(things.read(), "id", "size") == [("a", 1), ("b", 1)]
    assert rows(
        things.read_keys(table(SAMPLE_LAYOUT, {"id": "b"}), ["id"]), "id", "size"
    ) == [("b", 1)]
    assert (things.location, spark.read.parquet(location).count()) == (
        location,
        initial_count + 2,
    )


def test_superseded_snapshots_are_listed_but_not_deleted(things):
    original_location = things.location
    things.replace(things.read())
    assert things.old_copies() == [original_location]
    assert Path(original_location).exists()


def test_upserts_replace_by_key_and_delete_only_their_own_old_snapshots(
    things, table, monkeypatch
):
    monkeypatch.setattr("storescan.sources.warehouse.UPSERTS_PER_COMPACTION", 1)
    original_location = Path(things.location)
    for size in range(4):
        things.upsert(table(SAMPLE_LAYOUT, {"id": "b", "size": size}), ["id"])
    assert rows(things.read(), "id", "size") == [("a", 1), ("b", 3)]
    assert original_location.exists()
    assert len(list(original_location.parent.glob("rows-*"))) == 3


def test_append_new_uses_null_safe_key_comparison(things, table):
    for _ in range(2):
        things.append_new(
            table(SAMPLE_LAYOUT, {"id": "a", "size": 1}, {"id": "a"}), ["id", "size"]
        )
    assert rows(things.read(), "id", "size") == [("a", None), ("a", 1)]


def test_added_column_is_null_in_existing_rows(warehouse, things, table):
    evolved_layout = SAMPLE_LAYOUT.with_column("rating double")
    things.evolve(evolved_layout)
    things.append(table(evolved_layout, {"id": "b", "rating": 0.5}))
    things.append(table(SAMPLE_LAYOUT, {"id": "c"}))
    assert rows(warehouse.read(SAMPLE_LAYOUT), "id", "rating") == [
        ("a", None),
        ("b", 0.5),
        ("c", None),
    ]


@pytest.mark.parametrize(
    ("change", "fault"),
    [
        ({"ddl": "id string NOT NULL, made_at timestamp"}, "drops or renames size"),
        ({"ddl": SAMPLE_LAYOUT.ddl.replace("size", "length")}, "drops or renames size"),
        ({"ddl": SAMPLE_LAYOUT.ddl.replace("bigint", "double")}, "retypes size"),
        (
            {"ddl": f"{SAMPLE_LAYOUT.ddl}, rating double NOT NULL"},
            "newly requires rating",
        ),
        ({"ddl": f"{SAMPLE_LAYOUT.ddl}, Size bigint"}, "repeats a column"),
        ({"partition_by": None}, "alters the partitioning"),
    ],
)
def test_schema_evolution_rejects_breaking_changes(things, change, fault):
    with pytest.raises(LayoutError, match=fault):
        things.evolve(replace(SAMPLE_LAYOUT, **change))
    assert things.layout.ddl == SAMPLE_LAYOUT.ddl


def test_create_does_not_overwrite_existing_table(things):
    with pytest.raises(FileExistsError):
        things.create(SAMPLE_LAYOUT)
    assert values(things.read(), "id") == ["a"]


def test_parquet_exports_are_read_only(warehouse):
    write_parquet(
        Path(warehouse.root) / "watched_stores.parquet",
        WATCHED_STORES,
        [{"store_id": "s"}],
    )
    assert values(warehouse.read(WATCHED_STORES), "store_id") == ["s"]
    with pytest.raises(PermissionError):
        warehouse.table(WATCHED_STORES)


def test_dry_run_reads_its_own_writes_and_leaves_original_table_unchanged(
    warehouse, things, table
):
    dry_run = TrialWarehouse(warehouse.spark, warehouse.root)
    dry_run.table(SAMPLE_LAYOUT).append(table(SAMPLE_LAYOUT, {"id": "b"}))
    rows_with_day = rows(
        dry_run.table(SAMPLE_LAYOUT).read(with_day=True), "id", "made_at_day"
    )
    assert rows_with_day == [("a", TODAY), ("b", None)]
    assert values(dry_run.written(SAMPLE_LAYOUT), "id") == ["b"]
    dry_run.table(SAMPLE_LAYOUT).replace(table(SAMPLE_LAYOUT, {"id": "c"}))
    assert (values(dry_run.read(SAMPLE_LAYOUT), "id"), values(things.read(), "id")) == (
        ["c"],
        ["a"],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5).withColumn("noise", rand()))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert rows(materialized_df) == rows(materialized_df.select("*"))


def test_materialized_context_manager_deletes_files_on_exit(spark):
    with materialized(spark.range(5)) as materialized_df:
        scratch_dir = Path(
            materialized_df.inputFiles()[0].removeprefix("file://")
        ).parent
        assert scratch_dir.exists()
    assert not scratch_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
