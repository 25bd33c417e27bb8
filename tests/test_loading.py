import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from storescan.operators.manifest import FileSelection
from storescan.plans import load
from storescan.sources import schemas
from storescan.sources.crawls import CrawlFiles
from storescan.sources.layout import Layout
from storescan.sources.schemas import QUEUE, RECORDS, REJECTED_ROWS, STAGING
from storescan.sources.warehouse import Warehouse
from tests.building import (
    NOW,
    TODAY,
    make_archive,
    make_crawl_index,
    hours_ago,
    write_files,
    write_parquet,
)
from tests.comparing import assert_rows_equal, get_final_plan, rows, values


def test_rerunning_create_tables_preserves_loaded_data(spark, warehouse, awkward_dir):
    source = Warehouse(spark, awkward_dir)
    layouts = [layout for layout in schemas.TABLES.values() if source.has(layout)]
    load.create_tables(warehouse)
    load.load_tables(source, warehouse, layouts)
    load.create_tables(warehouse)
    assert all(map(warehouse.has, schemas.TABLES.values()))
    for layout in layouts:
        assert_rows_equal(warehouse.read(layout), rows(source.read(layout)))


@pytest.mark.parametrize(
    ("layout", "shuffles"),
    [(STAGING, 0), (QUEUE, 0), (schemas.FETCH_STATE, 0), (schemas.STORES, 1)],
)
def test_load_shuffles_only_for_date_partitioning(
    spark, warehouse, tiny_dir, monkeypatch, layout, shuffles
):
    arranged_dfs = []
    original_arrange = Layout.arrange

    def spy_arrange(*args):
        arranged_dfs.append(original_arrange(*args))
        return arranged_dfs[-1]

    monkeypatch.setattr(Layout, "arrange", spy_arrange)
    load.load_tables(Warehouse(spark, tiny_dir), warehouse, [layout])
    assert [get_final_plan(df).count("Exchange") for df in arranged_dfs] == [shuffles]


@pytest.fixture
def load_staging(spark, warehouse, tmp_path):
    """Return a function that loads a staging export with one Parquet file per list of domains."""

    def load_export(*domains_per_file: list[str | None]) -> None:
        for index, domains in enumerate(domains_per_file):
            path = tmp_path / "export" / f"{STAGING.name}.parquet" / f"{index}.parquet"
            write_parquet(path, STAGING, [{"domain": domain} for domain in domains])
        load.load_tables(
            Warehouse(spark, str(tmp_path / "export")), warehouse, [STAGING]
        )

    return load_export


def test_unpartitioned_table_is_fully_loaded_and_clustered(warehouse, load_staging):
    load_staging(["c", "a", "c"], [], ["b", "", "a"])
    stored_rows = rows(warehouse.read(STAGING), "domain", "discovered_at")
    assert stored_rows == [(domain, None) for domain in ("", "a", "a", "b", "c", "c")]
    for path in Path(warehouse.table(STAGING).location).glob("*.parquet"):
        domains = pq.read_table(path)["domain"].to_pylist()
        assert domains == sorted(domains)


def test_null_in_required_column_aborts_entire_load(warehouse, load_staging):
    with pytest.raises(PySparkException, match="requires a value in domain"):
        load_staging(["a"], ["b", None])
    assert warehouse.read(STAGING).isEmpty()


def test_insert_applies_defaults_and_rejects_invalid_rows(spark, warehouse):
    partial_df = spark.createDataFrame(
        [("q1", "s", "a.example", None), ("q2", "s", None, 5), ("q3", None, None, 5)],
        "queue_id string, store_id string, domain string, priority int",
    )
    report = load.insert_rows(warehouse, QUEUE, partial_df, run_time=NOW)
    assert (report.accepted, report.rejected) == (1, 2)
    stored_rows = rows(
        warehouse.read(QUEUE), "queue_id", "priority", "status", "reason", "created_at"
    )
    assert stored_rows == [("q1", None, "pending", None, NOW)]
    rejected = rows(warehouse.read(REJECTED_ROWS), "line", "reason")
    assert [(json.loads(line)["queue_id"], reason) for line, reason in rejected] == [
        ("q2", "missing domain"),
        ("q3", "missing store_id"),
    ]


def make_json_line(**overrides) -> str:
    row = {
        "domain": " A.example",
        "crawl_id": "c",
        "discovery_method": "m",
        "confidence": 1,
    }
    return json.dumps(row | overrides)


def test_json_lines_are_validated_against_schema(warehouse, tmp_path):
    accepted = [
        make_json_line(),
        make_json_line(extra=[1], discovered_at=None),
        make_json_line(
            confidence=0.8999999999999999, discovered_at="2025-03-31T22:00:00.000000Z"
        ),
        make_json_line(confidence="NaN", discovered_at="2025-03-31T23:00:00+02:00"),
        make_json_line(confidence=1e-7, discovered_at="2025-03-31 20:00:00"),
    ]
    # These lines are intentionally invalid.
    rejected = {
        make_json_line()[:-1]: "not a JSON object",
        f"[{make_json_line()}]": "not a JSON object",
        make_json_line() + make_json_line(): "not a JSON object",
        make_json_line(domain=None): "missing domain",
        make_json_line().replace("crawl_id", "CRAWL_ID"): "missing crawl_id",
        make_json_line(domain=7): "wrong type for domain",
        make_json_line(confidence="0.9"): "wrong type for confidence",
        make_json_line(confidence=True): "wrong type for confidence",
        make_json_line(discovered_at=2025): "wrong type for discovered_at",
        make_json_line(
            discovered_at="2025-13-45T00:00:00Z"
        ): "wrong type for discovered_at",
    }
    input_dir = write_files(
        tmp_path / "inbox", {"a.json": "\n".join([*accepted, *rejected]).encode()}
    )
    report = load.ingest_json(warehouse, STAGING, input_dir, run_time=NOW)
    assert (report.accepted, report.rejected) == (len(accepted), len(rejected))
    confidence_age_pairs = [
        (1.0, 0),
        (1.0, 0),
        (0.8999999999999999, 1),
        (math.nan, 2),
        (1e-7, 3),
    ]
    expected = [
        (" A.example", "c", "m", confidence, hours_ago(age))
        for confidence, age in confidence_age_pairs
    ]
    assert_rows_equal(warehouse.read(STAGING), expected)
    assert 0.8999999999999999 in values(warehouse.read(STAGING), "confidence")
    assert dict(rows(warehouse.read(REJECTED_ROWS), "line", "reason")) == rejected


def test_json_ingestion_supports_basic_column_types(warehouse, tmp_path):
    layout = Layout("things", "count bigint, on boolean, day date, tags array<string>")
    valid_row = {"count": 3, "on": False, "day": "2025-03-31", "tags": ["a"]}
    invalid_values = {"count": 1.5, "on": 1, "day": "2025", "tags": "a"}
    records = [
        valid_row,
        *(valid_row | {name: value} for name, value in invalid_values.items()),
    ]
    input_dir = write_files(
        tmp_path / "inbox", {"a.json": "\n".join(map(json.dumps, records)).encode()}
    )
    assert load.ingest_json(warehouse, layout, input_dir).rejected == len(
        invalid_values
    )
    assert rows(warehouse.read(layout)) == [(3, False, TODAY, ("a",))]


def test_reloading_crawl_adds_only_missing_archives(spark, warehouse, tmp_path):
    files = {"a.gz": make_archive("1", "2"), "b.gz": make_archive("3")}
    index = make_crawl_index({"CC-MAIN-2025-01": "a.gz\nb.gz\nc.gz"})
    root = write_files(tmp_path / "crawl", files | index)
    source = CrawlFiles(spark, root)
    first_report = load.load_crawl(
        source, warehouse, selection=FileSelection(first_files=1)
    )
    second_report = load.load_crawl(source, warehouse)
    assert (first_report, second_report) == (
        load.ArchiveReport(2, 0),
        load.ArchiveReport(1, 1),
    )
    assert values(warehouse.read(RECORDS), "body") == ["1", "2", "3"]
    assert values(warehouse.read(schemas.CRAWL_MANIFEST), "line") == [
        "a.gz",
        "b.gz",
        "c.gz",
    ]
    assert values(warehouse.read(schemas.PROCESSING_LOGS), "message") == ["c.gz"]


def test_load_distinguishes_corrupt_from_empty_archives(spark, warehouse, tmp_path):
    # Two of these archives are intentionally corrupt.
    files = {
        "cut.gz": make_archive("1", "2") + b"junk",
        "junk.gz": b"junk",
        "empty.gz": b"",
    }
    root = write_files(
        tmp_path / "crawl", files | make_crawl_index({"one": "\n".join(files)})
    )
    assert load.load_crawl(
        CrawlFiles(spark, root, 1), warehouse, "one"
    ) == load.ArchiveReport(2, 2)
    stored_rows = rows(warehouse.read(RECORDS), "body", "problem")
    assert [(body, bool(error)) for body, error in stored_rows] == [
        ("1", False),
        ("2", True),
    ]
    assert values(warehouse.read(schemas.PROCESSING_LOGS), "message") == [
        "cut.gz",
        "junk.gz",
    ]
