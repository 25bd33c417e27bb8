"""Test scans of a synthetic table-backed crawl whose manifest alternates low and high paths."""

import pytest

from storescan.operators import relational
from storescan.operators.manifest import FileSelection
from storescan.plans.scan import scan_crawl
from storescan.sources.crawls import CrawlTables
from storescan.sources.schemas import (
    CRAWL_MANIFEST,
    RECORDS,
    SCAN_HITS,
    SCANNED_ARCHIVES,
    STAGING,
)
from storescan.sources.warehouse import Table, Warehouse
from tests.building import (
    PLATFORM_HEADER,
    PLATFORM_LINK,
    make_page,
    make_records,
    write_parquet,
)
from tests.comparing import get_final_plan, rows, count_scanned_rows, values

CRAWL_ID = "CC-MAIN-2025-13"
MANIFEST_LINES = ["a", "f", "", "b", " e ", "c", "d", "f", "gone"]
BODIES = {
    "a": [make_page("a.example", PLATFORM_HEADER)] * 2,
    "b": [make_page("both.example", PLATFORM_HEADER)],
    "c": [None],
    "d": ["{vendrel, but not json"],
    "e": [make_page("blog.example")],
    "f": [make_page("both.example", html=PLATFORM_LINK)],
}
EXPECTED_DISCOVERIES = [("a.example", "header"), ("both.example", "platform_link")]
SLICED_SCAN_OPTIONS = {"selection": FileSelection(slice_count=2), "save_every": 1}


@pytest.fixture
def source(spark, tmp_path) -> CrawlTables:
    root = tmp_path / "crawl"
    lines = [
        {"crawl_id": CRAWL_ID, "line_no": n, "line": line}
        for n, line in enumerate(MANIFEST_LINES)
    ]
    write_parquet(root / "crawl_manifest.parquet", CRAWL_MANIFEST, lines)
    for name, bodies in BODIES.items():
        path = root / "wat_records.parquet" / f"{name}.parquet"
        write_parquet(path, RECORDS, make_records(name, *bodies))
    return CrawlTables(Warehouse(spark, str(root)))


def test_scan_decodes_each_record_once_across_batches(source, warehouse, monkeypatch):
    batch_sizes = []
    scanned_counts = []
    original_records = CrawlTables.records

    def count_and_read(crawl, files, marker):
        batch_sizes.append(files.count())
        scanned_counts.append(
            count_scanned_rows(original_records(crawl, files, marker))["crawl"]
        )
        return original_records(crawl, files, marker)

    # Force a range filter on paths instead of an IN list, as normal-sized batches would use.
    monkeypatch.setattr(relational, "MOST_LISTED_VALUES", 1)
    monkeypatch.setattr(CrawlTables, "records", count_and_read)
    scan_crawl(source, warehouse, CRAWL_ID, **SLICED_SCAN_OPTIONS)
    assert batch_sizes == [2, 2, 2, 1]
    assert sum(scanned_counts) == sum(map(len, BODIES.values()))


def test_interrupted_scan_with_malformed_rows_resumes_and_ranks_hits_by_manifest_order(
    source, warehouse, monkeypatch
):
    original_append = Table.append

    def append_then_fail(table, *args):
        original_append(table, *args)
        if table.layout.name == SCANNED_ARCHIVES.name:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_then_fail)
        scan_crawl(source, warehouse, CRAWL_ID, **SLICED_SCAN_OPTIONS)
    report = scan_crawl(source, warehouse, CRAWL_ID, **SLICED_SCAN_OPTIONS)
    assert (report.files_processed, report.malformed_pages, report.archives_left) == (
        8,
        1,
        0,
    )
    assert (
        rows(warehouse.read(STAGING), "domain", "discovery_method")
        == EXPECTED_DISCOVERIES
    )
    scanned_df = warehouse.read(SCANNED_ARCHIVES)
    assert values(scanned_df, "finished_by") == [1, 1, 2, 2, 2, 2, 2]
    expected_counts = {name: len(bodies) for name, bodies in BODIES.items()} | {
        "gone": 0
    }
    assert dict(rows(scanned_df, "file_path", "records")) == expected_counts


def test_hits_are_written_without_shuffle(table):
    hits_df = SCAN_HITS.arrange(table(SCAN_HITS, *[{"domain": "a.example"}] * 2))
    assert "Exchange" not in get_final_plan(hits_df)
    assert values(hits_df, "domain") == ["a.example"] * 2
