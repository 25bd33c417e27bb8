import re
from pathlib import Path
from threading import Barrier

import pytest

from storescan.operators import relational
from storescan.operators.manifest import FileSelection
from storescan.plans.discover import discover
from storescan.plans.load import load_crawl
from storescan.plans.maintain import DedupeReport
from storescan.plans.reconcile import ReconcileReport
from storescan.plans.scan import ScanReport, scan_crawl
from storescan.sources.crawls import CrawlFiles, CrawlTables
from storescan.sources.schemas import (
    PROCESSING_LOGS,
    QUEUE,
    SCAN_HITS,
    SCANNED_ARCHIVES,
    STAGING,
    STORES,
)
from storescan.sources.warehouse import Table
from tests.building import (
    PLATFORM_HEADER,
    PLATFORM_LINK,
    NOW,
    PLATFORM_SCRIPT,
    make_archive,
    make_crawl_index,
    hours_ago,
    make_page,
    write_files,
)
from tests.comparing import get_final_plan, rows, values

CRAWL_ID = "CC-MAIN-2025-13"
EXPECTED_DISCOVERIES = [
    ("a.example", "platform_link"),
    ("b.example", "script_src"),
    ("c.example", "header"),
]


@pytest.fixture
def source(spark, tmp_path) -> CrawlFiles:
    escaped_page = make_page("b.example", html=PLATFORM_SCRIPT).replace(
        "vendrel", "\\u0056endrel"
    )
    files = {
        "one.gz": make_archive(
            make_page("a.example", html=PLATFORM_LINK), *[make_page("blog.example")] * 9
        ),
        "two.gz": make_archive(
            make_page("www.a.example", PLATFORM_HEADER),
            "{vendrel, but not json",
            escaped_page,
        ),
        # This archive is intentionally truncated.
        "cut.gz": make_archive(
            make_page("c.example", PLATFORM_HEADER),
            make_page("lost.example", PLATFORM_HEADER),
        )[:-40],
        "old.gz": make_archive(make_page("blog.example")),
        "unlisted.gz": make_archive(make_page("unlisted.example", PLATFORM_HEADER)),
    }
    dirty_manifest = " one.gz\r\n\ntwo.gz\ngone.gz\ncut.gz\none.gz\n"
    manifests = {CRAWL_ID: dirty_manifest, "CC-MAIN-2025-9": "old.gz"}
    return CrawlFiles(
        spark, write_files(tmp_path / "crawl", files | make_crawl_index(manifests))
    )


def test_scan_stages_each_storefront_once_and_reports_bad_archives(source, warehouse):
    report = scan_crawl(source, warehouse, "LaTeSt", run_time=NOW)
    assert report == ScanReport(
        CRAWL_ID,
        files_processed=5,
        files_with_hits=4,
        short_files=3,
        unreadable_files=2,
        malformed_pages=1,
        archives_finished=4,
        archives_left=0,
        domains=3,
        rows_written=3,
    )
    expected = [
        (domain, CRAWL_ID, method, 1.0, NOW) for domain, method in EXPECTED_DISCOVERIES
    ]
    assert rows(warehouse.read(STAGING)) == expected
    assert warehouse.stored_layout(STAGING).required == STAGING.columns
    assert values(warehouse.read(PROCESSING_LOGS), "message") == ["cut.gz", "gone.gz"]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_table_source_matches_file_source(
    source, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(relational, "MOST_BROADCAST_KEYS", broadcast_limit)
    load_crawl(source, warehouse)
    report = scan_crawl(
        CrawlTables(warehouse), warehouse, selection=FileSelection(first_files=2)
    )
    assert (
        rows(warehouse.read(STAGING), "domain", "discovery_method")
        == EXPECTED_DISCOVERIES[:2]
    )
    assert (report.files_processed, report.files_with_hits, report.domains) == (2, 2, 2)


def test_table_source_pushes_down_file_path_filter(spark, source, warehouse, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    load_crawl(source, warehouse)
    records_df = CrawlTables(warehouse).records(
        spark.sql("SELECT 'two.gz' AS file_path")
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*EqualTo\(file_path,two.gz", get_final_plan(records_df)
    )

    settings({"spark.sql.adaptive.enabled": "false"})
    records_df = records_df.select("*")
    assert len(records_df.collect()) == 3
    scan_node = records_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan_node.metrics().apply("numOutputRows").value() == 3


@pytest.mark.parametrize(
    "failing", [SCANNED_ARCHIVES, STAGING], ids=lambda layout: layout.name
)
def test_interrupted_scan_resumes_without_rereading_archives(
    source, warehouse, monkeypatch, failing
):
    paths_read = []
    original_records = CrawlFiles.records
    original_append = Table.append

    def spy_records(crawl_source, files, marker):
        paths_read.extend(values(files, "file_path"))
        return original_records(crawl_source, files, marker)

    def append_then_fail(table, *args):
        original_append(table, *args)
        if table.layout.name == failing.name:
            raise InterruptedError

    monkeypatch.setattr(CrawlFiles, "records", spy_records)
    scan_options = {"selection": FileSelection(slice_count=2), "save_every": 1}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_then_fail)
        scan_crawl(source, warehouse, CRAWL_ID, **scan_options)
    resumed_report, rerun_report = (
        scan_crawl(source, warehouse, CRAWL_ID, **scan_options) for _ in range(2)
    )
    assert paths_read == ["one.gz", "two.gz", "cut.gz", "gone.gz"]
    assert (
        rows(warehouse.read(STAGING), "domain", "discovery_method")
        == EXPECTED_DISCOVERIES
    )
    assert (
        resumed_report.archives_left,
        resumed_report.domains,
        rerun_report.rows_written,
    ) == (0, 3, 0)


@pytest.mark.parametrize(
    "failing", [SCAN_HITS, PROCESSING_LOGS], ids=lambda layout: layout.name
)
def test_hits_and_logs_are_written_concurrently_before_archives_are_checkpointed(
    source, warehouse, monkeypatch, failing
):
    barrier = Barrier(2, timeout=60)
    original_append = Table.append

    def append_after_barrier(table, *args):
        if table.layout.name in (SCAN_HITS.name, PROCESSING_LOGS.name):
            barrier.wait()
        if table.layout.name == failing.name:
            raise InterruptedError
        original_append(table, *args)

    monkeypatch.setattr(Table, "append", append_after_barrier)
    with pytest.raises(InterruptedError):
        scan_crawl(source, warehouse, CRAWL_ID)
    assert warehouse.read(SCANNED_ARCHIVES).isEmpty()


def test_stop_after_limits_run_and_new_scan_name_rescans(source, warehouse):
    partial_report = scan_crawl(source, warehouse, CRAWL_ID, stop_after=1)
    assert (
        partial_report.archives_finished,
        partial_report.archives_left,
        partial_report.rows_written,
    ) == (1, 3, 0)
    assert scan_crawl(source, warehouse, CRAWL_ID, scan_name="again").rows_written == 3
    assert warehouse.read(SCANNED_ARCHIVES).count() == 5


def test_scan_without_hits_writes_no_staging_files(source, warehouse):
    assert scan_crawl(source, warehouse, "CC-MAIN-2025-9").rows_written == 0
    assert list(Path(warehouse.table(STAGING).location).iterdir()) == []


def test_retry_scans_only_selected_slices_and_preserves_existing_rows(
    source, warehouse
):
    for slices, run_time in (([0], hours_ago(1)), ([1], NOW)):
        selection = FileSelection(slice_count=2, slices=slices)
        scan_crawl(source, warehouse, selection=selection, run_time=run_time)
    assert rows(
        warehouse.read(STAGING), "domain", "discovery_method", "discovered_at"
    ) == [
        ("a.example", "header", NOW),
        ("a.example", "platform_link", hours_ago(1)),
        ("b.example", "script_src", NOW),
        ("c.example", "header", NOW),
    ]


def test_discover_only_scans_unless_reconciliation_is_enabled(source, warehouse):
    report = discover(source, warehouse, mode="script_only", with_dedupe=True)
    assert (report.reconciliation, report.registry) == (None, None)
    assert values(warehouse.read(STAGING), "domain") == ["b.example"]
    assert not warehouse.has(STORES)


def test_full_run_registers_enqueues_and_deduplicates_idempotently(
    source, warehouse, table
):
    duplicate_stores = [
        {"domain": "WWW.A.example", "updated_at": NOW},
        {"domain": "a.example"},
    ]
    warehouse.table(STORES).append(table(STORES, *duplicate_stores))
    options = {"with_reconciliation": True, "with_dedupe": True}
    reports = [discover(source, warehouse, **options) for _ in range(2)]
    assert [r.reconciliation for r in reports] == [
        ReconcileReport(2, 2),
        ReconcileReport(0, 0),
    ]
    assert [r.registry for r in reports] == [DedupeReport(3, 3)] * 2
    assert values(warehouse.read(STORES), "domain") == [
        "WWW.A.example",
        "b.example",
        "c.example",
    ]
    assert values(warehouse.read(QUEUE), "domain") == ["b.example", "c.example"]


def test_write_failure_aborts_run_before_reconciliation(source, warehouse, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("no space left")

    monkeypatch.setattr(Table, "append", raise_disk_full)
    with pytest.raises(OSError, match="no space left"):
        discover(source, warehouse, with_reconciliation=True)
    assert not warehouse.has(STORES)
