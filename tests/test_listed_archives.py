"""Tests for manifest-driven archive ingestion.

The sites are synthetic, and one archive intentionally ends with corrupt bytes.
"""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from storescan.sources.schemas import ARCHIVE_SIGHTINGS, PROCESSING_LOGS, STAGING
from storescan.sources.warehouse import Table
from storescan.streaming.archives import ListedArchives
from storescan.streaming.runner import read_manifest_stream, run
from tests.building import (
    PLATFORM_HEADER,
    NOW,
    PLATFORM_SCRIPT,
    make_archive,
    make_crawl_index,
    make_page,
    write_files,
)
from tests.comparing import rows, values


def make_shop_archive(names: str) -> bytes:
    return make_archive(
        *(make_page(f"{name}.example", PLATFORM_HEADER) for name in names)
    )


@pytest.fixture
def root(tmp_path):
    return tmp_path / "a crawl"


@pytest.fixture
def archives(warehouse, root) -> ListedArchives:
    return ListedArchives(warehouse, str(root), tasks=1, run_time=NOW)


@pytest.fixture
def start(spark, archives):
    return lambda: run(archives.follow(read_manifest_stream(spark, archives.root)))


def test_reads_listed_archives_regardless_of_file_name(
    warehouse, root, archives, start
):
    files = {
        "_day 1/_a.gz": make_archive(
            make_page("a.example", html=PLATFORM_SCRIPT),
            make_page("a.example", PLATFORM_HEADER),
        ),
        ".b.gz": make_shop_archive("ab") + b"junk",
        "plain.gz": make_archive("{}"),
        "unlisted.gz": make_shop_archive("u"),
    }
    write_files(
        root, files | make_crawl_index({"one": " _day 1/_a.gz\r\n\nplain.gz\nplain.gz"})
    )
    start()
    extra_manifest = {"crawl-data/one/wat.paths.2": b".b.gz\n_day 1/_a.gz\ngone.gz"}
    write_files(root, extra_manifest | make_crawl_index({"two": "_day 1/_a.gz"}))
    start()

    columns = (
        "crawl_id",
        "file_path",
        "domain",
        "discovery_method",
        "records",
        "staged",
    )
    assert rows(archives.report(), *columns) == [
        ("one", ".b.gz", "a.example", "header", 2, False),
        ("one", ".b.gz", "b.example", "header", 2, True),
        ("one", "_day 1/_a.gz", "a.example", "header", 2, True),
        ("one", "gone.gz", None, None, 0, False),
        ("one", "plain.gz", None, None, 1, False),
        ("two", "_day 1/_a.gz", "a.example", "header", 2, True),
    ]
    staged_keys = [("a.example", "one"), ("a.example", "two"), ("b.example", "one")]
    assert rows(warehouse.read(STAGING)) == [
        (*key, "header", 1.0, NOW) for key in staged_keys
    ]
    assert values(warehouse.read(PROCESSING_LOGS), "message") == [".b.gz", "gone.gz"]


@pytest.mark.parametrize(("limit", "saves"), [({}, 1), ({"save_bytes": 1}, 2)])
def test_batches_upserts_for_small_archives(
    spark, root, archives, monkeypatch, limit, saves
):
    upserted_batches = []
    original_upsert = Table.upsert

    def spy_upsert(table, df, keys):
        upserted_batches.append(values(df, "file_path"))
        original_upsert(table, df, keys)

    monkeypatch.setattr(Table, "upsert", spy_upsert)
    files = {f"{name}.gz": make_shop_archive(f"{name}z") for name in "abcd"}
    write_files(root, files | make_crawl_index({"one": "\n".join(files)}))
    run(
        replace(archives, save_every=2, **limit).follow(
            read_manifest_stream(spark, archives.root)
        )
    )
    assert len(upserted_batches) == saves
    assert sorted(path for paths in upserted_batches for path in paths) == list(files)
    assert values(archives.warehouse.read(STAGING), "domain") == [
        f"{n}.example" for n in "abcdz"
    ]


@pytest.mark.parametrize("last_written", [ARCHIVE_SIGHTINGS.name, STAGING.name])
def test_restart_with_late_archive_stages_no_duplicates(
    warehouse, root, archives, start, monkeypatch, last_written
):
    original_append = Table.append

    def append_then_fail(table, *args):
        original_append(table, *args)
        if table.layout.name == last_written:
            raise InterruptedError("stopped after writing")

    write_files(root, make_crawl_index({"one": ".late.gz\nnever.gz"}))
    start()
    write_files(
        root, {"_b.gz": make_shop_archive("ab"), "crawl-data/one/wat.paths.2": b"_b.gz"}
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "append", append_then_fail)
        start()
    write_files(root, {".late.gz": make_shop_archive("ac")})
    archives.retry()
    start()

    expected = [
        ("a.example", "_b.gz"),
        ("b.example", "_b.gz"),
        ("c.example", ".late.gz"),
    ]
    assert rows(archives.report().filter("staged"), "domain", "file_path") == expected
    assert values(warehouse.read(STAGING), "domain") == [
        domain for domain, _ in expected
    ]
    assert values(archives.report().filter("problem IS NOT NULL"), "file_path") == [
        "never.gz"
    ]
    assert values(warehouse.read(PROCESSING_LOGS), "message") == [
        ".late.gz",
        "never.gz",
    ]
