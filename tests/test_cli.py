import json

import pytest

from storescan.cli import main
from storescan.queries.catalog import QUERIES
from storescan.sources import schemas
from tests.building import (
    PLATFORM_HEADER,
    NOW,
    make_archive,
    make_crawl_index,
    make_page,
    write_files,
)
from tests.comparing import rows, values


@pytest.fixture
def storescan(warehouse, settings):
    """Return a function that runs a CLI command on the test warehouse in the active session."""
    settings({"spark.sql.session.timeZone": "UTC"})

    def run(command: str, *args: object) -> None:
        main(
            [
                command,
                warehouse.root,
                *map(str, args),
                "--run-time",
                "2025-03-31T23:00:00",
            ]
        )

    return run


@pytest.fixture
def crawl_root(tmp_path) -> str:
    files = {
        f"{name}.wat.gz": make_archive(make_page(f"{name}.example", PLATFORM_HEADER))
        for name in "abc"
    }
    index = make_crawl_index({"CC-MAIN-2025-13": "\n".join(files)})
    return write_files(tmp_path / "crawl", files | index)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in QUERIES)


def test_discover_supports_slices_and_dry_run(storescan, warehouse, crawl_root):
    storescan("discover", "--crawl-root", crawl_root, "--slice-count", 2, "--slices", 0)
    storescan(
        "discover", "--crawl-root", crawl_root, "--reconcile", "--dedupe", "--dry-run"
    )
    assert not warehouse.has(schemas.STORES)
    storescan("reconcile", "--announce")
    assert rows(warehouse.read(schemas.NEW_STORE_EVENTS)) == [
        ("CC-MAIN-2025-13", ("a.example", "c.example"), 2, NOW)
    ]


def test_crawl_can_be_batch_loaded_or_streamed(storescan, warehouse, crawl_root):
    storescan("load-crawl", crawl_root, "--first-files", 2)
    storescan("discover", "--platform", "cartwheel.test")
    assert warehouse.read(schemas.STAGING).isEmpty()
    storescan("stream", "discover", warehouse.table(schemas.RECORDS).location)
    assert values(warehouse.read(schemas.STAGING), "domain") == [
        "a.example",
        "b.example",
    ]
    storescan("stream-crawl", crawl_root)
    storescan("stream", "reconcile", "--dry-run")
    assert not warehouse.has(schemas.QUEUE)
    storescan("stream", "reconcile")
    assert values(warehouse.read(schemas.QUEUE), "domain") == [
        f"{n}.example" for n in "abc"
    ]


def test_query_respects_platform_option(storescan, crawl_root, capsys):
    storescan("load-crawl", crawl_root)
    for platform, expect_match in (
        ("vendrel.example", True),
        ("cartwheel.test", False),
    ):
        storescan("query", "page_detection", "--platform", platform)
        assert ("a.example" in capsys.readouterr().out) == expect_match


def test_ingested_rows_are_upserted_after_registry_schema_evolution(
    storescan, tmp_path, capsys
):
    row = {
        "domain": "WWW.New.example",
        "crawl_id": "c",
        "discovery_method": "m",
        "confidence": 1,
    }
    storescan("create-tables")
    storescan("add-column", "stores", "rating double")
    storescan(
        "ingest-json",
        write_files(tmp_path / "inbox", {"a.json": json.dumps(row).encode()}),
    )
    for command in ("upsert-sightings", "merge-status", "dedupe", "repair-queue"):
        storescan(command)
    join_sql = (
        "SELECT domain, rating, status FROM stores JOIN enrichment_queue USING (domain)"
    )
    storescan("sql", join_sql)
    assert "|new.example|NULL  |pending|" in capsys.readouterr().out


def test_loaded_warehouse_matches_source_query_results(
    spark, storescan, warehouse, tiny_dir, tmp_path
):
    storescan("load", tiny_dir, "--tables", schemas.PRODUCTS.name)
    storescan(
        "query", "keyword_sellers", "--set", "keyword=shirt", "--out", tmp_path / "out"
    )
    expected = rows(QUERIES["keyword_sellers"](spark, tiny_dir, "shirt"))
    assert expected
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == expected

    expected_changes = rows(QUERIES["product_change_detection"](spark, tiny_dir))
    for _ in range(2):
        storescan("rebuild", "--tables", schemas.PRODUCT_CHANGE_LOG.name)
        change_log_df = warehouse.read(schemas.PRODUCT_CHANGE_LOG)
        assert rows(change_log_df.drop("previous_snapshot_date")) == expected_changes
    with pytest.raises(ValueError, match="no option colour"):
        storescan("query", "keyword_sellers", "--set", "colour=red")
