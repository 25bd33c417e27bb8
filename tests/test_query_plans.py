"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from storescan.plans.load import load_tables
from storescan.queries import crawl, products, stores, tools
from storescan.queries.catalog import QUERIES
from storescan.sources import schemas, scratch
from storescan.sources.warehouse import Warehouse
from tests.comparing import get_final_plan


@pytest.fixture
def plans_of(spark, settings, monkeypatch):
    """Return a function that runs a query and returns its physical plans as one string.

    The string covers every materialized intermediate step and the final result.
    """
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    intermediate_plans = []
    original_store = scratch._store

    def spy_store(df, directory):
        intermediate_plans.append(get_final_plan(df))
        return original_store(df, directory)

    def collect_plans(query, data_dir: str) -> str:
        result_plan = get_final_plan(query(spark, data_dir))
        return "\n".join([*intermediate_plans, result_plan])

    monkeypatch.setattr(scratch, "_store", spy_store)
    return collect_plans


@pytest.fixture(scope="module")
def loaded_dir(spark, tiny_dir, tmp_path_factory) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    partitioned_layouts = [schemas.PRODUCTS, schemas.IMAGES, schemas.CHANGES]
    other_layouts = [schemas.STORES, schemas.WATCHED_STORES, schemas.FETCH_STATE]
    load_tables(
        Warehouse(spark, tiny_dir), warehouse, partitioned_layouts + other_layouts
    )
    return warehouse.root


@pytest.mark.parametrize(
    "query", [crawl.page_records, crawl.page_detection, crawl.page_signatures]
)
def test_pages_are_parsed_once_in_jvm_without_shuffle(plans_of, tiny_dir, query):
    plan = plans_of(query, tiny_dir)
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    [crawl.scan_crawl_to_staging, crawl.scan_stats, tools.crawl_tool_detection],
)
def test_multi_step_jobs_scan_records_once(plans_of, tiny_dir, query):
    assert plans_of(query, tiny_dir).count("/wat_records.parquet") == 1


@pytest.mark.parametrize(
    "query",
    [
        crawl.file_audit,
        crawl.url_domains,
        crawl.approx_crawl_reach,
        crawl.approx_heavy_domains,
    ],
)
def test_body_column_is_pruned_when_unused(plans_of, tiny_dir, query):
    assert "body" not in plans_of(query, tiny_dir)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (products.sold_out_products, "snapshot_date"),
        (products.similar_products, "snapshot_date"),
        (tools.tool_adoption_changes, "change_date"),
        (stores.store_change_velocity, "change_date"),
    ],
)
def test_date_filters_prune_partitions(plans_of, loaded_dir, query, column):
    plan = plans_of(query, loaded_dir)
    assert re.search(rf"PartitionFilters: \[[^\]]*{column}#\d+ >?= 2025", plan)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (stores.store_change_velocity, "store_changes"),
        (tools.store_tech_stack, "detections"),
        (tools.stores_by_tool_category, "detections"),
        (tools.stores_using_all, "detections"),
    ],
)
def test_views_scan_fact_table_once(plans_of, tiny_dir, query, table):
    assert plans_of(query, tiny_dir).count(f"/{table}.parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "similar_products",
        "store_image_overlap",
        "near_duplicate_images",
        "approx_similar_stores",
        "registry_duplicates",
        "crawl_tool_detection",
        "frequent_app_bundles",
        "tool_usage_daily",
        "registry_stats",
        "registry_freshness",
    ],
)
def test_plans_avoid_cross_joins_and_unpartitioned_windows(
    plans_of, tiny_dir, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plans_of(QUERIES[name], tiny_dir)
    assert not re.search("CartesianProduct|NestedLoop", plan)
    assert not re.search(
        r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specifiedwindowframe)", plan
    )
