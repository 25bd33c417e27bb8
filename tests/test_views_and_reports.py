import random
import statistics

import pytest

from storescan.operators import changes, snapshots, stacks, tool_scripts
from storescan.operators.products import catalog_summaries
from storescan.operators.relational import TIGHT_BOUNDS_ROWS
from storescan.plans.views import VIEWS, run_sql
from storescan.queries import products, tools
from storescan.queries.catalog import QUERIES
from storescan.sources import schemas
from storescan.sources.schemas import (
    CHANGES,
    DETECTIONS,
    FETCH_STATE,
    SNAPSHOTS,
    STORES,
    WATCHED_STORES,
)
from storescan.sources.warehouse import Warehouse
from tests.building import TODAY, days_ago
from tests.comparing import rows, values


def make_active_stores(*names: str) -> list[dict]:
    return [{"store_id": name, "domain": name, "is_active": True} for name in names]


@pytest.mark.parametrize("name", VIEWS)
def test_sql_view_matches_dataframe_query(spark, tiny_dir, name):
    spark.catalog.dropTempView(name)
    view_df = run_sql(
        Warehouse(spark, tiny_dir), f"SELECT * FROM {name.upper()}", TODAY
    )
    assert rows(view_df) == rows(QUERIES[name](spark, tiny_dir))


def test_tables_and_views_can_be_joined_in_sql(spark, tiny_dir):
    sql = "SELECT DISTINCT is_active FROM stores ANTI JOIN store_tech_stack USING (store_id)"
    active_flags = values(run_sql(Warehouse(spark, tiny_dir), sql), "is_active")
    assert active_flags and not any(active_flags)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (products.keyword_sellers, "matching_products"),
        (products.significant_price_changes, "change_date"),
        (tools.tool_adoption_changes, "change_date"),
    ],
)
def test_ranked_reports_are_sorted_descending(spark, sample_dir, query, column):
    actual = [row[column] for row in query(spark, sample_dir).collect()]
    assert len(set(actual)) > 1
    assert actual == sorted(actual, reverse=True)


def test_tech_stack_uses_latest_snapshot_date(table):
    app = {"detection_type": "app", "entity_name": "mailer"}
    detections = table(
        DETECTIONS,
        *[{"store_id": "twice", **app}] * 2,
        {"store_id": "moved on", "snapshot_date": days_ago(1), **app},
        {"store_id": "moved on", "detection_type": "technology"},
    )
    result_df = stacks.store_tech_stack(
        table(STORES, *make_active_stores("twice", "moved on", "new")), detections
    )
    assert rows(result_df, "domain", "apps", "app_count") == [
        ("moved on", (), 0),
        ("new", (), 0),
        ("twice", ("mailer",), 2),
    ]


def test_cadence_uses_30_day_change_count_unless_store_is_watched(table):
    ages = {
        "busy": [0, 7, 8],
        "quiet": [31, 31, 31],
        "steady": [31, 30, -1],
        "watched": [],
    }
    change_rows = [
        {"store_id": name, "change_date": days_ago(age)}
        for name in ages
        for age in ages[name]
    ]
    watched = table(
        WATCHED_STORES,
        *make_active_stores("watched"),
        {"store_id": "quiet", "is_active": False},
    )
    result_df = changes.store_change_velocity(
        table(STORES, *make_active_stores(*ages)),
        table(CHANGES, *change_rows),
        watched,
        table(FETCH_STATE),
        TODAY,
    )
    assert rows(
        result_df, "domain", "change_count_30d", "change_count_7d", "refresh_cadence"
    ) == [
        ("busy", 3, 2, "daily"),
        ("quiet", 0, 0, "monthly"),
        ("steady", 2, 1, "weekly"),
        ("watched", 0, 0, "daily"),
    ]


def test_catalog_medians_are_exact_at_any_size(table):
    rng = random.Random(9)
    sizes = [
        *range(1, 40),
        *range(TIGHT_BOUNDS_ROWS - 3, TIGHT_BOUNDS_ROWS + 3),
        30_000,
    ]
    prices = {str(size): [rng.uniform(0, 100) for _ in range(size)] for size in sizes}
    product_rows = [
        {"store_id": store, "product_id": str(index), "price_min": price}
        for store in prices
        for index, price in enumerate(prices[store])
    ]
    summaries = catalog_summaries(table(schemas.PRODUCTS, *product_rows).repartition(8))
    medians = dict(rows(summaries, "store_id", "price_median"))
    assert medians == {store: statistics.median(prices[store]) for store in prices}


def test_ships_to_uk_flag_does_not_match_other_countries(table):
    snapshots_df = table(
        SNAPSHOTS,
        {"domain": "a", "ships_to_uk": True},
        {"domain": "b", "ships_to_countries": ["FR"]},
    )
    assert values(
        snapshots.find_stores_shipping_to(snapshots_df, ["FR", "France"]), "domain"
    ) == ["b"]
    assert values(
        snapshots.find_stores_shipping_to(snapshots_df, ["UK"]), "domain"
    ) == ["a"]


def test_detection_uses_script_patterns_from_active_definitions(spark, table):
    pixels = table(
        schemas.PIXEL_DEFINITIONS,
        {
            "pixel_id": "on",
            "is_active": True,
            "script_patterns": ["Count.example/", "", None],
        },
        {"pixel_id": "off", "is_active": False, "script_patterns": [".js"]},
    )
    apps = table(
        schemas.APP_DEFINITIONS,
        {"app_id": "a", "is_active": True, "script_patterns": ["?"]},
    )
    scripts = [
        ["//count.example/1.js", "//COUNT.example/2.js"],
        ["x" * 50_000 + "?"],
        [],
    ]
    pages = spark.createDataFrame(
        [("d", urls) for urls in scripts * 2],
        "domain string, script_urls array<string>",
    )
    result_df = tool_scripts.detect_tools_on_pages(
        pages, tool_scripts.get_defined_patterns(pixels, apps)
    )
    assert rows(result_df) == [("d", "a", 2), ("d", "on", 2)]
