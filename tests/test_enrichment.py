"""Tests for categories, price buckets, business info and tool evidence, using hand-computed cases.

All sites, addresses and numbers are fictional.
"""

import math

from storescan.operators.products import catalog_summaries, roll_up_store_categories
from storescan.operators.tool_evidence import (
    build_catalog_from_definitions,
    extract_tool_evidence,
)
from storescan.plans import derive
from storescan.sources import schemas
from storescan.sources.trial import TrialWarehouse
from tests.building import (
    PLATFORM_HEADER,
    NOW,
    TODAY,
    days_ago,
    make_page,
    make_records,
)
from tests.comparing import rows


def test_category_rollup_uses_latest_snapshot(table):
    product_types = [
        ("1", "Home>Lamps"),
        ("1", " home > > Desks"),
        ("2", "HOME > lamps"),
        ("3", "Art"),
    ]
    current_rows = [
        {"product_id": n, "product_type": product_type}
        for n, product_type in [*product_types, ("4", None)]
    ]
    stale_row = {
        "product_id": "5",
        "product_type": "Toys",
        "snapshot_date": days_ago(1),
    }
    assert rows(
        roll_up_store_categories(
            table(schemas.PRODUCTS, *current_rows, stale_row)
        ).drop("store_id")
    ) == [
        ("art", 1, 1, 0.25, False),
        ("home", 1, 2, 0.5, True),
        ("home > desks", 2, 1, 0.25, False),
        ("home > lamps", 2, 2, 0.5, True),
    ]


def test_price_on_boundary_falls_in_upper_bucket(table):
    prices = [(-1.0, "USD"), (10.0, "EUR"), (19.9, ""), (30.0, ""), (math.nan, None)]
    product_rows = [
        {"product_id": str(n), "price_min": price, "currency": currency}
        for n, (price, currency) in enumerate(prices)
    ]
    summaries_df = catalog_summaries(
        table(schemas.PRODUCTS, *product_rows, product_rows[0]), [10, 20, 30]
    )
    expected_buckets = ((None, 10.0, 1), (10.0, 20.0, 2), (30.0, None, 1))
    assert rows(summaries_df, "currency", "price_buckets") == [
        ("EUR", expected_buckets)
    ]


def test_business_info_picks_profile_linked_from_most_pages_and_is_idempotent(
    warehouse, table
):
    def make_page_with_links(page_url: str, headers: dict | None, *links: str) -> str:
        return make_page(
            page_url, headers, {"Links": [{"url": link} for link in links]}
        )

    footer_url = "https://m.Instagram.com/@Our.Shop/?hl=en"
    guest_url = "https://instagram.com/guest"
    bodies = [
        make_page_with_links(
            "a.example",
            PLATFORM_HEADER,
            footer_url,
            guest_url,
            guest_url,
            guest_url,
            "MAILTO:Hi@A.example?subject=x",
        ),
        make_page_with_links(
            "a.example/2",
            None,
            footer_url,
            "https://www.a.example/Blogs/news",
            "tel:",
            "tel:555",
        ),
        make_page_with_links(
            "a.example/3",
            None,
            "https://b.example/pages/about",
            "https://nottiktok.com/x",
        ),
        make_page_with_links("no-store.example", None, footer_url),
        make_page_with_links("bare.example", PLATFORM_HEADER),
    ]
    warehouse.table(schemas.RECORDS).append(
        table(schemas.RECORDS, *make_records("f", *bodies))
    )
    for _ in range(2):
        derive.record_business_info(warehouse, run_time=NOW)
    columns = """domain snapshot_date instagram_url instagram_handle tiktok_url blog_url
        about_page_url email_addresses phone_numbers""".split()
    blog_url = "https://www.a.example/Blogs/news"
    assert rows(warehouse.read(schemas.BUSINESS_INFO), *columns) == [
        (
            "a.example",
            TODAY,
            footer_url,
            "our.shop",
            None,
            blog_url,
            None,
            ("hi@a.example",),
            ("555",),
        ),
        ("bare.example", TODAY, None, None, None, None, None, (), ()),
    ]


def test_detects_defined_tools_and_extracts_identifiers(table):
    pixel_definition = {
        "pixel_id": "moth",
        "inline_patterns": [r"moth\("],
        "script_patterns": ["moth.example/", "", None],
        "identifier_pattern": r"(M-\d+)",
        "is_active": True,
    }
    app_definitions = [
        {
            "app_id": app_id,
            "header_patterns": ["^via: relay"],
            "is_active": app_id == "relay",
        }
        for app_id in ("relay", "retired")
    ]
    tool_catalog = build_catalog_from_definitions(
        table(schemas.PIXEL_DEFINITIONS, pixel_definition),
        table(schemas.APP_DEFINITIONS, *app_definitions),
    )
    inline_scripts = ["MOTH('m-2', 'M-3')", "moth('M-1')", "moth()", "M-4", 7, None]
    scripts = [{"url": "//mothXexample/M-5"}, {"url": "//Moth.example/a.js"}]
    bodies = [
        make_page(
            "a.example",
            {"Via": "Relay 1", "X": 1},
            {"Head": {"Inline": inline_scripts}},
        ),
        make_page(
            "a.example/2",
            [["via", "relay"], ["via"], "via: relay"],
            {"Scripts": scripts},
        ),
        make_page("b.example", {"Via": ["relay"]}, {"Head": {"Inline": "moth()"}}),
        "{not json",
    ]
    assert rows(
        extract_tool_evidence(
            table(schemas.RECORDS, *make_records("f", *bodies)), tool_catalog
        )
    ) == [
        ("a.example", "moth", "inline_script", 1, ("M-1", "m-2")),
        ("a.example", "moth", "script_src", 1, ()),
        ("a.example", "relay", "header", 2, ()),
    ]


def test_incremental_change_log_rebuild_matches_full_rebuild(spark, awkward_dir):
    dry_run_warehouse = TrialWarehouse(spark, awkward_dir)
    derive.log_product_changes(dry_run_warehouse)
    full_log = rows(dry_run_warehouse.read(schemas.PRODUCT_CHANGE_LOG))
    derive.log_product_changes(dry_run_warehouse, since=max(row[1] for row in full_log))
    assert rows(dry_run_warehouse.read(schemas.PRODUCT_CHANGE_LOG)) == full_log
