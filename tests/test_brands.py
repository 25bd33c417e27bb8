"""Tests for brand extraction on hand-computed cases. All sites, names and slogans are fictional."""

import pytest

from storescan.plans import derive
from storescan.queries import crawl, crawl_sql
from storescan.sources import schemas
from storescan.sources.trial import TrialWarehouse
from tests import awkward
from tests.building import (
    PLATFORM_HEADER,
    NOW,
    days_ago,
    make_page,
    make_records,
    write_parquet,
)
from tests.comparing import assert_matches_sql, rows


def make_shop_page(
    url: str, title: object = None, links: list | None = None, **head: object
) -> str:
    return make_page(
        url, PLATFORM_HEADER, {"Head": {"Title": title, **head}, "Links": links}
    )


def make_image_tag(url: str, alt: str = "") -> dict:
    return {"path": "IMG@/src", "url": url, "alt": alt}


def make_meta_tag(name: str, content: object) -> dict:
    return {"property" if ":" in name else "name": name, "content": content}


ICON_LINK = {"rel": "Shortcut Icon", "url": "//cdn.example/a.ico"}
OPEN_GRAPH_TAGS = [
    make_meta_tag("og:site_name", "Cedar"),
    make_meta_tag("og:logo", "data:,x"),
]
BODIES = [
    make_shop_page(
        "www.a.example?x=/1",
        "Alder – Oak | Ash",
        Metas=[make_meta_tag("Description", " Wood ")],
    ),
    make_shop_page(
        "a.example/p/1",
        "Bowl | Alder",
        [make_image_tag("/m.png", "Logo"), *[make_image_tag("b-logo.png")] * 3],
    ),
    make_shop_page(
        "a.example/p/2",
        "Cup | Alder",
        [make_image_tag("/m.png", "Logo")],
        Link=[ICON_LINK, 7, None],
    ),
    make_shop_page(
        "a.example/p/3", "Alder", Metas=[make_meta_tag("description", "A cup")] * 2
    ),
    make_shop_page(
        "b.example/x/1",
        "Birch - Hats",
        [make_image_tag("i/logo.svg"), {"url": "/logout"}],
    ),
    make_shop_page(
        "b.example/x/2", "Birch - T-shirts", Metas=[make_meta_tag("og:site_name", " ")]
    ),
    make_shop_page("c.example", "Home", Metas=OPEN_GRAPH_TAGS),
    make_shop_page(
        "c.example/2",
        "Home",
        [make_image_tag("/logo.png")],
        Metas=[make_meta_tag("og:site_name", 5)],
    ),
    make_shop_page("bare.example", ["not a title"], Metas="not a list"),
    make_page("no-store.example", None, {"Head": {"Title": "Elm"}}),
]
SNAPSHOT_ROWS = [
    {
        "domain": "a.example",
        "meta_description": "Fetched",
        "screenshot_gcs_path": "a.png",
    },
    {"domain": "WWW.b.example", "snapshot_date": days_ago(9), "store_country": "SE"},
    {
        "domain": "b.example",
        "snapshot_date": days_ago(9),
        "meta_description": "Old hats",
    },
    {"domain": "b.example", "snapshot_date": days_ago(2), "meta_description": "Hats"},
    {"domain": "b.example", "meta_description": " "},
    {"domain": "uncrawled.example", "store_country": "NO"},
]


@pytest.fixture(scope="module")
def sites(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("brands")
    awkward.write_tables(data_dir, size=0)
    write_parquet(
        data_dir / "wat_records.parquet", schemas.RECORDS, make_records("f", *BODIES)
    )
    write_parquet(
        data_dir / "store_snapshots.parquet", schemas.SNAPSHOTS, SNAPSHOT_ROWS
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def brands(spark, sites):
    return crawl.store_brands(spark, sites).toArrow()


def test_declared_site_name_takes_precedence_over_recurring_title_segment(brands):
    assert rows(brands, "domain", "store_name", "tagline") == [
        ("a.example", "Alder", "Oak - Ash"),
        ("b.example", "Birch", None),
        ("bare.example", None, None),
        ("c.example", "Cedar", "Home"),
    ]


def test_selects_logo_on_most_pages_and_resolves_relative_urls(brands):
    assert rows(brands, "domain", "logo_url", "favicon_url") == [
        ("a.example", "https://a.example/m.png", "https://cdn.example/a.ico"),
        ("b.example", "https://b.example/x/i/logo.svg", None),
        ("bare.example", None, None),
        ("c.example", "data:,x", None),
    ]


def test_missing_fields_fall_back_to_latest_non_blank_snapshot_value(brands):
    assert rows(
        brands, "domain", "brand_description", "country", "screenshot_desktop_url"
    )[:2] == [
        ("a.example", "Wood", None, "a.png"),
        ("b.example", "Hats", "SE", None),
    ]


def test_brands_match_sql(brands, sites):
    assert_matches_sql(brands, sites, crawl_sql.STORE_BRANDS)


def test_business_info_includes_brand_columns(spark, sites, brands):
    dry_run_warehouse = TrialWarehouse(spark, sites)
    derive.record_business_info(dry_run_warehouse, run_time=NOW)
    assert rows(
        dry_run_warehouse.read(schemas.BUSINESS_INFO), *brands.column_names
    ) == rows(brands)
