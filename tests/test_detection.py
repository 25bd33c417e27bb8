from dataclasses import replace

import pytest

from storescan.operators.detection import get_first_detections, detect_page_hits
from storescan.signatures import DEFAULT_PLATFORM, Platform, Rule
from storescan.sources.schemas import RECORDS
from tests.building import (
    PLATFORM_HEADER,
    PLATFORM_LINK,
    PLATFORM_SCRIPT,
    make_page,
    make_records,
)
from tests.comparing import rows, values

URL = "https://www.alpha.example/p/1"

# (headers, HTML metadata, expected method in full mode, expected method in script-only mode)
CASES = [
    (PLATFORM_HEADER, {}, "header", None),
    ([["x-vendrel-stage", "p"]], {}, "header", None),
    ({"Vary": "X-Vendrel-Stage"}, {}, "header", None),
    (
        {},
        {"Head": {"Scripts": [{"url": "//CDN.Vendrel.Example/a"}]}},
        "script_src",
        "script_src",
    ),
    (
        {},
        {"Scripts": [{"url": "", "src": "/vendrelcloud/a.js"}]},
        "script_src",
        "script_src",
    ),
    (
        {},
        {"Scripts": [{"src": "//i.vendrel.example/s/files/a"}]},
        "script_src",
        "script_src",
    ),
    ({}, {"Head": {"Scripts": []}, **PLATFORM_SCRIPT}, "script_src", "script_src"),
    ({}, {"Head": {"Scripts": [{"url": "/a.js"}]}, **PLATFORM_SCRIPT}, None, None),
    ({}, {"Scripts": [{"url": "https://cdn-vendrel.example/"}]}, None, None),
    ({}, {"Head": {"Metas": [{"content": "Vendrel"}]}}, None, None),
    ({}, {"Head": {"Metas": [{"content": "content='Vendrel\""}]}}, "meta_tag", None),
    ({}, PLATFORM_LINK, "platform_link", None),
    ({}, {"Links": [{"url": "https://myvendrel.example/"}]}, None, None),
    ({}, {"Head": {"Title": "vendrel.shopping tips"}}, "inline_js", None),
    ({}, {"Head": {"Vendrel.shop": True}}, "inline_js", None),
    ({}, {"Head": {"Title": "Vendrel.\N{LATIN SMALL LETTER LONG S}hop"}}, None, None),
    (PLATFORM_HEADER, PLATFORM_SCRIPT, "header", "script_src"),
    ({}, {"Head": {"Title": "Vendrel.shop"}, **PLATFORM_LINK}, "platform_link", None),
    (
        {},
        {"Head": {"Title": "Vendrel.shop", "Metas": [{"content": None}, 4]}},
        "inline_js",
        None,
    ),
]


def methods(table, bodies, platform=DEFAULT_PLATFORM) -> list[str | None]:
    hits_df = detect_page_hits(table(RECORDS, *make_records("f", *bodies)), platform)
    method_by_record = dict(rows(hits_df, "record_no", "method"))
    return [method_by_record.get(record_no) for record_no in range(len(bodies))]


@pytest.mark.parametrize(
    ("mode", "column"), [("full", 2), ("anything", 2), ("script_only", 3)]
)
def test_first_matching_rule_sets_detection_method(table, mode, column):
    bodies = [make_page(URL, headers, html) for headers, html, *_ in CASES]
    expected = [case[column] for case in CASES]
    assert methods(table, bodies, DEFAULT_PLATFORM.in_mode(mode)) == expected


def test_detects_unicode_escaped_signatures(table):
    body = make_page(URL, html=PLATFORM_SCRIPT)
    escaped_bodies = [
        body.replace("vendrel", variant)
        for variant in ("v\\u0065ndrel", "ve\\u004Edrel")
    ]
    assert (
        methods(table, [*escaped_bodies, body.replace(".", "\\u002e")])
        == ["script_src"] * 3
    )


def test_detects_signature_at_end_of_long_page(table):
    links = [{"url": f"/page/{i}"} for i in range(20_000)] + PLATFORM_LINK["Links"]
    assert methods(table, [make_page(URL, html={"Links": links})]) == ["platform_link"]


def test_ignores_pages_without_store_domain(table):
    urls = [None, "http://localhost/", "https://alpha.myvendrel.example/"]
    assert (
        methods(table, [make_page(url, PLATFORM_HEADER) for url in urls]) == [None] * 3
    )


def test_signatures_are_platform_specific(table):
    bodies = [
        make_page(URL, PLATFORM_HEADER),
        make_page(URL, {"X-Cartwheel-Stage": "p"}),
    ]
    assert methods(table, bodies, Platform.from_domain("Cartwheel.test")) == [
        None,
        "header",
    ]


def test_rules_can_be_overridden(table):
    platform = replace(
        DEFAULT_PLATFORM, rules=(Rule("generator", "meta_contents", "^vendrel$"),)
    )
    body = make_page(URL, PLATFORM_HEADER, {"Metas": [{"content": "Vendrel"}]})
    assert methods(table, [body], platform) == ["generator"]


def test_first_detection_is_chosen_by_archive_order_then_rule_priority(spark):
    manifest_hits = [
        ("a", "d", "header"),
        ("b", "d", "inline_js"),
        ("b", "d", "meta_tag"),
    ]
    hits_df = spark.createDataFrame(
        [*manifest_hits, ("unlisted", "e", "header")],
        "file_path string, domain string, method string",
    )
    files_df = spark.createDataFrame(
        [("crawl", 0, "b"), ("crawl", 1, "a"), ("crawl", 2, "b")],
        "crawl_id string, file_ord bigint, file_path string",
    )
    assert values(get_first_detections(hits_df, files_df), "discovery_method") == [
        "meta_tag"
    ]
