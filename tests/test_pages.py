import json

from storescan.operators.detection import detect_page_hits
from storescan.operators.pages import (
    extract_header_lines,
    parse_page_records,
    with_parsed_page,
)
from storescan.queries import crawl
from storescan.queries.shared_sql import PAGES
from storescan.sources.schemas import RECORDS
from tests.building import PLATFORM_HEADER, make_page, make_records
from tests.comparing import rows, run_sql, values

URL = "https://alpha.example/"


def test_pages_match_reference_sql_ignoring_json_formatting(spark, data_dir):
    def parse_json_columns(result) -> list[tuple]:
        return [
            (*r[:-2], *(text and json.loads(text) for text in r[-2:]))
            for r in rows(result)
        ]

    expected = parse_json_columns(run_sql(data_dir, f"SELECT * FROM {PAGES}"))
    assert expected
    assert parse_json_columns(crawl.page_records(spark, data_dir)) == expected


def test_parses_only_bodies_that_are_single_valid_json_objects(table):
    valid_body = make_page(URL)
    # These bodies are intentionally malformed.
    malformed = [None, "", "text", "7", "{'a': 1}"]
    malformed += [
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body + "}",
        valid_body + " {}",
    ]
    malformed += [
        valid_body + ',"end of document",{}',
        valid_body + "],[{}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    records_df = table(
        RECORDS,
        *make_records("f", valid_body, f"\u2003{valid_body}\r\n", "{}", *malformed),
    )
    assert values(parse_page_records(records_df), "record_no") == [0, 1, 2]


def test_detects_valid_pages_exceeding_default_parser_limits(table):
    oversized_fields = [
        f'"{"k" * 60_000}": 1',
        f'"deep": {"[" * 1100}{"]" * 1100}',
        f'"number": {"7" * 1200}',
        f'"text": "{"t" * 21_000_000}"',
    ]
    bodies = [
        f"{{{field}, {make_page(URL, PLATFORM_HEADER)[1:]}"
        for field in oversized_fields
    ]
    bodies.append(make_page(URL, html={"Head": {"k" * 60_000 + " Vendrel.shop": 1}}))
    # These two bodies are intentionally malformed.
    malformed = [
        bodies[0].replace('k"', '\\k"'),
        bodies[1].replace("[" * 1100, "[" * 100_000),
    ]
    hits_df = detect_page_hits(
        table(RECORDS, *make_records("f", *bodies, *malformed)).repartition(2)
    )
    assert rows(hits_df, "record_no", "method") == list(
        enumerate(["header"] * 4 + ["inline_js"])
    )


def test_detects_deeply_nested_page_and_preserves_head_json(table):
    deep_json = '{"a\\"]":[' * 50_000 + '"\\u0056endrel.shop ]}",1.5' + "]}" * 50_000
    wide_json = (
        "[" * 490 + ",".join(["[" * 12 + "]" * 12, "{}", '"["'] * 2000) + "]" * 490
    )
    head = f'{{"Deep":{deep_json},"Links":[{{"url":"/a"}},{deep_json}],"Wide":{wide_json}}}'
    body = make_page(URL, html={"Head": "?"}).replace('"?"', head)
    # These bodies are intentionally malformed, either at the deepest nesting level or at the end.
    malformed = [
        body.replace("1.5", bad_token)
        for bad_token in ("1.5,", "01", "[}", "'a'", '"\x01"')
    ]
    records_df = table(
        RECORDS, *make_records("f", body, *malformed, body + "}", body + ",{}")
    )
    actual = rows(
        parse_page_records(records_df),
        "record_no",
        "page_uri",
        "link_urls",
        "head_json",
    )
    assert actual == [(0, URL, ("/a",), head.replace("\\u0056", "V"))]
    assert rows(detect_page_hits(records_df), "record_no", "method") == [
        (0, "inline_js")
    ]


def test_preserves_long_json_keys(table):
    key = 'k"é\\/' * 12_000
    headers = {key: "value", "Server": "a"}
    head = {key: {key + "2": [key]}, "Title": "t"}
    records_df = table(
        RECORDS, *make_records("f", make_page(URL, headers, {"Head": head}))
    )
    (json_strings,) = rows(parse_page_records(records_df), "headers_json", "head_json")
    assert list(map(json.loads, json_strings)) == [headers, head]
    (lines,) = with_parsed_page(records_df).select(extract_header_lines()).first()
    assert sorted(lines) == ["Server: a", f"{key}: value"]


def test_ignores_non_page_record_types(table):
    non_page_records = [
        {"rec_type": rec_type, "body": make_page(URL)}
        for rec_type in ("Metadata", "warcinfo", None)
    ]
    assert parse_page_records(table(RECORDS, *non_page_records)).isEmpty()


def test_treats_fields_with_wrong_type_as_missing(table):
    html = {
        "Head": '{"Title": "text"}',
        "Scripts": [{"url": 5, "src": "5"}, {"url": {}}, 3, None],
    }
    pages_df = parse_page_records(
        table(RECORDS, *make_records("f", make_page(12.5, '["text"]', html)))
    )
    assert rows(pages_df) == [("f", 0, "", ("5",), (), (), None, None)]


def test_falls_back_to_top_level_links_only_when_head_links_have_no_elements(table):
    head_link_cases = [
        [],
        None,
        "text",
        [None],
        [{"href": "/own"}, {"url": "", "href": "/own"}],
    ]
    bodies = [
        make_page(URL, html={"Head": {"Links": links}, "Links": [{"url": "/b"}]})
        for links in head_link_cases
    ]
    actual = rows(
        parse_page_records(table(RECORDS, *make_records("f", *bodies))),
        "record_no",
        "link_urls",
    )
    assert [links for _, links in actual] == [
        ("/b",),
        ("/b",),
        ("/b",),
        (),
        ("/own", "/own"),
    ]


def test_parses_page_with_duplicate_json_keys(table):
    body = make_page(URL, {"Vary": "a", "Other": "b"}).replace("Other", "Vary")
    (headers,) = values(
        parse_page_records(table(RECORDS, *make_records("f", body))), "headers_json"
    )
    assert json.loads(headers) == {"Vary": "b"}
