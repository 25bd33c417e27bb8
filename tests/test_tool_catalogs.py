"""Test tool detection with small and large catalogs. All tools, sites and cookies are fictional."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storescan.operators.anchors import required_literals
from storescan.operators.tool_evidence import (
    Tool,
    build_catalog_from_tools,
    extract_tool_evidence,
)
from storescan.sources.schemas import RECORDS
from tests.building import make_page, make_records
from tests.comparing import get_final_plan, rows

REGEX_ATOMS = st.sampled_from(
    ["a", "b", "B", r"\.", r"\|", ".", r"\w", "[a|(]", "[^]a]", "é", r"\\"]
)
REGEXES = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=5).map("".join),
        st.lists(inner, min_size=2, max_size=3).map("|".join),
        st.tuples(
            REGEX_ATOMS | inner.map("({})".format),
            st.sampled_from(["", *"*+?", "{0,2}"]),
        ).map("".join),
    ),
    max_leaves=10,
)


@settings(deadline=None)
@given(st.data(), REGEXES)
def test_every_match_contains_a_required_literal(data, expression):
    text = data.draw(
        st.from_regex(re.compile(expression), fullmatch=True, alphabet="abB.|(é\\")
    )
    assert any(literal in text.lower() for literal in required_literals(expression))


@pytest.mark.parametrize(
    ("expression", "literals"),
    [
        (r"^Server: webd/\d+", ["server: webd/"]),
        (r"moths?\.(push|track)\(|lantern", ["lantern", "moth"]),
        (r"\p{Lu}+-pixel", ["-pixel"]),
        (r"\d{4}", [""]),
        (r"(?x) m o t h", [""]),
        (r"\x41BC", [""]),
        ("[a[b]cdef]", [""]),
    ],
)
def test_selects_longest_required_literal(expression, literals):
    assert required_literals(expression) == literals


def test_query_plan_size_does_not_grow_with_catalog_size(spark, table):
    generated_tools = [
        Tool(
            f"t{n}",
            [f"^x-tool-{n}:"],
            [rf"tool{n}\("],
            [f"/{n}.tools.example/"],
            r"id=(\w+)",
        )
        for n in range(20_000)
    ]
    edge_cases = [
        Tool(
            "no literal", inline_patterns=[r"^\d+$", "^$"], identifier_pattern=r"(\d)"
        ),
        Tool("either", ["via: x|relay|^ET"]),
        Tool("jar", cookie_patterns=["^_jar$"], window_patterns=[r"window\.jar\b"]),
    ]
    inline = [
        "TOOL19999(id=A); tool19999(id=B)",
        "tool7 (id=C)",
        "42",
        "window.jar = 1",
    ]
    scripts = [{"url": "//12345.tools.example/?id=D"}, {"url": "//7xtools.example/"}]
    bodies = [
        make_page(
            "a.example",
            {"X-Tool-7": "id=E", "ETag": "relay"},
            {"Head": {"Inline": inline}},
        ),
        make_page(
            "a.example/2", [["set-cookie", "_jar=1"]], {"Head": {"Inline": [""]}}
        ),
        make_page("b.example", {"Set-Cookie": "other=_jar"}, {"Scripts": scripts}),
    ]
    records = table(RECORDS, *make_records("f", *bodies))
    small_catalog_evidence, large_catalog_evidence = (
        extract_tool_evidence(
            records,
            build_catalog_from_tools(spark, generated_tools[:count] + edge_cases),
        )
        for count in (8, None)
    )
    assert len(get_final_plan(large_catalog_evidence)) < 1.1 * len(
        get_final_plan(small_catalog_evidence)
    )
    assert rows(large_catalog_evidence) == [
        ("a.example", "either", "header", 1, ()),
        ("a.example", "jar", "cookie", 1, ()),
        ("a.example", "jar", "window_object", 1, ()),
        ("a.example", "no literal", "inline_script", 2, ("4",)),
        ("a.example", "t19999", "inline_script", 1, ("A",)),
        ("a.example", "t7", "header", 1, ("E",)),
        ("b.example", "t12345", "script_src", 1, ("D",)),
    ]
