import pytest
from hypothesis import given
from hypothesis import strategies as st

from storescan.llm import url_rules
from storescan.llm.queries import URL_RULES, url_verdicts
from storescan.llm.queries_sql import URL_VERDICTS_SQL
from storescan.llm.url_rules import ALLOW, BLOCK, UrlRule, UrlTrie, apply_url_rules
from tests.comparing import assert_matches_sql
from tests.llm.corpus import make_df, get_executed_plan, with_conflicting_columns

HOSTS = st.text("ab.", max_size=4)
PATHS = st.text("xy/", max_size=4)
RULES = st.lists(
    st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), max_size=40
)


@given(RULES, HOSTS, PATHS)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    expected = max(
        matching_rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        default=None,
    )
    assert UrlTrie.of(rules).best_rule(host, path) == expected


def test_sample_matches_sql_without_reading_html_or_shuffling(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, sample_dir, URL_VERDICTS_SQL)
    assert "html" not in get_executed_plan(
        verdicts_df
    ) and "Exchange" not in get_executed_plan(verdicts_df)


def test_edge_case_urls(spark):
    deep_path = "/en" + "/x" * 100_000
    expected = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://É.EXAMPLE.Net/en/a#b": (
            "É.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/?u=http://a.org/fr/": (
            "example.net",
            "/EN/",
            "net/",
            BLOCK,
        ),
        f"x://example.net{deep_path}": (
            "example.net",
            deep_path,
            "example.net/en/",
            ALLOW,
        ),
    }
    pages_df = make_df(spark, "url string", [(url,) for url in expected] * 2)
    actual = apply_url_rules(
        with_conflicting_columns(pages_df, "host", "ruling"), URL_RULES
    ).collect()
    assert [row[-4:] for row in actual] == list(expected.values()) * 2


def test_empty_input_and_empty_rules(spark):
    assert apply_url_rules(make_df(spark, "url string", []), URL_RULES).isEmpty()
    assert (
        apply_url_rules(make_df(spark, "url string", [("a://b/",)]), [], BLOCK)
        .first()
        .verdict
        == BLOCK
    )


def test_rejects_trie_too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(url_rules, "MAX_TRIE_NODES", 10)
    with pytest.raises(ValueError, match="trie nodes"):
        UrlTrie.of(URL_RULES)
