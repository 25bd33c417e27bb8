"""All keys, tokens and passwords here are made up for the tests."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storescan.llm.automaton import compile_automaton
from storescan.llm.queries import document_secrets, read_table
from storescan.llm.secret_scan import (
    DEFAULT_RULES,
    SecretScanner,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from tests.llm.corpus import get_executed_plan, prose, with_conflicting_columns

# Maps each basic secret kind to its regex and the minimum length of its capture group.
BASIC_RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
REGEXES = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", "(?i:B)", r"\x63", "()"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=3).map("".join),
        st.lists(inner, min_size=2, max_size=3).map("|".join),
        st.builds(
            "({}){}".format, inner, st.sampled_from([*"*+?", "{2}", "{1,2}", "{2,}"])
        ),
    ),
    max_leaves=6,
)


def basic_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in BASIC_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, derandomize=True)
@given(st.lists(REGEXES, min_size=1, max_size=2), st.text("abc", max_size=7))
def test_automaton_matches_python_regex(patterns, text):
    forward_dfa = compile_automaton(patterns)
    reverse_dfa = compile_automaton(patterns, searching=True, backwards=True)
    ends = forward_dfa.accepts[forward_dfa.run(text.encode())]
    starts = reverse_dfa.accepts[reverse_dfa.run(text.encode()[::-1])][::-1]
    for i in range(len(text)):
        assert list(ends[i]) == [bool(re.fullmatch(p, text[: i + 1])) for p in patterns]
        assert list(starts[i]) == [bool(re.match(p, text[i:])) for p in patterns]


def test_automaton_is_minimal():
    equivalent_patterns = ["(a|b)*abb", "[ab]*(a*b*)*abb|abb|[ab]+ab{2}"]
    assert [
        len(compile_automaton([pattern]).table) for pattern in equivalent_patterns
    ] == [5, 5]


def test_automaton_state_propagates_across_lanes():
    dfa = compile_automaton(["(aaa)*"])
    assert list(dfa.accepts[dfa.run(b"a" * 3000), 0]) == [False, False, True] * 1000


@pytest.mark.parametrize(
    "pattern", ["^a", r"a\b", r"(a)\1", "a+?", "(?=a)b", "é", "a*"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", pattern)])


def test_dense_near_misses_match_reference_spans():
    parts = [
        *"token SeCrEt api_key apikey paſſwd AKIA ABC123 0123456789abcdef f é 😀".split()
    ]
    parts += [*"=:=\"' \n-", " " * 300]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(3000)]
    texts += [
        "token=secret: swallowed1",
        "token==1234567",
        "a" * 31,
        "a",
        "token=",
        "12345678",
    ]
    actual = SecretScanner(DEFAULT_RULES).scan([text.encode() for text in texts])
    assert actual == list(map(basic_spans, texts))
    assert {span.kind for spans in actual for span in spans} == set(BASIC_RULES)


def test_detects_and_masks_additional_secret_kinds(documents):
    key = "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----"
    secrets = {
        "github": "ghp_" + "x" * 36,
        "gitlab": "glpat-" + "x" * 20,
        "slack": "xoxb-" + "x" * 24,
        "stripe": "sk_test_" + "x" * 24,
        "google": "AIza" + "x" * 35,
        "web_token": "eyJx.eyJy.z",
        "bearer": "Authorization: Bearer " + "x" * 16,
        "basic": "Authorization: Basic " + "x" * 16,
        "url_password": "://me:made-up@",
        "private_key": key,
    }
    docs_df = documents(*(f"ü ({secret}) ghp_short" for secret in secrets.values()))
    expected = [[(kind, 3, 3 + len(secret))] for kind, secret in secrets.items()]
    assert [row.secrets for row in find_secrets(docs_df).collect()] == expected
    overlapping_df = documents(f"é token={'a' * 32}.x é {key}", None, "")
    expected_masked = [f"é {'*' * 40} é {'*' * len(key)}", None, ""]
    assert [
        row.text for row in mask_secrets(overlapping_df).collect()
    ] == expected_masked


@pytest.mark.parametrize(
    "line_break", ["\n", "\r\n", "\n    ", "\\n", " ", '\\n" +\n  "']
)
@pytest.mark.parametrize(
    "headers", [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: DES-CBC,0F", ""]]
)
def test_detects_full_private_key_regardless_of_formatting(line_break, headers):
    lines = [
        "-----BEGIN PRIVATE KEY-----",
        *headers,
        "TUFE",
        "R+/=",
        "-----END PRIVATE KEY-----",
    ]
    key = line_break.join(lines)
    text = f"one {key} and {key} two"
    (spans,) = SecretScanner(DEFAULT_RULES[-1:]).scan([text.encode()])
    assert [text[span.start : span.stop] for span in spans] == [key, key]


def test_detects_truncated_key_and_url_password_without_username():
    secrets = [
        f"-----BEGIN PRIVATE KEY-----{sep}TUFE{sep}RSBV" for sep in ("\\n", "\n  ")
    ]
    secrets.append("://:made-up@")
    actual = SecretScanner(DEFAULT_RULES).scan(
        [f"{secret}, and so on.".encode() for secret in secrets]
    )
    assert [[span[1:] for span in spans] for spans in actual] == [
        [(0, len(s))] for s in secrets
    ]


def test_edge_case_rows(documents):
    long_text = f"{prose('long', 200_000, 'ru')} token{' ' * 100_000}={'f' * 1_000_000}"
    texts = [None, "", long_text, *["AKIA" + "X" * 12] * 2]
    secrets_df = find_secrets(with_conflicting_columns(documents(*texts), "secrets"))
    assert [row.secrets for row in secrets_df.collect()] == list(
        map(basic_spans, texts)
    )
    assert "Exchange" not in get_executed_plan(secrets_df)
    assert find_secrets(documents()).isEmpty()
    assert find_secrets(documents(texts[-1]), rules=[]).first().secrets == []


def test_sample_matches_reference_spans(spark, sample_dir):
    texts = dict(read_table(spark, sample_dir).select("doc_id", "text").collect())
    report_df = document_secrets(spark, sample_dir)
    assert get_executed_plan(report_df).count("MapInArrow") == 1
    for doc_id, *counts, digest, serialized_spans in report_df.collect():
        spans = basic_spans(texts.pop(doc_id))
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in BASIC_RULES
        ]
        assert serialized_spans == ",".join(":".join(map(str, span)) for span in spans)
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()
    assert not texts
