import re

from hypothesis import given, settings
from hypothesis import strategies as st

from storescan.functions.domains import canonical_domain, store_id_of, url_domain
from storescan.functions.text import strip, words
from storescan.signatures import Platform

URL_TO_DOMAIN = {
    "https://WWW.Alpha.Example:8443/x": "alpha.example",
    "alpha.example/x": "alpha.example",
    "alpha.example:8080/x": "alpha.example",
    "alpha.example?x=1": "alpha.example",
    "\u2003 svn+ssh:// alpha.example.\t#top": "alpha.example",
    "https://alpha.example../": "alpha.example",
    "https://shop.alpha.example/": "shop.alpha.example",
    "https://www.www.alpha.example/": "www.alpha.example",
    "https://a_b.example/a b": "a_b.example",
    "https://MÜNCHEN.example/": "münchen.example",
    "http://192.0.2.1/": "192.0.2.1",
    "https://guest@alpha.example/": "guest@alpha.example",
    "https://www.myvendrel.example/": "myvendrel.example",
    "http://a.bc/": "a.bc",
    "http://a.b/": None,
    "http://[::1]/": None,
    "https://guest:x@alpha.example/": None,
    "https://Alpha.MyVendrel.Example./": None,
    "//alpha.example/x": None,
    "a.long.scheme:///path": None,
    "http://www.com/": None,
    "http://www../": None,
    "http://localhost/": None,
    "": None,
    None: None,
}


def apply(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn("text")).collect())


def test_url_domain_extracts_store_domain(spark):
    assert apply(spark, url_domain, URL_TO_DOMAIN) == URL_TO_DOMAIN


def reference_extract_domain(url: str) -> str | None:
    without_scheme = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://", "", url.strip())
    host = (
        re.split("[/?#:]", without_scheme)[0]
        .lower()
        .strip()
        .rstrip(".")
        .removeprefix("www.")
    )
    return (
        host
        if re.fullmatch(r"(?s)(?=.*\.).{4,}(?<!\.myvendrel\.example)", host)
        else None
    )


_URL_TOKENS = [
    "http",
    "://",
    "WWW.",
    "www",
    ".",
    "/",
    ":",
    "?",
    "#",
    " ",
    "\n",
    "\xa0",
    "ab",
    "É",
    "😀",
]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_url_domain_matches_reference_implementation(spark, rng):
    tokens = [*_URL_TOKENS, ".myvendrel.example"]
    urls = ["".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(1000)]
    assert apply(spark, url_domain, urls) == {
        url: reference_extract_domain(url) for url in urls
    }


def test_url_domain_handles_long_runs_of_spaces_and_dots(spark):
    host = "a" + " " * 300_000 + "." * 300_000 + "b"
    url = f"http://{host}{'.' * 300_000}{' ' * 300_000}/"
    assert apply(spark, url_domain, [url]) == {url: host}


def test_hosted_subdomain_exclusion_is_platform_specific(spark):
    other_platform = Platform.from_domain("cartwheel.test")
    urls = ["a.mycartwheel.test", "a.myvendrel.example"]
    actual = apply(spark, lambda url: url_domain(url, other_platform), urls)
    assert actual == {
        "a.mycartwheel.test": None,
        "a.myvendrel.example": "a.myvendrel.example",
    }


def test_canonical_domain_only_lowercases_and_strips_one_www_prefix(spark):
    cases = {
        "WWW.Ä.Test": "ä.test",
        "www.www.a.test": "www.a.test",
        " www.a.:80": " www.a.:80",
    }
    assert apply(spark, canonical_domain, cases) == cases


def test_store_id_is_domain_hash(spark):
    digest = "a78c69f84ef791b5c46df59d3e264c7fa1f025a83bf777fc052c57aa6fbece0f"
    assert apply(spark, store_id_of, ["alpha.example"]) == {"alpha.example": digest}


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    cases = {"\t a\nb \r\u3000": "a\nb", " \xa0": "", "": "", None: None}
    assert apply(spark, strip, cases) == cases


def test_words_splits_text_into_alphanumeric_tokens(spark):
    cases = {
        "Cuir_ÉTÉ, 50%": ["cuir", "été", "50"],
        "手作り 🎁": ["手作り"],
        " - ": [],
        None: None,
    }
    assert apply(spark, words, cases) == cases
