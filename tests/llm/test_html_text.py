"""All pages here are made up for the tests."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from storescan.llm.html_features import PRIOR_WEIGHTS, FeaturizedPage
from storescan.llm.html_text import (
    find_max_subarray,
    extract_main_text,
    fit_feature_weights,
    main_text,
    auto_label_pages,
    score_tokens,
)
from storescan.llm.queries import page_texts, read_table
from tests.llm.corpus import make_df, get_executed_plan, prose, with_conflicting_columns

LINES = prose("story", 72).split("\n")
ARTICLE_HTML = f"<h1>{LINES[0]}</h1>" + "".join(f"<p>{line}</p>" for line in LINES[1:])
NAV_LINKS_HTML = "<ul>" + '<li><a href="/">Another good story</a></li>' * 8 + "</ul>"
COMMENTS_HTML = f"<p>{prose('chatter', 300)}</p>"
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section>{COMMENTS_HTML}</section></main><aside>{COMMENTS_HTML}</aside><footer>Legal</footer>",
    "named": f'<div class="cookieBar">{COMMENTS_HTML}</div><div class="page has-sidebar"><div>{ARTICLE_HTML}'
    f'</div><div id="comments">{COMMENTS_HTML}</div></div>',
    "anonymous": f"<div><p>Site name</p>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}<p>Legal</div>",
    "anonymous comments": f"<div>{prose('notice', 30)}</div><div>{ARTICLE_HTML}{NAV_LINKS_HTML}</div><div>"
    + f'<div><a href="/">A reader</a><p>{prose("comment", 50)}</p></div>' * 9,
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><p>All rights reserved</table>",
    "divs": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>{NAV_LINKS_HTML}</div>",
    "misnamed": f'<div class="sidebar-left"><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article></div>',
    "wrapped": f'Menu<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article></div>',
    "wrapped, lesser title": '<header><h1>Site</h1></header><div class="content-sidebar-wrap">'
    f"<article>{ARTICLE_HTML.replace('h1', 'h2')}</article></div>",
    "wrapped without marks": '<header><h1>Site</h1></header><div class="content-sidebar-wrap">'
    f"{ARTICLE_HTML.replace('h1', 'h2')}</div><div><p>Legal</div>",
    "with a long menu inside": "<article>"
    + ARTICLE_HTML.replace("</p>", f"</p><aside>{NAV_LINKS_HTML * 30}</aside>", 1)
    + f'<section id="comments">{COMMENTS_HTML}</section></article>',
    "title and text wrapped apart": f'<div>{NAV_LINKS_HTML}</div><div><div class="post-header">'
    + ARTICLE_HTML.replace("</h1>", "</h1></div><div><div>")
    + f'</div></div><div id="comments">{COMMENTS_HTML}</div></div><div><p>Legal</div>',
    "in a form": f"<form><p>Search this site</p><article>{ARTICLE_HTML}</article></form>",
    "interrupted": "<article><header>"
    + ARTICLE_HTML.replace(
        "</h1>", '</h1>By someone</header><div class="ad">Buy now</div>'
    )
    + "<script>let end = '</p>'</script><p hidden>Unseen</p></article>",
}


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_feature_weights(auto_label_pages(read_table(spark, sample_dir, "pages")))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)
    )
    assert sum(scores[i] for i in find_max_subarray(scores)) == max_sum


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages_df = page_texts(spark, sample_dir).join(
        read_table(spark, sample_dir, "pages"), "page_id"
    )
    for page in pages_df.collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        assert page.text == "\n".join(filter(None, blocks))
        assert page.n_chars == len(page.text)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(weights, layout):
    assert main_text(LAYOUTS[layout], weights) == "\n".join(LINES)


def test_extracts_full_article_with_sections_and_table(weights):
    paragraphs = [" ".join(prose(n, 60 + n).split()) for n in range(3)]
    sections = "".join(
        f"<section><p>{paragraph}</p></section>" for paragraph in paragraphs
    )
    table = f"<table>{'<tr><td>cell<td>cell' * 4}</table>"
    page = f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}{table}{sections}</div>"
    assert main_text(page, weights) == "\n".join([*LINES, *["cell"] * 8, *paragraphs])


def test_words_score_positive_and_tags_score_negative(weights):
    for page in map(FeaturizedPage, LAYOUTS.values()):
        for token, score in zip(page.tokens, score_tokens(page, weights), strict=True):
            assert score < 0 if token.is_tag else score > 0


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_sections_with_boilerplate_like_ids(weights, tag):
    section_ids = [
        "discussion",
        "related-work",
        "binary-search",
        "social-media-sharing",
        "ad-hoc",
    ]
    paragraphs = [
        " ".join(prose(section_id, 3 + 20 * n).split())
        for n, section_id in enumerate(section_ids)
    ]
    sections = "".join(
        f'<section id="{section_id}"><p>{text}</section>'
        for section_id, text in zip(section_ids, paragraphs)
    )
    page = f'<p>Site</p><{tag}>{ARTICLE_HTML}<h2 id="side-effects">Side effects</h2>{sections}</{tag}>'
    assert main_text(page, weights) == "\n".join([*LINES, "Side effects", *paragraphs])


def test_training_without_priors_finds_untagged_articles(spark, sample_dir, tiny_dir):
    weights = fit_feature_weights(
        auto_label_pages(read_table(spark, tiny_dir, "pages")), priors={}
    )
    test_pages = auto_label_pages(read_table(spark, sample_dir, "pages")).collect()
    assert not any("<article" in page.html for page in test_pages)
    trained_accuracy, baseline_accuracy = (
        sum(
            main_text(page.html, model_weights) == page.main_text for page in test_pages
        )
        / len(test_pages)
        for model_weights in (weights, {})
    )
    assert trained_accuracy > 0.98 > 0.1 > baseline_accuracy


def test_trained_weights_outperform_priors_on_custom_class_names(spark):
    def make_labeled_page(seed: int) -> tuple[str, str]:
        title, first, advert, second, comment = (prose((seed, n), 11) for n in range(5))
        inner_html = f'<h1>{title}</h1><p>{first}<div class="werbung">{advert}</div>'
        inner_html += (
            f'<p class="notice">{second}<div class="leserbriefe"><p>{comment}</div>'
        )
        return f"<div>{NAV_LINKS_HTML}</div><div>{inner_html}</div>", "\n".join(
            [title, first, second]
        )

    trained_weights = fit_feature_weights(
        make_df(
            spark, "html string, main_text string", [*map(make_labeled_page, range(30))]
        )
    )
    for page, text in map(make_labeled_page, range(30, 40)):
        assert (
            main_text(page, PRIOR_WEIGHTS) != text == main_text(page, trained_weights)
        )


def test_learns_from_labels_that_links_can_be_content(spark, weights):
    page = f"<div>{ARTICLE_HTML}{NAV_LINKS_HTML}</div>"
    text = "\n".join(LINES + ["Another good story"] * 8)
    rows = [(page, text)] * 20 + [(None, "x"), (page, None), ("", "")]
    trained_weights = fit_feature_weights(
        make_df(spark, "html string, main_text string", rows)
    )
    assert trained_weights["links:most"] > weights["links:most"]
    assert (main_text(page, weights), main_text(page, trained_weights)) == (
        "\n".join(LINES),
        text,
    )


def test_edge_case_pages(spark, weights):
    long_text = prose("long", 60_000)
    expected = {
        None: "",
        "": "",
        "<nav>Only a menu</nav>": "",
        "no markup &amp; &#x1F600;&nbsp; at\n\tall": "no markup & \U0001f600 at all",
        "<![if x]></div><p>un<b>broken</b> <i>words</i><!-- note --></p": "unbroken words",
        "<div>" * 5000 + "deep": "deep",
        "<div><p>first tie</p></div><div><p>second tie</p></div>": "first tie",
        "<article><p>" + long_text.replace("\n", "<p>"): long_text,
    }
    pages_df = with_conflicting_columns(
        make_df(spark, "html string", [(page,) for page in expected] * 2), "text"
    )
    extracted_df = extract_main_text(pages_df, weights)
    assert [row.text for row in extracted_df.collect()] == list(expected.values()) * 2
    assert "Exchange" not in get_executed_plan(extracted_df)


def test_empty_input(spark):
    pages_df = make_df(spark, "html string", [])
    priors = fit_feature_weights(auto_label_pages(pages_df))
    assert extract_main_text(pages_df, priors).isEmpty()
    assert main_text(LAYOUTS["anonymous"], priors) == "\n".join(LINES)
