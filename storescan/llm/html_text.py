"""Extract the main text of a web page as its highest-scoring span of words and tags.

Words score positively and tags negatively, using weights learned from labelled pages, and a single
pass finds the span with the maximum sum (Pasternack and Roth, "Extracting Article Text from the Web
with Maximum Subsequence Segmentation"). A token's feature weights sum to its log-odds of being main
text. Given that probability p, a word scores p and a tag scores log p.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    count,
    count_if,
    desc,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from storescan.llm.columns import pack_row, unpack_row, text_or_empty
from storescan.llm.html_features import (
    PRIOR_WEIGHTS,
    PROSE_TAGS,
    TextBlock,
    FeaturizedPage,
    Features,
)
from storescan.llm.html_tokens import BLOCK_TAGS, ParsedPage

Weights = Mapping[str, float]

# The priors carry the weight of _PRIOR_PAGES pages. When label agreement reaches _CLEAR, the
# remaining labels are treated as noise. Target probabilities are clipped to [1 - _SURE, _SURE].
_PRIOR_PAGES = 2
_CLEAR, _SURE = 0.85, 0.98
_EPOCHS = 40
_ARTICLE_TAG_PATTERN = re.compile(r"(</?)article\b", re.IGNORECASE)


def auto_label_pages(pages_df: DataFrame, sample_size: int = 2000) -> DataFrame:
    """Build training data (`html`, `main_text`) from pages that have exactly one <article>.

    The article must contain only plain headings, paragraphs and lists, since anything else may be an
    advert. Its tag is replaced with <div> to prevent label leakage. Pages are sampled by hash, up to
    approximately `sample_size` distinct pages.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_html = batch["html"].to_pylist()
            masked_html = pa.array(
                [_ARTICLE_TAG_PATTERN.sub(r"\1div", html) for html in raw_html],
                pa.string(),
            )
            texts = pa.array(
                [_extract_article_text(ParsedPage(html)) for html in raw_html],
                pa.string(),
            )
            yield pa.record_batch(
                [masked_html, texts], ["html", "main_text"]
            ).drop_null()

    is_sampled = pmod(xxhash64("html"), lit(max(pages_df.count(), 1))) < sample_size
    sample_df = (
        pages_df.filter(is_sampled).select(_valid_utf8_html().alias("html")).distinct()
    )
    return sample_df.mapInArrow(label_batches, "html string, main_text string")


def fit_feature_weights(
    labelled_df: DataFrame,
    priors: Weights = PRIOR_WEIGHTS,
    max_combinations: int = 10_000,
) -> Weights:
    """Fit a weight for each feature from page `html` and ground-truth `main_text`.

    Spark counts the pages on which each feature combination occurs inside and outside the main text.
    The `priors` are then adjusted just enough to fit the observed odds of the `max_combinations` most
    frequent combinations. Rows with a null are ignored, and empty input returns the priors unchanged.
    """
    pages_df = labelled_df.select("html", "main_text").dropna()
    examples_df = pages_df.select(
        _valid_utf8_html(), make_valid_utf8(text_or_empty("main_text"))
    ).mapInArrow(_extract_training_examples, "features array<string>, is_main boolean")
    counts_df = examples_df.groupBy("features").agg(
        count_if("is_main"), count("*").alias("total")
    )
    feature_counts = counts_df.orderBy(desc("total"), "features").take(max_combinations)
    return _solve_weights(feature_counts, priors)


def extract_main_text(pages_df: DataFrame, weights: Weights) -> DataFrame:
    """Add the main `text` of each full `html` document, one line per block, and its `n_chars`.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Null, empty and boilerplate-only pages produce an empty text. Ties go to the first span. Rows,
    including duplicates, are processed independently without a shuffle, and empty input produces
    empty output. Other columns are preserved, but existing `text` and `n_chars` are overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), weights) for html in pages], pa.string()
        )

    texts_df = pack_row(pages_df, text=extract_text_udf(_valid_utf8_html()))
    return unpack_row(
        texts_df, {"text": "text", "n_chars": length("text").cast("bigint")}
    )


def main_text(html: str, weights: Weights) -> str:
    """Return the text of the blocks that overlap the page's highest-scoring token span.

    The span can include interruptions such as adverts, so blocks whose words are more likely to be
    boilerplate than main text are filtered out.
    """
    page = FeaturizedPage(html)
    scores = score_tokens(page, weights)
    best_span = find_max_subarray(scores)

    def is_main_block(block: TextBlock) -> bool:
        if block.tokens.stop <= best_span.start or best_span.stop <= block.tokens.start:
            return False
        word_indices = [i for i in block.tokens if not page.tokens[i].is_tag]
        return sum(scores[i] - page.tokens[i].count / 2 for i in word_indices) >= 0

    return "\n".join(block.text for block in page.blocks if is_main_block(block))


def score_tokens(page: FeaturizedPage, weights: Weights) -> list[float]:
    """Return a positive score for each run of words and a penalty for each tag.

    A tag's penalty is scaled by the probability that a word in its position is main text, so that a
    tag-heavy menu inside an article does not split it in two.
    """
    predict_proba = cache(partial(_predict_probability, weights))
    return [
        (
            math.log(predict_proba(features))
            * predict_proba(page.surroundings.get(token.element.parent, ()))
            if token.is_tag
            else predict_proba(features) * token.count
        )
        for token, features in zip(page.tokens, page.features, strict=True)
    ]


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the index range of the first maximum-sum subarray, empty if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, i + 1)
            best_sum = running_sum
    return best_span


def _solve_weights(
    feature_counts: Sequence[tuple[Features, int, int]], priors: Weights
) -> Weights:
    """Fit weights by dual coordinate descent on squared error.

    When label agreement is at least `_CLEAR`, predictions more confident than the target incur no loss.
    """
    weights = defaultdict(float, priors)
    duals = [0.0] * len(feature_counts)
    for _ in range(_EPOCHS):
        for i, (features, main_count, total) in enumerate(feature_counts):
            target_prob = min(max(main_count / total, 1 - _SURE), _SURE)
            target_logit = math.log(target_prob / (1 - target_prob))
            regularization = _PRIOR_PAGES / total
            error = (
                target_logit
                - sum(weights[name] for name in features)
                - regularization * duals[i]
            )
            new_dual = duals[i] + error / (len(features) + regularization)
            new_dual = (
                0.0
                if new_dual * target_logit < 0
                and max(target_prob, 1 - target_prob) >= _CLEAR
                else new_dual
            )
            for name in features:
                weights[name] += new_dual - duals[i]
            duals[i] = new_dual
    return dict(weights)


def _predict_probability(weights: Weights, features: Features) -> float:
    logit = sum(weights.get(name, 0.0) for name in features)
    return 1 / (1 + math.exp(min(-logit, 50.0)))


def _valid_utf8_html() -> Column:
    return make_valid_utf8(text_or_empty("html"))


def _extract_article_text(page: ParsedPage) -> str | None:
    """Return the text of the page's only <article>, if it is plain and has at least 25% of the prose."""
    articles = [element for element in page.elements if element.name == "article"]
    if len(articles) != 1 or 4 * articles[0].prose < page.root.prose:
        return None
    article_range = range(articles[0].first, articles[0].last)
    block_elements = (
        e
        for e in page.elements
        if e.first - 1 in article_range and e.name in BLOCK_TAGS
    )
    if any(e.name not in PROSE_TAGS or "class" in e.attributes for e in block_elements):
        return None
    return "\n".join(
        text
        for token_range, text in page.blocks()
        if token_range.start in article_range
    )


def _label_tokens(
    page: FeaturizedPage, main_lines: set[str]
) -> Iterator[tuple[Features, bool]]:
    """Yield (features, is_main) training examples for the page's tokens.

    A word is positive if its line is main text, and a tag if it is within or encloses such lines.
    """
    blocks = page.blocks
    span = find_max_subarray(
        len(block.text) if block.text in main_lines else -1 for block in blocks
    )
    start, stop = (
        (blocks[span[0]].tokens.start, blocks[span[-1]].tokens.stop) if span else (0, 0)
    )
    main_indices = {
        i for n in span if blocks[n].text in main_lines for i in blocks[n].tokens
    }
    for i, (token, features) in enumerate(zip(page.tokens, page.features, strict=True)):
        element = token.element
        parent = token.element.parent
        if not token.is_tag and token.count:
            yield features, i in main_indices
        elif token.is_tag and parent.first < stop and start < parent.last:
            wraps_main_text = (
                element.first < stop
                and start < element.last
                and not element.is_container
            )
            yield features, start <= i < stop or wraps_main_text


def _extract_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html, label in zip(*batch.columns, strict=True):
            main_lines = set(label.as_py().split("\n"))
            if examples := set(_label_tokens(FeaturizedPage(html.as_py()), main_lines)):
                columns = map(list, zip(*examples, strict=True))
                yield pa.record_batch(list(columns), ["features", "is_main"])
