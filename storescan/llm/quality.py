"""Quality filtering: reject documents whose text statistics are outliers within their group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from storescan.llm.columns import WORD_PATTERN, bind, text_or_empty, split_words
from storescan.llm.robust_covariance import RobustCovariance, chi_square_quantile
from storescan.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Each feature's SQL expression and minimum spread, below which differences are treated as noise.
# Log-transformed sizes and square-rooted ratios are approximately normal for ordinary prose.
QUALITY_FEATURES = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.06),
    "dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.12),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.12),
}


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    confidence: float = 0.999,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Return `doc_id`, `text_statistics`, `base_failed`, `kept` and `distance` for each document.

    A document fails the base rules if it has too few words or too many repeated words; null and
    empty texts always fail. The rest are compared with the robust center and covariance of their
    group, defined by `group_cols`, where null is a valid key. A document is kept if its Mahalanobis
    `distance` is within the radius that covers `confidence` of a normal distribution.

    Duplicate rows are counted and returned separately. A document that is alone in its group, or
    identical to the rest of it, is kept. Texts are read once, in full, and only their statistics are
    materialized. Other columns are ignored regardless of name, and empty input gives empty output.
    """
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    stats = docs.select(
        "doc_id",
        struct(*group_cols).alias("group"),
        inline(array(text_statistics(text_or_empty()))),
    ).withColumn("base_failed", (n_words < max(min_words, 1)) | is_repetitive)
    passed = ~col("base_failed")
    feature_cols = {
        name: when(passed, expr(formula))
        for name, (formula, _) in QUALITY_FEATURES.items()
    }
    features = materialize(stats.withColumns(feature_cols))

    model = RobustCovariance(
        {name: spread for name, (_, spread) in QUALITY_FEATURES.items()}
    )
    estimates = model.fit(features.filter(passed).select("group", *QUALITY_FEATURES))
    distance = when(passed, sqrt(model.squared_distance()))
    max_distance = chi_square_quantile(confidence, len(QUALITY_FEATURES)) ** 0.5
    return (
        features.join(estimates, "group", "left")
        .withColumn("distance", distance)
        .withColumn("kept", coalesce(col("distance") <= max_distance, lit(False)))
        .select(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ),
            *("base_failed", "kept", "distance", "n_lines", "n_capitals"),
        )
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of word, character and line counts.

    Only lines containing a word are counted, and a line is a duplicate if it occurred earlier.
    `n_repeat_words` counts the words covered by any 5-gram that occurs more than once in the text.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in fields.items())
        )

    content_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        split_words(text),
        lambda words: bind(content_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def ngram_at(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_ngrams, i - 1).window, get(sorted_ngrams, i + 1).window
            )

        duplicate_starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            duplicate_starts, lambda start: sequence(start, start + WINDOW_WORDS - 1)
        )
        return size(array_distinct(flatten(positions)))

    def count_repeats(ngrams: Column) -> Column:
        indexed_ngrams = zip_with(
            ngrams,
            starts,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            bind(sort_array(indexed_ngrams), count_covered_words)
        )

    too_short = size(words) <= WINDOW_WORDS
    return when(too_short, 0).otherwise(
        bind(transform(starts, ngram_at), count_repeats)
    )
