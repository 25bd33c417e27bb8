"""Helpers for expressing multi-pattern matching as an equi-join.

A text can only match a pattern if it contains the pattern's anchor: an n-gram of a literal required
by every match. Texts are split into n-grams of the same length and joined to the anchors.
"""

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    explode,
    format_string,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from storescan.operators.relational import join_lookup

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REGEX_TOKEN = re.compile(
    r"\\[pP]\{\w*\}|\\.|\[\^?+\]?+(?:\\.|[^\[\]\\])*\]|\{[\d,]*\}|.", re.DOTALL
)
_LITERAL_CHARACTER = re.compile(r"(?![\\^$.+)])[ -~]|\\(?![A-Za-z0-9])[ -~]")
# Escapes that take arguments, and flags that change what a literal character matches.
_UNSUPPORTED_SYNTAX = re.compile(
    r"\\[QcxuNk0-9]|\\[pP](?!\{\w*\})|\\b\{|\(\?[A-Za-z-]*[xuUc]"
)


def extract_ngrams(text: Column | str, length: Column) -> Column:
    """Return the distinct character n-grams of the given length in a single pass over the text."""
    ngram_pattern = format_string("(?s)(?=(.{%d})).", length)
    ngrams = array_distinct(regexp_extract_all(text, ngram_pattern, 1))
    return when(length > 0, ngrams).otherwise(array(lit("")))


def with_anchor(patterns: DataFrame, literal_col: str, length: Column) -> DataFrame:
    """Add `anchor`: the n-gram of each row's literal that occurs in the fewest other literals."""
    ngrams = patterns.select(literal_col).distinct()
    ngrams = ngrams.withColumn("anchor", explode(extract_ngrams(literal_col, length)))
    rarest_ngrams = (
        join_lookup(ngrams, ngrams.groupBy("anchor").count(), ["anchor"])
        .groupBy(literal_col)
        .agg(min_by("anchor", struct("count", "anchor")).alias("anchor"))
    )
    return join_lookup(patterns, rarest_ngrams, [literal_col], "inner")


def required_literals(expression: str) -> list[str]:
    """Return lowercase ASCII literals, at least one of which occurs in every match of a Java regex.

    Each alternative contributes its longest run of literal characters outside groups, which may be
    empty.
    """
    tokens = _REGEX_TOKEN.findall(expression)
    if _UNSUPPORTED_SYNTAX.search(expression) or "[" in tokens:
        return [""]
    alternatives, depth = [[""]], 0
    for token in tokens:
        runs = alternatives[-1]
        depth += (token == "(") - (token == ")")
        if depth:
            runs.append("")
        elif token == "|":
            alternatives.append([""])
        elif token[0] in "*?{":
            runs[-1:] = runs[-1][:-1], ""
        elif _LITERAL_CHARACTER.fullmatch(token):
            runs[-1] += token[-1]
        else:
            runs.append("")
    return sorted({max(runs, key=len).lower() for runs in alternatives})


def extract_required_literals(expression: Column | str) -> Column:
    """Apply `required_literals` to a column of regular expressions."""

    @arrow_udf("array<string>")
    def literals(expressions: pa.Array) -> pa.Array:
        return pa.array(
            map(required_literals, expressions.to_pylist()), pa.list_(pa.string())
        )

    return literals(expression)
