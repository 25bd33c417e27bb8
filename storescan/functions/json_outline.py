"""Extract deeply nested values and long keys that exceed Spark's parser limits from valid JSON.

The result is an outline of bounded depth with a numbered placeholder for each extracted part. Only
regular expressions and sorting are used, so no input can cause a stack overflow in a task.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    flatten,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from storescan.functions.arrays import bind

# Well within the parser's limits of 1,000 nesting levels and 50,000 bytes per key.
MAX_OUTLINE_DEPTH = 500
MAX_OUTLINE_KEY_LENGTH = 12_000

_JSON_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
JSON_STRING_PATTERN = f'"{_JSON_CHAR_PATTERN}*+"'
_SHORT_STRING_PATTERN = f'"{_JSON_CHAR_PATTERN}{{0,{MAX_OUTLINE_KEY_LENGTH}}}+"'
_NEXT_LONG_KEY_PATTERN = rf'\G((?:[^"]++|{_SHORT_STRING_PATTERN}|{JSON_STRING_PATTERN}(?!\s*+:))*+)({JSON_STRING_PATTERN})'
_NEXT_BRACKET_PATTERN = rf'(?:[^"\[\]{{}}]++|{JSON_STRING_PATTERN})*+[\[\]{{}}]'

# Neither collides with input: valid JSON cannot contain the marker, and the prefix is random.
_SPLIT_MARKER = "\x01"
_PLACEHOLDER_PREFIX = secrets.token_hex(16)
_INDEX_DIGITS = 9


def blank_long_keys(text: Column) -> Column:
    """Replace long keys with empty strings without changing whether the text is valid JSON."""
    return regexp_replace(text, _NEXT_LONG_KEY_PATTERN, '$1""')


def split_json_segments(document: Column) -> Column:
    """Split a valid JSON object into outline segments (even indices) and extracted parts (odd)."""

    def split_on_long_keys(segment: Column, index: Column) -> Column:
        marked = regexp_replace(
            segment, _NEXT_LONG_KEY_PATTERN, f"$1{_SPLIT_MARKER}$2{_SPLIT_MARKER}"
        )
        return when(index % 2 == 0, split(marked, _SPLIT_MARKER)).otherwise(
            array(segment)
        )

    return flatten(
        transform(split(_mark_deep_values(document), _SPLIT_MARKER), split_on_long_keys)
    )


def build_outline(segments: Column) -> Column:
    """Join the output of `split_json_segments`, replacing extracted parts with placeholders."""

    def render_segment(segment: Column, index: Column) -> Column:
        placeholder = format_string(
            f'"{_PLACEHOLDER_PREFIX}%0{_INDEX_DIGITS}d"', shiftright(index, 1)
        )
        return when(index % 2 == 0, segment).otherwise(placeholder)

    return concat_ws("", transform(segments, render_segment))


def get_extracted_parts(segments: Column) -> Column:
    """Return the JSON text of the deep values and long keys from `split_json_segments`."""
    return F.filter(segments, lambda _, index: index % 2 == 1)


def restore_placeholders(text: Column, parts: Column) -> Column:
    """Replace the placeholders in outline JSON text with the extracted parts."""

    def restore_segment(segment: Column, index: Column) -> Column:
        part = parts[substring(segment, 1, _INDEX_DIGITS).cast("int")]
        suffix = substr(segment, lit(_INDEX_DIGITS + 2))
        return when(index == 0, segment).otherwise(concat(part, suffix))

    return concat_ws(
        "", transform(split(text, f'"{_PLACEHOLDER_PREFIX}'), restore_segment)
    )


def get_placeholder_index(key: Column) -> Column:
    """Return a placeholder key's index into the extracted parts, or null for a regular key."""
    return when(
        key.startswith(_PLACEHOLDER_PREFIX), right(key, lit(_INDEX_DIGITS)).cast("int")
    )


def _mark_deep_values(document: Column) -> Column:
    """Insert split markers around values nested deeper than `MAX_OUTLINE_DEPTH`.

    A bracket's depth is derived from its index among all brackets (`at`) and among brackets of the
    same kind (`n`): the n-th opening bracket is preceded by n opening and `at - n` closing ones.
    """

    def is_opening(token: Column) -> Column:
        return token.text.endswith("[") | token.text.endswith("{")

    def mark_opening(token: Column, n: Column) -> Column:
        is_boundary = n - (token.at - n) == MAX_OUTLINE_DEPTH
        marked_text = regexp_replace(token.text, r".\z", f"{_SPLIT_MARKER}$0")
        return with_index(
            when(is_boundary, marked_text).otherwise(token.text), token.at
        )

    def mark_closing(token: Column, n: Column) -> Column:
        is_boundary = (token.at - n) - n == MAX_OUTLINE_DEPTH + 1
        return with_index(
            concat(token.text, when(is_boundary, _SPLIT_MARKER).otherwise("")), token.at
        )

    def with_index(text: Column, index: Column) -> Column:
        return struct(index.alias("at"), text.alias("text"))

    def insert_markers(tokens: Column) -> Column:
        opening_tokens = transform(F.filter(tokens, is_opening), mark_opening)
        closing_tokens = transform(
            F.filter(tokens, lambda token: ~is_opening(token)), mark_closing
        )
        return concat_ws("", sort_array(concat(opening_tokens, closing_tokens))["text"])

    tokens = regexp_extract_all(document, lit(_NEXT_BRACKET_PATTERN), lit(0))
    return bind(transform(tokens, with_index), insert_markers)
