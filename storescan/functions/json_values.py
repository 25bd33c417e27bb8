"""Strict parsing of untrusted JSON using Spark's variant type.

A fixed schema would coerce numbers to strings and discard a whole array over one mismatched
element. A variant preserves each value's type, so a mistyped value can be treated as missing.
"""

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from storescan.functions import json_outline
from storescan.functions.arrays import bind
from storescan.functions.text import WHITESPACE_PATTERN

_JSON_OBJECT_PATTERN = rf"(?s)^{WHITESPACE_PATTERN}*+(\{{.*\}}){WHITESPACE_PATTERN}*+\z"
# The sentinel is random so that input cannot spoof the end of the document.
_END_SENTINEL = secrets.token_hex(16)

_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys (as in HTTP headers) in this session, keeping the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse text as a single JSON object. Check the result with `is_valid_document`.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is parsed as the first element of an array whose second element is an end sentinel.

    The parser also rejects deep nesting and very long strings, numbers and keys. Valid JSON that
    it rejects is parsed as an outline, with deep values and long keys stored separately.
    `get_json_text` and `resolve_key` restore them losslessly.
    """
    is_trimmed = text.startswith("{") & text.endswith("}")
    object_text = when(is_trimmed, text).otherwise(
        regexp_extract(text, _JSON_OBJECT_PATTERN, 1)
    )
    fallback = when(
        _is_valid_json(object_text),
        bind(json_outline.split_json_segments(object_text), _parse_outline),
    )
    return coalesce(
        try_parse_json(_to_json_array(object_text, lit(f'"{_END_SENTINEL}"'))), fallback
    )


def is_valid_document(document: Column) -> Column:
    """Check whether `parse_document` parsed a valid object with no extra content."""
    return try_variant_get(document, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def get_json_field(document: Column, path: str, data_type: str = "variant") -> Column:
    """Return the value at a dotted path of a parsed document, or null if missing or uncastable."""
    return try_variant_get(document, f"$[0].{path}", data_type)


def get_json_text(document: Column, path: str) -> Column:
    """Return the object or array at a dotted path as JSON text, with placeholders restored."""
    text = get_json_field(document, path, "string")
    parts = _get_document_parts(document)
    restored = bind(parts, lambda parts: json_outline.restore_placeholders(text, parts))
    return when(parts.isNull(), text).otherwise(restored)


def resolve_key(document: Column, key: Column) -> Column:
    """Return the original text of an object key, resolving it if it is a placeholder."""
    index = json_outline.get_placeholder_index(key)
    return when(index.isNull(), key).otherwise(
        _decode_json_string(_get_document_parts(document)[index])
    )


def as_text(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def is_object(document: Column, path: str) -> Column:
    """Check whether the value at the path is an object, the only type that casts to a struct."""
    return get_json_field(document, path, "struct<_:variant>").isNotNull()


def is_list(document: Column, path: str) -> Column:
    """Check whether the value at the path is an array."""
    return get_json_field(document, path, "array<struct<_:variant>>").isNotNull()


def _to_json_array(*elements: Column) -> Column:
    return concat(lit("["), concat_ws(",", *elements), lit("]"))


def _is_valid_json(object_text: Column) -> Column:
    """Parse only the sentinel, so the rest is validated iteratively without being materialized."""
    wrapped = _to_json_array(
        json_outline.blank_long_keys(object_text), lit(f'{{"{_END_SENTINEL}":true}}')
    )
    parsed = from_json(
        wrapped, f"array<struct<`{_END_SENTINEL}`: boolean>>", _JSON_PARSER_OPTIONS
    )
    return get(parsed, 1)[_END_SENTINEL]


def _parse_outline(pieces: Column) -> Column:
    """Parse segments into a variant array of the outline, end sentinel and extracted parts."""
    parts = to_json(
        transform(json_outline.get_extracted_parts(pieces), _normalize_escapes)
    )
    wrapped = _to_json_array(
        json_outline.build_outline(pieces), lit(f'"{_END_SENTINEL}"'), parts
    )
    return get(
        from_json(_to_json_array(wrapped), "array<variant>", _JSON_PARSER_OPTIONS), 0
    )


def _get_document_parts(document: Column) -> Column:
    return try_variant_get(document, "$[2]", "array<string>")


def _decode_json_string(json_string: Column) -> Column:
    return get(
        from_json(_to_json_array(json_string), "array<string>", _JSON_PARSER_OPTIONS), 0
    )


def _normalize_escapes(text: Column) -> Column:
    """Re-serialize strings with Spark's escaping so that text searches match their content."""

    def normalize_token(token: Column) -> Column:
        normalized = btrim(to_json(array(_decode_json_string(token))), lit("[]"))
        return when(token.contains("\\"), normalized).otherwise(token)

    tokens = regexp_extract_all(
        text, lit(f'{json_outline.JSON_STRING_PATTERN}|[^"]++'), lit(0)
    )
    return concat_ws("", transform(tokens, normalize_token))
