"""Detect tools on crawled pages by matching patterns against headers, cookies and scripts.

The catalog is a table rather than part of the query plan. Page texts are joined to it on anchor
n-grams and only the candidate patterns are evaluated, so cost barely grows with catalog size.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    rlike,
    sort_array,
    transform,
    when,
)

from storescan.functions.domains import url_domain
from storescan.functions.text import empty_as_null
from storescan.operators.anchors import (
    extract_required_literals,
    extract_ngrams,
    with_anchor,
)
from storescan.operators.pages import (
    extract_header_lines,
    extract_inline_scripts,
    is_metadata,
    page_fields,
    with_parsed_page,
)
from storescan.operators.relational import prefilter_by_keys, with_column_computed_once
from storescan.signatures import DEFAULT_PLATFORM, Platform
from storescan.sources.scratch import materialize

# Each pattern uses the longest possible anchor. The empty anchor matches every text.
ANCHOR_LENGTHS = (6, 3, 0)

# Detection method -> pattern column. DOM patterns are omitted because crawls do not store the DOM.
_PATTERN_COLUMNS_BY_METHOD = {
    "header": "header_patterns",
    "inline_script": "inline_patterns",
    "script_src": "script_patterns",
    "cookie": "cookie_patterns",
    "window_object": "window_patterns",
}
_ANCHOR_JOIN_KEY = ["detection_method", "anchor"]
_EVIDENCE_KEY = ["domain", "entity_id", "detection_method"]


class Tool(NamedTuple):
    """A tool's detection patterns. Script patterns are literals; the others are regexes.

    Cookie patterns are matched against the names of the cookies that a response sets, and window
    patterns against its inline scripts.
    """

    entity_id: str
    header_patterns: Sequence[str] | None = ()
    inline_patterns: Sequence[str] | None = ()
    script_patterns: Sequence[str] | None = ()
    identifier_pattern: str | None = None
    cookie_patterns: Sequence[str] | None = ()
    window_patterns: Sequence[str] | None = ()


def build_catalog_from_tools(spark: SparkSession, tools: Sequence[Tool]) -> DataFrame:
    """Build a catalog DataFrame from `Tool` instances."""
    list_fields = dict.fromkeys(
        _PATTERN_COLUMNS_BY_METHOD.values(), pa.list_(pa.string())
    )
    schema = pa.schema(dict.fromkeys(Tool._fields, pa.string()) | list_fields)
    return spark.createDataFrame(
        pa.Table.from_pylist([tool._asdict() for tool in tools], schema)
    )


def build_catalog_from_definitions(*definitions: DataFrame) -> DataFrame:
    """Build a catalog with the columns of `Tool` from the active pixel and app definitions."""

    def select_active_tools(df: DataFrame) -> DataFrame:
        normalized = df.withColumnsRenamed(
            {"pixel_id": "entity_id", "app_id": "entity_id"}
        )
        if "identifier_pattern" not in normalized.columns:
            normalized = normalized.withColumn(
                "identifier_pattern", lit(None).cast("string")
            )
        return normalized.filter("is_active").select(*Tool._fields)

    return reduce(DataFrame.union, map(select_active_tools, definitions))


def extract_tool_evidence(
    records: DataFrame, catalog: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return `page_count` and `identifiers` per `domain`, `entity_id` and `detection_method`.

    Matching ignores ASCII case. An identifier, such as a pixel's account ID, is the first capture
    group of the tool's identifier pattern in a matching text. A pattern without three consecutive
    literal characters must be evaluated against every text of its detection method.
    """
    patterns = _build_anchored_patterns(catalog)
    texts = _extract_page_texts(records, platform).withColumn(
        "anchor", explode(_extract_candidate_anchors(patterns))
    )
    identifier_regex = concat(lit("(?id)(?:"), "identifier_pattern", lit(")()"))
    identifier = call_function("regexp_extract", col("text"), identifier_regex, lit(1))
    return (
        prefilter_by_keys(texts, patterns, *_ANCHOR_JOIN_KEY)
        .join(patterns, _ANCHOR_JOIN_KEY)
        .filter(lower("text").contains(col("literal")) & rlike("text", "expression"))
        .groupBy(_EVIDENCE_KEY)
        .agg(
            count_distinct("file_path", "record_no").alias("page_count"),
            sort_array(collect_set(empty_as_null(identifier))).alias("identifiers"),
        )
    )


def _build_anchored_patterns(catalog: DataFrame) -> DataFrame:
    """Return one row per regex `expression` and `literal`, with the literal's `anchor`.

    Every match of an expression contains at least one of its literals.
    """
    patterns_by_method = map_from_arrays(
        lit(list(_PATTERN_COLUMNS_BY_METHOD)),
        array(*_PATTERN_COLUMNS_BY_METHOD.values()),
    )
    escaped = regexp_replace("pattern", r"\p{Punct}", r"\\$0")
    script_regex = when(col("detection_method") == "script_src", escaped)
    patterns = materialize(
        catalog.select(
            "*", explode(patterns_by_method).alias("detection_method", "patterns")
        )
        .withColumn(
            "pattern", explode(F.filter("patterns", lambda pattern: pattern != ""))
        )
        .withColumn(
            "expression", concat(lit("(?id)"), coalesce(script_regex, "pattern"))
        )
        .withColumn("literal", explode(extract_required_literals("expression")))
        .select(
            "entity_id",
            "detection_method",
            "expression",
            "identifier_pattern",
            "literal",
        )
    )
    anchor_length = coalesce(
        *(when(F.length("literal") >= n, n) for n in ANCHOR_LENGTHS)
    )
    return materialize(with_anchor(patterns, "literal", anchor_length))


def _extract_page_texts(records: DataFrame, platform: Platform) -> DataFrame:
    """Return one row per store page, `detection_method` and distinct `text`."""
    fields = page_fields()
    headers = col("headers")
    scripts = col("scripts")
    cookie_regex = r"^(?i:set-cookie): *+([^=;]+)"
    cookie_names = transform(
        headers, lambda line: regexp_extract(line, cookie_regex, 1)
    )
    texts = {
        "header": headers,
        "inline_script": scripts,
        "script_src": fields["script_urls"],
        "cookie": array_remove(cookie_names, ""),
        "window_object": scripts,
    }
    texts_by_method = map_from_arrays(lit(list(texts)), array(*texts.values()))
    pages = with_parsed_page(records.filter(is_metadata()))
    return (
        with_column_computed_once(
            pages, "domain", url_domain(fields["page_uri"], platform)
        )
        .filter(isnotnull("domain"))
        .withColumns(
            {"headers": extract_header_lines(), "scripts": extract_inline_scripts()}
        )
        .select("*", explode(texts_by_method).alias("detection_method", "texts"))
        .withColumn("text", explode(array_distinct("texts")))
        .select("file_path", "record_no", "domain", "detection_method", "text")
    )


def _extract_candidate_anchors(patterns: DataFrame) -> Column:
    """Return the n-grams of `text` for each anchor length that its detection method uses."""
    method_lengths = (
        patterns.select("detection_method", F.length("anchor")).distinct().collect()
    )

    def extract_ngrams_if_used(length: int) -> Column:
        is_used = col("detection_method").isin(
            [method for method, n in method_lengths if n == length]
        )
        return when(is_used, extract_ngrams(lower("text"), lit(length))).otherwise(
            array()
        )

    return concat(*map(extract_ngrams_if_used, ANCHOR_LENGTHS))
