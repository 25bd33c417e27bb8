"""Parse the JSON bodies of archive records into flat page columns."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    get,
    isnotnull,
    lit,
    map_entries,
    struct,
    transform,
    try_variant_get,
    when,
)

from storescan.functions.domains import url_domain
from storescan.functions.json_values import (
    allow_duplicate_keys,
    as_text,
    is_valid_document,
    is_list,
    is_object,
    get_json_text,
    resolve_key,
    get_json_field,
    parse_document,
)
from storescan.functions.text import strip
from storescan.operators.relational import with_column_computed_once
from storescan.signatures import DEFAULT_PLATFORM, Platform

# JSON paths to the page URL and the HTTP response metadata in a WAT record.
_URL_PATH = "Envelope.WARC-Header-Metadata.WARC-Target-URI"
_RESPONSE_PATH = "Envelope.Payload-Metadata.HTTP-Response-Metadata"
_HEADERS_PATH = f"{_RESPONSE_PATH}.Headers"
_HTML_PATH = f"{_RESPONSE_PATH}.HTML-Metadata"
_HEAD_PATH = f"{_HTML_PATH}.Head"


def is_metadata() -> Column:
    """Return whether a record is a metadata record, the type that describes a page."""
    return col("rec_type") == "metadata"


def with_parsed_page(records: DataFrame, condition: Column | None = None) -> DataFrame:
    """Replace `body` with a parsed `page` column, which is null unless the body is a JSON object.

    Only metadata records are parsed. If `condition` is given, they must also satisfy it.
    """
    allow_duplicate_keys(records.sparkSession)
    condition = is_metadata() if condition is None else is_metadata() & condition
    parsed = with_column_computed_once(records, "page", when(condition, _parse_body()))
    return parsed.drop("body").withColumn(
        "page", when(is_valid_document(col("page")), col("page"))
    )


@cache
def _parse_body() -> Column:
    """Parse `body`. Cached, like `page_fields`, as building them takes thousands of JVM calls."""
    return parse_document(col("body"))


@cache
def page_fields() -> Mapping[str, Column]:
    """Return the flattened columns of `page`. Null or wrongly typed values count as missing."""
    page = col("page")
    has_headers = is_object(page, _HEADERS_PATH) | is_list(page, _HEADERS_PATH)
    return {
        "page_uri": coalesce(as_text(get_json_field(page, _URL_PATH)), lit("")),
        "script_urls": _extract_tag_values(page, "Scripts", "url", "src"),
        "meta_contents": _extract_tag_values(page, "Metas", "content"),
        "link_urls": _extract_tag_values(page, "Links", "url", "href"),
        "headers_json": when(has_headers, get_json_text(page, _HEADERS_PATH)),
        "head_json": when(is_object(page, _HEAD_PATH), get_json_text(page, _HEAD_PATH)),
    }


def extract_header_lines() -> Column:
    """Extract the string-valued response headers of `page`, formatted as 'name: value'."""

    def format_header(name: Column, value: Column) -> Column:
        return concat(name, lit(": "), as_text(value))

    def format_map_entry(entry: Column) -> Column:
        return format_header(resolve_key(page, entry["key"]), entry["value"])

    def format_pair(pair: Column) -> Column:
        name, value = (
            try_variant_get(pair, f"$[{index}]", "variant") for index in range(2)
        )
        return format_header(as_text(name), value)

    page = col("page")
    map_lines = transform(
        map_entries(get_json_field(page, _HEADERS_PATH, "map<string, variant>")),
        format_map_entry,
    )
    pair_lines = transform(
        get_json_field(page, _HEADERS_PATH, "array<variant>"), format_pair
    )
    return array_compact(coalesce(map_lines, pair_lines, array()))


def extract_inline_scripts() -> Column:
    """Extract the text of each inline script in the head of `page`."""
    scripts = transform(
        get_json_field(col("page"), f"{_HEAD_PATH}.Inline", "array<variant>"), as_text
    )
    return array_compact(coalesce(scripts, array()))


def extract_page_title() -> Column:
    """Extract the title of `page`."""
    return as_text(get_json_field(col("page"), f"{_HEAD_PATH}.Title"))


def extract_page_tags(tag_type: str, *attributes: str) -> Column:
    """Extract tags of one type from `Head` and `HTML-Metadata`. Blank attributes become null."""

    def strip_to_null(value: Column) -> Column:
        return get(array_remove(array(strip(as_text(value))), ""), 0)

    def clean_attributes(tag: Column) -> Column:
        return struct(*(strip_to_null(tag[name]).alias(name) for name in attributes))

    tag_arrays = (
        get_json_field(
            col("page"), f"{path}.{tag_type}", _build_tag_array_schema(attributes)
        )
        for path in (_HEAD_PATH, _HTML_PATH)
    )
    return transform(flatten(array_compact(array(*tag_arrays))), clean_attributes)


def _build_tag_array_schema(attributes: Sequence[str]) -> str:
    return f"array<struct<{', '.join(f'{name}: variant' for name in attributes)}>>"


def _extract_tag_values(page: Column, tag_type: str, *attributes: str) -> Column:
    """Extract each tag's first non-empty attribute, using `HTML-Metadata` if `Head` has no tags."""
    schema = _build_tag_array_schema(attributes)
    head_has_tags = get_json_field(page, f"{_HEAD_PATH}.{tag_type}[0]").isNotNull()
    tags = when(
        head_has_tags, get_json_field(page, f"{_HEAD_PATH}.{tag_type}", schema)
    ).otherwise(get_json_field(page, f"{_HTML_PATH}.{tag_type}", schema))

    def get_first_non_empty(tag: Column) -> Column:
        texts = array(*[as_text(tag[name]) for name in attributes])
        return get(F.filter(texts, lambda text: text != ""), 0)

    values = array_compact(transform(tags, get_first_non_empty))
    return coalesce(values, array().cast("array<string>"))


def parse_page_records(records: DataFrame) -> DataFrame:
    """Return one flattened row for each metadata record whose body is a valid JSON object."""
    fields = [value.alias(name) for name, value in page_fields().items()]
    pages = with_parsed_page(records.filter(is_metadata())).filter(isnotnull("page"))
    return pages.select("file_path", "record_no", *fields)


def with_domain(
    df: DataFrame, url_col: str, output_col: str, platform: Platform
) -> DataFrame:
    """Add the store domain of `url_col` as `output_col`, dropping rows that have none."""
    return with_column_computed_once(
        df, output_col, url_domain(url_col, platform)
    ).filter(isnotnull(output_col))


def parse_site_pages(
    records: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return the `parse_page_records` rows that have a store domain, with a `domain` column."""
    return with_domain(parse_page_records(records), "page_uri", "domain", platform)
