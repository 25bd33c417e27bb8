"""Detect storefront pages by matching platform signatures.

Detection needs no shuffle. Record bodies are dropped in the task that reads them, so only
domains reach later stages.
"""

import re
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    exists,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from storescan.functions.domains import url_domain
from storescan.operators.pages import is_metadata, page_fields, with_parsed_page
from storescan.operators.relational import join_lookup, with_column_computed_once
from storescan.signatures import DEFAULT_PLATFORM, Platform, Rule

_LIST_FIELDS = ("script_urls", "meta_contents", "link_urls")


def build_platform_prefilter(platform: Platform) -> Column:
    """Build a predicate on the raw body that skips parsing most of a crawl without losing hits.

    The body must contain the platform's marker or a Unicode escape of one of its letters.
    """
    case_variants = [{letter.lower(), letter.upper()} for letter in platform.marker]
    # Java matches explicit character classes faster than a case-insensitive pattern.
    marker_pattern = "".join(
        f"[{re.escape(''.join(sorted(variants)))}]" for variants in case_variants
    )
    escape_pattern = "|".join(
        f"{ord(char):04x}" for char in sorted(set().union(*case_variants))
    )
    body = col("body")
    return body.rlike(marker_pattern) | (
        body.contains("\\u") & body.rlike(rf"\\u(?i:{escape_pattern})")
    )


def _matches(rule: Rule, fields: Mapping[str, Column]) -> Column:
    pattern = f"(?i){rule.pattern}"
    if rule.field in _LIST_FIELDS:
        return exists(fields[rule.field], lambda value: value.rlike(pattern))
    return coalesce(fields[rule.field].rlike(pattern), lit(False))


@cache
def _build_page_label_columns(platform: Platform) -> tuple[Column, Column, Column]:
    """Build the prefilter, domain and first-matching-rule expressions, cached across batches."""
    fields = page_fields()
    method = coalesce(
        *[when(_matches(rule, fields), rule.method) for rule in platform.rules]
    )
    return (
        build_platform_prefilter(platform),
        url_domain(fields["page_uri"], platform),
        method,
    )


def label_records(
    records: DataFrame,
    platform: Platform,
    all_pages: bool = False,
    keep: Sequence[str] = (),
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each record's page `domain` and first matching rule (`method`), and drop its body.

    Both are null for records that are not pages of a store domain. Pages that match no rule have
    a null `method`, and retain their `domain` only with `all_pages`, which parses far more records.
    A record is `malformed` if it passes the prefilter but is not a JSON object. `keep` lists the
    `page_fields` to add, and `derived` defines extra columns computed from the parsed `page`.
    """
    fields = page_fields()
    prefilter, domain, method = _build_page_label_columns(platform)
    is_candidate = col("_candidate")
    flagged = records.withColumn("_candidate", prefilter)
    pages = with_parsed_page(flagged, None if all_pages else is_candidate)
    domain_pages = with_column_computed_once(
        pages, "domain", when(isnotnull("page"), domain)
    )
    labeled = with_column_computed_once(
        domain_pages, "method", when(is_candidate & isnotnull("domain"), method)
    )
    if not all_pages:
        labeled = labeled.withColumn("domain", when(isnotnull("method"), col("domain")))
    is_malformed = coalesce(is_metadata() & is_candidate & isnull("page"), lit(False))
    extra_columns = {"malformed": is_malformed} | {name: fields[name] for name in keep}
    return labeled.withColumns(extra_columns | dict(derived or {})).drop(
        "_candidate", "page"
    )


def detect_page_hits(
    records: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return one row per storefront page: `file_path`, `record_no`, `domain` and `method`."""
    hits = label_records(records.filter(is_metadata()), platform).filter(
        isnotnull("method")
    )
    return hits.select("file_path", "record_no", "domain", "method")


def detect_file_hits(
    records: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return the distinct `file_path`, `domain` and `method` combinations among the page hits."""
    return detect_page_hits(records, platform).drop("record_no").distinct()


def match_page_signatures(
    records: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return every page of a store domain with one boolean column per rule, named by its method."""
    fields = page_fields()
    flagged = records.filter(is_metadata()).withColumn(
        "_candidate", build_platform_prefilter(platform)
    )
    pages = with_column_computed_once(
        with_parsed_page(flagged), "domain", url_domain(fields["page_uri"], platform)
    )
    rule_flags = [
        (col("_candidate") & _matches(rule, fields)).alias(rule.method)
        for rule in platform.rules
    ]
    return pages.filter(isnotnull("domain")).select(
        "file_path", "record_no", "domain", *rule_flags
    )


def aggregate_domain_evidence(
    records: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Count the `pages`, `hit_pages` and pages matching each rule per storefront domain."""
    matches_any_rule = array_contains(array(*platform.methods), True)
    return (
        match_page_signatures(records, platform)
        .groupBy("domain")
        .agg(
            count("*").alias("pages"),
            count_if(matches_any_rule).alias("hit_pages"),
            *[count_if(method).alias(method) for method in platform.methods],
        )
        .filter(col("hit_pages") > 0)
    )


def get_first_detections(
    hits: DataFrame, files: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return the `discovery_method` of each `crawl_id` and `domain` with a hit in `files`.

    The method is the highest-priority one in the earliest archive that contains the domain, so
    the result does not depend on task completion order.
    """
    method_priority = array_position(lit(platform.methods), col("method"))
    first_method = min_by("method", struct("file_ord", method_priority))
    archives = files.groupBy("file_path", "crawl_id").agg(
        F.min("file_ord").alias("file_ord")
    )
    archive_hits = join_lookup(hits, archives, ["file_path"], "inner")
    return archive_hits.groupBy("domain", "crawl_id").agg(
        first_method.alias("discovery_method")
    )


def build_staging_rows(
    hits: DataFrame, files: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Build staging log rows from `get_first_detections`. Signature matches have confidence 1.0."""
    return get_first_detections(hits, files, platform).withColumn(
        "confidence", lit(1.0)
    )
