"""Detect known tools in the script URLs of crawled pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    explode,
    least,
    length,
    lit,
    lower,
    sha2,
    to_json,
    unhex,
)

from storescan.operators.anchors import extract_ngrams, with_anchor
from storescan.operators.relational import join_lookup, prefilter_by_keys
from storescan.sources.scratch import materialize

ANCHOR_LENGTH = 8


def get_observed_patterns(detections: DataFrame) -> DataFrame:
    """Return a catalog of `entity_id` and `pattern` from the script patterns in past detections."""
    pattern = col("detection_pattern")
    script_detections = detections.filter(
        (col("detection_method") == "script_src") & (pattern != "")
    )
    return script_detections.select("entity_id", pattern.alias("pattern")).distinct()


def get_defined_patterns(
    pixel_definitions: DataFrame, app_definitions: DataFrame
) -> DataFrame:
    """Return a catalog of the script patterns in the active pixel and app definitions."""

    def explode_patterns(definitions: DataFrame, id_col: str) -> DataFrame:
        return definitions.filter("is_active").select(
            col(id_col).alias("entity_id"), explode("script_patterns").alias("pattern")
        )

    patterns = explode_patterns(pixel_definitions, "pixel_id").union(
        explode_patterns(app_definitions, "app_id")
    )
    return patterns.filter(col("pattern") != "").distinct()


def _build_anchored_patterns(catalog: DataFrame) -> DataFrame:
    """Lowercase and deduplicate the patterns, and add an `anchor` to each."""
    patterns = catalog.select("entity_id", lower("pattern").alias("pattern")).distinct()
    anchor_length = least(length("pattern"), lit(ANCHOR_LENGTH))
    return with_anchor(materialize(patterns), "pattern", anchor_length)


def detect_tools_on_pages(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count pages per `domain` and `entity_id` with a script URL containing the tool's pattern.

    A URL can only contain a pattern if it contains the pattern's anchor, which turns the search
    into an equi-join for a catalog of any size. A site's pages mostly load the same scripts and
    sites share URLs, so script lists and URLs are deduplicated before matching.
    """
    anchored_patterns = materialize(_build_anchored_patterns(catalog))
    anchor_lengths = anchored_patterns.agg(collect_set(length("anchor"))).first()[
        0
    ] or [ANCHOR_LENGTH]
    script_lists = materialize(
        pages.groupBy("domain", "script_urls")
        .agg(count("*").alias("pages"))
        .withColumn("list_id", unhex(sha2(to_json("script_urls"), 256)))
    )
    script_urls = script_lists.withColumn("url", explode("script_urls")).drop(
        "script_urls"
    )
    url_ngrams = (
        script_urls.select("url")
        .distinct()
        .withColumn("text", lower("url"))
        .withColumn(
            "anchor",
            explode(concat(*[extract_ngrams("text", lit(n)) for n in anchor_lengths])),
        )
    )
    url_matches = (
        prefilter_by_keys(url_ngrams, anchored_patterns, "anchor")
        .join(anchored_patterns, "anchor")
        .filter(col("text").contains(col("pattern")))
        .select("url", "entity_id")
    )
    return (
        join_lookup(script_urls, url_matches, ["url"], "inner")
        .select("domain", "entity_id", "list_id", "pages")
        .distinct()
        .groupBy("domain", "entity_id")
        .agg(F.sum("pages").alias("page_count"))
    )
