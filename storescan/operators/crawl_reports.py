"""Crawl reports on archive completeness, hit counts and coverage.

Records are aggregated per archive before joining the manifest, so record bodies are never shuffled
and the manifest can be large.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
)

from storescan.functions.domains import url_domain
from storescan.operators.detection import label_records
from storescan.operators.manifest import get_distinct_archives, parse_manifest_paths
from storescan.operators.pages import is_metadata, with_domain
from storescan.operators.relational import (
    join_lookup,
    prefilter_by_keys,
    prune_by_values,
    with_membership_flag,
)
from storescan.signatures import DEFAULT_PLATFORM, Platform
from storescan.sources.scratch import materialize

MIN_EXPECTED_RECORDS = 10
_HLL_LG_CONFIG_K = 14


def audit_archives(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Count records per manifest archive; `is_short` flags missing or likely truncated archives."""
    counts = records.groupBy("file_path").agg(
        count("*").alias("records"), count_if(is_metadata()).alias("metadata_records")
    )
    return (
        get_distinct_archives(manifest)
        .join(counts, "file_path", "left")
        .fillna(0, ["records", "metadata_records"])
        .select(
            "crawl_id", col("file_path").alias("path"), "records", "metadata_records"
        )
        .withColumn("is_short", col("records") < MIN_EXPECTED_RECORDS)
    )


def compute_scan_stats(manifest: DataFrame, hits: DataFrame) -> DataFrame:
    """Count manifest entries, entries with hits and distinct hit domains for each crawl."""
    entry_counts = (
        parse_manifest_paths(manifest).groupBy("crawl_id", "file_path").count()
    )
    distinct_hits = materialize(hits.select("file_path", "domain").distinct())
    domain_counts = (
        join_lookup(distinct_hits, entry_counts, ["file_path"], "inner")
        .groupBy("crawl_id")
        .agg(count_distinct("domain").alias("unique_domains"))
    )
    return (
        with_membership_flag(entry_counts, distinct_hits, "file_path", "has_hits")
        .groupBy("crawl_id")
        .agg(
            F.sum("count").alias("files_processed"),
            F.sum(when(col("has_hits"), col("count"))).alias("files_with_hits"),
        )
        .join(domain_counts, "crawl_id", "left")
        .fillna(0)
    )


def compare_crawls(
    manifest: DataFrame,
    records: DataFrame,
    old_crawl: str,
    new_crawl: str,
    platform: Platform = DEFAULT_PLATFORM,
) -> DataFrame:
    """Classify how each storefront found in either crawl changed between the two.

    A domain is only marked 'joined' or 'left' if the other crawl visited it and found no signature.
    """
    archives = (
        get_distinct_archives(
            manifest.filter(col("crawl_id").isin(old_crawl, new_crawl))
        )
        .groupBy("file_path")
        .agg(
            bool_or(col("crawl_id") == old_crawl).alias("in_old"),
            bool_or(col("crawl_id") == new_crawl).alias("in_new"),
        )
    )
    pruned_records = prune_by_values(
        records.filter(is_metadata()), archives, "file_path"
    )
    filtered_records = prefilter_by_keys(pruned_records, archives, "file_path")
    page_counts = (
        label_records(filtered_records, platform, all_pages=True)
        .filter(isnotnull("domain"))
        .groupBy("file_path", "domain")
        .agg(count("*").alias("pages"), count("method").alias("hits"))
    )
    totals = [
        F.sum(when(col(f"in_{crawl}"), col(metric)).otherwise(0)).alias(
            f"{crawl}_{metric}"
        )
        for crawl in ("old", "new")
        for metric in ("pages", "hits")
    ]
    was_hit = col("old_hits") > 0
    is_hit = col("new_hits") > 0
    status = (
        when(was_hit & is_hit, "kept")
        .when(is_hit & (col("old_pages") > 0), "joined")
        .when(is_hit, "first_crawled")
        .when(col("new_pages") > 0, "left")
        .otherwise("not_recrawled")
    )
    return (
        join_lookup(page_counts, archives, ["file_path"], "inner")
        .groupBy("domain")
        .agg(*totals)
        .filter(was_hit | is_hit)
        .withColumn("status", status)
    )


def estimate_crawl_coverage(
    manifest: DataFrame, records: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Count metadata records and estimate distinct URLs and domains, per crawl and overall.

    The grand total row has a null `crawl_id`. Each archive is aggregated into two HyperLogLog
    sketches with a standard error under 1%, which are then merged.
    """
    sketches = (
        records.filter(is_metadata())
        .groupBy("file_path")
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("target_uri", _HLL_LG_CONFIG_K).alias("urls"),
            hll_sketch_agg(url_domain("target_uri", platform), _HLL_LG_CONFIG_K).alias(
                "domains"
            ),
        )
    )
    rollup_key = explode(array("crawl_id", lit(None)))
    archive_groups = get_distinct_archives(manifest.withColumn("crawl_id", rollup_key))
    zero_total_row = records.sparkSession.range(1).toDF("records")

    def estimate_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(name)).alias(name)

    return (
        sketches.join(archive_groups, "file_path")
        .unionByName(zero_total_row, allowMissingColumns=True)
        .groupBy("crawl_id")
        .agg(
            F.sum("records").alias("records"),
            estimate_distinct("urls"),
            estimate_distinct("domains"),
        )
    )


def find_heavy_hitter_domains(
    records: DataFrame, min_share: float, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return record counts for domains with at least `min_share` of all metadata records.

    Counts are partially aggregated before the shuffle, so large domains do not cause skew.
    """
    domain_records = with_domain(
        records.filter(is_metadata()), "target_uri", "domain", platform
    )
    counts = domain_records.groupBy("domain").agg(count("*").alias("records"))
    return counts.filter(
        col("records") / counts.agg(F.sum("records")).scalar() >= min_share
    )
