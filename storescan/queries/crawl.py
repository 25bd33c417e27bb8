"""Queries on crawls: manifests, pages, storefront detection and scans."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from storescan.functions.domains import url_domain
from storescan.operators import crawl_reports, detection, manifest, pages
from storescan.operators.manifest import DEFAULT_CRAWL, FileSelection
from storescan.plans import derive
from storescan.plans.scan import scan_crawl
from storescan.queries.inputs import RUN_TIME, read
from storescan.signatures import DEFAULT_PLATFORM, FULL, SCRIPT_ONLY, Platform
from storescan.sources.crawls import CrawlTables
from storescan.sources.schemas import CRAWL_MANIFEST, RECORDS, STAGING
from storescan.sources.trial import create_temp_warehouse
from storescan.sources.warehouse import Warehouse

SAMPLES = {
    "trial": FileSelection(
        first_files=20, slice_count=3, slices=(0, 2), files_per_slice=6
    ),
    "spread": FileSelection(slice_count=200, slices=(0, 7, 150)),
}
_EVIDENCE_COLUMNS = {
    "header": "header_pages",
    "script_src": "script_pages",
    "meta_tag": "meta_pages",
    "platform_link": "link_pages",
    "inline_js": "inline_pages",
}


def latest_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl that 'latest' resolves to."""
    return manifest.get_latest_crawl(*read(spark, data_dir, CRAWL_MANIFEST))


def manifest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each crawl's archive paths with their manifest positions."""
    paths_df = manifest.index_manifest_paths(*read(spark, data_dir, CRAWL_MANIFEST))
    return paths_df.withColumnRenamed("file_path", "path")


def manifest_sample(
    spark: SparkSession, data_dir: str, samples: Mapping[str, FileSelection] = SAMPLES
) -> DataFrame:
    """List the archives that each named selection would scan in each crawl."""
    paths_df = manifest_paths(spark, data_dir)
    sample_dfs = [
        manifest.select_files(paths_df, selection).withColumn("setting", lit(name))
        for name, selection in samples.items()
    ]
    combined_df = reduce(DataFrame.union, sample_dfs)
    return combined_df.select("setting", "crawl_id", "file_ord", "slice", "path")


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each page's URL, scripts, meta tags, links, headers and HTML head into columns."""
    return pages.parse_page_records(*read(spark, data_dir, RECORDS))


def url_domains(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Extract the store domain, if any, from each record's URL."""
    (records_df,) = read(spark, data_dir, RECORDS)
    domain = url_domain("target_uri", platform)
    return records_df.select("file_path", "record_no", domain.alias("domain"))


def page_detection(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return each storefront page with its first matching signature."""
    return detection.detect_page_hits(*read(spark, data_dir, RECORDS), platform)


def page_signatures(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return each page with one match flag per signature, for debugging detection results."""
    return detection.match_page_signatures(*read(spark, data_dir, RECORDS), platform)


def domain_evidence(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Count matching pages per storefront and signature, for reviewing weak detections."""
    evidence_df = detection.aggregate_domain_evidence(
        *read(spark, data_dir, RECORDS), platform
    )
    return evidence_df.withColumnsRenamed(_EVIDENCE_COLUMNS)


def file_hits(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return the storefronts detected in each archive and their detection methods."""
    return detection.detect_file_hits(*read(spark, data_dir, RECORDS), platform)


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per manifest archive, flagging archives that appear missing or truncated."""
    return crawl_reports.audit_archives(*read(spark, data_dir, CRAWL_MANIFEST, RECORDS))


def scan_stats(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Compute summary statistics for a full scan of each crawl."""
    manifest_df, records_df = read(spark, data_dir, CRAWL_MANIFEST, RECORDS)
    return crawl_reports.compute_scan_stats(
        manifest_df, detection.detect_page_hits(records_df, platform)
    )


def crawl_comparison(
    spark: SparkSession,
    data_dir: str,
    old_crawl: str = DEFAULT_CRAWL,
    new_crawl: str = "CC-MAIN-2025-13",
    platform: Platform = DEFAULT_PLATFORM,
) -> DataFrame:
    """Compare two crawls to find domains that joined or left the platform, or were not crawled."""
    input_dfs = read(spark, data_dir, CRAWL_MANIFEST, RECORDS)
    return crawl_reports.compare_crawls(*input_dfs, old_crawl, new_crawl, platform)


def approx_crawl_reach(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Estimate distinct URL and domain counts per crawl and across all crawls."""
    return crawl_reports.estimate_crawl_coverage(
        *read(spark, data_dir, CRAWL_MANIFEST, RECORDS), platform
    )


def approx_heavy_domains(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.001,
    platform: Platform = DEFAULT_PLATFORM,
) -> DataFrame:
    """Find heavy-hitter domains that account for at least `share` of the crawled records."""
    return crawl_reports.find_heavy_hitter_domains(
        *read(spark, data_dir, RECORDS), share, platform
    )


def scan_crawl_to_staging(
    spark: SparkSession,
    data_dir: str,
    crawl_id: str = DEFAULT_CRAWL,
    mode: str = FULL,
    run_time: datetime = RUN_TIME,
    platform: Platform = DEFAULT_PLATFORM,
) -> DataFrame:
    """Return the rows that a scan of one crawl appends to the staging log."""
    source = CrawlTables(Warehouse(spark, data_dir))
    warehouse = create_temp_warehouse(spark)
    scan_crawl(
        source, warehouse, crawl_id, mode=mode, platform=platform, run_time=run_time
    )
    return warehouse.read(STAGING)


def scan_script_only(
    spark: SparkSession,
    data_dir: str,
    crawl_id: str = DEFAULT_CRAWL,
    run_time: datetime = RUN_TIME,
    platform: Platform = DEFAULT_PLATFORM,
) -> DataFrame:
    """Return the rows staged by the fast scan, which matches only script URLs."""
    return scan_crawl_to_staging(
        spark, data_dir, crawl_id, SCRIPT_ONLY, run_time, platform
    )


def store_brands(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return each storefront's name, tagline, description, logo, icon, screenshots and country."""
    return derive.build_store_brands(Warehouse(spark, data_dir), platform)
