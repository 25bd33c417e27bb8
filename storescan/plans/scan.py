"""Scan a crawl for storefronts and append them to the staging log.

A scan checkpoints its hits and completed archives after each batch. On restart, it reads only the
remaining archives. Domains are staged after all archives are complete, because a domain's
detection method comes from the earliest archive in which it is detected.
"""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    max_by,
    sha2,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.util import inheritable_thread_target

from storescan.functions.times import to_utc_datetime
from storescan.operators.crawl_reports import MIN_EXPECTED_RECORDS
from storescan.operators.detection import label_records, build_staging_rows
from storescan.operators.manifest import (
    WHOLE_CRAWL,
    FileSelection,
    get_latest_crawl,
    index_manifest_paths,
    select_files,
)
from storescan.operators.relational import join_lookup, number_rows
from storescan.plans.reporting import log, log_report
from storescan.signatures import DEFAULT_PLATFORM, FULL, Platform
from storescan.sources.crawls import CrawlSource, CrawlTables
from storescan.sources.schemas import (
    DATED_STAGING,
    PROCESSING_LOGS,
    SCAN_HITS,
    SCANNED_ARCHIVES,
)
from storescan.sources.scratch import MaterializationScope, materialized
from storescan.sources.warehouse import Warehouse

LATEST = "latest"
# Checkpoint every ten archives per slice. An unsliced crawl is treated as 200 slices.
SAVE_EVERY = 10
DEFAULT_SLICE_COUNT = 200


@dataclass(frozen=True)
class ScanReport:
    """Cumulative metrics across all runs of a scan; only `rows_written` is for the current run.

    File metrics count manifest lines, while archive metrics count distinct archives. Short files
    include missing ones. Malformed pages mention the platform but could not be parsed.
    """

    crawl_id: str
    files_processed: int
    files_with_hits: int
    short_files: int
    unreadable_files: int
    malformed_pages: int
    archives_finished: int
    archives_left: int
    domains: int
    rows_written: int


def resolve_crawl(source: CrawlSource, crawl_id: str) -> str:
    """Resolve 'latest' (case-insensitive) to the newest crawl ID; return other IDs unchanged."""
    if crawl_id.lower() != LATEST:
        return crawl_id
    return get_latest_crawl(source.catalog()).first()["crawl_id"]


def scan_crawl(
    source: CrawlSource,
    warehouse: Warehouse,
    crawl_id: str = LATEST,
    *,
    mode: str = FULL,
    selection: FileSelection = WHOLE_CRAWL,
    scan_name: str = "",
    save_every: int = SAVE_EVERY,
    stop_after: int | None = None,
    platform: Platform = DEFAULT_PLATFORM,
    run_time: datetime | None = None,
) -> ScanReport:
    """Stage one row for each storefront domain in the selected archives of a crawl.

    Records are read in a single pass. Unreadable records are skipped and unreadable archives are
    recorded in the processing log. Nothing is staged if there are no hits.

    Runs with the same crawl, detection rules, selection and `scan_name` share a checkpoint, so use
    a new name to force a full rescan. `stop_after` limits the number of archives in this run.
    """
    run_time = to_utc_datetime(run_time)
    crawl_id = resolve_crawl(source, crawl_id)
    platform = platform.in_mode(mode)
    staging_table = warehouse.table(DATED_STAGING)
    progress = _ScanProgress(warehouse, crawl_id, platform, selection, scan_name)
    slice_count = (
        selection.slice_count if selection.slice_count > 1 else DEFAULT_SLICE_COUNT
    )
    with MaterializationScope() as scope:
        archives_df = scope.store(_archives(source.manifest(crawl_id), selection))
        run_number = progress.starts() + 1
        pending_df = (
            archives_df.join(progress.archives(), "file_path", "anti")
            if run_number > 1
            else archives_df
        )
        if stop_after is not None:
            pending_df = pending_df.orderBy("file_ord").limit(stop_after)
        batches = _split_into_batches(pending_df, save_every * slice_count)
        if isinstance(source, CrawlTables) and len(batches) > 1:
            batches = _split_by_path_range(pending_df, len(batches), scope)
        for batch_df in batches:
            with materialized(
                summarize_archive_records(
                    source.records(batch_df, platform.marker), platform
                )
            ) as summary_df:
                progress.save(batch_df, summary_df, run_number, run_time)

        totals = _compute_scan_totals(
            join_lookup(archives_df, progress.archives(), ["file_path"])
        ).first()
        with materialized(
            build_staging_rows(progress.hits(), archives_df, platform)
        ) as discoveries_df:
            domain_count = rows_written = discoveries_df.count()
            if totals["archives_left"]:
                rows_written = 0
            elif run_number > 1:
                discoveries_df = progress.unstaged(discoveries_df)
                rows_written = discoveries_df.count()
            if rows_written:
                staging_table.append(discoveries_df, run_time)
    return log_report(
        ScanReport(
            crawl_id, **totals.asDict(), domains=domain_count, rows_written=rows_written
        )
    )


def summarize_archive_records(records_df: DataFrame, platform: Platform) -> DataFrame:
    """Count each archive's records by domain, detection method and read error, keeping non-hits."""
    return (
        label_records(records_df, platform)
        .groupBy("file_path", "domain", "method", "problem")
        .agg(
            count("record_no").alias("records"),
            count_if("malformed").alias("malformed"),
        )
    )


def log_problems(
    warehouse: Warehouse, df: DataFrame, job_id: str, run_time: datetime
) -> None:
    """Append a processing log entry for each `file_path` with a non-null `problem`."""
    log.warning(
        "Some archives could not be read in full; see table %s", PROCESSING_LOGS.name
    )
    log_key = concat_ws(":", lit(job_id), "file_path", lit(run_time.isoformat()))
    entries_df = df.filter(isnotnull("problem")).select(
        sha2(log_key, 256).alias("log_id"),
        lit("crawl_discovery").alias("job_type"),
        lit(job_id).alias("job_id"),
        lit("failed").alias("status"),
        col("file_path").alias("message"),
        col("problem").alias("error_details"),
    )
    warehouse.table(PROCESSING_LOGS).append(entries_df, run_time)


class _ScanProgress:
    """Checkpoint state shared by all runs of a scan."""

    def __init__(
        self,
        warehouse: Warehouse,
        crawl_id: str,
        platform: Platform,
        selection: FileSelection,
        name: str,
    ):
        slices = None if selection.slices is None else sorted(set(selection.slices))
        settings = repr((platform, replace(selection, slices=slices), name))
        self._scan_id = (
            f"{crawl_id}:{hashlib.sha256(settings.encode()).hexdigest()[:16]}"
        )
        self._crawl_id = crawl_id
        self._warehouse = warehouse
        self._hits = warehouse.table(SCAN_HITS)
        self._archives = warehouse.table(SCANNED_ARCHIVES)

    def hits(self) -> DataFrame:
        return self._hits.read().filter(col("scan_id") == self._scan_id)

    def archives(self) -> DataFrame:
        return self._archives.read().filter(col("scan_id") == self._scan_id)

    def starts(self) -> int:
        """Return the number of runs that completed at least one archive."""
        return self.archives().agg(F.max("finished_by")).first()[0] or 0

    def save(
        self,
        batch_df: DataFrame,
        summary_df: DataFrame,
        run_number: int,
        run_time: datetime,
    ) -> None:
        """Checkpoint a batch, persisting its results before marking its archives complete.

        The writes are too small to saturate the cluster, so hits and errors are written in parallel.
        """
        scan_id = lit(self._scan_id)

        def write_hits() -> None:
            hits_df = summary_df.filter(isnotnull("method")).withColumn(
                "scan_id", scan_id
            )
            self._hits.append(hits_df.select(SCAN_HITS.columns))

        def write_errors() -> None:
            if not summary_df.filter(isnotnull("problem")).isEmpty():
                log_problems(self._warehouse, summary_df, self._crawl_id, run_time)

        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self._warehouse.spark)(write_fn))
                for write_fn in (write_hits, write_errors)
            ]
            metadata_cols = {"scan_id": scan_id, "finished_by": lit(run_number)}
            completed_df = _compute_archive_counts(batch_df, summary_df).withColumns(
                metadata_cols
            )
        for future in futures:
            future.result()
        self._archives.append(completed_df, run_time)

    def unstaged(self, discoveries_df: DataFrame) -> DataFrame:
        """Return a completed scan's unstaged rows, with its completion time as `discovered_at`."""
        finished_at = max_by("finished_at", "finished_by")
        (finished_micros,) = self.archives().agg(unix_micros(finished_at)).first()
        timestamped_df = discoveries_df.withColumn(
            "discovered_at", timestamp_micros(lit(finished_micros))
        )
        key_cols = ["crawl_id", "domain", "discovered_at"]
        return self._warehouse.table(DATED_STAGING).lacking(timestamped_df, key_cols)


def _archives(manifest: DataFrame, selection: FileSelection) -> DataFrame:
    """Return the distinct selected archives with their first manifest position and line count."""
    return (
        select_files(index_manifest_paths(manifest), selection)
        .groupBy("crawl_id", "file_path")
        .agg(F.min("file_ord").alias("file_ord"), count("*").alias("lines"))
    )


def _split_into_batches(archives_df: DataFrame, batch_size: int) -> list[DataFrame]:
    batch_col = floor(col("file_ord") / batch_size)
    batch_ids = sorted(archives_df.agg(collect_set(batch_col)).first()[0])
    return [archives_df.filter(batch_col == batch_id) for batch_id in batch_ids]


def _split_by_path_range(
    archives_df: DataFrame, num_batches: int, scope: MaterializationScope
) -> list[DataFrame]:
    """Split archives into `num_batches` evenly sized batches with non-overlapping path ranges.

    The record table is clustered by path, so a batch reads only the row groups in its range.
    Adjacent manifest entries may span the full path range, so batching in manifest order could
    rescan the whole crawl for every batch.
    """
    ranked_df = scope.store(
        number_rows(archives_df, ["crawl_id"], ["file_path"], "path_ord")
    )
    batch_col = floor(col("path_ord") * num_batches / ranked_df.count())
    return [ranked_df.filter(batch_col == batch_id) for batch_id in range(num_batches)]


def _compute_archive_counts(batch_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    counts_df = summary_df.groupBy("file_path").agg(
        F.sum("records").alias("records"),
        F.sum(when(isnotnull("method"), col("records"))).alias("hit_pages"),
        F.sum("malformed").alias("malformed_pages"),
        F.min("problem").alias("problem"),
    )
    return batch_df.select("file_path").join(counts_df, "file_path", "left").fillna(0)


def _compute_scan_totals(archives_df: DataFrame) -> DataFrame:
    record_count = col("records")
    file_conditions = {
        "files_processed": record_count.isNotNull(),
        "files_with_hits": col("hit_pages") > 0,
        "short_files": record_count < MIN_EXPECTED_RECORDS,
        "unreadable_files": isnotnull("problem"),
    }
    return archives_df.agg(
        *(
            F.sum(when(condition, col("lines"))).alias(name)
            for name, condition in file_conditions.items()
        ),
        F.sum("malformed_pages").alias("malformed_pages"),
        count(record_count).alias("archives_finished"),
        count_if(record_count.isNull()).alias("archives_left"),
    ).fillna(0)
