"""Streaming discovery driven by new entries in the crawl manifests.

The source streams manifest lines rather than archive files, because Spark's file listing skips
names that start with `_` or `.` and would list the whole crawl for every batch. Instead, tasks open
exactly the listed paths. An archive is marked as processed only after its sightings and staging
rows are written, and every write is idempotent, so a failure never loses or duplicates rows.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    desc,
    isnotnull,
    lit,
    min_by,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from storescan.functions.times import to_utc_datetime
from storescan.operators.manifest import parse_manifest_paths
from storescan.operators.relational import first_per_key
from storescan.plans.scan import (
    SAVE_EVERY,
    DEFAULT_SLICE_COUNT,
    summarize_archive_records,
    log_problems,
)
from storescan.signatures import DEFAULT_PLATFORM, Platform
from storescan.sources.archives import estimate_archive_stats, read_archives
from storescan.sources.schemas import (
    ARCHIVE_SIGHTINGS,
    DATED_STAGING,
    FOLLOWED_ARCHIVES,
)
from storescan.sources.scratch import MaterializationScope, materialized
from storescan.sources.warehouse import Warehouse
from storescan.streaming.runner import for_each_batch

BYTES_PER_COMMIT = 512 << 20

_ARCHIVE_KEY = ["crawl_id", "file_path"]
_STOREFRONT_KEY = ["crawl_id", "domain"]
_SIGHTING_KEY = ["crawl_id", "file_path", "domain", "discovery_method"]


@dataclass(frozen=True)
class ListedArchives:
    """Reads the listed archives under `root` and stages each storefront once per crawl.

    Progress is committed roughly every `save_every` archives, regardless of batch size. Each commit
    queries the sightings and staging tables, which takes longer than reading thousands of small
    archives, so small archives are committed together up to roughly `save_bytes`.
    """

    warehouse: Warehouse
    root: str
    tasks: int | None = None
    save_every: int = SAVE_EVERY * DEFAULT_SLICE_COUNT
    platform: Platform = DEFAULT_PLATFORM
    run_time: datetime | None = None
    save_bytes: int = BYTES_PER_COMMIT

    def follow(self, manifest: DataFrame) -> DataStreamWriter:
        """Build the job for a stream of manifest lines. Paths are deduplicated within each crawl."""
        progress_table = self.warehouse.table(FOLLOWED_ARCHIVES)

        def process_new_archives(batch: DataFrame) -> None:
            with materialized(batch.distinct()) as listed_archives:
                self._read(
                    progress_table.lacking(listed_archives, _ARCHIVE_KEY).withColumn(
                        "known", lit("")
                    )
                )

        paths = parse_manifest_paths(manifest).select(_ARCHIVE_KEY)
        return for_each_batch(
            paths, self.warehouse, FOLLOWED_ARCHIVES.name, process_new_archives
        )

    def retry(self, damaged: bool = False) -> None:
        """Retry missing archives, which may have since arrived, and optionally `damaged` ones.

        Call this only while the streaming job is stopped.
        """
        should_retry = isnotnull("problem") if damaged else col("problem") == "missing"
        pending = self.warehouse.table(FOLLOWED_ARCHIVES).read().filter(should_retry)
        self._read(pending.select(*_ARCHIVE_KEY, col("problem").alias("known")))

    def report(self) -> DataFrame:
        """Return each processed archive's `records` and `problem`, one row per `domain` found.

        `staged` flags the sighting that produced the domain's staging row for that crawl.
        """
        sightings = self._strongest(
            self.warehouse.table(ARCHIVE_SIGHTINGS).read(), "staged"
        )
        archives = self.warehouse.table(FOLLOWED_ARCHIVES).read()
        return archives.join(sightings, _ARCHIVE_KEY, "left").fillna(False, ["staged"])

    def _read(self, pending: DataFrame) -> None:
        """Process archives in chunks. A problem already in the `known` column is not logged again."""
        with materialized(pending) as archives:
            num_chunks = estimate_archive_stats(archives, self.root).portions(
                self.save_every, self.save_bytes
            )
            for chunk in range(num_chunks):
                self._save(
                    archives.filter(pmod(xxhash64("file_path"), num_chunks) == chunk)
                )

    def _save(self, archives: DataFrame) -> None:
        now = to_utc_datetime(self.run_time)
        records = read_archives(archives, self.root, self.tasks, self.platform.marker)
        with materialized(summarize_archive_records(records, self.platform)) as summary:
            hits = summary.filter(isnotnull("method")).join(archives, "file_path")
            self._stage(
                self._strongest(hits.withColumnRenamed("method", "discovery_method")),
                now,
            )
            totals = summary.groupBy("file_path").agg(
                F.sum("records").alias("records"), F.min("problem").alias("problem")
            )
            processed = archives.join(totals, "file_path", "left").fillna(
                0, ["records"]
            )
            if not (
                new_problems := processed.filter(col("problem") != col("known"))
            ).isEmpty():
                problems = new_problems.select("file_path", "problem").distinct()
                log_problems(self.warehouse, problems, FOLLOWED_ARCHIVES.name, now)
            self.warehouse.table(FOLLOWED_ARCHIVES).upsert(
                processed.drop("known"), _ARCHIVE_KEY
            )

    def _stage(self, hits: DataFrame, now: datetime) -> None:
        """Write flagged sightings before staging their domains, so the flags survive a restart."""
        staging_table = self.warehouse.upgraded(DATED_STAGING)
        sightings_table = self.warehouse.table(ARCHIVE_SIGHTINGS)
        with MaterializationScope() as scope:
            sightings = scope.store(hits)
            if sightings.isEmpty():
                return
            existing = sightings_table.read_keys(sightings, _STOREFRONT_KEY)
            unstaged = staging_table.lacking(sightings, _STOREFRONT_KEY).withColumn(
                "staged", lit(False)
            )
            already_flagged = existing.filter("staged").join(
                unstaged, _STOREFRONT_KEY, "left_semi"
            )
            order_by = [desc("staged"), "file_path"]
            to_stage = first_per_key(
                already_flagged.unionByName(unstaged), _STOREFRONT_KEY, order_by
            )
            to_stage = scope.store(to_stage.withColumn("staged", lit(True)))
            flagged = sightings.join(to_stage, _SIGHTING_KEY, "left").fillna(
                False, ["staged"]
            )
            sightings_table.append(flagged.join(existing, flagged.columns, "left_anti"))
            staging_rows = to_stage.drop("file_path", "staged").withColumn(
                "confidence", lit(1.0)
            )
            staging_table.append(staging_rows, now)

    def _strongest(self, sightings: DataFrame, *flag_columns: str) -> DataFrame:
        """Return one row per archive and domain, with its highest-priority discovery method."""
        rank = array_position(lit(self.platform.methods), col("discovery_method"))
        return sightings.groupBy(*_ARCHIVE_KEY, "domain").agg(
            min_by("discovery_method", rank).alias("discovery_method"),
            *(bool_or(column).alias(column) for column in flag_columns),
        )
