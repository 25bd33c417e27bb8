"""Crawl sources, backed by either the published crawl files or tables loaded from them."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from storescan.operators.relational import prefilter_by_keys, prune_by_values
from storescan.sources.archives import read_archives
from storescan.sources.schemas import CRAWL_MANIFEST, RECORDS
from storescan.sources.scratch import materialize
from storescan.sources.warehouse import Warehouse

# Common Crawl's file names for the crawl catalog and for each crawl's manifest of WAT archives.
CATALOG_FILE = "collinfo.json"
MANIFEST_FILE = "crawl-data/{crawl_id}/wat.paths.gz"


class CrawlSource(Protocol):
    def catalog(self) -> DataFrame:
        """Return the `crawl_id` of every crawl, possibly with duplicates."""

    def manifest(self, crawl_id: str) -> DataFrame:
        """Return a crawl's raw manifest, with columns `crawl_id`, `line_no` and `line`."""

    def records(self, files: DataFrame, marker: str = "") -> DataFrame:
        """Return the records of at least the given `file_path`s, plus a `problem` row per read error.

        Bodies that cannot contain the `marker` keyword may be left null.
        """


@dataclass(frozen=True)
class CrawlFiles:
    """Reads crawls from a directory or bucket in Common Crawl's layout; `tasks` sets parallelism.

    The catalog is only needed to find the latest crawl. `catalog_path` overrides its location.
    """

    spark: SparkSession
    root: str
    tasks: int | None = None
    catalog_path: str | None = None

    def catalog(self) -> DataFrame:
        path = self.catalog_path or f"{self.root}/{CATALOG_FILE}"
        crawls = self.spark.read.json(
            path, "id string", multiLine=True, mode="FAILFAST"
        )
        return crawls.toDF("crawl_id")

    def manifest(self, crawl_id: str) -> DataFrame:
        path = f"{self.root}/{MANIFEST_FILE.format(crawl_id=crawl_id)}"
        # Gzip is not splittable, so one task reads the file and the IDs increase in line order.
        lines = self.spark.read.text(path, lineSep="\n").select(
            lit(crawl_id).alias("crawl_id"),
            monotonically_increasing_id().alias("line_no"),
            col("value").alias("line"),
        )
        return materialize(lines)

    def records(self, files: DataFrame, marker: str = "") -> DataFrame:
        return read_archives(files, self.root, self.tasks, marker)


@dataclass(frozen=True)
class CrawlTables:
    """Reads crawls from a warehouse's manifest and record tables."""

    warehouse: Warehouse

    def catalog(self) -> DataFrame:
        return self.warehouse.read(CRAWL_MANIFEST).select("crawl_id")

    def manifest(self, crawl_id: str) -> DataFrame:
        return self.warehouse.read(CRAWL_MANIFEST).filter(col("crawl_id") == crawl_id)

    def records(self, files: DataFrame, marker: str = "") -> DataFrame:
        pruned = prune_by_values(self.warehouse.read(RECORDS), files, "file_path")
        filtered = prefilter_by_keys(pruned, files, "file_path")
        if "problem" in filtered.columns:
            return filtered
        return filtered.withColumn("problem", lit(None).cast("string"))
