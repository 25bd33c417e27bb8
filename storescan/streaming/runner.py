"""File stream sources and helpers for running micro-batch jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from storescan.sources.crawls import MANIFEST_FILE
from storescan.sources.layout import Layout
from storescan.sources.warehouse import Warehouse

FILES_PER_BATCH = 1000
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def read_directory_stream(
    spark: SparkSession,
    directory: str,
    layout: Layout,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from the existing and newly arriving Parquet files in a directory."""
    return _read_parquet_stream(
        spark, layout, path=directory, maxFilesPerTrigger=files_per_batch
    )


def read_table_stream(
    warehouse: Warehouse, layout: Layout, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream all past and future appends to a table, each row once and as originally written.

    Rewrites neither interrupt the stream nor appear in it. It reads the originally appended files,
    so delete a table's `old_copies` only after its streams have processed them.
    """
    options = warehouse.added_files(layout)
    return _read_parquet_stream(
        warehouse.spark, layout, maxFilesPerTrigger=files_per_batch, **options
    )


def _read_parquet_stream(
    spark: SparkSession, layout: Layout, **options: object
) -> DataFrame:
    # Spark moves a partition column last on discovery, but cannot discover it in an empty directory.
    schema = StructType(
        sorted(layout.stored_schema, key=lambda c: c.name == layout.day_column)
    )
    return spark.readStream.load(format="parquet", schema=schema, **options).select(
        layout.columns
    )


def read_manifest_stream(
    spark: SparkSession,
    root: str,
    crawl_id: str = "*",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the manifest lines published under `root`, for one crawl or for all crawls.

    Each file is read once regardless of age, so it must be published atomically. A manifest is
    extended by adding sibling files, such as `wat.paths.2.gz`. `line_no` is always null.
    """
    path_glob = MANIFEST_FILE.format(crawl_id=crawl_id).removesuffix(".gz") + "*"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.text(f"{root}/{path_glob}", lineSep="\n").select(
        regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1).alias("crawl_id"),
        lit(None).cast("bigint").alias("line_no"),
        col("value").alias("line"),
    )


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame], object],
    numbered: bool = False,
) -> DataStreamWriter:
    """Build a job that passes each micro-batch's new or updated rows to `handler`.

    The job is checkpointed in the warehouse under `name`, so it resumes where it stopped. An
    in-flight batch is replayed on restart, so `handler` must be idempotent. Spark cannot push
    anything from `handler` down into the scan, so select and filter on the stream itself.
    `numbered` adds the batch ID as the column `batch`, which is stable across replays.
    """

    def process_batch_with_aqe(batch: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but a batch's joins and writes need it.
        conf = batch.sparkSession.conf
        original_aqe_setting = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, warehouse.spark.conf.get(_AQE_ENABLED_KEY))
        try:
            handler(
                batch.withColumn("batch", lit(batch_id).cast("bigint"))
                if numbered
                else batch
            )
        finally:
            conf.set(_AQE_ENABLED_KEY, original_aqe_setting)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .foreachBatch(process_batch_with_aqe)
    )


def run(job: DataStreamWriter, interval: str | None = None) -> None:
    """Process all available data and stop, or keep running at an `interval` such as '5 minutes'."""
    writer = (
        job.trigger(processingTime=interval)
        if interval
        else job.trigger(availableNow=True)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
