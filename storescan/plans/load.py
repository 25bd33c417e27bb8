"""Create warehouse tables and load data into them."""

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.util import inheritable_thread_target

from storescan.functions.times import to_utc_datetime
from storescan.operators.manifest import (
    WHOLE_CRAWL,
    FileSelection,
    index_manifest_paths,
    select_files,
)
from storescan.operators.relational import prune_by_values
from storescan.plans.reporting import log, log_report
from storescan.plans.scan import LATEST, log_problems, resolve_crawl
from storescan.sources.archives import read_archives
from storescan.sources.crawls import CrawlFiles
from storescan.sources.json_rows import read_json_rows
from storescan.sources.layout import Layout
from storescan.sources.schemas import (
    CRAWL_MANIFEST,
    LOADED_RECORDS,
    REJECTED_ROWS,
    TABLES,
)
from storescan.sources.scratch import MaterializationScope, materialized
from storescan.sources.warehouse import Warehouse

_MAX_CONCURRENT_LOADS = 4


@dataclass(frozen=True)
class InsertReport:
    table_name: str
    accepted: int
    rejected: int


@dataclass(frozen=True)
class ArchiveReport:
    records: int
    unreadable_files: int


def create_tables(
    warehouse: Warehouse, layouts: Iterable[Layout] = TABLES.values()
) -> None:
    """Create any missing tables. Existing tables keep their layout and data."""
    for layout in layouts:
        if not warehouse.has(layout):
            warehouse.table(layout)


def load_tables(
    source: Warehouse, warehouse: Warehouse, layouts: Sequence[Layout]
) -> None:
    """Append all rows from the source tables, using the declared partitioning and clustering.

    Tables load concurrently so that small ones do not leave the cluster idle. A null in a
    required column fails that table's load, and none of its rows are written.

    Spark already distributes input files across tasks by size, so rows are shuffled only to
    colocate each date partition. Otherwise, every task would write a small file per partition.
    """

    @inheritable_thread_target(warehouse.spark)
    def load_table(layout: Layout) -> None:
        table = warehouse.table(layout)
        append = table.append if table.layout.day_column else table.append_unshuffled
        append(source.read(layout))
        log.info("Loaded %s", layout.name)

    with ThreadPoolExecutor(_MAX_CONCURRENT_LOADS) as pool:
        list(pool.map(load_table, layouts))


def get_partition_sizes(warehouse: Warehouse, layouts: Sequence[Layout]) -> DataFrame:
    """Count rows per table and partition date; the date is null if a table or row has none."""

    def select_partition_dates(layout: Layout) -> DataFrame:
        date_col = (
            col(layout.day_column) if layout.day_column else lit(None).cast("date")
        )
        df = warehouse.table(layout).read(with_day=True)
        return df.select(
            lit(layout.name).alias("table_name"), date_col.alias("partition_date")
        )

    combined_df = reduce(DataFrame.union, map(select_partition_dates, layouts))
    return combined_df.groupBy(combined_df.columns).agg(count("*").alias("row_count"))


def add_column(warehouse: Warehouse, layout: Layout, column_ddl: str) -> None:
    """Add a nullable column, given as DDL such as 'rating double', to a stored table."""
    table = warehouse.table(layout)
    table.evolve(table.layout.with_column(column_ddl))


def insert_rows(
    warehouse: Warehouse,
    layout: Layout,
    df: DataFrame,
    *,
    run_time: datetime | None = None,
) -> InsertReport:
    """Fill in omitted columns and append the rows, quarantining any that lack a required value."""
    run_time = to_utc_datetime(run_time)
    layout = warehouse.table(layout).layout
    rejection_reason = concat(lit("missing "), layout.first_missing())
    validated_df = layout.complete(df, run_time).select(
        to_json(struct(*df.columns)).alias("line"),
        struct(*layout.columns).alias("row"),
        rejection_reason.alias("reason"),
    )
    return _append_or_reject(warehouse, layout, validated_df, run_time)


def ingest_json(
    warehouse: Warehouse, layout: Layout, path: str, *, run_time: datetime | None = None
) -> InsertReport:
    """Append the JSON lines under `path` that match the table schema and quarantine the rest."""
    run_time = to_utc_datetime(run_time)
    layout = warehouse.table(layout).layout
    validated_df = read_json_rows(warehouse.spark, path, layout, run_time)
    return _append_or_reject(warehouse, layout, validated_df, run_time)


def _append_or_reject(
    warehouse: Warehouse, layout: Layout, validated_df: DataFrame, run_time: datetime
) -> InsertReport:
    is_valid = isnull("reason")
    with materialized(
        validated_df.withColumn("line", when(~is_valid, col("line")))
    ) as df:
        report = InsertReport(
            layout.name, *df.agg(count_if(is_valid), count("reason")).first()
        )
        if report.rejected:
            rejected_df = (
                df.filter(~is_valid)
                .drop("row")
                .withColumn("table_name", lit(layout.name))
            )
            warehouse.table(REJECTED_ROWS).append(rejected_df, run_time)
        if report.accepted:
            warehouse.table(layout).append(df.filter(is_valid).select("row.*"))
    return log_report(report)


def load_archives(
    warehouse: Warehouse,
    files_df: DataFrame,
    root: str,
    *,
    tasks: int | None = None,
    run_time: datetime | None = None,
) -> ArchiveReport:
    """Append records from the listed archives, skipping archives that are already loaded.

    Records are written once, directly to the table. For a corrupt archive, the readable records
    are kept and the last one holds the error in `problem`. Archives that yield no records are
    reopened to get the cause, which is cheap. All errors are then written to the processing log.
    """
    table = warehouse.upgraded(LOADED_RECORDS)
    loaded_paths_df = table.read().select("file_path").distinct()
    with MaterializationScope() as scope:
        new_paths_df = scope.store(
            files_df.select("file_path")
            .distinct()
            .join(loaded_paths_df, "file_path", "anti")
        )
        if new_paths_df.isEmpty():
            return log_report(ArchiveReport(0, 0))
        table.append(
            read_archives(new_paths_df, root, tasks, attach=True).dropna(
                subset="record_no"
            )
        )
        loaded_totals_df = _compute_archive_totals(
            prune_by_values(table.read(), new_paths_df, "file_path")
        )
        totals_df = scope.store(
            loaded_totals_df.join(new_paths_df, "file_path", "semi")
        )
        if not (
            empty_archives_df := new_paths_df.join(totals_df, "file_path", "anti")
        ).isEmpty():
            totals_df = totals_df.union(
                scope.store(
                    _compute_archive_totals(
                        read_archives(empty_archives_df, root, tasks)
                    )
                )
            )
        summary_df = totals_df.agg(F.sum("records"), count("problem")).toDF(
            "records", "problems"
        )
        report = ArchiveReport(*summary_df.fillna(0).first())
        if report.unreadable_files:
            log_problems(
                warehouse, totals_df, "load_archives", to_utc_datetime(run_time)
            )
    return log_report(report)


def _compute_archive_totals(records_df: DataFrame) -> DataFrame:
    """Total each archive, counting first because `min` on a string forces a sort of its input."""
    counts_df = records_df.groupBy("file_path", "problem").agg(
        count("record_no").alias("records")
    )
    return counts_df.groupBy("file_path").agg(
        F.sum("records").alias("records"), F.min("problem").alias("problem")
    )


def load_crawl(
    source: CrawlFiles,
    warehouse: Warehouse,
    crawl_id: str = LATEST,
    selection: FileSelection = WHOLE_CRAWL,
    *,
    run_time: datetime | None = None,
) -> ArchiveReport:
    """Load a crawl's manifest and selected archives into tables for repeated analysis."""
    manifest_df = source.manifest(resolve_crawl(source, crawl_id))
    warehouse.table(CRAWL_MANIFEST).append_new(manifest_df, ["crawl_id", "line_no"])
    files_df = select_files(index_manifest_paths(manifest_df), selection)
    return load_archives(
        warehouse, files_df, source.root, tasks=source.tasks, run_time=run_time
    )
