"""Select the crawl and the archives to scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    lit,
    max_by,
    split,
    struct,
    when,
)

from storescan.functions.text import strip
from storescan.operators.relational import number_rows_in_blocks

# Crawl ids have the form CC-MAIN-<year>-<number>. The default is used when the catalog has none.
CRAWL_PREFIX = "CC-MAIN-"
DEFAULT_CRAWL = "CC-MAIN-2025-05"

_LINES_PER_BLOCK = 65_536


@dataclass(frozen=True)
class FileSelection:
    """A deterministic subset of a crawl, for a trial run or for resuming an interrupted scan.

    Among the first `first_files` archives, archive i belongs to slice i modulo `slice_count`. Only
    the listed `slices` are selected, each limited to `files_per_slice` files. A limit of 0 means
    unlimited, and `slices=None` selects every slice.
    """

    first_files: int = 0
    slice_count: int = 1
    slices: Sequence[int] | None = None
    files_per_slice: int = 0

    def __post_init__(self) -> None:
        if self.slice_count < 1 or min(self.first_files, self.files_per_slice) < 0:
            raise ValueError(
                "The slice count must be positive and file limits not negative"
            )
        if invalid_slices := [
            n for n in self.slices or () if not 0 <= n < self.slice_count
        ]:
            raise ValueError(
                f"Slices {invalid_slices} are not among the {self.slice_count} slices"
            )


WHOLE_CRAWL = FileSelection()


def get_latest_crawl(catalog: DataFrame) -> DataFrame:
    """Return one row with the latest `crawl_id` by year and number. Unparseable ids rank last."""
    id_parts = split("crawl_id", "-")
    year, number = (get(id_parts, index).try_cast("bigint") for index in (2, 3))
    is_valid = year.isNotNull() & number.isNotNull()
    sort_key = struct(
        when(is_valid, year).otherwise(0),
        when(is_valid, number).otherwise(0),
        "crawl_id",
    )
    latest_id = coalesce(max_by("crawl_id", sort_key), lit(DEFAULT_CRAWL))
    return catalog.filter(col("crawl_id").startswith(CRAWL_PREFIX)).agg(
        latest_id.alias("crawl_id")
    )


def parse_manifest_paths(manifest: DataFrame) -> DataFrame:
    """Return the trimmed, non-blank manifest lines as `crawl_id`, `line_no` and `file_path`."""
    lines = manifest.select("crawl_id", "line_no", strip("line").alias("file_path"))
    return lines.filter(col("file_path") != "")


def get_distinct_archives(manifest: DataFrame) -> DataFrame:
    """Return the distinct `crawl_id` and `file_path` pairs, for when order does not matter."""
    return parse_manifest_paths(manifest).select("crawl_id", "file_path").distinct()


def index_manifest_paths(manifest: DataFrame) -> DataFrame:
    """Number each crawl's paths with a zero-based `file_ord`, skipping blank lines."""
    block = floor(col("line_no") / _LINES_PER_BLOCK)
    paths = parse_manifest_paths(manifest)
    indexed_paths = number_rows_in_blocks(
        paths, ["crawl_id"], block, ["line_no"], "file_ord"
    )
    return indexed_paths.select("crawl_id", "file_ord", "file_path")


def select_files(paths: DataFrame, selection: FileSelection) -> DataFrame:
    """Filter the output of `index_manifest_paths` by `selection` and add each file's `slice`."""
    position = col("file_ord")
    files = paths.withColumn("slice", position % selection.slice_count)
    if selection.first_files:
        files = files.filter(position < selection.first_files)
    if selection.slices is not None:
        files = files.filter(col("slice").isin(list(selection.slices)))
    if selection.files_per_slice:
        files = files.filter(
            position < selection.files_per_slice * selection.slice_count
        )
    return files
