"""Joins, rankings and medians that stay parallel under heavy key skew."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from storescan.sources.scratch import materialize

MOST_BROADCAST_KEYS = 4_000_000
MOST_LISTED_VALUES = 256
MEDIAN_ACCURACY = 10_000
TIGHT_BOUNDS_ROWS = MEDIAN_ACCURACY // 5

_VALUES_PER_LIST = 10

SortOrder = Sequence[Column | str]


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every later filter on it. The `explode`
    acts as an optimizer barrier that prevents this.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a lookup `table` with one or a few rows per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which an aggregate already partitioned by the keys does not. Adding the keys' hash as a join
    key forces that shuffle. A table that turns out to be small is still broadcast.
    """
    key_hash = xxhash64(*keys)
    hashed_table = table.withColumn("_route", key_hash)
    return (
        df.withColumn("_route", key_hash)
        .join(hashed_table, [*keys, "_route"], how)
        .drop("_route")
    )


def with_membership_flag(
    df: DataFrame, members: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a non-null flag indicating whether each row's key occurs in `members`."""
    member_keys = members.select(key).distinct().withColumn(name, lit(True))
    return join_lookup(df, member_keys, [key]).fillna(False, [name])


def left_join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two DataFrames, either of which may have hot keys.

    Spark cannot split skewed partitions on the right side of a left join, but it can on both
    sides of an inner join.
    """
    unmatched = join_lookup(left, right.select(*keys).distinct(), keys, "left_anti")
    return left.join(right, list(keys)).unionByName(unmatched, allowMissingColumns=True)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows whose keys are not in `keys_df`, if a broadcast semi join is feasible.

    This is only an optimization: the caller must do an exact join later, once the data has fewer
    rows or columns. One 8-byte hash per row of `keys_df` is broadcast, after a row count check.
    """
    if keys_df.count() > MOST_BROADCAST_KEYS:
        return df
    key_hashes = broadcast(keys_df.select(xxhash64(*keys).alias("_wanted")))
    return df.join(key_hashes, xxhash64(*keys) == col("_wanted"), "left_semi")


def prune_by_values(df: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Filter with a pushdown predicate so that the scan can skip partitions and row groups.

    The predicate lists the values in `values_df`, or uses their min/max range if there are many.
    `column` must be non-null. As with `prefilter_by_keys`, the caller must do an exact join later.
    """
    if (values := collect_distinct_if_small(values_df, column)) is not None:
        return df.filter(col(column).isin(values))
    return df.filter(
        col(column).between(*values_df.agg(F.min(column), F.max(column)).first())
    )


def collect_distinct_if_small(df: DataFrame, value: Column | str) -> list | None:
    """Collect an expression's distinct values, or return None if too many for an IN filter."""
    distinct_rows = df.select(value).distinct().take(MOST_LISTED_VALUES + 1)
    return (
        [item for (item,) in distinct_rows]
        if len(distinct_rows) <= MOST_LISTED_VALUES
        else None
    )


def isin_chunked(column: str, values: Sequence) -> Column:
    """Build `isin` in chunks, as Parquet pushdown reduces a long list to a min/max range."""
    offsets = range(0, len(values), _VALUES_PER_LIST)
    predicates = (
        col(column).isin(*values[offset : offset + _VALUES_PER_LIST])
        for offset in offsets
    )
    return reduce(or_, predicates, lit(False))


def collect_distinct_dates(df: DataFrame, day: str) -> list[date | None]:
    """Collect the distinct values of a date column, which is safe as dates have low cardinality."""
    return [value for (value,) in df.select(day).distinct().collect()]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key. Each task keeps only its own first rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing `columns` from left to right with nulls lowest."""
    max_rows = df.groupBy(*keys).agg(F.max(struct(*columns)).alias("_row"))
    return max_rows.select(*keys, "_row.*")


def number_rows_in_blocks(
    df: DataFrame, keys: Sequence[str], block: Column, order_by: SortOrder, name: str
) -> DataFrame:
    """Assign zero-based row numbers per key without moving a key's rows into one partition.

    `block` must be non-decreasing in `order_by` order. Each block is numbered independently and
    offset by the total size of the preceding blocks.
    """
    blocked = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    running_total = F.sum("count").over(Window.partitionBy(*keys).orderBy("_block"))
    block_offsets = (
        blocked.groupBy(block_keys)
        .count()
        .withColumn("_start", running_total - col("count"))
    )
    row_number = F.row_number().over(Window.partitionBy(block_keys).orderBy(*order_by))
    return (
        blocked.join(block_offsets.drop("count"), block_keys)
        .withColumn(name, col("_start") + row_number - 1)
        .drop("_block", "_start")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Assign zero-based row numbers per key for any sort order, using range partitions as blocks.

    The input partition id breaks ties, so even identical rows spread across partitions. Range
    boundaries come from sampling, so the partitions are materialized before they are counted.
    """
    range_partitioned = (
        df.withColumn("_block", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_block")
        .withColumn("_block", spark_partition_id())
    )
    return number_rows_in_blocks(
        materialize(range_partitioned), keys, col("_block"), order_by, name
    )


def approx_median_bounds(value: str) -> Column:
    """Build an aggregate for two values, close in rank, that bound a group's middle values.

    For groups of up to `TIGHT_BOUNDS_ROWS` values, the bounds are exactly the middle values.
    """
    margin = 2 / MEDIAN_ACCURACY
    return percentile_approx(value, [0.5 - margin, 0.5 + margin], MEDIAN_ACCURACY)


def exact_median(value: str, bounds_col: str) -> Column:
    """Build an aggregate for the exact median, given a column of `approx_median_bounds`.

    Spark's `median` holds every distinct value of a group in memory. Clamping values to the bounds
    preserves the median and leaves fewer than 0.1% of the values to hold.
    """
    clamped = greatest(col(bounds_col)[0], least(col(bounds_col)[1], col(value)))
    return median(when(isnotnull(value), clamped))
