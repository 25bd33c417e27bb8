"""Skew-resistant many-to-many joins that split each join key into tiles of bounded size.

Spark detects skew from the size of a join's input. It misses a key whose few megabytes of rows
expand into billions of matches, and would process all of them in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    rand,
    sequence,
    struct,
    xxhash64,
)

from storescan.operators.relational import join_lookup
from storescan.sources.scratch import materialize

TILE_ROWS = 512


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for expensive stages with small inputs.

    Adaptive query execution coalesces small partitions unless the count is set explicitly.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join the distinct rows of `left` and `right` on `key`, as structs `a` and `b`."""
    counts_a, counts_b = (
        df.groupBy(key).agg(ceil(count("*") / tile_rows).alias(f"tiles_{side}"))
        for side, df in (("a", left), ("b", right))
    )
    tile_counts = counts_a.join(counts_b, key)

    def replicate_across_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        row = struct(*df.columns)
        return join_lookup(df, tile_counts, [key], "inner").select(
            col(key).alias("key"),
            pmod(xxhash64(row), f"tiles_{side}").alias(f"tile_{side}"),
            explode(sequence(lit(0), col(f"tiles_{other_side}") - 1)).alias(
                f"tile_{other_side}"
            ),
            row.alias(side),
        )

    return _join_tiles(
        replicate_across_tiles(left, "a", "b"), replicate_across_tiles(right, "b", "a")
    )


def tiled_self_join(
    df: DataFrame, key: str, group_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Self-join on `key`, returning structs `a` and `b` where `a[group_col] < b[group_col]`.

    Each key's rows are ordered by group and split into tiles. Two tiles are joined only if the
    second contains a later group than the first, so each unit of work is bounded, a skewed key is
    spread across all tasks, and the cost scales with the output size: a key that occurs in only
    one group needs no comparisons, however often it repeats. The window processes n rows for
    n groups, which produce n^2/2 matches.
    """

    def to_tile_index(position: Column) -> Column:
        return floor(position / tile_rows)

    group_size = col("run")
    group_end = col("end")
    key_size = col("total")
    key_window = Window.partitionBy("key")
    keyed_rows = df.select(col(key), col(group_col), struct("*")).toDF(
        "key", "owner", "row"
    )
    group_ranges = (
        keyed_rows.groupBy("key", "owner")
        .agg(count("*").alias("run"))
        .withColumn("end", F.sum(group_size).over(key_window.orderBy("owner")))
        .withColumn("total", F.sum(group_size).over(key_window))
        .filter(group_size < key_size)
    )
    # A random position in the group spreads even identical rows. Materialize it to keep it stable.
    position = group_end - 1 - floor(rand() * group_size)
    tiled_rows = materialize(
        join_lookup(keyed_rows, group_ranges, ["key", "owner"], "inner").withColumn(
            "tile", to_tile_index(position)
        )
    )

    def replicate_across_tiles(
        first_position: Column, last_position: Column
    ) -> DataFrame:
        tiles = explode(
            sequence(to_tile_index(first_position), to_tile_index(last_position))
        )
        return tiled_rows.filter(first_position <= last_position).select(
            "key", "tile", tiles, "row"
        )

    left = replicate_across_tiles(group_end, key_size - 1).toDF(
        "key", "tile_a", "tile_b", "a"
    )
    right = replicate_across_tiles(lit(0), group_end - group_size - 1).toDF(
        "key", "tile_b", "tile_a", "b"
    )
    return _join_tiles(left, right).filter(col("a")[group_col] < col("b")[group_col])


def _join_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    join_keys = ["key", "tile_a", "tile_b"]
    repartitioned = left.repartition(get_shuffle_partitions(left), *join_keys)
    return repartitioned.join(right.hint("merge"), join_keys).select("a", "b")
