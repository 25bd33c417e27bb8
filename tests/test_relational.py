import random
import statistics
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    md5,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from storescan.operators import relational, tiling
from tests.comparing import assert_rows_equal, get_final_plan, rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "48",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(30_000).select(
        key.alias("key"), md5(F.hex("id")).alias("payload")
    )


def test_lookup_join_against_aggregate_splits_skewed_partition(skewed, settings):
    settings(NO_BROADCAST | LOW_SKEW_THRESHOLDS)
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" not in get_final_plan(skewed.join(counts_df, "key", "left"))
    assert "skew=true" in get_final_plan(
        relational.join_lookup(skewed, counts_df, ["key"])
    )


def test_left_join_splits_skewed_partition_on_right_side(spark, skewed, settings):
    settings(NO_BROADCAST | LOW_SKEW_THRESHOLDS)
    left_df = spark.createDataFrame([(0,), (0,), (1,), (3,), (None,)], "key bigint")
    joined_df = relational.left_join_skewed(left_df, skewed, ["key"])
    assert "skew=true" in get_final_plan(joined_df)
    assert rows(joined_df) == rows(left_df.join(skewed, "key", "left"))


def test_first_per_key_applies_partial_limit_before_shuffle(skewed):
    plan = get_final_plan(relational.first_per_key(skewed, ["key"], ["payload"]))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_row_numbers_are_contiguous_across_range_partitions_and_ties(spark, settings):
    settings(NO_PARTITION_COALESCING)
    rng = random.Random(1)
    data = [
        (rng.choice("aaaabc"), rng.choice([1, 1, 1, 2, 3, 4, 5])) for _ in range(600)
    ]
    input_df = spark.createDataFrame(data, "key string, value int")
    expected = [
        (key, value, position)
        for key in "abc"
        for position, value in enumerate(
            sorted((v for k, v in data if k == key), reverse=True)
        )
    ]
    assert_rows_equal(
        relational.number_rows(input_df, ["key"], [desc("value")], "n"), expected
    )


@pytest.mark.parametrize("tile_rows", [1, 7, 1000])
def test_tiled_self_join_matches_brute_force(spark, tile_rows):
    rng = random.Random(2)
    data = [
        (
            rng.choice(["hot", "hot", "hot", "k", "l", None]),
            rng.choice("aaabcdefg"),
            note,
        )
        for note in rng.choices(["x", "y", None], k=90)
    ] + [("alone", "a", "x")] * 3
    input_df = spark.createDataFrame(data, "key string, owner string, note string")
    pairs_df = tiling.tiled_self_join(input_df, "key", "owner", tile_rows)
    expected = [
        a + b for a, b in product(data, data) if a[0] and a[0] == b[0] and a[1] < b[1]
    ]
    assert_rows_equal(
        pairs_df.select(array("a.key", "a.owner", "a.note", "b.*")), zip(expected)
    )


def test_tiled_join_matches_inner_join(spark):
    a = spark.range(60).selectExpr("nullif(least(id % 9, 4), 0) AS key", "id")
    b = spark.range(50).selectExpr("nullif(least(id % 7, 4), 1) AS key", "id")
    pairs_df = tiling.tiled_join(a, b, "key", tile_rows=4).select(
        "a.*", col("b.id").alias("b")
    )
    assert rows(pairs_df) == rows(a.join(b.toDF("key", "b"), "key"))


def test_tiled_self_join_distributes_hot_key_across_partitions(spark):
    input_df = spark.range(1500).select(
        lit("hot").alias("key"), col("id").alias("owner")
    )
    pairs_df = tiling.tiled_self_join(input_df, "key", "owner", tile_rows=16)
    partition_sizes = [
        size for _, size in rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 1500 * 1499 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_median_is_exact_for_small_and_large_groups(spark):
    sizes = [1, 2, 3, 4, 4999, 5000, 20_001, 300_000]
    input_df = (
        spark.createDataFrame([(size,) for size in sizes], "size int")
        .withColumn("at", explode(sequence(lit(0), "size")))
        .select(
            "size", when(col("at") > 0, xxhash64("size", "at") / 1e15).alias("value")
        )
        .repartition(8)
    )
    groups = defaultdict(list)
    for size, value in input_df.dropna().toPandas().itertuples(index=False):
        groups[size].append(value)
    bounds = input_df.groupBy("size").agg(
        relational.approx_median_bounds("value").alias("bounds")
    )
    joined_df = input_df.join(bounds, "size")
    medians = joined_df.groupBy("size").agg(relational.exact_median("value", "bounds"))
    assert_rows_equal(
        medians, [(size, statistics.median(groups[size])) for size in sizes]
    )
    assert (
        joined_df.where(
            "size = 300000 AND value BETWEEN bounds[0] AND bounds[1]"
        ).count()
        < 300
    )
