"""Exact similarity search by prefix filtering, for texts whose signatures fall in hot buckets.

Large clusters of near duplicates, and short texts built around a common passage, all have similar
signatures even though many of their shingle sets are dissimilar. Rare shingles distinguish them:
two sets can only be similar if they share one of their rarest shingles and both have enough more
frequent shingles remaining (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection").
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    log2,
    max_by,
    row_number,
    struct,
)

from storescan.operators.relational import join_lookup
from storescan.operators.tiling import tiled_join
from storescan.sources.scratch import MaterializationScope


class PrefixFilterIndex:
    """Index of each set's rarest shared shingles, built from (`node`, `size`, `shingle`) rows.

    A shingle's `reach` is its rank within the set by descending document frequency. It is an upper
    bound on the overlap with another set when this is the rarest shingle the two have in common.
    """

    def __init__(
        self, shingles_df: DataFrame, percent: int, scope: MaterializationScope
    ):
        self._percent, self._steps = percent, scope
        shared_shingles_df = (
            shingles_df.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(
            desc("holders"), "shingle"
        )
        self._entries = scope.store(
            join_lookup(shingles_df, shared_shingles_df, ["shingle"], "inner")
            .withColumn("reach", row_number().over(frequency_window).cast("bigint"))
            .filter(100 * col("reach") >= percent * col("size"))
        )

    def pairs_with_leaders(self) -> DataFrame:
        """Return at most one candidate pair (`a`, `b`) per node, as an initial set of edges.

        A shingle's leader is the node containing it that has the smallest fraction of rarer
        shingles. For a shingle shared by a whole cluster, this is the text closest to the original,
        so these pairs connect most of the cluster.
        """
        reach_ratio = (col("reach") / col("size")).alias("share")
        leader = F.max(struct(reach_ratio, "node", "size", "reach")).alias("leader")
        with_leader_df = join_lookup(
            self._entries, self._entries.groupBy("shingle").agg(leader), ["shingle"]
        )
        max_overlap = least("reach", "leader.reach")
        size_sum = col("size") + col("leader.size")
        candidates_df = with_leader_df.filter(
            (col("node") != col("leader.node")) & self._suffices(max_overlap, size_sum)
        )
        best_leader = max_by("leader.node", struct(floor(log2("holders")), "leader"))
        return candidates_df.groupBy("node").agg(best_leader).toDF("a", "b")

    def pairs_across(self, components_df: DataFrame) -> DataFrame:
        """Return all candidate pairs (`a`, `b`) that are not already in the same `component`.

        For each shingle, the largest component is never joined with itself, and the remaining
        comparisons run in tiles of bounded size.
        """
        labelled_df = with_component_id(self._entries, components_df)
        multi_component_df = (
            labelled_df.groupBy("shingle", "component")
            .agg(count("*").alias("members"), F.min("size").alias("smallest"))
            .groupBy("shingle")
            .agg(
                count("*").alias("classes"),
                max_by("component", struct("members", "component")).alias("main"),
                F.min("smallest").alias("smallest"),
            )
            .filter(col("classes") > 1)
        )
        candidates_df = self._steps.store(
            join_lookup(labelled_df, multi_component_df, ["shingle"], "inner")
            .filter(self._suffices(col("reach"), col("size") + col("smallest")))
            .selectExpr(
                "shingle",
                "node",
                "component",
                "size",
                "reach",
                "component != main stray",
            )
        )
        a, b = col("a"), col("b")
        is_canonical_pair = ~b.stray | (a.component < b.component)
        return (
            tiled_join(candidates_df.filter("stray"), candidates_df, "shingle")
            .filter(
                is_canonical_pair
                & self._suffices(least(a.reach, b.reach), a.size + b.size)
            )
            .select(
                least(a.node, b.node).alias("a"), greatest(a.node, b.node).alias("b")
            )
            .distinct()
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        return (100 + self._percent) * overlap >= self._percent * size_sum


def with_component_id(
    df: DataFrame,
    components_df: DataFrame,
    node_col: str = "node",
    output_col: str = "component",
) -> DataFrame:
    """Add each node's component id, defaulting to the node id if it is not in `components_df`."""
    joined_df = join_lookup(
        df,
        components_df.select("node", "component").toDF(node_col, "listed"),
        [node_col],
    )
    return joined_df.withColumn(output_col, coalesce("listed", node_col)).drop("listed")
