"""Iterative graph algorithms built from joins and aggregations.

Each pass is materialized to shared storage, which truncates lineage and means a lost executor
costs at most the current pass. Skew from high-degree nodes is handled by partial aggregation and
by joins that Spark can split.
"""

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from storescan.operators.relational import join_lookup
from storescan.operators.tiling import get_shuffle_partitions
from storescan.sources.scratch import MaterializationScope, materialize

LINKS_PER_PART = 100_000

_STEPS_PER_PASS = 4
_LINK_KEY = ["id", "part"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked `node` of edges `a`-`b` with its `component` (minimum node) and `size`."""
    node_leaders = assign_component_leaders(edges)
    components = node_leaders.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_lookup(node_leaders, components, ["leader"], "inner").drop("leader")


def assign_component_leaders(edges: DataFrame) -> DataFrame:
    """Materialize each linked `node` with a `leader`, an arbitrary representative of its component.

    Each pass contracts every node into the nearby node with the lowest hash, using a new seed. The
    graph shrinks by a constant factor, so even long chains take logarithmically many passes (Lacki,
    Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions").
    """
    with MaterializationScope() as scope:
        contractions = []
        edges = scope.store(_normalize_edges(edges))
        while not edges.isEmpty():
            leaders = scope.store(_leaders(edges, seed=len(contractions)))
            contractions.append(leaders)
            contracted = edges
            for endpoint in ("a", "b"):
                contracted = contracted.join(leaders.toDF(endpoint, "leader"), endpoint)
                contracted = contracted.drop(endpoint).withColumnRenamed(
                    "leader", endpoint
                )
            edges = scope.store(_normalize_edges(contracted), replacing=edges)

        roots = contractions.pop() if contractions else edges.toDF("node", "leader")
        for leaders in reversed(contractions):
            with_roots = join_lookup(leaders, roots.toDF("leader", "root"), ["leader"])
            roots = with_roots.select(
                "node", coalesce("root", "leader").alias("leader")
            )
        return materialize(roots)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` the lowest-hash node among its lowest-hash neighbor and that node's neighbors.

    Looking two hops out contracts a star in a single pass.
    """

    def build_rank_key(column_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), column_name).alias("rank"),
            col(column_name).alias("node"),
        )

    neighbor = when(col("node") == col("a"), build_rank_key("b")).otherwise(
        build_rank_key("a")
    )
    min_neighbors = (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(F.min(neighbor).alias("first"))
    )
    first_hops = min_neighbors.select("node", "first.node").toDF("node", "asked")
    local_minima = min_neighbors.select(
        "node", least("first", build_rank_key("node"))["node"]
    )
    return join_lookup(
        first_hops, local_minima.toDF("asked", "leader"), ["asked"]
    ).select("node", "leader")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each `node`'s `rank` and `in_degree` from distinct `source` to `target` edges.

    Ranks sum to 1, and dangling nodes distribute their rank over all nodes. Ranks are proportional
    to the solution of `x = base + damping * inflow(x)` for any base. If every residual is at most
    `e * base`, every relative error is at most e, or twice that after normalization. So each rank,
    however small, converges to within a relative `tolerance` of its limit. Resetting the base after
    each pass to the mass that actually leaks removes the slowest-decaying error term.

    Links are partitioned by source once, with high-degree nodes salted, so only ranks are shuffled.
    The partitions are cached on executor disks and rebuilt from the materialized links if an
    executor is lost.
    """
    with MaterializationScope() as scope:
        nodes, links = _index_graph(scope.store(edges), scope)
        partitioned_links = links.repartition(get_shuffle_partitions(links), *_LINK_KEY)
        cached_links = partitioned_links.sortWithinPartitions(_LINK_KEY).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            ranks = _iterate_until_converged(
                nodes, cached_links, damping, tolerance, scope
            )
            return materialize(
                nodes.join(ranks, "id").select("node", "rank", "in_degree")
            )
        finally:
            cached_links.unpersist()


def _iterate_until_converged(
    nodes: DataFrame,
    links: DataFrame,
    damping: float,
    tolerance: float,
    scope: MaterializationScope,
) -> DataFrame:
    checkpoint = nodes.withColumns({"rank": lit(1.0), "change": lit(math.inf)})
    salts = explode(sequence(lit(0), _compute_salt_count() - 1)).alias("part")
    base = 1.0
    while True:
        node_count, total_rank, dangling_rank, max_change = checkpoint.agg(
            count("*"),
            F.sum("rank"),
            F.sum(when(col("out_degree") == 0, col("rank")).otherwise(0.0)),
            F.max(F.abs("change")),
        ).first()
        if node_count == 0 or max_change <= base * tolerance / (2 + tolerance):
            return checkpoint.select(
                "id", (col("rank") / lit(total_rank)).alias("rank")
            )
        base = ((1 - damping) * total_rank + damping * dangling_rank) / node_count
        base_ranks = nodes.select("id", lit(base).alias("rank"), "out_degree")
        ranks = checkpoint
        for _ in range(_STEPS_PER_PASS):
            previous_ranks = ranks.select("id", col("rank").alias("earlier"))
            contributions = links.join(
                ranks.select("id", "rank", salts), _LINK_KEY
            ).select("target_id", damping * col("share") * col("rank"), lit(0))
            ranks = (
                base_ranks.union(contributions)
                .groupBy("id")
                .sum("rank", "out_degree")
                .toDF(*base_ranks.columns)
            )
        with_change = ranks.join(previous_ranks, "id").withColumn(
            "change", col("rank") - col("earlier")
        )
        checkpoint = scope.store(with_change, replacing=checkpoint)


def _compute_salt_count() -> Column:
    return floor(col("out_degree") / LINKS_PER_PART) + 1


def _index_graph(
    edges: DataFrame, scope: MaterializationScope
) -> tuple[DataFrame, DataFrame]:
    """Return nodes with a numeric `id` and degrees, and salted edges between ids weighted by `share`."""
    endpoints = edges.select(
        posexplode(array("source", "target")).alias("side", "node")
    )
    nodes = scope.store(
        endpoints.groupBy("node")
        .agg(
            count_if(col("side") == 0).alias("out_degree"),
            count_if(col("side") == 1).alias("in_degree"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    salt = pmod(xxhash64("target_id"), _compute_salt_count()).alias("part")
    links = (
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .join(nodes.select("node", "id").toDF("target", "target_id"), "target")
        .select("id", salt, "target_id", (1 / col("out_degree")).alias("share"))
    )
    return nodes, scope.store(links, replacing=edges)


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow each node's single `target` to the `end` of its path, counting `hops` and flagging `loops`.

    Uses pointer jumping, so each pass doubles the distance covered. If a pass resolves no new
    node, all remaining paths lead into cycles.
    """
    with MaterializationScope() as scope:
        initial_columns = {"hops": lit(1).cast("bigint"), "arrived": lit(False)}
        paths, unresolved_count = (
            scope.store(pointers.select("node", "target").withColumns(initial_columns)),
            None,
        )
        while True:
            next_paths = paths.toDF(
                "target", "next_target", "next_hops", "next_arrived"
            )
            extended_paths = join_lookup(paths, next_paths, ["target"]).select(
                "node",
                coalesce("next_target", "target").alias("target"),
                (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
                coalesce("next_arrived", lit(True)).alias("arrived"),
            )
            paths = scope.store(extended_paths, replacing=paths)
            previous_count, unresolved_count = (
                unresolved_count,
                paths.filter(~col("arrived")).count(),
            )
            if unresolved_count in (0, previous_count):
                break
        scope.keep(paths)
    is_resolved = col("arrived")
    return paths.select(
        "node",
        when(is_resolved, col("target")).alias("end"),
        when(is_resolved, col("hops")).alias("hops"),
        (~is_resolved).alias("loops"),
    )
