"""Approximate nearest neighbor search over unit vectors, tuned to a target recall.

This is an inverted file (IVF) index: each vector is assigned to the cell of its nearest k-means
centroid, and each query probes the cells of its few nearest centroids (Jegou, Douze and Schmid,
"Product Quantization for Nearest Neighbor Search", without the quantization). The number of probes
is calibrated by first running an exact search on a sample to see how many cells are needed to
reach the true neighbors.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    from_json,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from storescan.operators.tiling import get_shuffle_partitions
from storescan.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TARGET_RECALL = 0.95
BLOCK_ROWS = 4096
# These limits bound the size of everything that is collected to the driver or broadcast.
TRAINING_SAMPLE_SIZE = 32_768
CALIBRATION_SAMPLE_SIZE = 1000
MAX_CELLS = 4096

_KMEANS_ITERATIONS = 8
_BATCH_SIZE = 512
_HITS_SCHEMA = "id string, neighbor string, similarity double, cell int"


def find_nearest_neighbors(
    vectors: DataFrame,
    neighbors: int,
    recall: float = TARGET_RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top `neighbor`s, with `rank` and `similarity`, for each string `id` and unit `vector`.

    Similarities are exact cosines, and recall is roughly `recall` or better at any input size.
    Oversized cells are split into blocks, so no task holds more than two blocks of `block_rows`.
    Small nearby cells are grouped into one task, which receives each query vector only once.
    """
    vectors = vectors.select("id", col("vector").cast("array<float>"))
    count = vectors.count()
    if not count:
        return _select_top_neighbors(
            vectors.sparkSession.createDataFrame([], _HITS_SCHEMA), neighbors
        ).drop("cell")
    sample_df = vectors.filter(pmod(xxhash64("id"), lit(count)) < TRAINING_SAMPLE_SIZE)
    sample = (
        sample_df.withColumn("lot", F.hash("id")).toArrow().sort_by("lot").drop("lot")
    )
    sc = vectors.sparkSession.sparkContext
    num_cells = min(math.ceil(math.sqrt(count)), MAX_CELLS)
    centroids = sc.broadcast(_fit_centroids(_matrix(sample["vector"]), num_cells))
    index_df = materialize(
        vectors.withColumn("cell", _select_probe_cells(centroids, 1)[0])
    )

    cell_sizes = np.zeros(num_cells, np.int64)
    for cell, size in index_df.groupBy("cell").count().collect():
        cell_sizes[cell] = size
    calibration_sample = sample.take(
        np.arange(min(CALIBRATION_SAMPLE_SIZE, len(sample)))
    )
    num_probes = _estimate_num_probes(
        index_df, calibration_sample, centroids.value, neighbors, recall
    )
    probe_cells = _select_probe_cells(centroids, num_probes, cell_sizes, neighbors)
    queries = materialize(index_df.select("id", "vector", probe_cells.alias("cell")))
    group_ids = _assign_cells_to_blocks(centroids.value, cell_sizes, block_rows)
    group_by_cell = from_json(lit(str(group_ids.tolist())), "array<int>")
    probe_groups = array_distinct(transform("cell", lambda cell: group_by_cell[cell]))
    routed_queries = queries.withColumn("district", explode(probe_groups))
    candidates = index_df.withColumn("district", group_by_cell[col("cell")])
    return _select_top_neighbors(
        _searched(routed_queries, candidates, neighbors, block_rows), neighbors
    ).drop("cell")


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack(vectors.to_numpy(zero_copy_only=False))


def _iter_similarity_batches(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    for start in range(0, len(queries), _BATCH_SIZE):
        yield queries[start : start + _BATCH_SIZE] @ candidates.T


def _fit_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    centroids = sample[:num_cells]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids.copy()
        np.add.at(
            sums,
            np.concatenate(
                [s.argmax(1) for s in _iter_similarity_batches(sample, centroids)]
            ),
            sample,
        )
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-30
        )
    return centroids


def _assign_cells_to_blocks(
    centroids: np.ndarray, cell_sizes: np.ndarray, block_rows: int
) -> np.ndarray:
    """Return each cell's group ID, bisecting along the principal axis until a group fits in a block."""
    group_ids = np.zeros(len(cell_sizes), int)
    pending = [np.arange(len(centroids))]
    while pending:
        cells = pending.pop()
        if len(cells) == 1 or cell_sizes[cells].sum() <= block_rows:
            group_ids[cells] = cells[0]
            continue
        centered = centroids[cells] - centroids[cells].mean(0)
        projections = np.linalg.svd(centered, full_matrices=False).U[:, 0]
        pending += np.array_split(cells[projections.argsort()], 2)
    return group_ids


def _select_probe_cells(
    centroids: Broadcast,
    num_probes: int,
    cell_sizes: np.ndarray | None = None,
    neighbors: int = 0,
) -> Column:
    """Return each vector's `num_probes` nearest cells, or more if they hold too few neighbors."""

    def take_probes(ranking: np.ndarray) -> np.ndarray:
        cutoff = (
            0
            if cell_sizes is None
            else np.searchsorted(cell_sizes[ranking].cumsum(), neighbors, "right")
        )
        return ranking[: max(num_probes, cutoff + 1)].astype(np.int32)

    @arrow_udf("array<int>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        batches = _iter_similarity_batches(_matrix(vectors), centroids.value)
        rankings = (
            ranking
            for batch in batches
            for ranking in np.argsort(-batch, kind="stable")
        )
        return pa.array(list(map(take_probes, rankings)), pa.list_(pa.int32()))

    return find_nearest_cells("vector")


def _estimate_num_probes(
    index_df: DataFrame,
    sample: pa.Table,
    centroids: np.ndarray,
    neighbors: int,
    recall: float,
) -> int:
    """Estimate the probes needed to reach `recall` on the sample, plus two standard errors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_exact(neighbors, sample, pa.table(batch)).to_batches()

    ground_truth = (
        _select_top_neighbors(index_df.mapInArrow(search, _HITS_SCHEMA), neighbors)
        .select("id", "cell")
        .collect()
    )
    cell_ranks = np.argsort(
        np.argsort(-_matrix(sample["vector"]) @ centroids.T, kind="stable")
    )
    cell_ranks_by_id = dict(zip(sample["id"].to_pylist(), cell_ranks, strict=True))
    quantile = min(1.0, recall + 2 * math.sqrt(recall * (1 - recall) / len(sample)))
    required_probes = [
        cell_ranks_by_id[query_id][cell] + 1 for query_id, cell in ground_truth
    ] or [1]
    return int(np.quantile(required_probes, quantile, method="higher"))


def _searched(
    queries: DataFrame, candidates: DataFrame, neighbors: int, block_rows: int
) -> DataFrame:
    """Search every query block against every candidate block of the same cell group (`district`)."""
    sides = {"visitor": queries, "member": candidates}
    query_block_counts, candidate_block_counts = (
        df.groupBy("district").agg(
            ceil(F.count("*") / block_rows).alias(f"{side}_blocks")
        )
        for side, df in sides.items()
    )
    block_counts = materialize(
        query_block_counts.join(candidate_block_counts, "district")
    )
    cogroup_keys = ["district", *sides]
    grouped_queries, grouped_candidates = (
        sides[side]
        .join(broadcast(block_counts), "district")
        .withColumn(side, pmod(xxhash64("id"), f"{side}_blocks"))
        .withColumn(other, explode(sequence(lit(0), col(f"{other}_blocks") - 1)))
        .select("id", "vector", "cell", *cogroup_keys)
        .repartition(get_shuffle_partitions(candidates), *cogroup_keys)
        .groupBy(cogroup_keys)
        for side, other in (sides, reversed(sides))
    )
    return grouped_queries.cogroup(grouped_candidates).applyInArrow(
        partial(_search_probed_cells, neighbors), _HITS_SCHEMA
    )


def _search_probed_cells(
    neighbors: int, asking: pa.Table, offered: pa.Table
) -> pa.Table:
    """Search each query in `asking` against only the `offered` candidates in its probed cells."""
    query_indices = pc.list_parent_indices(asking["cell"])
    probe_cells = pc.list_flatten(asking["cell"])

    def search_cell(cell: int) -> pa.Table:
        queries = asking.take(query_indices.filter(pc.equal(probe_cells, cell)))
        return _search_exact(
            neighbors, queries, offered.filter(pc.equal(offered["cell"], cell))
        )

    return pa.concat_tables(
        map(search_cell, offered["cell"].unique().to_pylist() or [-1])
    )


def _search_exact(neighbors: int, asking: pa.Table, offered: pa.Table) -> pa.Table:
    """Find the top `offered` candidates for each query in `asking` by brute force.

    One extra hit is returned per query, since a query may match itself.
    """
    offered = offered.sort_by("id")
    k = min(neighbors + 1, len(offered))
    indices = [np.zeros(0, np.int64)]
    cosines = [np.zeros(0)]
    if len(asking) and k:
        candidate_matrix = _matrix(offered["vector"]).astype(float)
        for similarities in _iter_similarity_batches(
            _matrix(asking["vector"]), candidate_matrix
        ):
            scaled_scores = np.rint(similarities * 1e6)
            id_tiebreaker = np.arange(len(offered)) / len(offered)
            top_k = np.argpartition(id_tiebreaker - scaled_scores, k - 1)[:, :k]
            indices.append(top_k.ravel())
            cosines.append(np.take_along_axis(scaled_scores, top_k, 1).ravel() / 1e6)
    hits = offered.select(["id", "cell"]).take(np.concatenate(indices))
    query_ids = asking["id"].take(np.arange(len(asking)).repeat(k))
    columns = [query_ids, hits["id"], np.concatenate(cosines), hits["cell"]]
    return pa.table(columns, ["id", "neighbor", "similarity", "cell"])


def _select_top_neighbors(hits: DataFrame, neighbors: int) -> DataFrame:
    similarity_window = Window.partitionBy("id").orderBy(desc("similarity"), "neighbor")
    return (
        hits.filter(col("id") != col("neighbor"))
        .withColumn("rank", row_number().over(similarity_window))
        .filter(col("rank") <= neighbors)
    )
