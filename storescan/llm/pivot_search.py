"""Exact top-k inner product search using a table of pivot distances.

By the triangle inequality, the distance between a query and a candidate is at least the difference
between their distances to any pivot (Micó, Oncina and Vidal, "A New Version of the
Nearest-Neighbour Approximating and Eliminating Search Algorithm"). The largest of these lower
bounds gives an upper bound on their inner product. Candidates are scored in descending order of
that upper bound until it falls below the k-th best score.

The bound also applies to the whole region of vectors around a pivot, so regions that cannot improve
on a query's local results are pruned.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType

from storescan.llm.batches import to_padded_matrices
from storescan.llm.columns import is_finite_vector
from storescan.operators.relational import with_column_computed_once
from storescan.sources.scratch import materialize

PIVOT_SAMPLE_ROWS = 1024

_MAX_TASKS = 100_000
_ROUNDING = 1e-9
_LONG = np.iinfo(np.int64)
# `overflow` is 1 if the score is above the range of a long, -1 if it is below, and 0 otherwise.
_HIT_COLUMNS = ("query_row", "query_id", "vec_id", "score", "overflow")


def quantize_vector(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x), or null if it is not finite.

    Results are doubles so that large values do not overflow.
    """

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        floored = when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double"))
        return floored.when(F.abs(scaled) < np.inf, scaled)

    return transform(vector, quantize_component)


def top_inner_products(
    rows: DataFrame,
    is_query: Column,
    k: int = 5,
    num_pivots: int = 32,
    block_rows: int = 16_384,
) -> DataFrame:
    """For each row matching `is_query`, return the k other rows with the highest inner product.

    Input rows have a `vec_id` and an integer-valued `vector`. The output has `query_id`, a 1-based
    `rank`, `vec_id` and `score`. Ties are broken by ascending ID, nulls last. Duplicate rows and IDs
    are treated as separate rows, other columns are ignored, and empty input produces no hits.
    Shorter vectors are zero-padded. Vectors are excluded only if they are null or contain a null or
    non-finite value. Scores are exact at any magnitude, but a returned score that overflows a long
    raises an error.

    Rows are partitioned into blocks by nearest pivot. Each query searches its own block first, then
    only the regions whose upper bound reaches its k-th score from that block. Each task shuffles
    only k hits per query. Pivots are chosen from a sample of about `PIVOT_SAMPLE_ROWS` vectors and
    affect only performance.
    """
    table = materialize(_build_pivot_table(rows, is_query, num_pivots))
    region_sizes = dict(table.groupBy("region").count().collect())
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    blocks = _count_blocks_per_region(
        region_sizes, min(block_rows, sum(region_sizes.values()) // parallelism + 1)
    )
    candidates = table.withColumn(
        "block", pmod(xxhash64("row"), _lookup_by_region(blocks))
    )
    queries = candidates.filter("is_query")

    local_queries = queries.withColumn("floor", lit(-np.inf))
    local_hits = materialize(
        _keep_top_k(
            _searched(local_queries, candidates, blocks, dict.fromkeys(blocks, 1), k), k
        )
    )
    kth_hits = local_hits.filter((col("rank") == k) & (col("overflow") == 0))
    min_scores = kth_hits.select("query_row", col("score").cast("double")).toDF(
        "row", "floor"
    )
    bounded_queries = queries.join(min_scores, "row", "left").fillna(-np.inf, ["floor"])
    routed_queries = materialize(
        bounded_queries.withColumn("promising", _candidate_regions(table))
    )

    remote_queries = (
        routed_queries.withColumn("home", struct("region", "block"))
        .withColumn("region", explode("promising"))
        .withColumn("block", explode(sequence(lit(0), _lookup_by_region(blocks) - 1)))
        .filter(struct("region", "block") != col("home"))
    )
    query_counts = remote_queries.groupBy("region").count().collect()
    shifts = _count_blocks_per_region(
        {region: -(-n // blocks[region]) for region, n in query_counts}, block_rows
    )
    top_hits = _keep_top_k(
        _searched(remote_queries, candidates, blocks, shifts, k).union(
            local_hits.drop("rank")
        ),
        k,
    )
    error_message = format_string(
        "The score of %s for query %s fits no long", "vec_id", "query_id"
    )
    score = when(col("overflow") == 0, col("score")).otherwise(
        raise_error(error_message)
    )
    return top_hits.select("query_id", "rank", "vec_id", score.alias("score"))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` pivots by farthest-first traversal, starting from the origin."""
    pivots = np.zeros((1, sample.shape[1]), np.int64)
    min_distances = compute_pivot_distances(sample, pivots)[:, 0]
    while len(pivots) < count and min_distances.any():
        pivots = np.vstack([pivots, sample[min_distances.argmax()]])
        min_distances = np.minimum(
            min_distances, compute_pivot_distances(sample, pivots[-1:])[:, 0]
        )
    return pivots


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    points = vectors.astype(np.float64)
    return np.column_stack([np.linalg.norm(points - pivot, axis=1) for pivot in pivots])


class PivotTable:
    """A block of candidate vectors and their pivot distances. The first pivot is the origin."""

    def __init__(self, vectors: np.ndarray, distances: np.ndarray):
        self._vectors = vectors
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._farthest = distances.max(1)
        self.scored = 0

    def search(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top k candidates, breaking ties by lowest index.

        Candidates that score below `min_score` may be omitted.
        """
        distance_bounds = np.zeros(len(self._vectors))
        for column, distance in zip(self._by_pivot, distances, strict=True):
            np.maximum(distance_bounds, np.abs(column - distance), out=distance_bounds)
        upper_bounds = _score_upper_bounds(
            distances, self._by_pivot[0], self._farthest, distance_bounds
        )
        eligible = np.flatnonzero(upper_bounds >= min_score)
        scan_order = eligible[np.argsort(-upper_bounds[eligible])]
        negated_bounds = -upper_bounds[scan_order]
        indices = scores = np.empty(0, np.int64)
        num_scored, stop = 0, len(scan_order)
        while num_scored < stop:
            batch = scan_order[num_scored : min(stop, 4 * num_scored + 2 * k)]
            indices = np.append(indices, batch)
            scores = np.append(scores, self._scores(batch, query, distances[0]))
            num_scored += len(batch)
            if len(scores) >= k:
                kth_score = np.partition(scores, -k)[-k]
                indices = indices[scores >= kth_score]
                scores = scores[scores >= kth_score]
                stop = np.searchsorted(negated_bounds, -kth_score, "right")
        self.scored += num_scored
        top_k = np.lexsort((indices, -scores))[:k]
        return indices[top_k], scores[top_k]

    def _scores(
        self, indices: np.ndarray, query: np.ndarray, length: float
    ) -> np.ndarray:
        """Compute exact inner products, falling back to Python ints if precision could be lost."""
        if length * self._by_pivot[0][indices].max() < 2.0**52:
            return np.einsum("ij,j->i", self._vectors[indices], query).astype(np.int64)
        to_python_int = np.frompyfunc(int, 1, 1)
        return to_python_int(self._vectors[indices]).dot(to_python_int(query))


def _score_upper_bounds(
    distances: np.ndarray,
    norms: np.ndarray,
    max_pivot_distances: np.ndarray,
    distance_bounds: np.ndarray,
) -> np.ndarray:
    """Return upper bounds on a query's scores, given candidate norms and distance lower bounds."""
    tolerance = _ROUNDING * (distances.max() ** 2 + max_pivot_distances**2)
    upper_bounds = (distances[0] ** 2 + norms**2 - distance_bounds**2) / 2 + tolerance
    return np.where(np.isnan(upper_bounds), np.inf, upper_bounds)


def _build_pivot_table(rows: DataFrame, is_query: Column, num_pivots: int) -> DataFrame:
    """Return the valid rows with a `row` ID, pivot `distances` and the nearest pivot as `region`."""
    is_fractional = isinstance(
        rows.schema["vector"].dataType.elementType, FractionalType
    )
    vector = col("vector").cast("array<double>" if is_fractional else "array<bigint>")
    projected = rows.select(
        col("vec_id").cast("bigint"), "vector", is_query.alias("is_query")
    )
    valid_rows = with_column_computed_once(projected, "vector", vector).filter(
        is_finite_vector(col("vector"))
    )
    is_sampled = pmod(xxhash64("vector"), lit(max(rows.count(), 1))) < PIVOT_SAMPLE_ROWS
    sample = valid_rows.filter(is_sampled).select("vector").distinct().toArrow()
    pivots = choose_pivots(*to_padded_matrices(sample["vector"]), num_pivots)

    @arrow_udf("array<double>")
    def pivot_distances_udf(vectors: pa.Array) -> pa.Array:
        distances = compute_pivot_distances(
            *to_padded_matrices(vectors, pa.array(pivots.tolist(), vectors.type))
        )
        return pa.ListArray.from_arrays(
            np.arange(len(distances) + 1) * len(pivots), distances.ravel()
        )

    columns = {
        "distances": pivot_distances_udf("vector"),
        "row": monotonically_increasing_id(),
    }
    nearest_pivot = array_position("distances", array_min("distances")).cast("int") - 1
    return valid_rows.withColumns(columns).withColumn("region", nearest_pivot)


def _candidate_regions(table: DataFrame) -> Column:
    """Return the regions whose score upper bound reaches the query's minimum score, `floor`.

    The bound is derived from each region's minimum and maximum distance to each pivot.
    """
    grouped = table.select("region", posexplode("distances")).groupBy("region", "pos")
    distance_ranges = sorted(grouped.agg(F.min("col"), F.max("col")).collect()) or [
        (0, 0, 0.0, 0.0)
    ]
    regions = np.unique([row[0] for row in distance_ranges]).astype(np.int32)
    min_dists, max_dists = np.array([row[2:] for row in distance_ranges]).T.reshape(
        2, len(regions), -1
    )

    def select_regions(distances: np.ndarray, min_score: float) -> np.ndarray:
        distance_bounds = np.maximum(min_dists - distances, distances - max_dists).max(
            1, initial=0
        )
        return regions[
            _score_upper_bounds(
                distances, max_dists[:, 0], max_dists.max(1), distance_bounds
            )
            >= min_score
        ]

    @arrow_udf("array<int>")
    def candidate_regions_udf(distances: pa.Array, min_scores: pa.Array) -> pa.Array:
        regions_per_query = map(
            select_regions, *to_padded_matrices(distances), min_scores.to_pylist()
        )
        return pa.array(list(regions_per_query), pa.list_(pa.int32()))

    return candidate_regions_udf("distances", "floor")


def _count_blocks_per_region(
    region_sizes: dict[int, int], block_rows: int
) -> dict[int, int]:
    return {region: -(-size // block_rows) for region, size in region_sizes.items()}


def _lookup_by_region(values_by_region: dict[int, int]) -> Column:
    values = [
        values_by_region.get(region)
        for region in range(max(values_by_region, default=0) + 1)
    ]
    return get(lit(values).cast("array<bigint>"), "region")


def _searched(
    queries: DataFrame,
    rows: DataFrame,
    blocks: dict[int, int],
    shifts: dict[int, int],
    k: int,
) -> DataFrame:
    """Search each query against the rows that share its `region` and `block`.

    `shifts` is the number of salt values per region: queries are hashed to one salt and rows are
    replicated to all of them. Rows in regions missing from `shifts` are not shuffled.
    """
    group_keys = ["region", "block", "shift"]
    num_salts = _lookup_by_region(shifts)
    num_partitions = min(
        2 * sum(blocks[region] * n for region, n in shifts.items()) + 1, _MAX_TASKS
    )

    def salt_and_group(df: DataFrame, salt: Column, *extra_columns: str) -> GroupedData:
        columns = (*group_keys, "row", "vec_id", "vector", "distances", *extra_columns)
        salted = df.withColumn("shift", salt).select(*columns)
        return salted.repartition(num_partitions, *group_keys).groupBy(group_keys)

    query_groups = salt_and_group(queries, pmod(F.hash("row"), num_salts), "floor")
    candidate_groups = salt_and_group(rows, explode(sequence(lit(0), num_salts - 1)))
    hit_schema = ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    return query_groups.cogroup(candidate_groups).applyInArrow(
        partial(_search_cell, k), hit_schema
    )


def _keep_top_k(hits: DataFrame, k: int) -> DataFrame:
    order = desc("overflow"), desc("score"), asc_nulls_last("vec_id")
    rank = row_number().over(Window.partitionBy("query_row").orderBy(*order))
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _search_cell(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return each query's top candidates, fetching k + 1 because self-matches are filtered out."""
    if not (len(queries) and len(candidates)):
        return pa.table({name: pa.array([], pa.int64()) for name in _HIT_COLUMNS})
    candidates = candidates.sort_by("vec_id")
    query_vectors, candidate_vectors = to_padded_matrices(
        queries["vector"], candidates["vector"]
    )
    query_distances, candidate_distances = to_padded_matrices(
        queries["distances"], candidates["distances"]
    )
    table = PivotTable(candidate_vectors, candidate_distances)
    search_args = zip(
        query_vectors, query_distances, queries["floor"].to_pylist(), strict=True
    )
    hit_indices, scores = zip(
        *(table.search(q, d, k + 1, min_score) for q, d, min_score in search_args),
        strict=True,
    )
    query_indices = np.arange(len(query_vectors)).repeat(
        [len(indices) for indices in hit_indices]
    )
    hit_queries = queries.select(["row", "vec_id"]).take(query_indices)
    hit_candidates = candidates.select(["row", "vec_id"]).take(
        np.concatenate(hit_indices)
    )
    exact_scores = np.concatenate(scores)
    clipped_scores = np.clip(exact_scores, _LONG.min, _LONG.max)
    score_columns = (
        values.astype(np.int64)
        for values in (clipped_scores, np.sign(exact_scores - clipped_scores))
    )
    hits = pa.table(
        [*hit_queries.columns, hit_candidates["vec_id"], *score_columns], _HIT_COLUMNS
    )
    return hits.filter(pc.not_equal(hit_queries["row"], hit_candidates["row"]))
