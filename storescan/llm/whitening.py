"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

The components are computed by bidiagonalizing the centered data, so the covariance matrix is never
formed. Each iteration is one pass over a materialized copy of the vectors: every task returns a
single partial sum, and these are combined by tree aggregation. Passes are stateless, so losing an
executor only requires rerunning its active tasks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    size,
    spark_partition_id,
    when,
)

from storescan.llm.batches import get_bytes_and_offsets, to_padded_matrices
from storescan.llm.bidiagonal import compute_top_components
from storescan.llm.columns import is_finite_vector, pack_row, unpack_row
from storescan.operators.relational import with_column_computed_once
from storescan.sources.scratch import materialized

# Anything below this fraction of the total variance, or of the mean's norm, is rounding error.
LEAST_SHARE = 1e-10
# Tasks with less input than this are dominated by startup overhead.
LEAST_TASK_BYTES = 8 << 20
# The fan-in of the tree aggregation, and the number of matrix elements that fit in the CPU cache.
FAN_IN = 64
ENTRIES_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to `count` vectors.

    `components` holds one unit vector per row, sorted by descending standard `deviations`.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance


def fit_whitening(
    df: DataFrame,
    components: int = 8,
    column: str = "embedding",
    vectors_per_pass: int = 1,
) -> WhiteningModel:
    """Fit the top principal `components` of a vector column, using population variance.

    Null vectors and vectors with null or non-finite elements are ignored. Rows are not
    deduplicated, and shorter vectors are zero-padded. Zero-variance directions cannot be scaled
    and are dropped, so an empty table or a single vector yields no components. Tied components
    get an arbitrary orthonormal basis. Each component's largest-magnitude element is positive.

    Fitting takes at most one pass per dimension, divided by `vectors_per_pass`. When that is at
    least `components`, fitting also stops as soon as the requested components have converged.
    """
    vectors = with_column_computed_once(
        df.select(column), "vector", col(column).cast("array<double>")
    )
    valid_df = vectors.select("vector").filter(is_finite_vector(col("vector")))
    fits_float32 = bool_and(col("vector").cast("array<float>") == col("vector"))
    count, width, use_float32 = valid_df.agg(
        F.count("*"), F.max(size("vector")), fits_float32
    ).first()
    if not width:
        return WhiteningModel(count, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)

    # Store as float32 when lossless, which halves the I/O per pass. Sums still use float64.
    dtype = np.dtype(np.float32 if use_float32 else np.float64)
    vector_bytes = dtype.itemsize * width

    @arrow_udf("binary")
    def serialize(arrays: pa.Array) -> pa.Array:
        (x,) = to_padded_matrices(arrays, width=width)
        buffers = [None, pa.py_buffer(x.astype(dtype))]
        return pa.Array.from_buffers(
            pa.binary(vector_bytes), len(arrays), buffers
        ).cast(pa.binary())

    with materialized(valid_df.select(serialize("vector").alias("vector"))) as stored:
        num_tasks = math.ceil(count * vector_bytes / LEAST_TASK_BYTES)
        sum_centered = partial(_sum_over_centered_vectors, stored, dtype, num_tasks)
        mean = sum_centered(np.zeros(width), lambda x: x.sum(0)) / count
        (sum_squares,) = sum_centered(mean, lambda x: np.square(x).sum())
        if sum_squares / count <= LEAST_SHARE**2 * (mean @ mean):
            return WhiteningModel(count, mean, np.zeros((0, width)), np.zeros(0), 0.0)

        def multiply_by_gram(coefficients: np.ndarray) -> np.ndarray:
            def multiply_chunk(x: np.ndarray) -> np.ndarray:
                u = x @ coefficients
                return x.T @ u

            return (
                sum_centered(mean, multiply_chunk).reshape(coefficients.shape)
                / sum_squares
            )

        variance_ratios, axes = compute_top_components(
            multiply_by_gram, width, components, vectors_per_pass
        )
    variance_ratios, axes = (
        variance_ratios[variance_ratios > LEAST_SHARE],
        axes[variance_ratios > LEAST_SHARE],
    )
    axes *= np.sign(np.take_along_axis(axes, np.abs(axes).argmax(1, keepdims=True), 1))
    return WhiteningModel(
        count,
        mean,
        axes,
        np.sqrt(variance_ratios * sum_squares / count),
        sum_squares / count,
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a `whitened` column with each vector's projection, or null for null or non-finite input.

    Rows are transformed independently, without a shuffle. Elements beyond the model's dimensions
    are ignored. An existing `whitened` column is replaced, and all other columns are preserved.
    """
    mean = model.mean
    projection = model.components.T / model.deviations

    @arrow_udf("array<double>")
    def project(arrays: pa.Array) -> pa.Array:
        (x,) = to_padded_matrices(arrays, width=len(mean))
        coordinates = (x[:, : len(mean)] - mean) @ projection
        offsets = np.arange(len(x) + 1) * projection.shape[1]
        return pa.ListArray.from_arrays(offsets, coordinates.ravel())

    vector = col("vector")
    packed_df = pack_row(df, vector=col(column).cast("array<double>"))
    cleaned_df = packed_df.withColumn("vector", when(is_finite_vector(vector), vector))
    whitened = when(vector.isNotNull(), project(coalesce(vector, array())))
    return unpack_row(cleaned_df, {"whitened": whitened})


def max_covariance_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the `whitened` covariance and the identity.

    Nulls are ignored. Returns 0 if there are no rows or no components.
    """
    width = len(model.deviations)
    if not width:
        return 0.0

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        x = np.column_stack(
            [np.ones(len(batch)), *to_padded_matrices(batch["whitened"])]
        )
        return x.T @ x

    num_tasks = math.ceil(model.count * model.mean.nbytes / LEAST_TASK_BYTES)
    sums = _tree_sum_batches(
        whitened.select("whitened").dropna(), compute_moments, num_tasks
    )
    if not sums.any():
        return 0.0
    # The values are already centered, so subtracting the residual mean loses no precision.
    means = sums.reshape(width + 1, -1) / sums[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(width)).max())


def _sum_over_centered_vectors(
    stored: DataFrame,
    entry: np.dtype,
    tasks: int,
    centre: np.ndarray,
    term: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the flattened sum of `term` over chunks of the stored vectors minus `centre`."""
    chunk_rows = math.ceil(ENTRIES_AT_ONCE / len(centre))

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        x = (
            get_bytes_and_offsets(batch["vector"])[0]
            .view(entry)
            .reshape(len(batch), -1)
        )
        return sum(
            term(x[start : start + chunk_rows] - centre)
            for start in range(0, len(x), chunk_rows)
        )

    return _tree_sum_batches(stored, sum_batch, tasks)


def _tree_sum_batches(
    df: DataFrame, term: Callable[[pa.RecordBatch], np.ndarray], num_partitions: int
) -> np.ndarray:
    """Return the flattened sum of `term` over all Arrow batches, using at most `num_partitions`.

    Partial sums are combined by tree aggregation, so at most `FAN_IN` of them reach the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ravel(sum(map(term, filter(len, batches)), 0.0))
        yield pa.record_batch([np.arange(len(total)), total], ["place", "value"])

    partition_sums = df.coalesce(num_partitions).mapInArrow(
        sum_partition, "place long, value double"
    )
    sums = partition_sums.withColumn("part", spark_partition_id())
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        repartitioned = sums.withColumn(
            "part", col("part") % num_partitions
        ).repartition(num_partitions, "part")
        sums = repartitioned.groupBy("part", "place").agg(F.sum("value").alias("value"))
    collected = sums.toArrow()
    return np.bincount(collected["place"].to_numpy(), collected["value"].to_numpy())
