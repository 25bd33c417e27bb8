"""Grouped minimum covariance determinant (MCD) estimation using joins and aggregations.

Concentration steps, or C-steps (Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum
Covariance Determinant Estimator"), refit each group to its nearest points until the determinant
converges. Each step aggregates moments by narrow distance bins, so no task has to hold all of a
group's points.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    log,
    log1p,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from storescan.operators.relational import first_per_key, join_lookup
from storescan.sources.scratch import MaterializationScope, materialize

_BINS_PER_LOG_UNIT = 32
_REWEIGHTING_QUANTILE = 0.975
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, degrees: int) -> float:
    """Return the chi-square CDF at `value` for `degrees` degrees of freedom."""
    shape, half_value = degrees / 2, value / 2
    exponents = (shape + n for n in range(int(value) + 100))
    return sum(
        math.exp(p * math.log(half_value) - half_value - math.lgamma(p + 1))
        for p in exponents
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile for `probability`, computed by bisection."""
    low, high = 0.0, 100.0 + 10 * degrees
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, degrees) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """Fits the `support` fraction of each group's points with the smallest covariance determinant.

    `resolution` maps each feature column to its smallest meaningful difference. The square of that
    value is added to the variance, which keeps the matrix invertible when most points are
    identical. This regularization doubles for a group of `small_group` points and grows further
    for smaller groups.
    """

    resolution: Mapping[str, float]
    support: float = 0.75
    small_group: int = 20
    tolerance: float = 0.01
    max_steps: int = 30

    def fit(self, points: DataFrame) -> DataFrame:
        """Estimate the center and precision matrix of each group.

        `points` must be materialized and contain `group` and the feature columns. Two initial
        estimates are refined, one from the sample moments and one from the quartiles. The better
        one is then refitted to all of its inliers.
        """
        with MaterializationScope() as scope:
            fits = scope.store(self._inverted(self._starts(points)))
            for _ in range(self.max_steps):
                points_with_fits = join_lookup(points, fits, ["group"], "inner")
                fits = scope.store(self._concentrated(points_with_fits), replacing=fits)
                if fits.filter(
                    expr("earlier - log_determinant") > self.tolerance
                ).isEmpty():
                    break
            best_fits = scope.store(
                first_per_key(fits, ["group"], ["log_determinant", "start"])
            )
            is_inlier = self.squared_distance() <= chi_square_quantile(
                _REWEIGHTING_QUANTILE, self._width
            )
            inliers = join_lookup(points, best_fits, ["group"], "inner").filter(
                is_inlier
            )
            sums = inliers.groupBy("group", "size").agg(array(self._sums).alias("sums"))
            return materialize(
                self._inverted(sums.withColumns(self._moments(_REWEIGHTING_QUANTILE)))
            )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of a point joined to its group's fit."""
        offsets = [f"({name} - center_{i})" for i, name in enumerate(self.resolution)]
        terms = (
            f"{1 + (i < j)}D * precision_{i}_{j} * {offsets[i]} * {offsets[j]}"
            for i, j in self._pairs
        )
        return expr(f"greatest(0D, {' + '.join(terms)})")

    @property
    def _width(self) -> int:
        return len(self.resolution)

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(self._width), 2))

    @property
    def _sums(self) -> list[Column]:
        """Aggregate expressions for the count, feature sums and sums of pairwise products."""
        features = list(self.resolution)
        terms = [
            "1D",
            *features,
            *(f"{features[i]} * {features[j]}" for i, j in self._pairs),
        ]
        return [expr(f"sum({term}) AS sum_{index}") for index, term in enumerate(terms)]

    def _matrix(self, cell_fn: Callable[[Column, Column], Column]) -> Column:
        axes = sequence(lit(0), lit(self._width - 1))
        return transform(
            axes, lambda row: transform(axes, lambda column: cell_fn(row, column))
        )

    def _moments(self, retained_fraction: float) -> dict[str, Column]:
        """Compute `center` and `scatter` from `sums`, with a consistency correction for trimming."""
        axes, sums = range(self._width), col("sums")
        correction = retained_fraction / chi_square_cdf(
            chi_square_quantile(retained_fraction, self._width), self._width + 2
        )
        pair_indices = lit(
            [self._pairs.index((min(ij), max(ij))) for ij in product(axes, axes)]
        )

        def covariance(i: Column, j: Column) -> Column:
            product_sum = sums[1 + self._width + pair_indices[i * self._width + j]]
            return (
                correction
                * (product_sum - sums[1 + i] * sums[1 + j] / sums[0])
                / sums[0]
            )

        center = transform(F.slice(sums, 2, self._width), lambda total: total / sums[0])
        return {"center": center, "scatter": self._matrix(covariance)}

    def _starts(self, points: DataFrame) -> DataFrame:
        quartile_aggs = (
            percentile_approx(name, [0.25, 0.5, 0.75], 1000) for name in self.resolution
        )
        group_stats = points.groupBy("group").agg(
            count("*").alias("size"),
            array(self._sums).alias("sums"),
            array(*quartile_aggs).alias("quartiles"),
        )
        quartiles = col("quartiles")

        def variance(i: Column, j: Column) -> Column:
            stddev = (quartiles[i][2] - quartiles[i][0]) / _NORMAL_IQR
            return when(i == j, stddev**2).otherwise(0.0)

        medians = transform(quartiles, lambda q: q[1])
        estimates = [
            self._moments(1.0),
            {"center": medians, "scatter": self._matrix(variance)},
        ]
        fits = [
            struct(*(v.alias(name) for name, v in estimate.items()))
            for estimate in estimates
        ]
        exploded = group_stats.select(
            "group", "size", posexplode(array(fits)).alias("start", "fit")
        )
        return exploded.select("group", "size", "start", "fit.*")

    def _concentrated(self, points_with_fits: DataFrame) -> DataFrame:
        """Run one C-step: refit to the nearest points, prorating the bin at the support cutoff."""
        fit_cols = ["group", "start", "size", "earlier"]
        distance_bin = floor(log1p(self.squared_distance()) * _BINS_PER_LOG_UNIT)
        bins = (
            points_with_fits.withColumns(
                {"shell": distance_bin, "earlier": col("log_determinant")}
            )
            .groupBy(*fit_cols, "shell")
            .agg(*self._sums)
        )
        window = Window.partitionBy("group", "start").orderBy("shell")
        sum_cols = bins.columns[len(fit_cols) + 1 :]
        bin_sums = col("own")
        cumulative_sums = col("within")
        excess = (cumulative_sums[0] - ceil(col("size") * self.support)) / bin_sums[0]
        trimmed_sums = zip_with(
            cumulative_sums, bin_sums, lambda total, bin_sum: total - excess * bin_sum
        )
        sums = (
            bins.withColumn("own", array(sum_cols))
            .withColumn(
                "within", array([F.sum(name).over(window) for name in sum_cols])
            )
            .filter((excess >= 0) & (excess < 1))
            .select(*fit_cols, trimmed_sums.alias("sums"))
        )
        return self._inverted(sums.withColumns(self._moments(self.support)))

    def _inverted(self, fits: DataFrame) -> DataFrame:
        """Regularize `scatter`, invert it by Gauss-Jordan elimination and flatten the fit columns."""

        def make_state(matrix: Column, log_determinant: Column) -> Column:
            return struct(
                matrix.alias("inverse"), log_determinant.alias("log_determinant")
            )

        def eliminate(state: Column, axis: Column) -> Column:
            matrix = state["inverse"]
            pivot = matrix[axis][axis]

            def update_cell(i: Column, j: Column) -> Column:
                return (
                    when((i == axis) & (j == axis), 1 / pivot)
                    .when(i == axis, matrix[i][j] / pivot)
                    .when(j == axis, -matrix[i][j] / pivot)
                    .otherwise(matrix[i][j] - matrix[i][axis] * matrix[axis][j] / pivot)
                )

            return make_state(
                self._matrix(update_cell), state["log_determinant"] + log(pivot)
            )

        def regularize_row(row: Column, i: Column) -> Column:
            resolution = lit(list(map(float, self.resolution.values())))[i]
            ridge = (1 + self.small_group / col("size")) * resolution**2
            return transform(
                row, lambda value, j: value + when(i == j, ridge).otherwise(0.0)
            )

        initial_state = make_state(transform("scatter", regularize_row), lit(0.0))
        inverse = aggregate(
            sequence(lit(0), lit(self._width - 1)), initial_state, eliminate
        )
        center_exprs = (f"get(center, {i}) AS center_{i}" for i in range(self._width))
        precision_exprs = (
            f"get(get(inverse, {i}), {j}) AS precision_{i}_{j}" for i, j in self._pairs
        )
        inverted = fits.drop("sums").select("*", inline(array(inverse)))
        return inverted.selectExpr("*", *center_exprs, *precision_exprs).drop(
            "center", "scatter", "inverse"
        )
