import math

import numpy as np
import pytest

from storescan.llm import whitening
from storescan.llm.bidiagonal import bidiagonalise, compute_top_components
from storescan.llm.queries import whitened_embeddings
from storescan.llm.whitening import fit_whitening, max_covariance_error, whiten
from tests.llm.corpus import make_df, get_executed_plan, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "flat": np.linspace(1, 0.9, 64),
    "flat but for a missing direction": np.append(np.linspace(1, 0.9, 63), 0),
    "steep": 0.3 ** np.arange(64),
    "repeated": np.repeat([3.0, 2, 1], [5, 5, 54]),
    "low rank": np.append([3.0, 2, 1], np.zeros(61)),
    "narrow": np.array([2.0, 1, 0.5]),
}


def make_matrix_with_singular_values(values: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(3)
    left, _, right = np.linalg.svd(
        rng.normal(size=(400, len(values))), full_matrices=False
    )
    return (left * values / np.linalg.norm(values)) @ right


def reference_whiten(x: np.ndarray, n_components: int) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened coordinates and explained variance ratios via covariance eigendecomposition."""
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    top_variances = variances[::-1][:n_components]
    axes = axes[:, ::-1][:, :n_components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), range(n_components)])
    return (x - x.mean(0)) @ axes / np.sqrt(
        top_variances
    ), top_variances / variances.sum()


@pytest.mark.parametrize("vectors_per_pass", [1, 3, 8])
@pytest.mark.parametrize("spectrum", SPECTRA)
def test_components_are_accurate_to_double_precision(spectrum, vectors_per_pass):
    x = make_matrix_with_singular_values(SPECTRA[spectrum])
    eigenvalues, axes = compute_top_components(
        lambda w: x.T @ (x @ w), x.shape[1], 8, vectors_per_pass
    )
    assert eigenvalues == pytest.approx(np.linalg.svdvals(x)[:8] ** 2, abs=1e-14)
    assert axes @ axes.T == pytest.approx(np.eye(len(axes)), abs=1e-13)
    assert axes @ x.T @ x == pytest.approx(eigenvalues[:, None] * axes, abs=1e-14)


def test_projected_matrix_is_bidiagonal_and_bases_are_orthonormal():
    x = make_matrix_with_singular_values(SPECTRA["flat but for a missing direction"])
    *_, (matrix, right, _) = bidiagonalise(lambda w: x.T @ (x @ w), 64, damping=0.01)
    left = np.vstack([x, 0.1 * np.eye(64)]) @ right @ np.linalg.inv(matrix)
    assert (matrix == np.triu(np.tril(matrix, 1))).all()
    for basis in (left, right):
        assert basis.T @ basis == pytest.approx(np.eye(64), abs=1e-13)


def test_decaying_spectrum_converges_in_few_passes():
    x = make_matrix_with_singular_values(1 / np.arange(1, 385))
    passes = []
    compute_top_components(
        lambda w: passes.append(w) or x.T @ (x @ w), 384, 8, vectors_per_pass=8
    )
    assert len(passes) < 15


def test_edge_case_rows_with_large_mean(spark):
    x = np.random.default_rng(4).normal(size=(300, 5)) * [5, 4, 3, 2, 1] + [
        1e8,
        0,
        0,
        0,
        0,
    ]
    x[0, 2:], x[1] = 0, x[2]
    valid_rows = [
        (None, x[0, :2].tolist()),
        *((n // 2, v) for n, v in enumerate(x[1:].tolist())),
    ]
    invalid_rows = [(7, None), (8, [1, None]), (9, [math.nan] * 9), (10, [-math.inf])]
    df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, valid_rows + invalid_rows), "vector", "whitened"
    )
    model = fit_whitening(df, components=3)
    whitened_df = whiten(df, model)
    actual = [row.whitened for row in whitened_df.collect()]
    expected, variance_ratios = reference_whiten(x, 3)
    assert (model.count, actual[300:]) == (300, [None] * 4)
    assert np.array(actual[:300]) == pytest.approx(expected, abs=1e-6)
    assert model.explained == pytest.approx(variance_ratios)
    assert max_covariance_error(whitened_df, model) < 1e-9
    assert "Exchange" not in get_executed_plan(whitened_df)


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[]], [[]]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[0, 5, 0], [4, 5, 2]], [[-1], [1]]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors)))
    model = fit_whitening(df)
    whitened_df = whiten(df, model)
    assert [row.whitened for row in whitened_df.collect()] == list(
        map(pytest.approx, expected)
    )
    assert max_covariance_error(whitened_df, model) < 1e-12


@pytest.mark.parametrize("fan_in", [whitening.FAN_IN, 2], ids=["flat", "tree"])
@pytest.mark.parametrize("last", [100_000.0, 100_000.001], ids=["single", "double"])
def test_persisted_vectors_preserve_precision_across_many_tasks(
    spark, monkeypatch, last, fan_in
):
    monkeypatch.setattr(whitening, "LEAST_TASK_BYTES", 500)
    monkeypatch.setattr(whitening, "ENTRIES_AT_ONCE", 20)
    monkeypatch.setattr(whitening, "FAN_IN", fan_in)
    x = np.random.default_rng(5).integers(-9, 9, (200, 3)) * [3.0, 2, 1] + 100_000
    x[-1, -1] = last
    model = fit_whitening(make_df(spark, VECTOR_SCHEMA, list(enumerate(x.tolist()))))
    assert model.explained == pytest.approx(reference_whiten(x, 3)[1], rel=1e-11)


def test_covariance_error_on_unseen_rows_matches_numpy(spark):
    rng = np.random.default_rng(6)
    model = whitening.WhiteningModel(50, np.zeros(3), np.eye(3)[:2], np.ones(2), 3.0)
    x = rng.normal(size=(50, 3)) * [3, 1, 1] + 7
    whitened_df = whiten(
        make_df(spark, VECTOR_SCHEMA, [(0, None), *enumerate(x.tolist())]), model
    )
    expected = np.abs(np.cov(x[:, :2].T, bias=True) - np.eye(2)).max()
    assert max_covariance_error(whitened_df, model) == pytest.approx(expected)
    assert max_covariance_error(whitened_df.limit(0), model) == 0


def test_whitened_sample_has_identity_covariance(spark, tiny_dir):
    actual = np.array(
        [row.whitened for row in whitened_embeddings(spark, tiny_dir).collect()]
    )
    assert np.cov(actual.T, bias=True) == pytest.approx(np.eye(8), abs=1e-12)
