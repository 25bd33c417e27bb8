from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col, expr

from storescan.llm.columns import text_or_empty
from storescan.llm.quality import QUALITY_FEATURES, evaluate_quality, text_statistics
from storescan.llm.queries import document_quality, read_table
from storescan.llm.robust_covariance import (
    RobustCovariance,
    chi_square_cdf,
    chi_square_quantile,
)
from tests.llm.corpus import make_df, prose, with_conflicting_columns, split_words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\n\t",
    "a a a a a",
    "a a a a a a",
    "x\nx\n \n \nx\r\n",
    "𝔸\xa0b #<>|",
]


def counted(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark, documents, tiny_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30) + " x " + prose(1, 17),
        prose(2, 60_000) * 2,
    ]
    texts += [row.text for row in read_table(spark, tiny_dir).collect()]
    actual = documents(*texts).select(text_statistics(text_or_empty())).collect()
    assert [tuple(row[0][name] for name in COUNT_COLUMNS) for row in actual] == list(
        map(counted, texts)
    )


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def reference_squared_distances(points: np.ndarray) -> np.ndarray:
    """Return squared Mahalanobis distances from a reference robust covariance fit.

    Runs sort-based concentration steps from both initial estimates, then refits the one with
    the smaller determinant on its inliers.
    """
    n_samples, n_features = points.shape
    ridge = np.diag(
        [(1 + 20 / n_samples) * spread**2 for _, spread in QUALITY_FEATURES.values()]
    )

    def evaluate_fit(
        center: np.ndarray, scatter: np.ndarray
    ) -> tuple[float, np.ndarray]:
        offsets = points - center
        covariance = scatter + ridge
        return np.linalg.slogdet(covariance)[1], (
            offsets @ np.linalg.inv(covariance) * offsets
        ).sum(1)

    def refit(support: np.ndarray, fraction: float) -> tuple[float, np.ndarray]:
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, n_features), n_features + 2
        )
        offsets = support - support.mean(0)
        return evaluate_fit(
            support.mean(0), consistency_factor * offsets.T @ offsets / len(support)
        )

    q1, median, q3 = np.quantile(
        points, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf"
    )
    fits = [refit(points, 1.0), evaluate_fit(median, np.diag(((q3 - q1) / 1.349) ** 2))]
    for _ in range(6):
        fits = [
            refit(points[distances.argsort()[: -(-3 * n_samples // 4)]], 0.75)
            for _, distances in fits
        ]
    _, distances = min(fits, key=lambda fit: fit[0])
    return refit(points[distances <= chi_square_quantile(0.975, n_features)], 0.975)[1]


def test_sample_matches_reference_concentration_steps(spark, sample_dir):
    features = array(*(expr(formula) for formula, _ in QUALITY_FEATURES.values()))
    quality_df = (
        document_quality(spark, sample_dir)
        .filter("NOT base_failed")
        .withColumn("point", features)
    )
    groups = defaultdict(list)
    for row in quality_df.join(
        read_table(spark, sample_dir).drop("text"), "doc_id"
    ).collect():
        groups[row.lang, row.source].append(row)
    assert not all(row.kept for rows in groups.values() for row in rows)
    for rows in groups.values():
        squared_distances = reference_squared_distances(
            np.array([row.point for row in rows])
        )
        assert [row.kept for row in rows] == list(
            squared_distances <= chi_square_quantile(0.999, 6)
        )


def test_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    inliers = rng.multivariate_normal([3, -2], covariance, 4000)
    points = np.vstack([inliers, rng.normal([5, -4], 0.3, (1000, 2))])
    points_df = make_df(
        spark, "group int, x double, y double", [(0, *p) for p in points.tolist()]
    )
    model = RobustCovariance({"x": 0.01, "y": 0.01})
    fits_df = model.fit(points_df)
    fit = fits_df.first()
    precision = [
        [fit.precision_0_0, fit.precision_0_1],
        [fit.precision_0_1, fit.precision_1_1],
    ]
    assert [fit.center_0, fit.center_1] == pytest.approx([3, -2], abs=0.08)
    assert np.linalg.inv(precision) == pytest.approx(covariance, rel=0.15)

    distances_df = points_df.join(fits_df, "group").select(
        "x", "y", model.squared_distance()
    )
    actual = np.array(distances_df.collect())
    offsets = actual[:, :2] - [fit.center_0, fit.center_1]
    assert actual[:, 2] == pytest.approx(
        np.einsum("ij,jk,ik->i", offsets, precision, offsets)
    )


def test_outliers_are_detected_per_group(documents):
    def make_table_text(seed: int) -> str:
        return prose(seed, 200).replace(" ", " | ")

    inliers = [{"text": prose(seed, 80 + 5 * seed)} for seed in range(60)]
    inliers += [{"text": make_table_text(seed), "source": None} for seed in range(30)]
    inliers += [{"text": prose(0, 50), "lang": None, "doc_id": None}]
    inliers += [{"text": prose(1, 50), "source": "copies", "doc_id": -1}] * 5
    outliers = [
        make_table_text(99),
        prose(5, 200).upper(),
        *EDGE_CASE_TEXTS,
        prose(3, 20) * 9,
    ]
    docs_df = with_conflicting_columns(
        documents(*outliers, *inliers), "kept", "group", "n_words", "length", "size"
    )
    actual = evaluate_quality(docs_df).collect()
    assert len(actual) == len(outliers) + len(inliers)
    assert sorted(row.doc_id for row in actual if not row.kept) == list(
        range(len(outliers))
    )
    assert sorted(row.doc_id for row in actual if row.base_failed) == list(
        range(2, len(outliers))
    )


def test_keeps_high_quality_sample_documents(spark, sample_dir):
    quality_df = document_quality(spark, sample_dir)
    labelled_df = quality_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95
    assert keep_rates[0] < 0.6


def test_empty_input(documents):
    assert evaluate_quality(documents()).isEmpty()
