import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from storescan.models import evaluation
from storescan.models.product_types import predict_types
from storescan.models.segments import segment_stores
from storescan.models.store_labels import predict_scores, predict_sizes
from storescan.queries import learned
from storescan.queries.inputs import read
from storescan.queries.shared_sql import filter_latest_date, nan_to_null
from storescan.sources.schemas import DETECTIONS, PRODUCTS, SNAPSHOTS, STORES
from tests.comparing import rows, run_sql, values


def expected_labels(
    data_dir: str, labels_sql: str, holdout_condition: str
) -> list[tuple]:
    split_expr = f"CASE WHEN label IS NULL THEN 'unlabeled' WHEN {holdout_condition} THEN 'test' ELSE 'train' END"
    return rows(
        run_sql(
            data_dir,
            f"SELECT * EXCLUDE (label), {split_expr}, label FROM ({labels_sql})",
        )
    )


def filter_by_split(prediction_rows: list[tuple], split: str) -> list[tuple]:
    return [row[-2:] for row in prediction_rows if row[-3] == split]


STORE_HOLDOUT_CONDITION = "left(store_id, 1) IN ('0', '1', '2', '3')"
SIZE_LABELS_SQL = """SELECT store_id, min(estimated_size) AS label FROM stores
    WHERE store_id IN (SELECT store_id FROM store_snapshots WHERE http_status = 200) GROUP BY 1"""
SCORE_LABELS_SQL = f"""SELECT store_id, max({nan_to_null("sophistication_score")}) AS label FROM stores
    WHERE store_id IN (SELECT store_id FROM detections) GROUP BY 1"""
TYPE_LABELS_SQL = """SELECT store_id, product_id, min(nullif(lower(trim(product_type, ' ')), '')) AS label
    FROM store_products_full GROUP BY 1, 2"""


@pytest.mark.parametrize(
    ("query", "labels", "held_out", "least_gain"),
    [
        (learned.store_size_model, SIZE_LABELS_SQL, STORE_HOLDOUT_CONDITION, 0.25),
        (
            learned.product_type_model,
            TYPE_LABELS_SQL,
            "right(product_id, 1) IN ('0', '1')",
            0.6,
        ),
    ],
    ids=["sizes", "types"],
)
def test_classifiers_predict_every_row_and_beat_majority_class_baseline(
    spark, data_dir, sample_dir, query, labels, held_out, least_gain
):
    predictions_df = query(spark, data_dir)
    actual = rows(predictions_df)
    assert [row[:-1] for row in actual] == expected_labels(data_dir, labels, held_out)
    train_label_counts = Counter(
        sorted(label for label, _ in filter_by_split(actual, "train"))
    )
    assert {row[-1] for row in actual} <= set(train_label_counts)

    test_rows = filter_by_split(actual, "test")
    accuracy = fmean(label == predicted for label, predicted in test_rows)
    baseline = fmean(
        label == train_label_counts.most_common(1)[0][0] for label, _ in test_rows
    )
    score = evaluation.evaluate_accuracy(predictions_df)
    assert (score.model, score.baseline) == pytest.approx((accuracy, baseline))
    if data_dir == sample_dir:
        assert accuracy >= baseline + least_gain


def test_regressor_scores_every_store_and_beats_mean_baseline(
    spark, data_dir, sample_dir
):
    predictions_df = learned.sophistication_score_model(spark, data_dir)
    actual = rows(predictions_df)
    assert [row[:-1] for row in actual] == expected_labels(
        data_dir, SCORE_LABELS_SQL, STORE_HOLDOUT_CONDITION
    )
    assert all(0 <= row[-1] <= 100 for row in actual)

    train_mean = fmean(label for label, _ in filter_by_split(actual, "train"))
    test_rows = filter_by_split(actual, "test")
    rmse = math.sqrt(fmean((label - predicted) ** 2 for label, predicted in test_rows))
    baseline = math.sqrt(fmean((label - train_mean) ** 2 for label, _ in test_rows))
    score = evaluation.evaluate_rmse(predictions_df)
    assert (score.model, score.baseline) == pytest.approx((rmse, baseline))
    if data_dir == sample_dir:
        assert rmse <= 0.65 * baseline


@pytest.mark.parametrize(
    ("predict", "layouts", "label", "held_out", "other"),
    [
        (
            predict_sizes,
            (STORES, SNAPSHOTS),
            "estimated_size",
            "store_id < '4'",
            "other",
        ),
        (
            predict_scores,
            (STORES, DETECTIONS),
            "sophistication_score",
            "store_id < '4'",
            100.0,
        ),
        (
            predict_types,
            (PRODUCTS,),
            "product_type",
            "product_id RLIKE '[01]$'",
            "other",
        ),
    ],
    ids=["sizes", "scores", "types"],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, sample_dir, predict, layouts, label, held_out, other
):
    labeled_df, *feature_dfs = read(spark, sample_dir, *layouts)
    relabeled_df = labeled_df.withColumn(
        label, when(expr(held_out), other).otherwise(col(label))
    )
    before_df, after_df = (
        predict(df, *feature_dfs).drop("split", "label")
        for df in (labeled_df, relabeled_df)
    )
    assert rows(before_df) == rows(after_df)


@pytest.mark.parametrize(
    ("first_id", "expected"),
    [("9", ("small", 40.0, "mugs")), ("0", (None, None, None))],
)
def test_predicts_label_of_single_training_row_or_null_without_training_data(
    table, first_id, expected
):
    ids = [{"store_id": first_id}, {"store_id": "b"}]
    labels = {"estimated_size": "small", "sophistication_score": 40.0}
    stores_df = table(STORES, ids[0] | labels, ids[1])
    prediction_dfs = (
        predict_sizes(
            stores_df, table(SNAPSHOTS, *(row | {"http_status": 200} for row in ids))
        ),
        predict_scores(stores_df, table(DETECTIONS, *ids)),
        predict_types(
            table(PRODUCTS, {"product_id": first_id, "product_type": " Mugs"}, {})
        ),
    )
    assert [values(df, "predicted") for df in prediction_dfs] == [
        [label] * 2 for label in expected
    ]


def test_binary_size_classification_works_after_session_uses_observation(spark, table):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    samples = [("8", "small", 1), ("9", "large", 900), ("a", None, 2), ("b", None, 700)]
    stores_df = table(
        STORES, *({"store_id": s, "estimated_size": size} for s, size, _ in samples)
    )
    snapshot_rows = (
        {"store_id": s, "http_status": 200, "product_count": n} for s, _, n in samples
    )
    actual = rows(
        predict_sizes(stores_df, table(SNAPSHOTS, *snapshot_rows)),
        "store_id",
        "predicted",
    )
    assert [size for _, size in actual] == ["small", "large"] * 2


def test_exceeding_tool_vocabulary_limit_raises_instead_of_truncating(
    table, monkeypatch
):
    monkeypatch.setattr("storescan.models.vocabulary.MOST_TOOLS", 1)
    with pytest.raises(ValueError, match="more than 1 tools"):
        segment_stores(table(DETECTIONS, {"entity_id": "a"}, {"entity_id": "b"}))


def test_segments_group_identical_stacks_and_report_squared_centroid_distances(
    spark, data_dir, sample_dir
):
    latest_stacks_sql = f"""SELECT store_id, list_sort(list(DISTINCT entity_id))
        FROM {filter_latest_date("detections")} GROUP BY store_id"""
    ids, stacks = zip(*rows(run_sql(data_dir, latest_stacks_sql)))
    tools = sorted(set().union(*stacks))
    points = np.array(
        [[tool in stack for tool in tools] for stack in stacks], dtype=float
    )

    actual_ids, counts, segments, distances = zip(
        *rows(learned.store_segments(spark, data_dir))
    )
    assert (actual_ids, counts) == (ids, tuple(map(len, stacks)))
    assert set(segments) <= set(range(8))
    segments_by_stack = defaultdict(set)
    for stack, segment in zip(stacks, segments):
        segments_by_stack[stack].add(segment)
    assert all(len(assigned) == 1 for assigned in segments_by_stack.values())
    centroids = np.array(
        [points[np.array(segments) == segment].mean(axis=0) for segment in segments]
    )
    assert distances == pytest.approx(((points - centroids) ** 2).sum(axis=1), abs=1e-9)
    if data_dir == sample_dir:
        assert sum(distances) <= 0.85 * ((points - points.mean(axis=0)) ** 2).sum()


def test_single_distinct_stack_forms_one_segment(table):
    segments_df = segment_stores(
        table(DETECTIONS, {"store_id": "a"}, {"store_id": "b"})
    )
    assert rows(segments_df) == [("a", 1, 0, 0.0), ("b", 1, 0, 0.0)]


def test_product_type_prediction_uses_tokens_from_all_product_rows(table):
    train_rows = [
        {
            "product_id": f"{product_type}{n}-9",
            "title": product_type,
            "product_type": product_type,
        }
        for product_type, count in (("lamp", 9), ("wallet", 6))
        for n in range(count)
    ]
    unlabeled_rows = [
        {"product_id": "0", "title": title}
        for title in ("a long but empty title", "wallet")
    ]
    predictions_df = predict_types(table(PRODUCTS, *train_rows, *unlabeled_rows))
    assert predictions_df.filter("product_id = '0'").first().predicted == "wallet"
