"""Train/test splitting and model evaluation against a constant baseline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, isnull, min_by, sqrt, struct, when

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"


@dataclass(frozen=True)
class EvaluationResult:
    """A test-set metric for a model and for a baseline that always predicts the same value."""

    metric: str
    test_rows: int
    model: float | None
    baseline: float | None


def split(is_held_out: Column) -> Column:
    """Assign each row to the train or test split, or mark it unlabeled if `label` is null."""
    return when(isnull("label"), UNLABELED).when(is_held_out, TEST).otherwise(TRAIN)


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(col("split") == split_name)


def get_majority_label(df: DataFrame) -> Column:
    """Return the most frequent training label (the smallest on ties), or null without training rows."""
    counts = filter_split(df, TRAIN).groupBy("label").count()
    return counts.agg(min_by("label", struct(-col("count"), "label"))).scalar()


def evaluate_accuracy(predictions: DataFrame) -> EvaluationResult:
    """Compute test accuracy for the model and for a baseline that predicts the majority training label."""
    test_df = filter_split(predictions, TEST).withColumn(
        "guess", get_majority_label(predictions)
    )
    accuracies = [
        avg((col(name) == col("label")).cast("int")) for name in ("predicted", "guess")
    ]
    return EvaluationResult("accuracy", *test_df.agg(count("*"), *accuracies).first())


def evaluate_rmse(predictions: DataFrame) -> EvaluationResult:
    """Compute test RMSE for the model and for a baseline that predicts the mean training label."""
    mean_label = filter_split(predictions, TRAIN).agg(avg("label")).scalar()
    test_df = filter_split(predictions, TEST).withColumn("guess", mean_label)
    errors = [
        sqrt(avg((col(name) - col("label")) ** 2)) for name in ("predicted", "guess")
    ]
    return EvaluationResult(
        "root mean squared error", *test_df.agg(count("*"), *errors).first()
    )
