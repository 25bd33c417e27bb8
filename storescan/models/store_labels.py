"""Models that predict the registry's size class and maturity score to impute missing values.

Stores whose hashed id starts with 0 to 3 (a quarter of all stores) are held out as the test set.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    least,
    lit,
    log1p,
    size,
    when,
)

from storescan.functions.numbers import nan_as_null
from storescan.models.evaluation import TRAIN, filter_split, split
from storescan.models.vocabulary import build_tool_vectorizer
from storescan.operators.stacks import APP, PIXEL, is_detection_type
from storescan.sources.scratch import materialize

SIZE_FEATURES = (
    "product_count",
    "collection_count",
    "app_count",
    "pixel_count",
    "sitemap_product_count",
    "is_platform_plus",
)
MIN_SCORE = 0.0
MAX_SCORE = 100.0

_SIZE_REG_PARAM = 0.003
_SIZE_MAX_ITER = 20
# Regularization halves the coefficient of a tool seen in about this many training stores.
_TOOL_PRIOR_STORES = 10


def _build_labeled_dataset(
    stores: DataFrame, label: Column, features: DataFrame
) -> DataFrame:
    labels = stores.groupBy("store_id").agg(label.alias("label"))
    is_holdout = col("store_id").rlike("^[0-3]")
    return materialize(
        features.join(labels, "store_id").withColumn("split", split(is_holdout))
    )


def _with_prediction(df: DataFrame, prediction: Column) -> DataFrame:
    return df.select("store_id", "split", "label", prediction.alias("predicted"))


def predict_sizes(stores: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Predict a size class for every registered store with a successful fetch.

    Uses multinomial logistic regression with two features for each of the `SIZE_FEATURES`: its
    mean log1p value across the store's fetches and a missing-value indicator.
    """
    feature_cols = []
    for name in SIZE_FEATURES:
        mean = avg(log1p(col(name).cast("double")))
        feature_cols += [coalesce(mean, lit(0.0)), mean.isNull().cast("double")]
    successful_fetches = snapshots.filter(col("http_status") == 200)
    features = successful_fetches.groupBy("store_id").agg(
        array(*feature_cols).alias("signals")
    )
    dataset = _build_labeled_dataset(stores, F.min("estimated_size"), features)
    dataset = dataset.withColumn("features", array_to_vector("signals"))

    train_df = filter_split(dataset, TRAIN)
    if train_df.isEmpty():
        return _with_prediction(dataset, lit(None).cast("string"))
    label_indexer = StringIndexer(inputCol="label", outputCol="class").fit(train_df)
    model = LogisticRegression(
        labelCol="class",
        family="multinomial",
        regParam=_SIZE_REG_PARAM,
        maxIter=_SIZE_MAX_ITER,
        tol=1e-4,
    ).fit(label_indexer.transform(train_df))
    return _with_prediction(dataset, _predict_label(model, label_indexer.labels))


def _predict_label(model: LogisticRegressionModel, labels: list[str]) -> Column:
    """Return the highest-scoring label for a row's `signals`, or the first such label on a tie.

    Avoids `model.transform`, which serializes the training summary to tasks. For two classes the
    summary references the session, which is not serializable once it has observed a query.
    """

    def compute_logit(intercept: float, weights: list[float]) -> Column:
        return sum(
            (col("signals")[i] * w for i, w in enumerate(weights)), lit(intercept)
        )

    parameters = (model.interceptVector, model.coefficientMatrix)
    logits = array(
        *map(compute_logit, *(param.toArray().tolist() for param in parameters))
    )
    return get(lit(labels), array_position(logits, array_max(logits)).cast("int") - 1)


def predict_scores(stores: DataFrame, detections: DataFrame) -> DataFrame:
    """Predict a maturity score from 0 to 100 for every registered store with a detected tool.

    Uses ridge regression on the tools ever detected on the store and its app and pixel counts.
    """

    def count_distinct_tools(detection_type: str) -> Column:
        return size(
            collect_set(when(is_detection_type(detection_type), col("entity_id")))
        )

    def clamp_score(score: Column | str) -> Column:
        return greatest(lit(MIN_SCORE), least(lit(MAX_SCORE), score))

    features = detections.groupBy("store_id").agg(
        collect_set("entity_id").alias("tools"),
        count_distinct_tools(APP).alias("apps"),
        count_distinct_tools(PIXEL).alias("pixels"),
    )
    dataset = _build_labeled_dataset(
        stores, F.max(nan_as_null("sophistication_score")), features
    )

    train_df = filter_split(dataset, TRAIN).withColumn("label", clamp_score("label"))
    train_count = train_df.count()
    if not train_count:
        return _with_prediction(dataset, lit(None).cast("double"))
    stages = [
        build_tool_vectorizer(train_df, "tools", "stack"),
        VectorAssembler(inputCols=["stack", "apps", "pixels"], outputCol="features"),
        LinearRegression(
            regParam=_TOOL_PRIOR_STORES / train_count, standardization=False
        ),
    ]
    predictions = Pipeline(stages=stages).fit(train_df).transform(dataset)
    return _with_prediction(predictions, F.round(clamp_score("prediction"), 2))
