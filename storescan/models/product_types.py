"""Product type classification from product text.

Merchants define their own types, so the number of classes is unbounded and a dense word-by-class
weight matrix would not fit on one machine. The model is instead a sparse table of predictive words
and their weights for each type. Training is an aggregation and prediction is a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    try_divide,
)

from storescan.functions.text import empty_as_null, words
from storescan.models.evaluation import TRAIN, get_majority_label, filter_split, split
from storescan.operators.products import normalize_product_type
from storescan.operators.relational import join_lookup
from storescan.sources.scratch import materialize

# A word predicts a type if at least this fraction of the products containing it have that type.
# The pseudocount is added to the denominator so that a single example carries little weight.
MIN_PRECISION = 0.2
SMOOTHING_PSEUDOCOUNT = 2

_PRODUCT_KEY = ["store_id", "product_id"]


def compute_word_weights(examples: DataFrame) -> DataFrame:
    """Compute each `word`'s `weight` per `candidate` type from the products' `words` and `label`.

    The weight is the normalized gain over the class prior, (precision - prior) / (1 - prior),
    cubed so that one highly predictive word outweighs a paragraph of boilerplate.
    """
    priors = examples.groupBy("label").agg(
        (count("*") / examples.count()).alias("share")
    )
    word_label_counts = (
        examples.withColumn("word", explode("words")).groupBy("word", "label").count()
    )
    word_counts = word_label_counts.groupBy("word").agg(
        F.sum("count").alias("products")
    )
    precision = col("count") / (col("products") + SMOOTHING_PSEUDOCOUNT)
    predictive_words = join_lookup(
        word_label_counts, word_counts, ["word"], "inner"
    ).filter(precision >= MIN_PRECISION)
    gain = try_divide(precision - col("share"), 1 - col("share"))
    # Decimal sums are exact regardless of order, which keeps predictions deterministic.
    weight = (greatest(gain, lit(0.0)) ** 3).cast("decimal(8, 7)")
    return (
        join_lookup(predictive_words, priors, ["label"], "inner")
        .select("word", col("label").alias("candidate"), weight.alias("weight"))
        .filter(col("weight") > 0)
    )


def predict_types(products: DataFrame) -> DataFrame:
    """Predict the highest-scoring type for each product, falling back to the majority label.

    Each product is scored on the words from all of its rows. Products whose ID ends in 0 or 1
    are held out for testing.
    """
    text = concat_ws(" ", "title", "tags", "description_text")
    examples = materialize(
        products.groupBy(_PRODUCT_KEY)
        .agg(
            F.min(empty_as_null(normalize_product_type())).alias("label"),
            concat_ws(" ", collect_set(text)).alias("texts"),
        )
        .select(
            *_PRODUCT_KEY,
            split(col("product_id").rlike(r"[01]\z")).alias("split"),
            "label",
            array_distinct(words("texts")).alias("words"),
        )
    )
    model = materialize(compute_word_weights(filter_split(examples, TRAIN)))
    top_candidates = (
        examples.select(*_PRODUCT_KEY, explode("words").alias("word"))
        .join(model, "word")
        .groupBy(*_PRODUCT_KEY, "candidate")
        .agg(F.sum("weight").alias("score"))
        .groupBy(_PRODUCT_KEY)
        .agg(min_by("candidate", struct(-col("score"), "candidate")).alias("winner"))
    )
    predicted = coalesce("winner", get_majority_label(examples))
    return examples.join(top_candidates, _PRODUCT_KEY, "left").select(
        *_PRODUCT_KEY, "split", "label", predicted.alias("predicted")
    )
