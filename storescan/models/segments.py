"""K-means segmentation of stores by tool stack."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    size,
    sort_array,
)

from storescan.models.vocabulary import build_tool_vectorizer
from storescan.operators.relational import join_lookup
from storescan.operators.stacks import aggregate_current_detections
from storescan.sources.scratch import materialize

DEFAULT_NUM_SEGMENTS = 8
_KMEANS_ITERATIONS = 15


def segment_stores(
    detections: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Return each store's k-means `segment` and squared `distance` to the segment centroid.

    Stores are clustered by their current stack, with identical stacks merged into one weighted point.
    """
    stores = materialize(
        aggregate_current_detections(
            detections, stack=sort_array(collect_set("entity_id"))
        )
    )
    stacks = materialize(stores.groupBy("stack").agg(count("*").alias("stores")))
    assignments = _with_centroid_distance(
        materialize(_cluster_stacks(stacks, num_segments, seed))
    )
    return join_lookup(stores, assignments, ["stack"], "inner").select(
        "store_id",
        size("stack").cast("bigint").alias("tool_count"),
        "segment",
        "distance",
    )


def _cluster_stacks(stacks: DataFrame, num_segments: int, seed: int) -> DataFrame:
    if stacks.isEmpty():
        return stacks.withColumn("segment", lit(0).cast("bigint"))
    features_df = build_tool_vectorizer(stacks, "stack", "features").transform(stacks)
    model = KMeans(
        k=num_segments, weightCol="stores", maxIter=_KMEANS_ITERATIONS, seed=seed
    ).fit(features_df)
    segment = col("prediction").cast("bigint")
    return model.transform(features_df).select(
        "stack", "stores", segment.alias("segment")
    )


def _with_centroid_distance(stacks: DataFrame) -> DataFrame:
    """Compute each stack's squared Euclidean distance to its segment centroid.

    The centroid holds the fraction of the segment's stores that use each tool. The squared
    distance expands to the centroid's squared norm plus one term per tool in the stack.
    """
    stack_tools = stacks.withColumn("tool", explode("stack"))
    segment_sizes = stacks.groupBy("segment").agg(F.sum("stores").alias("size"))
    centroids = (
        stack_tools.groupBy("segment", "tool")
        .agg(F.sum("stores").alias("users"))
        .join(segment_sizes, "segment")
        .select("segment", "tool", (col("users") / col("size")).alias("share"))
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(col("share") ** 2).alias("mean_length")
    )
    stack_terms = (
        join_lookup(stack_tools, centroids, ["segment", "tool"], "inner")
        .groupBy("stack", "segment")
        .agg(F.sum(1 - 2 * col("share")).alias("own_terms"))
    )
    distance = greatest(col("mean_length") + col("own_terms"), lit(0.0))
    distance_terms = join_lookup(stack_terms, squared_norms, ["segment"], "inner")
    return distance_terms.select("stack", "segment", distance.alias("distance"))
