"""Text embeddings for products and stores, with store nearest neighbors and a PCA projection.

Each embedding is a weighted bag of words, reduced to a fixed dimension by signed feature hashing,
which approximately preserves cosine similarity. This needs no pretrained model and works for any
script that separates words with spaces.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)

from storescan.functions.text import words
from storescan.models.neighbors import find_nearest_neighbors
from storescan.operators.relational import join_lookup
from storescan.operators.snapshots import get_current_rows
from storescan.sources.scratch import materialize

EMBEDDING_DIM = 256
NUM_NEIGHBORS = 10
AXES = ("x", "y", "z")

_TEXT_COLUMNS = ("title", "description_text")
# Words are hashed into this many buckets, which caps the broadcast weights at 8 MB.
_NUM_HASH_FEATURES = 1 << 20
# Smooth inverse frequency: a word in this fraction of products gets half the weight of a rare one.
_SIF_SMOOTHING = 0.05


def build_product_embeddings(
    products: DataFrame, dimensions: int = EMBEDDING_DIM
) -> DataFrame:
    """Build a unit-length `embedding` from each current product's title and description.

    Both fields are weighted equally, so a long description does not dominate the title. Term
    frequency is scaled sublinearly, and words common across products are downweighted. Products
    with no words get a zero vector.
    """

    def hash_terms(column: str) -> Column:
        hashed = transform(
            words(column), lambda word: pmod(xxhash64(word), lit(_NUM_HASH_FEATURES))
        )
        return hashed.alias(column)

    key_columns = ["store_id", "product_id", "snapshot_date"]
    text_aggs = (
        concat_ws(" ", collect_set(column)).alias(column) for column in _TEXT_COLUMNS
    )
    texts = get_current_rows(products).groupBy(key_columns).agg(*text_aggs)
    documents = materialize(texts.select(*key_columns, *map(hash_terms, _TEXT_COLUMNS)))
    weights = products.sparkSession.sparkContext.broadcast(
        _compute_signed_term_weights(documents)
    )

    def normalize(vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return vectors / np.where(norms > 0, norms, 1)

    def vectorize(term_lists: pa.Array) -> np.ndarray:
        rows = term_lists.value_parent_indices().to_numpy().astype(np.int64)
        pairs, counts = np.unique(
            rows * _NUM_HASH_FEATURES + term_lists.flatten().to_numpy(),
            return_counts=True,
        )
        row, term = np.divmod(pairs, _NUM_HASH_FEATURES)
        vectors = np.zeros((len(term_lists), dimensions))
        np.add.at(
            vectors,
            (row, term % dimensions),
            weights.value[term] * (1 + np.log(counts)),
        )
        return normalize(vectors)

    @arrow_udf("array<float>")
    def embed(titles: pa.Array, descriptions: pa.Array) -> pa.Array:
        vectors = normalize(vectorize(titles) + vectorize(descriptions)).astype(
            np.float32
        )
        offsets = np.arange(len(titles) + 1, dtype=np.int32) * dimensions
        return pa.ListArray.from_arrays(offsets, vectors.ravel())

    word_count = size(array_union(*_TEXT_COLUMNS)).alias("word_count")
    return documents.select(
        *key_columns, word_count, embed(*_TEXT_COLUMNS).alias("embedding")
    )


def _compute_signed_term_weights(documents: DataFrame) -> np.ndarray:
    terms = documents.select(explode(array_union(*_TEXT_COLUMNS)).alias("term"))
    counts = terms.groupBy("term").count().toArrow()
    doc_frequencies = np.zeros(_NUM_HASH_FEATURES)
    doc_frequencies[counts["term"].to_numpy()] = (
        counts["count"].to_numpy() / documents.count()
    )
    signs = np.where(np.arange(_NUM_HASH_FEATURES) < _NUM_HASH_FEATURES // 2, 1, -1)
    return signs * _SIF_SMOOTHING / (_SIF_SMOOTHING + doc_frequencies)


def build_store_embeddings(
    product_embeddings: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the `domain` and normalized mean embedding of each registered store with product text."""
    means = (
        product_embeddings.filter(col("word_count") > 0)
        .groupBy("store_id")
        .agg(
            count("*").alias("product_count"),
            Summarizer.mean(array_to_vector("embedding")).alias("mean"),
        )
    )
    domains = stores.groupBy("store_id").agg(F.min("domain").alias("domain"))
    normalized = Normalizer(inputCol="mean", outputCol="direction").transform(means)
    return materialize(
        normalized.join(domains, "store_id").select(
            "store_id",
            "domain",
            "product_count",
            vector_to_array("direction").alias("vector"),
        )
    )


def store_neighbors(vectors: DataFrame, neighbors: int = NUM_NEIGHBORS) -> DataFrame:
    """Find each store's nearest neighbors in the output of `build_store_embeddings`."""
    nearest = find_nearest_neighbors(
        vectors.select(col("store_id").alias("id"), "vector"), neighbors
    )
    renamed = nearest.withColumnsRenamed(
        {"id": "store_id", "neighbor": "neighbor_store_id", "rank": "neighbor_rank"}
    )
    domains = vectors.select("store_id", "domain")
    neighbor_domains = domains.toDF("neighbor_store_id", "neighbor_domain")
    return join_lookup(
        renamed.join(domains, "store_id"),
        neighbor_domains,
        ["neighbor_store_id"],
        "inner",
    )


def compute_store_pca(vectors: DataFrame) -> DataFrame:
    """Mean-center the `build_store_embeddings` output and project it onto three principal components."""
    store_columns = ["store_id", "domain", "product_count"]
    features_df = vectors.withColumn("features", array_to_vector("vector"))
    if len(vectors.select("store_id").take(2)) < 2:
        return features_df.select(
            *store_columns, *[lit(0.0).alias(axis) for axis in AXES]
        )
    model = PCA(k=len(AXES), inputCol="features", outputCol="place").fit(features_df)
    components = model.pc.toArray()
    projected_mean = (
        features_df.agg(Summarizer.mean(col("features"))).first()[0].toArray()
        @ components
    )
    # Component signs are arbitrary; making the largest loading positive keeps projections comparable.
    signs = np.sign(components[np.abs(components).argmax(axis=0), range(len(AXES))])
    projected = vector_to_array("place")
    coordinates = [
        ((projected[index] - float(projected_mean[index])) * float(signs[index])).alias(
            axis
        )
        for index, axis in enumerate(AXES)
    ]
    return model.transform(features_df).select(*store_columns, *coordinates)
