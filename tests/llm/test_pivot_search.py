import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from storescan.llm import pivot_search
from storescan.llm.pivot_search import (
    PivotTable,
    choose_pivots,
    compute_pivot_distances,
    quantize_vector,
    top_inner_products,
)
from storescan.llm.queries import nearest_embeddings
from storescan.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from tests.comparing import assert_matches_sql
from tests.llm.corpus import make_df, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir), sample_dir, NEAREST_EMBEDDINGS_SQL
    )


def test_pivots_prune_most_clustered_vectors_without_losing_recall():
    rng = np.random.default_rng(1)
    centers = rng.integers(-200, 200, (50, 32))
    vectors = centers[rng.integers(0, 50, 5000)] + rng.integers(-8, 8, (5000, 32))
    distances = compute_pivot_distances(vectors, choose_pivots(vectors[:500], 64))
    pivot_table = PivotTable(vectors, distances)
    for query in range(100):
        indices, _ = pivot_table.search(vectors[query], distances[query], 5)
        assert list(indices) == list(
            np.argsort(-vectors @ vectors[query], kind="stable")[:5]
        )
    assert pivot_table.scored < 0.1 * 100 * len(vectors)


def test_clustered_queries_probe_few_blocks_without_losing_recall(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centers = rng.integers(-200, 200, (25, 32))
    vectors = centers[rng.integers(0, 25, 3000)] + rng.integers(-8, 8, (3000, 32))
    queries_per_block = []
    original_search = pivot_search._searched

    def search_spy(queries, rows, blocks, *args):
        queries_per_block.append(queries.count() / sum(blocks.values()))
        return original_search(queries, rows, blocks, *args)

    monkeypatch.setattr(pivot_search, "_searched", search_spy)
    vectors_df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    actual = sorted(
        top_inner_products(vectors_df, col("vec_id") < 100, block_rows=80).collect()
    )
    rankings = np.argsort(-vectors[:100] @ vectors.T, kind="stable")
    expected = [
        n
        for query, ranking in enumerate(rankings)
        for n in ranking[ranking != query][:5]
    ]
    assert [hit.vec_id for hit in actual] == expected
    assert sum(queries_per_block) < 0.1 * 100


def test_large_norm_vectors_raise_only_if_returned_score_overflows(spark):
    rows = [
        (0, [1, 0]),
        (1, [2e7, 0]),
        (2, [0, 1e30]),
        (3, [-1e30, 0]),
        (4, [math.inf, 0]),
    ]
    vectors_df = make_df(spark, "vec_id long, vector array<float>", rows)
    vectors_df = vectors_df.withColumn("vector", quantize_vector(col("vector")))
    actual = top_inner_products(vectors_df, col("vec_id") == 0, k=2).collect()
    assert sorted(actual) == [(0, 1, 1, 256 * 256 * 20_000_000), (0, 2, 2, 0)]
    with pytest.raises(PySparkException, match="score of 3 for query 0 fits no long"):
        top_inner_products(vectors_df, col("vec_id") == 0, k=3).collect()


def test_ties_duplicates_and_edge_case_vectors_across_blocks(spark):
    rng = np.random.default_rng(2)
    rows = list(enumerate(rng.integers(-2, 3, (150, 3)).tolist()))
    rows += [(n, [2, 2, 2]) for n in range(150, 220)] + [(0, [1, 1, 1])] * 2
    rows += [
        (None, [9, 9, 9]),
        (300, []),
        (310, [7]),
        (320, [2**31, 1, 0, 5]),
        (330, [2**31]),
    ]
    rows += [(340, [0, 2**55 + 1, 0]), (341, [-(2**61), 0, 0])]
    invalid_rows = [(400, None), (410, [1, None, 1])]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows + invalid_rows), "score", "cell", "is_query"
    )
    actual = top_inner_products(
        vectors_df, col("vec_id") % 10 == 0, k=4, block_rows=20
    ).collect()

    expected = []
    for i, (query_id, query) in enumerate(rows):
        if query_id is not None and query_id % 10 == 0:
            candidates = rows[:i] + rows[i + 1 :]
            scores = [
                (n, sum(map(int.__mul__, query, vector))) for n, vector in candidates
            ]
            scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
            expected += [
                (query_id, rank, *hit) for rank, hit in enumerate(scores[:4], 1)
            ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_quantization_floors_components_and_maps_non_finite_to_null(spark):
    df = make_df(
        spark, "v array<float>", [([-0.001, 0.5, math.nan, -math.inf, 2.0**99, None],)]
    )
    assert df.select(quantize_vector(col("v"))).first()[0] == [
        -1,
        128,
        None,
        None,
        2**107,
        None,
    ]


def test_fewer_than_k_candidates(spark):
    vectors_df = make_df(spark, VECTOR_SCHEMA, [(1, [2]), (2, [-3])])
    assert top_inner_products(vectors_df, col("vec_id") == 1).collect() == [
        (1, 1, 2, -6)
    ]
    assert top_inner_products(make_df(spark, VECTOR_SCHEMA, []), lit(True)).isEmpty()
