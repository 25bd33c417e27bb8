import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storescan.models import embeddings
from storescan.models.neighbors import find_nearest_neighbors
from storescan.queries import learned
from storescan.queries.shared_sql import filter_latest_date
from storescan.sources.schemas import PRODUCTS, STORES
from tests.building import days_ago
from tests.comparing import rows, run_sql, values


def pairwise_cosine_similarities(vectors) -> np.ndarray:
    similarities = np.array(vectors) @ np.array(vectors).T
    np.fill_diagonal(similarities, -np.inf)
    return similarities


def test_embeddings_cover_current_products_and_cluster_by_type(
    spark, data_dir, sample_dir
):
    current_products_sql = f"""SELECT store_id, product_id, min(nullif(lower(trim(product_type)), ''))
        FROM {filter_latest_date("store_products_full")} GROUP BY 1, 2"""
    expected = rows(run_sql(data_dir, current_products_sql))
    embeddings_df = learned.product_text_embeddings(spark, data_dir)
    actual = rows(embeddings_df, "store_id", "product_id", "word_count", "embedding")
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    norms = [np.linalg.norm(row[3]) for row in actual]
    assert norms == pytest.approx([float(row[2] > 0) for row in actual], abs=1e-5)
    if data_dir == sample_dir:
        labels, vectors = zip(*((e[2], a[3]) for e, a in zip(expected, actual) if e[2]))
        nearest_indices = pairwise_cosine_similarities(vectors).argmax(axis=1)
        assert (
            fmean(label == labels[i] for label, i in zip(labels, nearest_indices)) > 0.6
        )


def test_embeddings_use_all_tokens_from_latest_snapshot(table):
    filler = "plain " * 50_000
    products_df = table(
        PRODUCTS,
        {"product_id": "1", "title": "Leather Wallet"},
        {"product_id": "1", "title": "Outdated", "snapshot_date": days_ago(1)},
        {"product_id": "2", "title": "wallet, LEATHER!", "description_text": ""},
        {"product_id": "3", "title": "🎁"},
        {"product_id": "4", "description_text": filler},
        {"product_id": "5", "description_text": filler + "wallet"},
        {"product_id": "6", "title": "Leather"},
        {"product_id": "6", "title": "Wallet"},
    )
    vectors = dict(
        rows(
            embeddings.build_product_embeddings(products_df), "product_id", "embedding"
        )
    )
    assert vectors["1"] == vectors["2"] == vectors["6"]
    assert vectors["3"] == (0.0,) * embeddings.EMBEDDING_DIM
    assert np.dot(vectors["5"], vectors["1"]) > np.dot(vectors["4"], vectors["1"])


def test_blocked_search_has_high_recall_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(40, 32))
    points = centroids[rng.integers(40, size=900)] + 0.5 * rng.normal(size=(900, 32))
    points[:300] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    input_rows = [(f"{i:03}", point.tolist()) for i, point in enumerate(points)]
    vectors_df = spark.createDataFrame(input_rows, "id string, vector array<double>")

    neighbors_df = find_nearest_neighbors(vectors_df, 5, block_rows=64)
    actual = rows(neighbors_df, "id", "rank", "neighbor", "similarity")
    assert [row[:2] for row in actual] == [
        (point_id, rank) for point_id, _ in input_rows for rank in range(1, 6)
    ]
    cosines = pairwise_cosine_similarities(points)
    fifth_best = np.sort(cosines, axis=1)[:, -5]
    exact_cosines = [
        cosines[int(point_id), int(neighbor_id)]
        for point_id, _, neighbor_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_cosines, abs=1e-6)
    is_true_neighbor = [
        cosine >= fifth_best[int(point_id)] - 1e-6 for point_id, _, _, cosine in actual
    ]
    assert fmean(is_true_neighbor[: 300 * 5]) == 1
    assert fmean(is_true_neighbor[300 * 5 :]) > 0.9


@pytest.mark.parametrize("stores", [1000, 8000, 40_000])
def test_recall_stays_high_as_mixed_catalog_store_count_grows(
    spark, sample_dir, tmp_path, record_property, stores
):
    product_vectors = np.array(
        values(learned.product_text_embeddings(spark, sample_dir), "embedding")
    )
    product_vectors = product_vectors[product_vectors.any(axis=1)].astype(np.float32)
    rng = np.random.default_rng(3)
    points = sum(
        product_vectors[rng.integers(len(product_vectors), size=stores)]
        for _ in range(5)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    arrow_table = pa.table(
        {"id": np.arange(stores).astype(str), "vector": list(points)}
    )
    pq.write_table(
        arrow_table, tmp_path / "vectors.parquet", row_group_size=stores // 8
    )

    neighbors_df = find_nearest_neighbors(spark.read.parquet(str(tmp_path)), 10)
    actual = rows(neighbors_df.filter("int(id) < 500"), "id", "similarity")
    tenth_best = np.sort(points[:500] @ points.T, axis=1)[:, -11]
    recall = (
        sum(cosine >= tenth_best[int(point_id)] - 1e-5 for point_id, cosine in actual)
        / 5000
    )
    record_property("recall", recall)
    assert recall >= 0.9


@pytest.fixture
def market(table):
    """Return embeddings for 12 registered stores in 3 categories, with IDs prefixed by category."""
    vocab_by_category = {
        "t": "tent stove rope lantern",
        "j": "ring gold pearl gem",
        "p": "leash bone kibble",
    }
    rng = random.Random(7)
    store_ids = [f"{category}{i}" for category in vocab_by_category for i in range(4)]
    product_rows = [
        {
            "store_id": store_id,
            "product_id": str(n),
            "title": rng.choice(vocab_by_category[store_id[0]].split()),
        }
        for store_id in [*store_ids, "t-unregistered"]
        for n in range(12)
    ]
    stores_df = table(
        STORES,
        *(
            {"store_id": store_id, "domain": f"{store_id}.example"}
            for store_id in store_ids * 2
        ),
    )
    return embeddings.build_store_embeddings(
        embeddings.build_product_embeddings(table(PRODUCTS, *product_rows)), stores_df
    )


def test_store_neighbors_are_in_same_category(market):
    neighbors = defaultdict(set)
    for domain, neighbor_domain in rows(
        embeddings.store_neighbors(market, 3), "domain", "neighbor_domain"
    ):
        neighbors[domain].add(neighbor_domain)
    domains = set(values(market, "domain"))
    assert len(domains) == 12
    assert neighbors == {d: {o for o in domains - {d} if o[0] == d[0]} for d in domains}


def test_store_pca_matches_numpy_svd(market):
    vectors = np.array([vector for _, vector in rows(market, "store_id", "vector")])
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    projections = rows(
        embeddings.compute_store_pca(market), "store_id", *embeddings.AXES
    )
    actual = np.array([row[1:] for row in projections])
    expected = (left_vectors * singular_values)[:, :3]
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-6
    )


def test_single_store_has_no_neighbors_and_projects_to_origin(market):
    single_store_df = market.filter("store_id = 't0'")
    assert embeddings.store_neighbors(single_store_df).collect() == []
    assert rows(embeddings.compute_store_pca(single_store_df), *embeddings.AXES) == [
        (0.0, 0.0, 0.0)
    ]


def test_neighbors_and_projections_cover_same_stores(spark, data_dir):
    projected_ids = values(learned.store_projections(spark, data_dir), "store_id")
    actual = rows(
        learned.store_embedding_neighbors(spark, data_dir), "store_id", "neighbor_rank"
    )
    assert projected_ids
    assert actual == [
        (store_id, rank)
        for store_id in projected_ids
        for rank in range(1, min(11, len(projected_ids)))
    ]
