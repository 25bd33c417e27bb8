import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storescan.operators.hamming import (
    SUFFIX_BITS,
    HammingSearch,
    covering_masks,
    build_half_masks,
)
from storescan.operators.set_similarity import find_similar_sets
from storescan.queries import products
from tests.comparing import assert_rows_equal, components, rows


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(st.sets(st.integers(0, SUFFIX_BITS - 1), max_size=6))
def test_at_least_one_mask_excludes_all_differing_bits(differing_bits):
    difference = sum(1 << bit for bit in differing_bits)
    for distance in (len(differing_bits), 6):
        for masks in (
            covering_masks(range(SUFFIX_BITS), distance),
            build_half_masks(distance),
        ):
            assert any(mask & difference == 0 for mask in masks)


@pytest.mark.parametrize(
    "search",
    [
        HammingSearch(6),
        HammingSearch(6, small_bucket=1),
        HammingSearch(6, small_bucket=1, large_bucket=1),
        HammingSearch(6, small_bucket=1, crowded_cell=5),
        HammingSearch(6, crowded_cell=1),
    ],
    ids=[
        "small buckets",
        "medium buckets",
        "large buckets",
        "some crowds",
        "only crowds",
    ],
)
def test_hamming_pairs_and_components_match_brute_force(spark, search):
    rng = random.Random(4)
    hashes = set()
    for bucket in (0, 1, -1, -(2**15)):
        for base_suffix in (
            0,
            rng.getrandbits(SUFFIX_BITS),
            rng.getrandbits(SUFFIX_BITS),
        ):
            for _ in range(40):
                flips = sum(
                    1 << bit
                    for bit in rng.sample(range(SUFFIX_BITS), rng.randint(0, 5))
                )
                hashes.add(bucket << SUFFIX_BITS | base_suffix ^ flips)
    expected = [
        (a, b, (a ^ b).bit_count())
        for a, b in combinations(sorted(hashes), 2)
        if a >> SUFFIX_BITS == b >> SUFFIX_BITS and (a ^ b).bit_count() <= 6
    ]
    hashes_df = spark.createDataFrame(zip(hashes), "bits bigint")
    assert_rows_equal(search.pairs(hashes_df), expected)
    assert_rows_equal(
        search.families(hashes_df), components([pair[:2] for pair in expected])
    )


def test_dense_near_duplicates_form_one_component_without_enumerating_all_pairs(spark):
    hashes = [
        sum(1 << bit for bit in flips) for flips in combinations(range(SUFFIX_BITS), 4)
    ]
    clusters = HammingSearch(6).families(
        spark.createDataFrame(pa.table({"bits": hashes}))
    )
    assert rows(clusters.groupBy("component", "size").count()) == [
        (15, len(hashes), len(hashes))
    ]


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 1.0])
def test_similar_sets_match_brute_force(spark, threshold):
    rng = random.Random(5)
    sets = {}
    for owner in range(150):
        offset = rng.randrange(8) * 20
        items = rng.sample(
            range(offset, offset + rng.choice([3, 24])), rng.choice([1, 2, 3])
        )
        items += range(offset, offset + rng.choice([0, 0, 8, 14, 20]))
        sets[owner] = set(items) | rng.choice([set(), {-1}, {-1, -2}])
    expected = [
        (a, b, jaccard)
        for a, b in combinations(sets, 2)
        if (jaccard := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    assert expected
    members = [(owner, item) for owner, items in sets.items() for item in items] * 2
    pairs_df = find_similar_sets(
        spark.createDataFrame(members, "owner int, item int"), threshold
    )
    assert_rows_equal(pairs_df, expected)


def test_item_shared_by_all_sets_does_not_cause_pair_explosion(spark):
    members = spark.range(150_000).selectExpr(
        "id AS owner", "explode(array(id, -1)) AS item"
    )
    assert find_similar_sets(members, 0.5).count() == 0


def test_similar_sets_are_exact_for_small_shared_item_pool(spark):
    rng = random.Random(10)
    sets = {}
    for owner in range(0, 1200, 2):
        sample = rng.sample(range(120), 16)
        sets |= {owner: set(sample[:12]), owner + 1: set(sample[4:])}
    sets[-1] = sets[0]
    expected = {
        (a, b): jaccard
        for a, b in combinations(sorted(sets), 2)
        if (jaccard := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.5
    }
    members = [(owner, item) for owner, items in sets.items() for item in items]
    pairs_df = find_similar_sets(
        spark.createDataFrame(members, "owner int, item int"), 0.5
    )
    assert {(a, b): jaccard for a, b, jaccard in rows(pairs_df)} == expected


def test_similar_products_filters_by_domain_or_phash(spark, sample_dir):
    all_pairs = rows(products.similar_products(spark, sample_dir))
    domain, *_, phash = all_pairs[len(all_pairs) // 2]
    by_domain_df = products.similar_products(spark, sample_dir, domain=domain)
    assert rows(by_domain_df) == [
        pair for pair in all_pairs if domain in (pair[0], pair[3])
    ]
    by_phash_df = products.similar_products(spark, sample_dir, phash=phash)
    assert rows(by_phash_df) == [pair for pair in all_pairs if pair[-1] == phash]
