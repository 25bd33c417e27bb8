import random
import re
from itertools import combinations

import numpy as np
import pytest

from storescan.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_minhash,
)
from storescan.llm.queries import near_duplicate_groups, read_table
from storescan.llm.signature_join import (
    CHUNK_SYMBOLS,
    CHUNKS,
    MAX_HAMMING_DISTANCE,
    SYMBOL_BITS,
    SIGNATURE_LENGTH,
    hamming_join,
    pack_chunks,
)
from storescan.sources.scratch import MaterializationScope
from tests.llm.corpus import make_df, prose, with_conflicting_columns, split_words


def group_by_brute_force(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(filter(shingles.get, texts), 2):
        if b not in groups[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in texts
    )


def mutate_text(text: str, num_edits: int, seed: object) -> str:
    words = text.split()
    rng = random.Random(str(seed))
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_signature_distances_follow_binomial_distribution():
    distances = []
    for seed in range(1500):
        words = [f"{seed}-{n}" for n in range(100)]
        first, second = (
            compute_minhash(" ".join(w).encode(), 1)[1]
            for w in (words[:90], words[10:])
        )
        distances.append(np.count_nonzero((first ^ second) % (1 << SYMBOL_BITS)))
    assert np.mean(distances) == pytest.approx(0.2 * SIGNATURE_LENGTH, abs=0.5)
    assert np.var(distances) == pytest.approx(0.2 * 0.8 * SIGNATURE_LENGTH, rel=0.15)


def test_hamming_join_finds_all_pairs_within_max_distance(spark):
    """Spread mismatches as evenly as possible so that no chunk matches exactly."""
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 1 << SYMBOL_BITS, (60, SIGNATURE_LENGTH)).repeat(
        3, axis=0
    )
    for row in range(len(symbols)):
        positions = [
            chunk * CHUNK_SYMBOLS + offset
            for chunk in rng.permutation(CHUNKS)
            for offset in rng.choice(CHUNK_SYMBOLS, 2, replace=False)
        ]
        mismatches = positions[
            : (0, MAX_HAMMING_DISTANCE, MAX_HAMMING_DISTANCE + 1)[row % 3]
        ]
        symbols[row, mismatches] ^= rng.integers(1, 1 << SYMBOL_BITS, len(mismatches))
    rows = list(enumerate(pack_chunks(symbols).tolist()))
    expected = [(node, node + 1) for node in range(0, len(rows), 3)]

    # These rows share a hot bucket. The first batch detects it; the second holds only one of them.
    hot_rows = [(node, [0] * CHUNKS) for node in range(1000, 1030)]
    ddl = "node long, signature array<long>"
    signatures_df = (
        make_df(spark, ddl, rows + hot_rows[1:])
        .coalesce(1)
        .union(make_df(spark, ddl, hot_rows[:1]))
    )
    with MaterializationScope() as scope:
        pairs_df, hot_nodes_df = hamming_join(signatures_df, scope)
        assert sorted(pairs_df.collect()) == expected
        assert sorted(row.node for row in hot_nodes_df.collect()) == [
            node for node, _ in hot_rows
        ]


def test_removes_exact_duplicates_when_no_near_duplicates_exist(documents):
    long_text = prose("twice", 80)
    short_text = "Short"
    docs_df = documents(
        prose("alone", 80),
        long_text,
        short_text,
        long_text,
        short_text,
        short_text,
        "",
        "",
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs_df).collect()) == [
        0,
        1,
        2,
        6,
        7,
    ]


def test_sample_data_matches_brute_force(spark, tiny_dir):
    texts = dict(read_table(spark, tiny_dir).select("doc_id", "text").collect())
    expected = group_by_brute_force(texts, 2)
    assert sorted(near_duplicate_groups(spark, tiny_dir).collect()) == expected


def test_clusters_transitive_chains_and_edge_cases_match_brute_force(documents):
    original = prose("original", 150)
    passage = prose("passage", 80)
    long_text = prose("l", 9000)
    texts = [None, None, "", " \n", "One", "oNE", "É", "é", "a\xa0b", "a b", "a\x0bb"]
    texts += [
        "1 2 3 4 5 6",
        "1 2 3 4 5",
        long_text,
        mutate_text(long_text, 100, "long"),
    ]
    texts += [original] * 40 + [
        mutate_text(original, 1 + n % 12, n) for n in range(150)
    ]
    texts += [f"{passage} {prose(n, 20)}" for n in range(60)]
    texts.append(prose("chain", 100))
    for step in range(30):
        texts.append(mutate_text(texts[-1], 4, ("chain", step)))
    docs_df = with_conflicting_columns(
        documents(*texts), "digest", "kept", "node", "data", "sketch"
    )
    actual = (
        find_near_duplicates(docs_df, shingle_words=2).drop("kept_digest").collect()
    )
    assert sorted(actual) == group_by_brute_force(dict(enumerate(texts)), 2)


def test_keeps_one_row_per_group_with_duplicate_rows_and_ids(documents):
    first, second, third = (prose(seed, 300) for seed in "abc")
    expected = [(1, first), (1, second), (None, third), (7, None), (8, "")]
    duplicates = [
        (1, first),
        (2, mutate_text(first, 2, 0)),
        (None, second),
        (None, third),
    ]
    duplicates += [(1, mutate_text(second, 2, 0)), (None, mutate_text(third, 2, 0))]
    docs_df = documents(
        *({"doc_id": doc_id, "text": text} for doc_id, text in expected + duplicates)
    )
    docs_df = with_conflicting_columns(docs_df, "identity", "_place")
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert set(deduplicated) <= set(docs_df.collect())
    assert sorted(
        str((row.doc_id, (row.text or "")[:30])) for row in deduplicated
    ) == sorted(str((doc_id, (text or "")[:30])) for doc_id, text in expected)


def test_empty_input(documents):
    assert drop_near_duplicates(documents()).isEmpty()


def test_rejects_unsupported_similarity_threshold(documents):
    with pytest.raises(ValueError, match="percent"):
        find_near_duplicates(documents(), percent=50)
