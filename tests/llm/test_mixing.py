import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from storescan.llm.columns import text_or_empty
from storescan.llm.mixing import (
    mix_sources,
    plan_mix,
    text_quality_score,
    round_robin_weights,
)
from storescan.llm.queries import read_table, source_mix
from tests.llm.corpus import make_df, prose, with_conflicting_columns, split_words


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            s: remaining * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]


def test_sampling_matches_full_sort_and_prefix_sum(spark, sample_dir):
    row_hash = xxhash64(lit(0), "doc_id", text_or_empty())
    quality = text_quality_score(text_or_empty())
    docs_df = read_table(spark, sample_dir).select(
        "doc_id", "source", "text", row_hash, quality
    )
    by_source, expected = defaultdict(list), {}
    for doc_id, source, text, row_hash, quality in docs_df.collect():
        uniform = ((row_hash % 2**64 >> 12) + 0.5) / 2**52
        by_source[source].append(
            (-math.log(uniform) / max(quality, 0.01), doc_id, len(split_words(text)))
        )
    sizes = {
        source: sum(size for *_, size in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        epochs, budget = divmod(target, sizes[source])
        for _, doc_id, size in sorted(by_source[source]):
            expected[doc_id] = size * (epochs + (size / 2 <= budget))
            budget -= size
    assert (
        dict(source_mix(spark, sample_dir).select("doc_id", "taken").collect())
        == expected
    )


def test_plan_approximates_source_targets_and_is_deterministic(documents):
    counts = {
        "B": 20,
        "a": 600,
        "b": 150,
        "é": 90,
        "\U0001f600": 200,
        "\uffee": 70,
        None: 120,
    }
    rows = [
        {"text": prose((source, n), 5 + n % 90), "source": source}
        for source, count in counts.items()
        for n in range(count)
    ]
    rows += [{"text": text, "source": "void"} for text in (None, "", " ")]
    rows += [{"text": prose("long", 30_000), "source": "a"}]
    docs_df = with_conflicting_columns(
        documents(*rows), "size", "key", "origin", "target", "epochs"
    )
    plan_rows = sorted(plan_mix(docs_df, round_robin_weights((5, 2, 1))).collect())

    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    assert [row.size for row in plan_rows] == [
        len(split_words(row["text"])) for row in rows
    ]
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = by_source[source]
        epochs = int(target / max(sizes[source], 1))
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert (
        sorted(
            plan_mix(docs_df.repartition(5), round_robin_weights((5, 2, 1))).collect()
        )
        == plan_rows
    )


def test_sampling_favors_high_quality_documents_and_preserves_rows(spark, documents):
    docs_df = documents(
        *["same few words"] * 2000, {"text": "unweighted", "source": "other"}
    )
    docs_df = with_conflicting_columns(docs_df, "copies", "quality")
    weights_df = make_df(spark, "source string, weight double", [("web", 1.0)])
    quality = when(col("doc_id") < 1000, 4).otherwise(1)
    mixed_rows = mix_sources(
        docs_df, weights_df, total_share=1.2, quality=quality
    ).collect()
    assert set(mixed_rows) == set(docs_df.take(2000))
    upsampled_ids = [
        row.doc_id for row, count in Counter(mixed_rows).items() if count == 2
    ]
    assert len(upsampled_ids) == 400
    assert sum(doc_id < 1000 for doc_id in upsampled_ids) == pytest.approx(311, abs=30)


def test_duplicate_rows_with_null_ids_are_sampled_together(documents):
    docs_df = documents(
        *[{"doc_id": None, "text": prose(n // 2, 10)} for n in range(40)]
    )
    plan_rows = plan_mix(docs_df, round_robin_weights([1]), quality=lit(None)).collect()
    assert sum(row.taken for row in plan_rows) == 600
    assert set(Counter(plan_rows).values()) == {2}


def test_empty_input(documents):
    assert mix_sources(documents(), round_robin_weights([1])).isEmpty()
