import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from storescan.llm.queries import read_table, repeated_passages
from storescan.llm.repeats import remove_repeated_substrings
from storescan.llm.run_index import (
    RunLengthBwtIndex,
    find_long_matches,
    build_suffix_array,
)
from tests.llm.corpus import prose, with_conflicting_columns

TEXTS = st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=4)


def remove_repeats_by_brute_force(
    texts: list[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    corpus = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + min_length]
        for data in corpus
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for data in corpus:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - min_length + 1):
            if window_counts[data[i : i + min_length]] > 1:
                removed_mask[i : i + min_length] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.item)
            if is_removed
        )
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


@given(st.lists(st.integers(0, 2), min_size=1, max_size=80))
@settings(deadline=None)
def test_suffix_array_is_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@given(TEXTS)
@settings(deadline=None)
def test_matching_statistics_equal_longest_match_at_other_positions(texts):
    index = RunLengthBwtIndex(texts)
    suffixes = {
        end - len(text) + offset: text[offset:]
        for text, end in zip(texts, index.ends, strict=True)
        for offset in range(len(text) + 1)
    }
    expected = {
        pos: max(
            len(commonprefix([suffix, other]))
            for other_pos, other in suffixes.items()
            if other_pos != pos
        )
        for pos, suffix in suffixes.items()
        if suffix
    }
    batches = index.matching_statistics()
    assert {
        pos: length for batch in batches for pos, length in zip(*batch, strict=True)
    } == expected


def test_duplicate_texts_add_few_bwt_runs():
    text = prose("copied", 1000).encode()
    assert len(RunLengthBwtIndex([text] * 20).run_starts) < 1.1 * len(
        RunLengthBwtIndex([text]).run_starts
    )


def test_finds_long_matches_across_many_texts():
    texts = [prose(n % 450, 3) + prose(n, 2) for n in range(600)] + [
        prose("tiled", 900)
    ] * 2
    matched_positions = [set() for _ in texts]
    for text_index, start, stop in find_long_matches(
        [text.encode() for text in texts], 12
    ):
        matched_positions[text_index].update(range(start, stop))
    expected = remove_repeats_by_brute_force(texts, 12)
    assert matched_positions == [
        {pos for span in spans for pos in range(*span)} for spans, _ in expected
    ]


def test_sample_matches_brute_force(spark, tiny_dir):
    docs = sorted(read_table(spark, tiny_dir).select("doc_id", "text").collect())
    expected = remove_repeats_by_brute_force([doc.text for doc in docs], 200)
    assert sorted(repeated_passages(spark, tiny_dir).collect()) == [
        (
            *(doc.doc_id, len(doc.text.encode())),
            *(sum(stop - start for start, stop in spans), len(spans)),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(docs, expected, strict=True)
    ]


def test_skewed_periodic_and_edge_case_texts_match_brute_force(documents):
    rng = random.Random(1)
    passage = prose("passage", 40, "ru")
    long_text = prose("long", 170_000)
    texts = [None, "", "short", "short", "a" * 40, "b" * 41, "xyz" * 3000, "\0" * 50]
    texts += [long_text, long_text[1_040_000:1_060_000], *[prose("copy", 30)] * 12]
    texts += ["".join(rng.choices(["0" * 9, "1" * 7], k=60)) for _ in range(10)]
    for n in range(60):
        texts.append(
            prose(n, 9, "ru") + passage[rng.randrange(90) :] + prose(-n, 9, "ru")
        )
    rows = [
        {"text": text, "doc_id": None, "lang": str(n)} for n, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        documents(*rows), "digest", "data", "removed", "kept"
    )
    actual = sorted(
        remove_repeated_substrings(docs_df, 40, 3, 5000).collect(),
        key=lambda row: int(row.lang),
    )
    assert [
        (row.removed, row.kept_bytes) for row in actual
    ] == remove_repeats_by_brute_force(texts, 40)
    assert all(row.text == row.kept_bytes.decode(errors="replace") for row in actual)
    assert any("\ufffd" in row.text for row in actual)


def test_duplicate_rows_count_as_repeats(documents):
    doc = {"doc_id": 1, "text": prose("twice", 60)}
    assert [
        row.text for row in remove_repeated_substrings(documents(doc, doc)).collect()
    ] == ["", ""]


def test_empty_input(documents):
    assert remove_repeated_substrings(documents()).isEmpty()
