"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters are interleaved, with one bit
per language in each slot, so one lookup returns a bitmask of all languages containing an n-gram.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from storescan.llm.batches import slice_by_bytes, mix_hashes, slice_by_weight
from storescan.llm.columns import pack_row, unpack_row, text_or_empty
from storescan.plans.reporting import log
from storescan.sources.scratch import materialized

UNDETERMINED_LANGUAGE = "und"
SLOT_BITS = 20
NUM_PROBES = 3
# Size limit for the broadcast filters, which take 1 MiB per eight languages.
MOST_FILTER_BYTES = 256 << 20

_NUM_SLOTS = 1 << SLOT_BITS
_SLICE_BYTES = 1 << 17
_SPACE_CODE = ord(" ")
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for `languages` (most frequent first), with a row of `masks` bytes per slot."""

    languages: Sequence[str]
    masks: np.ndarray
    gram_sizes: Sequence[int]

    @property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false positive rate of each language's Bloom filter."""
        set_bit_counts = [
            np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in self.masks.T
        ]
        return (
            np.concatenate(set_bit_counts)[: len(self.languages)] / _NUM_SLOTS
        ) ** NUM_PROBES


def fit_language_filters(
    labelled_docs: DataFrame,
    texts_per_language: int = 10_000,
    gram_sizes: Sequence[int] = (3, 5),
    min_share: float = 5e-6,
    min_ratio: float = 0.1,
) -> LanguageFilters:
    """Fit Bloom filters on `text` and `lang`, ignoring rows where either is null.

    Every language is trained on a hash-based sample of up to roughly `texts_per_language` distinct,
    untruncated texts. An n-gram is added to a language's filter if its relative frequency there is
    at least `min_share`, and at least `min_ratio` times its relative frequency in any other
    language. The second condition excludes n-grams from quotations and mislabelled texts.

    Raises ValueError if the filters would exceed `MOST_FILTER_BYTES`.
    """
    texts = labelled_docs.select(col("lang").cast("string"), "text").dropna()
    max_languages = MOST_FILTER_BYTES // _NUM_SLOTS * 8
    language_counts = (
        texts.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"The filters of more than {max_languages} languages are too large to broadcast"
        )
    languages = [row.lang for row in language_counts]
    masks = np.zeros((_NUM_SLOTS, max(1, -(-len(languages) // 8))), np.uint8)
    if not languages:
        return LanguageFilters(languages, masks, gram_sizes)

    indexed_texts = texts.select(
        (array_position(lit(languages), col("lang")) - 1).cast("int").alias("language"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    text_count = get(lit([row["count"] for row in language_counts]), "language")
    sample = indexed_texts.filter(
        pmod(xxhash64("text"), text_count) < texts_per_language
    ).distinct()
    partial_counts = sample.mapInArrow(
        lambda batches: _count_ngrams(batches, gram_sizes),
        "language int, gram long, n long",
    )
    with materialized(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    ) as counts:
        totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
        share = col("n") / col("total")
        max_share = F.max(share).over(Window.partitionBy("gram"))
        frequent_grams = counts.join(broadcast(totals), "language").filter(
            share >= min_share
        )
        selected_grams = frequent_grams.withColumn(
            "own", share >= min_ratio * max_share
        ).filter("own")
        mask_bytes = _build_mask_bytes(selected_grams).toArrow()
    masks[mask_bytes["slot"].to_numpy(), mask_bytes["plane"].to_numpy()] = mask_bytes[
        "bits"
    ].to_numpy()
    return LanguageFilters(languages, masks, gram_sizes)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language, `lang_pred`, and its `score`, based on the full text's n-grams.

    The score is the fraction of n-grams found in the language's filter, corrected for false
    positives. The highest score wins, and ties go to the more frequent language. Null texts and
    texts without letters get `und` with score 0, as do all texts if the filters have no languages.

    Each row, including duplicates, is classified independently and without a shuffle. Existing
    `lang_pred` and `score` columns are overwritten; other columns are preserved.
    """
    broadcast_masks = docs.sparkSession.sparkContext.broadcast(filters.masks)
    labels = np.array(filters.languages or [UNDETERMINED_LANGUAGE], object)
    fp_rates = filters.false_positive_rates if filters.languages else np.zeros(1)
    gram_sizes = filters.gram_sizes

    def predict_batch(texts: pa.Array, normalizer: _TextNormalizer) -> pa.Array:
        hits, totals = _count_ngram_hits(
            normalizer.grams(texts, gram_sizes), len(texts), broadcast_masks.value
        )
        hit_rates = hits[:, : len(labels)] / np.maximum(totals, 1)[:, None]
        scores = np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_labels = pa.array(
            np.where(has_letter, labels[scores.argmax(1)], UNDETERMINED_LANGUAGE),
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            [best_labels, scores.max(1) * has_letter], ["lang", "score"]
        )

    @arrow_udf("lang string, score double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalizer = _TextNormalizer()
        for texts in batches:
            # Include the per-language counters, which use memory regardless of text length.
            row_sizes = pc.binary_length(texts).to_numpy() + np.int64(16 + len(labels))
            for chunk in slice_by_weight(row_sizes, _SLICE_BYTES):
                yield predict_batch(texts[chunk], normalizer)

    predictions = pack_row(docs, verdict=predict_udf(make_valid_utf8(text_or_empty())))
    return unpack_row(
        predictions, {"lang_pred": "verdict.lang", "score": "verdict.score"}
    )


def filter_by_language(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Return the documents, unchanged, that score at least `min_score` for a trained language.

    If the filters have no languages, log a warning and keep every document that contains a letter.
    """
    if not filters.languages:
        log.warning(
            "No document names its language, so none is rejected for its language"
        )
        return docs.filter(text_or_empty().rlike(r"\pL"))
    predictions = identify_language(pack_row(docs, text=col("text")), filters)
    is_identified = (col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        col("score") >= min_score
    )
    return unpack_row(predictions.filter(is_identified), {})


class _TextNormalizer:
    """Lowercase texts and collapse each run of non-letter characters into a single space."""

    def __init__(self) -> None:
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def grams(
        self, texts: pa.Array, gram_sizes: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield the n-gram hashes and the index of each one's source text."""
        padded = [f" {text} " for text in texts.to_pylist()]
        code_points = self._fold(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        text_indices = np.repeat(np.arange(len(padded)), [len(text) for text in padded])
        keep_mask = code_points != _SPACE_CODE
        keep_mask[1:] |= keep_mask[:-1] | (text_indices[1:] != text_indices[:-1])
        keep_mask[0] = True
        code_points = code_points[keep_mask].astype(np.uint64)
        text_indices = text_indices[keep_mask]
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for size in range(1, max(gram_sizes) + 1):
            hashes = mix_hashes(hashes[:-1] + code_points[size - 1 :])
            if size in gram_sizes:
                gram_text_indices = text_indices[: len(hashes)]
                within_text = gram_text_indices == text_indices[size - 1 :]
                yield hashes[within_text], gram_text_indices[within_text]

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        for code in np.unique(code_points[self._folded[code_points] == 0]).tolist():
            is_letter = unicodedata.category(chr(code))[0] in "LM"
            self._folded[code] = ord(chr(code).lower()[0]) if is_letter else _SPACE_CODE
        return self._folded[code_points]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], gram_sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    normalizer = _TextNormalizer()
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in slice_by_bytes(texts):
                for hashes, _ in normalizer.grams(texts[chunk], gram_sizes):
                    grams, counts = np.unique(hashes.view(np.int64), return_counts=True)
                    columns = [pa.repeat(language, len(grams)), grams, counts]
                    yield pa.record_batch(columns, ["language", "gram", "n"])


def _build_mask_bytes(grams: DataFrame) -> DataFrame:
    """Aggregate n-grams into Bloom filter `bits` by `slot` and `plane` (a group of eight languages)."""
    probe_hashes = (
        shiftrightunsigned("gram", probe * SLOT_BITS) for probe in range(NUM_PROBES)
    )
    slots = array(*(h.bitwiseAND(_NUM_SLOTS - 1).cast("int") for h in probe_hashes))
    return (
        grams.select(explode(slots).alias("slot"), "language")
        .groupBy("slot", shiftright("language", 3).cast("smallint").alias("plane"))
        .agg(expr("smallint(bit_or(shiftleft(1, language % 8))) AS bits"))
    )


def _count_ngram_hits(
    grams: Iterator[tuple[np.ndarray, np.ndarray]], num_texts: int, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hits per language and its total n-gram count."""
    hits = np.zeros((num_texts, masks.shape[1], 8))
    totals = np.zeros(num_texts)
    for hashes, text_indices in grams:
        probe_hashes = (
            hashes.view(np.int64) >> probe * SLOT_BITS for probe in range(NUM_PROBES)
        )
        matches = reduce(
            np.bitwise_and,
            (masks.take(h & (_NUM_SLOTS - 1), axis=0) for h in probe_hashes),
        )
        for plane, values in enumerate(matches.T):
            histogram = np.bincount(
                text_indices * 256 + values, minlength=num_texts * 256
            ).reshape(-1, 256)
            hits[:, plane] += histogram @ _BYTE_TO_BITS
        totals += histogram.sum(1)
    return hits.reshape(num_texts, -1), totals
