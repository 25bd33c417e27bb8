"""Exact substring deduplication of long passages, using a run-length index per shard.

The corpus is too large for one index, so passages are first partitioned into shards. The anchor
of a byte window is its minimizer (the minimum hash of its fixed-length substrings), so equal
windows have equal anchors:

1. Windows whose anchor occurs only once in the corpus cannot repeat and are skipped.
2. The rest are partitioned by their anchor's `home`, a key derived from one of its occurrences.
   Copies of a passage share that key, so they reach the same shard intact and its index finds them.
3. A hot anchor (one with too many occurrences) would skew its shard. Its passages are deduplicated
   and searched the same way with longer anchors, until anchors are as long as windows.

Hashes are only used for partitioning. Every match is found by comparing bytes.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from storescan.llm.batches import slice_by_bytes, mix_hashes
from storescan.llm.columns import (
    bind,
    content_digest,
    pack_row,
    unpack_row,
    text_or_empty,
)
from storescan.llm.run_index import find_long_matches
from storescan.operators.tiling import get_shuffle_partitions
from storescan.sources.scratch import MaterializationScope, materialize

_BUCKET_BYTES = 4096
_WINDOW_BATCH_SIZE = 1 << 20
_SPAN_SCHEMA = pa.schema(
    {"digest": pa.binary()} | dict.fromkeys(("start", "stop", "level"), pa.int32())
)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, crowd: int = 64, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove from `text` every byte covered by a `min_bytes`-long substring that occurs elsewhere.

    All occurrences are removed, within or across documents and including overlapping ones, based
    on the original input. Adds `n_bytes`, the maximal `removed` spans (`start` and `stop` as UTF-8
    byte offsets) and `kept_bytes`. `text` is `kept_bytes` decoded, with U+FFFD for split characters.

    Null is treated as empty. Duplicate rows match each other and are emptied, unless they are
    shorter than `min_bytes`. `crowd` (the maximum occurrences of an anchor in one shard) and
    `shard_bytes` bound index memory and do not affect the result. Texts are never truncated. Other
    columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    data = text_or_empty().cast("binary")
    texts = pack_row(docs, digest=content_digest(data), data=data)
    long_texts = texts.where(length("data") >= min_bytes)
    anchor_sizes = sorted({-(-min_bytes * eighths // 8) for eighths in (3, 7, 8)})
    with MaterializationScope() as scope:
        finder = _RepeatFinder(min_bytes, crowd, shard_bytes)
        weighted = long_texts.select("digest", "data", lit(1).alias("copies"))
        spans = finder.spans(weighted, anchor_sizes, scope)
        bounds = (
            sort_array(collect_list(name)).alias(name) for name in ("start", "stop")
        )
        merged = (
            spans.groupBy("digest")
            .agg(*bounds)
            .select("digest", _merge_overlapping_spans().alias("removed"))
        )
        with_spans = texts.join(materialize(merged), "digest", "left")
    cleaned = with_spans.withColumn("removed", coalesce("removed", array())).withColumn(
        "kept", _remaining_text()
    )
    output_cols = {
        "text": make_valid_utf8("kept"),
        "n_bytes": length("data").cast("bigint"),
        "removed": "removed",
        "kept_bytes": col("kept").cast("binary"),
    }
    return unpack_row(cleaned, output_cols)


@dataclass(frozen=True)
class _RepeatFinder:
    window: int
    crowd: int
    shard_bytes: int

    def spans(
        self, texts: DataFrame, anchor_sizes: Sequence[int], scope: MaterializationScope
    ) -> DataFrame:
        """Find the `start` and `stop` of repeated spans in rows of `digest`, `data` and `copies`."""
        levels = []
        for anchor_size in anchor_sizes:
            passages = self._passages(texts, anchor_size, scope)
            hot_passages = passages.where(isnull("home")).withColumn(
                "part", content_digest(col("data"))
            )
            texts = scope.store(
                _deduplicate_texts(hot_passages.withColumn("digest", col("part")))
            )
            levels.append(
                (passages.withColumn("level", lit(len(levels))), hot_passages, texts)
            )
            if texts.isEmpty():
                break

        search = partial(
            _search_shards, window=self.window, shard_bytes=self.shard_bytes
        )
        matches = scope.store(
            reduce(DataFrame.union, (passages for passages, _, _ in levels))
            .where(isnotnull("home"))
            .repartition(get_shuffle_partitions(texts), "home")
            .sortWithinPartitions("home")
            .mapInArrow(search, from_arrow_schema(_SPAN_SCHEMA))
        )
        # Propagate the repeats found in a hot passage to every text that contains the passage.
        spans = matches.drop("level").limit(0)
        for level, (_, hot_passages, distinct_passages) in reversed(
            list(enumerate(levels))
        ):
            full_matches = distinct_passages.where(col("copies") > 1).select(
                "digest", lit(0), length("data")
            )
            passage_spans = spans.join(full_matches, "digest", "left_anti").union(
                full_matches
            )
            with_offsets = hot_passages.join(
                passage_spans.toDF("part", "start", "stop"), "part"
            )
            shifted = with_offsets.selectExpr(
                "digest", "offset + start", "offset + stop"
            )
            spans = matches.where(col("level") == level).drop("level").union(shifted)
        return spans

    def _passages(
        self, texts: DataFrame, anchor_size: int, scope: MaterializationScope
    ) -> DataFrame:
        """Extract passages from each distinct text, keyed by `home`, which is null for hot anchors."""
        segments = scope.store(
            texts.select("digest", "data").mapInArrow(
                partial(_segment_batches, window=self.window, anchor_size=anchor_size),
                "digest binary, anchor long, start int, stop int",
            )
        )
        # Positions in one text sort together, so a whole passage gets its `home` from the same text.
        location_key = shiftright(xxhash64("digest"), 1) + floor(
            col("start") / _BUCKET_BYTES
        )
        partition_keys = scope.store(
            segments.groupBy("anchor")
            .agg(count("*").alias("places"), F.min(location_key).alias("home"))
            .where(col("places") > 1)
            .select(
                "anchor", when(col("places") <= self.crowd, col("home")).alias("home")
            )
        )
        sorted_segments = sort_array(collect_set(struct("start", "stop", "home")))
        routes = (
            segments.join(partition_keys, "anchor")
            .groupBy("digest")
            .agg(sorted_segments.alias("segments"))
        )

        def extract_passage(segment: Column, data: Column) -> Column:
            content = substring(
                data, segment.start + 1, segment.stop - segment.start + self.window - 1
            )
            location_fields = segment.home.alias("home"), segment.start.alias("offset")
            return struct(*location_fields, content.alias("data"))

        merged = _merge_adjacent_segments(col("segments"))
        passages = bind(
            col("data"),
            lambda data: transform(merged, lambda s: extract_passage(s, data)),
        )
        routed = (
            _deduplicate_texts(texts)
            .join(routes, "digest")
            .select("digest", "copies", inline(passages))
        )
        return scope.store(routed, replacing=segments)


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack passages into shards without splitting a `home` group, and search each shard in turn."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["data"])
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    shard, size = [], 0
    for _, passages in groupby(rows, itemgetter("home")):
        passages = list(passages)
        shard += passages
        size += sum(map(len, {passage["data"] for passage in passages}))
        if size >= shard_bytes:
            yield _search_shard(shard, window)
            shard, size = [], 0
    yield _search_shard(shard, window)


def _search_shard(passages: list[dict], window: int) -> pa.RecordBatch:
    """Find repeated spans in one shard. Duplicate passages are indexed once and match in full."""
    copies, occurrences = Counter(), defaultdict(list)
    for passage in passages:
        copies[passage["data"]] += passage["copies"]
        occurrences[passage["data"]].append(
            (passage["level"], passage["digest"], passage["offset"])
        )
    texts = list(copies)
    full_matches = [
        (text_index, 0, len(text))
        for text_index, text in enumerate(texts)
        if copies[text] > 1
    ]
    spans = [
        {
            "digest": digest,
            "start": offset + start,
            "stop": offset + stop,
            "level": level,
        }
        for text_index, start, stop in (
            *find_long_matches(texts, window),
            *full_matches,
        )
        for level, digest, offset in occurrences[texts[text_index]]
    ]
    return pa.RecordBatch.from_pylist(spans, _SPAN_SCHEMA)


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    aggregates = any_value("data").alias("data"), F.sum("copies").alias("copies")
    return texts.groupBy("digest").agg(*aggregates)


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["data"]):
            segments = []
            for row_index, text in enumerate(batch["data"][row_slice].to_pylist()):
                data = np.frombuffer(text, np.uint8)
                for offset in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
                    chunk = data[offset : offset + _WINDOW_BATCH_SIZE + window - 1]
                    anchors, bounds = _segment_by_anchor(chunk, window, anchor_size)
                    bounds = (bounds + offset).astype(np.int32)
                    segments.append(
                        (
                            np.full(len(anchors), row_index),
                            anchors,
                            bounds[:-1],
                            bounds[1:],
                        )
                    )
            row_indices, *columns = map(np.concatenate, zip(*segments, strict=True))
            digests = batch["digest"][row_slice].take(row_indices)
            yield pa.record_batch(
                [digests, *columns], ["digest", "anchor", "start", "stop"]
            )


def _segment_by_anchor(
    data: np.ndarray, window: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive windows by anchor, and return each run's anchor and the run boundaries.

    In periodic text, an anchor that slides out of the window is replaced by an equal one. Such a
    run may repeat within itself, so it is split there to count twice. Long runs are split further.
    """
    width = 8 if anchor_size >= 8 else 1
    strided_view = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    hashes = strided_view.astype(np.uint64)
    while width < anchor_size:
        step = min(width, anchor_size - width)
        hashes = mix_hashes(hashes[:-step] + np.uint64(width)) + hashes[step:]
        width += step
    hashes = anchors = mix_hashes(hashes)
    width = 1
    hashes_per_window = window - anchor_size + 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    anchor_changed = np.append(True, anchors[1:] != anchors[:-1])
    starts = np.flatnonzero(
        anchor_changed | np.append(False, hashes[: len(anchors) - 1] == anchors[:-1])
    )
    starts = starts[
        anchor_changed[starts] | np.append(False, anchor_changed[starts[:-1]])
    ]
    stops = np.append(starts[1:], len(anchors))
    long_runs = np.flatnonzero(stops - starts > hashes_per_window)
    splits = [
        np.arange(starts[run] + hashes_per_window, stops[run], hashes_per_window)
        for run in long_runs
    ]
    starts = np.sort(np.concatenate([starts, *splits]))
    return anchors[starts].view(np.int64), np.append(starts, len(anchors))


def _merge_adjacent_segments(segments: Column) -> Column:
    """Merge sorted segments that are contiguous and have the same `home`."""

    def is_boundary(left: Column, right: Column) -> Column:
        can_merge = (left.stop == right.start) & (left.home == right.home)
        return ~coalesce(can_merge, lit(False))

    first_segments = F.filter(
        segments, lambda segment, i: is_boundary(get(segments, i - 1), segment)
    )
    last_segments = F.filter(
        segments, lambda segment, i: is_boundary(segment, get(segments, i + 1))
    )
    return zip_with(
        first_segments,
        last_segments,
        lambda first, last: first.withField("stop", last.stop),
    )


def _merge_overlapping_spans() -> Column:
    """Merge overlapping spans, given as sorted `start` and `stop` arrays, into maximal spans."""
    starts, stops = col("start"), col("stop")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: coalesce(stop < get(starts, i + 1), lit(True))
    )
    return zip_with(
        merged_starts,
        merged_stops,
        lambda a, b: struct(a.alias("start"), b.alias("stop")),
    )


def _remaining_text() -> Column:
    """Concatenate the `data` outside the `removed` spans into a string that may be invalid UTF-8."""
    starts = array_prepend(col("removed.stop"), 0)
    stops = array_append(col("removed.start"), length("data"))

    def extract_gaps(data: Column) -> Column:
        return zip_with(
            starts, stops, lambda start, stop: substring(data, start + 1, stop - start)
        )

    return concat_ws("", bind(col("data"), extract_gaps).cast("array<string>"))
