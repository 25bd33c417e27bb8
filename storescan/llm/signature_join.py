"""A multi-index Hamming join of b-bit MinHash signatures.

Each signature is split into chunks. By the pigeonhole principle, two signatures that differ in
fewer than `2 * CHUNKS` symbols must have a chunk that differs in at most one symbol (Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing"). Each chunk is
therefore indexed once per symbol position, with that symbol masked out, so every pair within
`MAX_HAMMING_DISTANCE` shares a bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, bit_count, col, lit, zip_with

from storescan.llm.batches import mix_hashes
from storescan.operators.tiling import get_shuffle_partitions
from storescan.sources.scratch import MaterializationScope

CHUNKS, CHUNK_SYMBOLS, SYMBOL_BITS = 24, 6, 9
SIGNATURE_LENGTH = CHUNKS * CHUNK_SYMBOLS
MAX_HAMMING_DISTANCE = 2 * CHUNKS - 1
MAX_BUCKET_SIZE = 16

# Each chunk is packed into one long, with a carry bit above each symbol to detect differences.
_SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
_SYMBOL_SHIFTS = tuple(
    position * (SYMBOL_BITS + 1) for position in range(CHUNK_SYMBOLS)
)
_ALL_SYMBOLS_MASK = sum(_SYMBOL_MASK << shift for shift in _SYMBOL_SHIFTS)
_CARRY_BITS_MASK = sum(1 << SYMBOL_BITS << shift for shift in _SYMBOL_SHIFTS)
_ENTRIES_PER_SHARD = 1 << 18
_HOT_BUCKET_MARKER = -1


def pack_chunks(hashes: np.ndarray) -> np.ndarray:
    """Pack rows of `SIGNATURE_LENGTH` hashes into chunks, keeping the low bits of each hash."""
    symbols = hashes.astype(np.int64).reshape(-1, CHUNKS, CHUNK_SYMBOLS) & _SYMBOL_MASK
    return (symbols << np.array(_SYMBOL_SHIFTS)).sum(2)


def hamming_join(
    signatures: DataFrame, scope: MaterializationScope, crowd: int = MAX_BUCKET_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs of nodes with similar signatures, and the nodes in hot buckets.

    `signatures` must be materialized and contain `node` (non-negative) and `signature`. A bucket
    is hot if it has more than `crowd` entries, and its pairs are not enumerated. Any two nodes
    within `MAX_HAMMING_DISTANCE` are either returned as a pair with `a < b` or both reported as hot.

    Entries are shuffled once, as arrays, to shards that each hold many buckets. A bucket that is
    already hot within a single batch emits only a marker, so large duplicate clusters do not skew
    shard sizes.
    """
    node_signatures = signatures.select("node", "signature")
    num_partitions = get_shuffle_partitions(signatures)
    num_shards = node_signatures.count() * SIGNATURE_LENGTH // _ENTRIES_PER_SHARD + 1
    pairs = (
        node_signatures.mapInArrow(
            partial(_assign_buckets, shelves=num_shards, crowd=crowd),
            "shelf long, buckets array<long>, nodes array<long>",
        )
        .repartition(num_partitions, "shelf")
        .groupBy("shelf")
        .applyInArrow(
            lambda shard: _find_candidate_pairs(shard, crowd), "a long, b long"
        )
        .distinct()
    )
    for side in "ab":
        pairs = pairs.join(node_signatures.toDF(side, f"{side}_signature"), side)
    chunk_distances = zip_with("a_signature", "b_signature", _hamming_distance)
    distance = aggregate(chunk_distances, lit(0), lambda acc, x: acc + x)
    matches = scope.store(
        pairs.filter(distance <= MAX_HAMMING_DISTANCE).select("a", "b")
    )
    return matches.filter("a < b"), matches.filter("a = b").select(
        col("a").alias("node")
    )


def _hamming_distance(first: Column, second: Column) -> Column:
    return bit_count(
        (first.bitwiseXOR(second) + _ALL_SYMBOLS_MASK).bitwiseAND(_CARRY_BITS_MASK)
    )


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], shelves: int, crowd: int
) -> Iterator[pa.RecordBatch]:
    wildcard_masks = ~(_SYMBOL_MASK << np.array(_SYMBOL_SHIFTS))
    table_ids = np.arange(SIGNATURE_LENGTH, dtype=np.uint64)
    for batch in batches:
        chunks = batch["signature"].flatten().to_numpy()
        masked_chunks = (
            (chunks[:, None] & wildcard_masks)
            .reshape(-1, SIGNATURE_LENGTH)
            .view(np.uint64)
        )
        buckets = mix_hashes(mix_hashes(masked_chunks) + table_ids).ravel()
        buckets, nodes = _sort_by_bucket(
            buckets, batch["node"].to_numpy().repeat(SIGNATURE_LENGTH)
        )
        is_hot = _is_in_hot_bucket(buckets, nodes, crowd)

        # Report each node of a hot bucket through its own dedicated bucket, also marked as hot.
        hot_nodes = np.unique(nodes[is_hot])
        node_buckets = mix_hashes(hot_nodes.view(np.uint64))
        marked_buckets = np.append(np.unique(buckets[is_hot]), node_buckets)
        buckets, nodes = _sort_by_bucket(
            np.concatenate([buckets[~is_hot], node_buckets, marked_buckets]),
            np.concatenate(
                [
                    nodes[~is_hot],
                    hot_nodes,
                    np.full(len(marked_buckets), _HOT_BUCKET_MARKER),
                ]
            ),
        )
        shard_ids = (buckets >> np.uint64(33)).view(np.int64) * shelves >> 31
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        offsets = np.append(starts, len(shard_ids))
        list_arrays = (
            pa.ListArray.from_arrays(offsets, v.view(np.int64))
            for v in (buckets, nodes)
        )
        yield pa.record_batch(
            [shard_ids[starts], *list_arrays], ["shelf", "buckets", "nodes"]
        )


def _find_candidate_pairs(shard: pa.Table, crowd: int) -> pa.Table:
    """The pairs in a shelf's small buckets, and each node of the others paired with itself."""
    buckets, nodes = _sort_by_bucket(
        *(pc.list_flatten(shard[n]).to_numpy() for n in ("buckets", "nodes"))
    )
    is_hot = _is_in_hot_bucket(buckets, nodes, crowd)
    hot_nodes = np.setdiff1d(nodes[is_hot], _HOT_BUCKET_MARKER)
    pairs = [np.stack([hot_nodes, hot_nodes])]
    for offset in range(1, crowd):
        left_indices = np.flatnonzero(
            (buckets[offset:] == buckets[:-offset]) & ~is_hot[offset:]
        )
        pairs.append(
            np.sort([nodes[left_indices], nodes[left_indices + offset]], axis=0)
        )
    return pa.table(list(np.hstack(pairs)), ["a", "b"])


def _sort_by_bucket(
    buckets: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(buckets, kind="stable")
    return buckets[order], nodes[order]


def _is_in_hot_bucket(buckets: np.ndarray, nodes: np.ndarray, crowd: int) -> np.ndarray:
    """Flag entries whose bucket is oversized or marked as hot. Input must be sorted by bucket."""
    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    sizes = np.diff(starts, append=len(buckets))
    return np.repeat(
        (sizes > crowd) | (np.minimum.reduceat(nodes, starts) == _HOT_BUCKET_MARKER),
        sizes,
    )
