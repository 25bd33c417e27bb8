"""Helpers for tasks that work on Arrow batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_bytes(values: pa.Array, size: int = 1 << 20) -> Iterator[slice]:
    """Cut an array into runs of whole values of about `size` bytes, to bound working memory."""
    lengths = pc.binary_length(values).to_numpy() + np.int64(1)
    return slice_by_weight(lengths, size)


def slice_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Cut a sequence into runs that weigh about `size`."""
    blocks = (np.cumsum(weights) - weights) // size
    starts = np.flatnonzero(np.diff(blocks, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets between values, without a copy."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values, one to one, so that they can be combined in order."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def to_padded_matrices(
    *columns: pa.Array | pa.ChunkedArray, width: int = 0
) -> list[np.ndarray]:
    """Columns of lists as matrices, padded with zeros to one width, which is at least `width`."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    places = np.arange(max(length.max(initial=width) for length in lengths))
    padded = []
    for column, length in zip(columns, lengths, strict=True):
        values = pc.list_flatten(column).to_numpy()
        padded.append(np.zeros((len(column), len(places)), values.dtype))
        padded[-1][places < length[:, None]] = values
    return padded
