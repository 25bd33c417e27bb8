"""A run-length Burrows-Wheeler transform (BWT) index of the passages in one shard.

The BWT is run-length encoded and the suffix array is sampled only at run boundaries (Gagie, Navarro
and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space").
Matching statistics are streamed from the index as in Boucher et al., "PHONI: Streamed Matching
Statistics with Multi-Genome References".
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Symbols 1 to 256 represent byte values.
_SEPARATOR, _FIRST_DIGIT = 0, 257
_GAP_LENGTH = 4
_SYMBOL_BITS = 9
_TILE_WINDOWS = 1024


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by sorting on increasingly long prefixes, re-sorting only tied suffixes.

    Each round's sort key packs as many ranks from the previous round as fit in 63 bits.
    """
    size = len(symbols)
    prefix_length = 63 // _SYMBOL_BITS
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    tied = np.argsort(keys)
    rows = np.arange(1, size + 1, dtype=np.int32)
    keys = keys.take(tied)
    ranks = np.zeros(size + 1, np.int32)
    ranks_per_key = 63 // size.bit_length()
    while len(rows):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[tied] = group_ranks = np.maximum.accumulate(rows * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows = rows.take(still_tied)
        tied = tied.take(still_tied)
        keys = group_ranks.take(still_tied).astype(np.int64)
        for part in range(1, ranks_per_key):
            keys <<= size.bit_length()
            keys |= ranks[min(part * prefix_length, size) :].take(tied, mode="clip")
        order = np.argsort(keys, kind="stable")
        tied = tied.take(order)
        keys = keys.take(order)
        prefix_length = ranks_per_key * prefix_length
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks[:-1] - 1] = np.arange(size)
    return suffix_array


class RunLengthBwtIndex:
    """A run-length encoded BWT of concatenated texts, each followed by a gap.

    A gap is a separator plus the text's index, encoded in symbols outside the byte range. The index
    stops comparisons of identical suffixes from continuing into the following texts.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.ends = np.cumsum(self.lengths + _GAP_LENGTH) - _GAP_LENGTH
        self._symbols = np.frombuffer(
            bytes(_GAP_LENGTH).join([*texts, b""]), np.uint8
        ) + np.uint16(1)
        self._symbols[self.ends] = _SEPARATOR
        for digit_index in range(_GAP_LENGTH - 1):
            digits = (np.arange(len(texts)) >> 7 * digit_index) % 128
            self._symbols[self.ends + 1 + digit_index] = _FIRST_DIGIT + digits
        suffix_array = build_suffix_array(self._symbols)
        bwt = self._symbols.take(suffix_array - 1)

        is_run_start = np.append(True, bwt[1:] != bwt[:-1])
        self.run_starts = np.flatnonzero(is_run_start)
        self.run_lengths = np.diff(self.run_starts, append=len(bwt))
        self.run_symbols = bwt[self.run_starts]
        self.first_samples = suffix_array[self.run_starts]
        self.last_samples = suffix_array[self.run_starts + self.run_lengths - 1]
        self._end_rows = np.argsort(suffix_array[: len(texts)])
        self._head_bits = np.packbits(is_run_start, bitorder="little")
        self._heads_so_far = np.cumsum(
            np.bitwise_count(self._head_bits), dtype=np.int32
        )

    def matching_statistics(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions and the length of the longest repeated substring starting at each.

        All texts are traversed backwards together using the LF mapping. A suffix's longest common
        prefix (LCP) is with the row above or below it. Within a run, those rows stay adjacent and
        both LCPs grow by one. At a run boundary, the new neighbor comes from the suffix array
        samples.
        """
        lf_targets, boundary_lcp_above, boundary_lcp_below = self._run_landings()
        longest_first = np.argsort(-self.lengths)
        negated_lengths = -self.lengths[longest_first]
        ends = self.ends[longest_first]
        rows = self._end_rows[longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        for step in range(1, self.lengths.max() + 1):
            num_active = np.searchsorted(negated_lengths, -step, "right")
            runs = self._runs_of(rows[:num_active])
            run_offsets = rows[:num_active] - self.run_starts[runs]
            lcp_above = np.where(
                run_offsets == 0, boundary_lcp_above[runs], lcp_above[:num_active] + 1
            )
            lcp_below = np.where(
                run_offsets == self.run_lengths[runs] - 1,
                boundary_lcp_below[runs],
                lcp_below[:num_active] + 1,
            )
            rows = lf_targets[runs] + run_offsets
            yield ends[:num_active] - step, np.maximum(lcp_above, lcp_below)

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        byte_indices = rows >> 3
        num_later_starts = np.bitwise_count(
            self._head_bits[byte_indices] >> (rows & 7) + 1
        )
        return self._heads_so_far[byte_indices] - num_later_starts - np.int64(1)

    def _run_landings(self) -> np.ndarray:
        """Return the LF target of each run's first row and the LCPs with the adjacent mapped runs."""
        order = np.argsort(self.run_symbols, kind="stable")
        lengths = self.run_lengths[order]
        upper = self.last_samples[order[:-1]] - 1
        lower = self.first_samples[order[1:]] - 1
        lcp = self._common_lengths(upper, lower)
        lf_table = np.zeros((3, len(order)), np.int64)
        lf_table[0, order] = np.cumsum(lengths) - lengths
        lf_table[1, order[1:]] = lcp
        lf_table[2, order[:-1]] = lcp
        return lf_table

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of positions, stopping at a gap."""
        lengths = np.zeros(len(left), np.int64)
        active_pairs = np.arange(len(left))
        while len(active_pairs):
            symbols = self._symbols[left]
            is_byte = (symbols > _SEPARATOR) & (symbols < _FIRST_DIGIT)
            matching = np.flatnonzero(is_byte & (symbols == self._symbols[right]))
            active_pairs = active_pairs[matching]
            left = left[matching] + 1
            right = right[matching] + 1
            lengths[active_pairs] += 1
        return lengths


def find_long_matches(
    texts: Sequence[bytes], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (text index, start, stop) for byte spans covered by repeats of at least `min_length`.

    Texts are indexed in tiles that overlap by `min_length - 1` bytes, so each match start belongs
    to exactly one tile and traversals stay short. The spans may overlap.
    """
    tiles = [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(0, len(text) - min_length + 1, _TILE_WINDOWS)
    ]
    if not tiles:
        return
    tile_bytes = _TILE_WINDOWS + min_length - 1
    index = RunLengthBwtIndex(
        [
            texts[text_index][offset : offset + tile_bytes]
            for text_index, offset in tiles
        ]
    )
    is_match_start = np.zeros(index.ends[-1] + 1, bool)
    for positions, lengths in index.matching_statistics():
        is_match_start[positions] = lengths >= min_length
    starts, stops = (
        np.flatnonzero(np.diff(is_match_start, prepend=False)).reshape(-1, 2).T
    )
    tile_indices = np.searchsorted(index.ends, starts)
    tile_starts = (index.ends - index.lengths)[tile_indices]
    for tile_index, start, stop in np.column_stack(
        [tile_indices, starts - tile_starts, stops - tile_starts]
    ).tolist():
        text_index, offset = tiles[tile_index]
        yield text_index, offset + start, offset + stop + min_length - 1
