"""Byte-level BPE over Arrow batches, using the tokenizers library.

The library operates on characters, so each byte is mapped to a printable character. Decoding
inverts that mapping and concatenates the bytes before interpreting them as UTF-8, because a
multi-byte character may span several tokens.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8, struct
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from storescan.llm.batches import slice_by_bytes, get_bytes_and_offsets, slice_by_weight
from storescan.llm.columns import unpack_row, text_or_empty

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Printable bytes map to themselves. The rest map to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE_BYTES = tuple(byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
BYTE_TO_CHARACTER = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_SPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_SLICE_BYTES = 1 << 21
_WORDS_PER_CALL = 256
_CACHED_WORDS, _LONGEST_CACHED_WORD = 500_000, 32
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def load_tokenizer(name: str, directory: str | None = None) -> Tokenizer:
    """Load a `.tiktoken` rank file or byte-level `.json` tokenizer from `directory` or $TOKENIZER_DIR.

    Ranks are converted to merges: any two tokens that concatenate to a third are merged at that
    token's rank. Pre-tokenization uses the standard pattern of contractions, letters, digits, other
    symbols and whitespace.
    """
    path = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)
    if path.suffix == ".json":
        model = Tokenizer.from_file(str(path)).model
    else:
        lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(BYTE_TO_CHARACTER): int(rank)
            for token, rank in lines
        }
        tokens = sorted(ranks, key=ranks.get)
        splits = (
            (token[:i], token[i:]) for token in tokens for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in splits if left in ranks and right in ranks
        ]
        model = models.BPE(ranks, merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def encode(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    keep_cols: Sequence[str] = ("doc_id",),
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each `text` in full, without special tokens, and return `keep_cols` and the `ids`.

    `offsets` adds each token's character offsets as `starts` and `stops`; a character that spans
    several tokens is included in all of them. `round_trip` adds the `decoded` bytes of the ids in
    the same pass. Null and empty texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD.
    Rows are processed independently, without a shuffle. Other columns are dropped, and empty input
    produces empty output.
    """
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer}
    )
    texts_df = docs_df.select(
        struct(*keep_cols).alias("row"), make_valid_utf8(text_or_empty()).alias("text")
    )
    output_types = dict.fromkeys(
        ("ids", "starts", "stops") if offsets else ("ids",), "array<int>"
    )
    output_types |= {"decoded": "binary"} if round_trip else {}

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_worker_codec(broadcast_state.value)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
                ids = codec.encode(batch["text"][chunk])
                columns = [batch["row"][chunk], ids]
                columns += codec.offsets(batch["text"][chunk], ids) if offsets else []
                columns += [codec.decode(ids)] if round_trip else []
                yield pa.record_batch(columns, ["row", *output_types])

    encoded_df = texts_df.mapInArrow(
        encode_batches, _build_output_schema(texts_df, output_types)
    )
    return unpack_row(encoded_df, {name: name for name in output_types})


def decode(
    df: DataFrame, tokenizer: Tokenizer, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each `ids` array and return `keep_cols`, the `decoded` bytes and the `text`.

    In `text`, incomplete characters and null or unknown ids become U+FFFD. A null array is treated
    as empty.
    """
    broadcast_state = df.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    ids = coalesce(col("ids").try_cast("array<int>"), array()).alias("ids")
    ids_df = df.select(struct(*keep_cols).alias("row"), ids)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_worker_codec(broadcast_state.value)
        for batch in batches:
            for chunk in slice_by_weight(
                batch["ids"].value_lengths().to_numpy(), _SLICE_BYTES // 4
            ):
                columns = [batch["row"][chunk], codec.decode(batch["ids"][chunk])]
                yield pa.record_batch(columns, ["row", "decoded"])

    decoded_df = ids_df.mapInArrow(
        decode_batches, _build_output_schema(ids_df, {"decoded": "binary"})
    )
    text = make_valid_utf8(col("decoded").cast("string"))
    return unpack_row(decoded_df, {"decoded": "decoded", "text": text})


class BpeCodec:
    """Encodes and decodes Arrow arrays, deduplicating and caching words to reduce tokenizer calls."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[str, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        token_bytes = ["�".encode()] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._lengths = pc.binary_length(self._spellings).to_numpy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        The pre-tokenizer pattern has no lookbehind and never matches from non-whitespace into
        whitespace, so texts can be split into words at those boundaries without changing any token.
        """
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_ASCII_SPACE[data[1:]] & ~_IS_SPACE_LAST_BYTE[data[:-1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _array_from_buffers(
            pa.large_string(), word_offsets, data
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(self._packed_ids(distinct_words), pa.large_binary())
        id_bytes, word_id_offsets = get_bytes_and_offsets(
            packed_ids.take(words.indices)
        )
        text_id_offsets = (
            word_id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4
        )
        return pa.ListArray.from_arrays(
            text_id_offsets, id_bytes.view(np.int32), _TOKEN_IDS_TYPE
        )

    def offsets(self, texts: pa.Array, ids: pa.ListArray) -> list[pa.ListArray]:
        """Return the start (inclusive) and stop (exclusive) character offsets of each token."""
        data, text_offsets = get_bytes_and_offsets(texts)
        char_counts = np.append(0, np.cumsum(data & 0xC0 != 0x80))
        token_offsets = np.append(0, np.cumsum(self._lengths[ids.values.to_numpy()]))
        text_starts = np.repeat(char_counts[text_offsets[:-1]], np.diff(ids.offsets))
        bounds = (
            char_counts[token_offsets[:-1] + 1] - 1 - text_starts,
            char_counts[token_offsets[1:]] - text_starts,
        )
        return [
            pa.ListArray.from_arrays(
                ids.offsets, bound.astype(np.int32), _TOKEN_IDS_TYPE
            )
            for bound in bounds
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._spellings.take(np.minimum(flat_ids, len(self._spellings) - 1))
        data, token_offsets = get_bytes_and_offsets(tokens)
        list_offsets = ids.offsets.to_numpy()
        return _array_from_buffers(
            pa.large_binary(), token_offsets[list_offsets - list_offsets[0]], data
        ).cast(pa.binary())

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        packed = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            new_words = [words[i] for i in indices]
            for i, word, ids in zip(
                indices, new_words, self._tokenized(new_words), strict=True
            ):
                packed[i] = ids
                if len(word) <= _LONGEST_CACHED_WORD:
                    self._known[word] = ids
        return packed

    def _tokenized(self, words: list[str]) -> list[bytes]:
        """Tokenize all words in one call, then split the ids per word using their byte lengths."""
        (encoded,) = self._tokenizer.encode_batch_fast([words], is_pretokenized=True)
        ids = np.array(encoded.ids, np.int32)
        word_ends = np.cumsum([len(word.encode()) for word in words])
        stops = (
            4 * np.searchsorted(np.cumsum(self._lengths[ids]), word_ends, "right")
        ).tolist()
        packed = ids.tobytes()
        return [packed[start:stop] for start, stop in pairwise([0, *stops])]


def _get_worker_codec(worker_state: dict) -> BpeCodec:
    """Return the worker's codec, stored in the broadcast value so its word cache outlives a task."""
    if "codec" not in worker_state:
        worker_state["codec"] = BpeCodec(worker_state["tokenizer"])
    return worker_state["codec"]


def _array_from_buffers(
    data_type: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _build_output_schema(df: DataFrame, output_types: dict[str, str]) -> StructType:
    output_fields = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in output_types.items())
    )
    return StructType([df.schema["row"], *output_fields])
