import base64
import hashlib
import os
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from storescan.llm.byte_bpe import (
    TOKENIZER_DIR_ENV_VAR,
    BpeCodec,
    decode,
    encode,
    load_tokenizer,
)
from storescan.llm.queries import VOCABULARY_FILE, document_tokens, read_table
from tests.llm.corpus import make_df, get_executed_plan, prose, with_conflicting_columns

# Pre-tokenization regex that corresponds to the BPE rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXTS = st.lists(
    st.text(" \n\t\r\x1c\x85\xa0\u2003\u3000'stl1²é日😀.\0") | st.text(), max_size=4
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def codec(tokenizer):
    return BpeCodec(tokenizer)


@pytest.fixture(scope="module")
def by_tiktoken():
    lines = (
        Path(os.environ[TOKENIZER_DIR_ENV_VAR], VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_ids_offsets_and_round_trip_for_arbitrary_text(
    tokenizer, codec, by_tiktoken, texts
):
    column = pa.array(["sliced off", *texts])[1:]
    ids = codec.encode(column)
    assert ids.to_pylist() == list(map(by_tiktoken, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]
    for text, starts, stops in zip(texts, *codec.offsets(column, ids), strict=True):
        offsets = zip(starts.as_py(), stops.as_py(), strict=True)
        assert list(offsets) == tokenizer.encode(text).offsets


def test_pretokenization_matches_tiktoken_for_every_character(codec, by_tiktoken):
    characters = (
        c for c in map(chr, range(0x20000)) if unicodedata.category(c) != "Cs"
    )
    texts = [f"{character}'s" for character in characters]
    pairs = zip(texts, codec.encode(pa.array(texts)).to_pylist(), strict=True)
    assert [text for text, ids in pairs if ids != by_tiktoken(text)] == []


def test_sample_data_matches_tiktoken(spark, sample_dir, by_tiktoken):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = sorted(read_table(spark, sample_dir).select("doc_id", "text").collect())
    assert sorted(document_tokens(spark, sample_dir).collect()) == [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text in docs
        for ids in [by_tiktoken(text)]
    ]


def test_edge_case_rows_round_trip(documents, tokenizer, by_tiktoken):
    texts = [None, "", "<|endoftext|>", "twice", "twice"]
    texts += [prose("long", 400_000, "ru"), "x" * 20_000]
    docs_df = with_conflicting_columns(
        documents(*({"doc_id": None, "text": text} for text in texts)), "ids"
    )
    encoded_df = encode(
        docs_df.coalesce(1), tokenizer, ["doc_id", "ids", "row"], offsets=True
    )
    rows = decode(encoded_df, tokenizer, encoded_df.columns).collect()
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert all(row.ids == by_tiktoken(row.text) and row.row == "theirs" for row in rows)
    assert all(row.stops[-1] == len(row.text) for row in rows if row.text)
    assert "Exchange" not in get_executed_plan(encoded_df)


def test_decode_handles_partial_utf8_and_unknown_ids(spark, tokenizer, by_tiktoken):
    ids = by_tiktoken("a𝔸")
    rows = [(ids[:-1],), (ids[-1:],), ([-1, None, 10**12],), (None,)]
    head, tail, unknown, null_row = decode(
        make_df(spark, "ids array<long>", rows).coalesce(1), tokenizer, ["ids"]
    ).collect()
    assert (head.decoded + tail.decoded).decode() == "a𝔸"
    assert (head.text, tail.text, unknown.text, null_row.text) == ("a�", "�", "���", "")


def test_json_and_tiktoken_vocabularies_produce_same_ids():
    text = pa.array(["It's 12  o'clock <|endoftext|>\n"])
    json_codec, tiktoken_codec = (
        BpeCodec(load_tokenizer(f"byte_bpe_50k.{ext}")) for ext in ("json", "tiktoken")
    )
    assert json_codec.encode(text) == tiktoken_codec.encode(text)


def test_empty_input(documents, tokenizer):
    assert decode(encode(documents(), tokenizer), tokenizer).isEmpty()
