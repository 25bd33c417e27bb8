"""Detect and mask passwords, keys and tokens, applying all rules in a single pass over the bytes.

All rules are compiled into one automaton. It scans the text in reverse, so its state at each byte
identifies the rules with a match starting there. Only those matches are rescanned to find their
ends. The cost of the pass is independent of the number of rules, and it never backtracks.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, make_valid_utf8, struct, when
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from storescan.llm.automaton import SEPARATOR, compile_automaton
from storescan.llm.batches import slice_by_bytes
from storescan.llm.columns import unpack_row, text_or_empty


class SecretRule(NamedTuple):
    """A secret detection rule. If `valid` is set, each `pattern` match must also fully match it.

    Put long counted repetitions in `valid`. In `pattern` they multiply the number of states in the
    combined automaton.
    """

    kind: str
    pattern: str
    valid: str | None = None


class SecretSpan(NamedTuple):
    """A detected secret's kind and code point offsets, with `stop` exclusive."""

    kind: str
    start: int
    stop: int


_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""
)
_KEY_LABEL_PATTERN = "[A-Z ]*PRIVATE KEY( BLOCK)?-----"
# A complete key may have headers, be indented or be quoted with escaped line breaks. For a
# truncated key, match only the lines that look like key material.
_COMPLETE_KEY_PATTERN = rf"""([\w\s+/=:,.()"'\\]|-\w)*-----END{_KEY_LABEL_PATTERN}"""
_TRUNCATED_KEY_PATTERN = r"(([\r\n]|\\[rn])([ \t]*[\w+/=]+)?)*"

BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN + "+", _ASSIGNMENT_PATTERN + "{8,}"),
    SecretRule("access", "AKIA[A-Z0-9]+", ".{16,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Documented prefixes and formats of common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+|github_pat_\w+", ".{40,}"),
    SecretRule("gitlab", r"glpat-[\w-]+", ".{26,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", ".{24,}"),
    SecretRule("stripe", "[sr]k_(live|test)_[A-Za-z0-9]+", ".{24,}"),
    SecretRule("google", r"AIza[\w-]+", ".{39}"),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    SecretRule("bearer", r"(?i:authorization: *bearer) +[\w.~+/=-]+", r".* \S{16,}"),
    SecretRule("basic", r"(?i:authorization: *basic) +[A-Za-z0-9+/=]+", r".* \S{16,}"),
    SecretRule("url_password", r"://[\w.%+-]*:[\w.%+!$*=~-]+@"),
    SecretRule(
        "private_key",
        f"-----BEGIN{_KEY_LABEL_PATTERN}({_COMPLETE_KEY_PATTERN}|{_TRUNCATED_KEY_PATTERN})",
    ),
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()})
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and `secrets`, an array of the `SecretSpan`s in each full `text`.

    Spans are ordered by start, then rule. Each rule yields non-overlapping leftmost-longest
    matches, but matches from different rules may overlap. Null or empty text has no matches, and
    invalid UTF-8 is treated as U+FFFD. Every row, including duplicates, is processed independently
    in time linear in its length, without a shuffle. Other columns are ignored regardless of their
    names, and empty input produces empty output.
    """
    scanned = _scan_documents(
        docs, struct(*keep), rules, _SPANS_TYPE, lambda _, spans: spans
    )
    return unpack_row(scanned, {"secrets": "result"})


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Replace each character matched by `find_secrets` with '*'. Null text stays null."""
    passthrough = struct("*").withField("text", isnotnull("text"))
    masked = _scan_documents(docs, passthrough, rules, pa.string(), _mask_spans)
    row = col("row").withField("text", when(col("row.text"), col("result")))
    return unpack_row(masked.select(row.alias("row")), {})


class SecretScanner:
    """Compiles secret rules into automata and scans texts with them."""

    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [rule.pattern for rule in rules]
        self.starts = compile_automaton(patterns, searching=True, backwards=True)
        if self.starts.accepts[0].any():
            raise ValueError("A rule's pattern must not match the empty text")
        self._kinds = [rule.kind for rule in rules]
        self._extents = [
            compile_automaton([r.pattern, r.valid or r.pattern]) for r in rules
        ]

    def scan(self, texts: Sequence[bytes]) -> list[list[SecretSpan]]:
        """Return the secret spans found in each UTF-8 text."""
        data = SEPARATOR.join(texts)
        spans = [[] for _ in texts]
        if matches := sorted(self._matches(data)):
            starts, rule_indices, stops = np.array(matches).T
            text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
            text_indices = np.searchsorted(text_offsets, starts, "right") - 1
            continuation_offsets = np.flatnonzero(
                np.frombuffer(data, np.uint8) >> 6 == 0b10
            )
            byte_offsets = np.array([text_offsets[text_indices], starts, stops])
            text_starts, *bounds = byte_offsets - np.searchsorted(
                continuation_offsets, byte_offsets
            )
            for text_index, rule_index, *span in np.array(
                [text_indices, rule_indices, *(bounds - text_starts)]
            ).T.tolist():
                spans[text_index].append(SecretSpan(self._kinds[rule_index], *span))
        return spans

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield (start byte, rule index, stop byte) for each valid match."""
        states = self.starts.run(data[::-1])[::-1]
        accepts = self.starts.accepts
        candidate_starts = np.flatnonzero(accepts.any(1)[states])
        for rule_index, automaton in enumerate(self._extents):
            starts = candidate_starts[accepts[states[candidate_starts], rule_index]]
            stop = 0
            while (next_index := np.searchsorted(starts, stop)) < len(starts):
                start = int(starts[next_index])
                stop, state = automaton.longest_match(data, start)
                if automaton.accepts[state, 1]:
                    yield start, rule_index, stop


def _scan_documents(
    docs: DataFrame,
    row: Column,
    rules: Sequence[SecretRule],
    result_type: pa.DataType,
    result_fn: Callable[[bytes, list[SecretSpan]], object],
) -> DataFrame:
    """Return each `row` with a `result` column computed by `result_fn(text, spans)`.

    The compiled rules are serialized into the task closure.
    """
    scanner = SecretScanner(rules)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["text"]):
                texts = batch["text"][batch_slice].cast(pa.binary()).to_pylist()
                results = pa.array(
                    list(map(result_fn, texts, scanner.scan(texts))), result_type
                )
                yield pa.record_batch(
                    [batch["row"][batch_slice], results], ["row", "result"]
                )

    input_df = docs.select(
        row.alias("row"), make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = StructType([input_df.schema["row"]]).add(
        "result", from_arrow_type(result_type)
    )
    return input_df.mapInArrow(scan_batches, schema)


def _mask_spans(text: bytes, spans: list[SecretSpan]) -> str:
    decoded, parts, cursor = text.decode(), [], 0
    for _, start, stop in spans:
        parts += decoded[cursor:start], "*" * (stop - max(start, cursor))
        cursor = max(cursor, stop)
    return "".join([*parts, decoded[cursor:]])
