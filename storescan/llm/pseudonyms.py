"""Replace PII with deterministic, format-preserving pseudonyms.

Adjacent numbers are ambiguous: a year followed by a card number yields four digit groups that
only look like a card. Every format is therefore matched at every start position without consuming
text. Candidates are validated first, then the non-overlapping subset that covers the most text is
selected.
"""

import secrets
from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from storescan.functions.arrays import bind
from storescan.llm.columns import pack_row, prefix_scan, unpack_row
from storescan.llm.feistel import FeistelCipher
from storescan.llm.spans import select_max_weight_spans, replace_spans
from storescan.llm.value_formats import PII_FORMATS, NOT_AFTER_WORD, PiiFormat
from storescan.operators.relational import with_column_computed_once

# Every format contains one of these, so most texts can skip the full scan.
_PREFILTER_PATTERN = "[0-9@=:]|A[KS]IA"
# The marker is random so input text cannot collide with it. Newlines can delimit matches
# because no value contains one.
_MATCH_MARKER = f"<{secrets.token_hex(12)}>"


def pseudonymize(
    docs: DataFrame, secret: str, kinds: Sequence[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Pseudonymize PII of the given `kinds` in `text`; add `n_replaced` and the replaced `kinds`.

    Matches are validated by check digits, ranges and calendar rules; invalid ones are unchanged.
    A pseudonym is itself valid and has the same length and separators, so text offsets are
    preserved. It depends only on the value and the secret: equal values stay linkable across
    documents and runs, and distinct values stay distinct. The exception is a phone number from a
    country with variable-length numbers, which absorbs trailing digits unless they start another
    value. Keys derived from the secret appear in the query plan, so protect plans and event logs too.

    Null and empty texts are unchanged, and empty input gives empty output. Each row, including
    duplicates, is processed independently with no shuffle and no limit on text or value length.
    Other columns are preserved, except that output columns overwrite those of the same name.
    """
    text, findings = col("text"), col("findings")
    scanned = pack_row(docs, text=text.cast("string"))
    for step in _steps(secret, tuple(sorted(kinds, key=list(PII_FORMATS).index))):
        scanned = with_column_computed_once(scanned, "findings", step)
    rewritten = replace_spans(make_valid_utf8(text), findings)
    output_cols = {
        "text": when(size(findings) > 0, rewritten).otherwise(text),
        "n_replaced": size(findings).cast("bigint"),
        "kinds": sort_array(array_distinct(findings["kind"])),
    }
    return unpack_row(
        scanned.withColumns(output_cols), {name: name for name in output_cols}
    )


@lru_cache(maxsize=2)
def _steps(secret: str, kinds: tuple[str, ...]) -> tuple[Column, ...]:
    """Build the `findings` expressions: find candidates, resolve overlaps, then add pseudonyms.

    These expressions take seconds to build, so they are cached for jobs that process many batches.
    """
    if not kinds:
        raise ValueError(f"Name at least one of the kinds {', '.join(PII_FORMATS)}")
    formats = {kind: PII_FORMATS[kind] for kind in kinds}

    def with_pseudonym(finding: Column) -> Column:
        branches = (
            when(
                finding.kind == kind,
                fmt.pseudonym(finding.value, FeistelCipher(secret, kind)),
            )
            for kind, fmt in formats.items()
        )
        return finding.withField("new", coalesce(*branches))

    text, findings = col("text"), col("findings")
    candidates = when(
        text.rlike(_PREFILTER_PATTERN), _find_candidates(make_valid_utf8(text), formats)
    )
    selected = select_max_weight_spans(findings)
    return candidates.otherwise(array()), selected, transform(findings, with_pseudonym)


def _find_candidates(text: Column, formats: Mapping[str, PiiFormat]) -> Column:
    """Find every valid `value`, overlaps included, with its `kind`, `weight` and byte offsets.

    A single regex pass annotates each position where any format matches with every format's match.
    """
    patterns = [f"(?:{fmt.pattern}){fmt.ending}" for fmt in formats.values()]
    lookaheads = "".join(f"(?=({pattern}|))" for pattern in patterns)
    group_refs = "\n".join(f"${group}" for group, _ in enumerate(patterns, 1))
    annotated = regexp_replace(
        text,
        f"{NOT_AFTER_WORD}(?={'|'.join(patterns)}){lookaheads}",
        _MATCH_MARKER + group_refs + _MATCH_MARKER,
    )

    def parse_annotation(annotation: Column, start: Column) -> Column:
        matches = split(annotation, "\n")
        indexed_formats = enumerate(formats.items())
        return concat(
            *(
                _expand_match(matches[i], start, kind, fmt)
                for i, (kind, fmt) in indexed_formats
            )
        )

    def extract_candidates(parts: Column) -> Column:
        annotations = F.filter(parts, lambda _, i: i % 2 == 1)
        gaps = transform(annotations, lambda _, i: octet_length(parts[2 * i]))
        return flatten(
            zip_with(
                annotations,
                prefix_scan(gaps, lit(0), lambda a, b: a + b),
                parse_annotation,
            )
        )

    return bind(split(annotated, _MATCH_MARKER), extract_candidates)


def _expand_match(match: Column, start: Column, kind: str, fmt: PiiFormat) -> Column:
    """Expand a format's match, which may be empty, into its valid candidates."""

    def extract_valid_values(match: Column) -> Column:
        if fmt.ends is None:
            return F.filter(array(match), fmt.is_valid)
        groups = split(match, "(?=[ -])")
        prefixes = transform(
            groups, lambda _, i: concat_ws("", F.slice(groups, 1, i + 1))
        )
        well_formed = F.filter(
            prefixes, lambda value: value.rlike(f"^(?:{fmt.pattern})$")
        )
        return fmt.ends(F.filter(well_formed, fmt.is_valid))

    def to_candidate(value: Column) -> Column:
        length = octet_length(value)
        # When card candidates overlap, one with a payment network prefix is more likely to be real.
        weight = 2 * length + value.rlike("^[3-6]" if kind == "card" else "").cast(
            "int"
        )
        fields = {
            "start": start,
            "stop": start + length,
            "weight": weight,
            "kind": lit(kind),
        }
        return struct(
            *(field.alias(name) for name, field in fields.items()), value.alias("value")
        )

    return transform(
        flatten(transform(array_remove(array(match), ""), extract_valid_values)),
        to_candidate,
    )
