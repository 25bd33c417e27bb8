"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    forall,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from storescan.functions.arrays import bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), lit(0))


def content_digest(content: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of a string or binary column."""
    return unhex(substring(sha2(content, 256), 1, 32))


def prefix_scan(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return the accumulator after each element, as `aggregate` would compute it from `initial`.

    `aggregate` copies its accumulator at every step, so collecting all states in a single call would
    take quadratic time. Instead, the array is split into small chunks, and each chunk is scanned
    from its own initial state.
    """

    def scan(elements: Column, initial_state: Column, merge_fn: Callable) -> Column:
        def append_state(acc: Column, element: Column) -> Column:
            return concat(acc, array(merge_fn(element_at(acc, -1), element)))

        return aggregate(elements, array(initial_state), append_state)

    def scan_chunks(chunks: Column) -> Column:
        def scan_chunk(chunk: Column, initial_state: Column) -> Column:
            return F.slice(scan(chunk, initial_state, merge), 2, size(chunk))

        leading_chunks = F.slice(chunks, 1, size(chunks) - 1)
        initial_states = scan(
            leading_chunks, initial, lambda acc, chunk: aggregate(chunk, acc, merge)
        )
        return flatten(zip_with(chunks, initial_states, scan_chunk))

    def split_into_chunks(elements: Column) -> Column:
        last_index = size(elements) - 1
        chunk_size = cbrt(size(elements)).cast("int") + 8

        def get_chunk(start: Column) -> Column:
            indices = sequence(start, least(start + chunk_size - 1, last_index))
            return transform(indices, lambda i: elements[i])

        chunks = transform(sequence(lit(0), last_index, chunk_size), get_chunk)
        return when(last_index < chunk_size, array(elements)).otherwise(chunks)

    return bind(bind(values, split_into_chunks), scan_chunks)


def pack_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `working_cols`, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"), *(v.alias(k) for k, v in working_cols.items())
    )


def unpack_row(df: DataFrame, results: Mapping[str, Column | str]) -> DataFrame:
    """Restore the columns nested by `pack_row` and append `results`, replacing same-named columns."""
    input_names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    result_cols = (
        col(v).alias(k) if isinstance(v, str) else v.alias(k)
        for k, v in results.items()
    )
    return df.select(
        *(col("row")[name].alias(name) for name in input_names), *result_cols
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is not null and contains only finite numbers."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))
