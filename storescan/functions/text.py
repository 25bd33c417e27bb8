"""Unicode-aware text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    split,
)

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """The text without white space at either end; a plain `trim` removes spaces only."""
    return regexp_extract(
        text, rf"(?s)^{WHITESPACE_PATTERN}*+(.*[^{WHITESPACE_PATTERN}])", 1
    )


def words(text: Column | str) -> Column:
    """The runs of letters and digits in the text, lower-cased, in order."""
    runs = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return array_remove(split(lower(array_join(runs, " ")), " "), "")


def empty_as_null(text: Column | str) -> Column:
    """The text, or null if it is empty."""
    return nullif(text, lit(""))
