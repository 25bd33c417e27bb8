"""Parse JSON Lines against a table schema, with a rejection reason for each invalid line."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import StructField, TimestampType

from storescan.functions.json_values import (
    allow_duplicate_keys,
    as_text,
    is_valid_document,
    get_json_field,
    parse_document,
)
from storescan.operators.relational import with_column_computed_once
from storescan.sources.layout import Layout

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

# Accepted JSON types (as Spark type names) and string patterns for each column type. The patterns
# are needed because JSON has no native dates, timestamps or non-finite numbers.
_ACCEPTED_JSON_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "long": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "array": "ARRAY",
}
_ACCEPTED_STRING_PATTERNS = {
    "double": "NaN|-?Infinity",
    "date": _DATE_PATTERN,
    "timestamp": rf"{_DATE_PATTERN}[T ]\d\d:\d\d.*",
}


def read_json_rows(
    spark: SparkSession, path: str, layout: Layout, run_time: datetime
) -> DataFrame:
    """Return each raw `line` under `path`, its typed `row` and a rejection `reason` if invalid.

    Missing or null fields get the column default, and timestamps without a time zone are parsed
    as UTC. Unknown fields are ignored.
    """
    allow_duplicate_keys(spark)
    lines_df = spark.read.text(path).toDF("line")
    document = col("document")
    values = []
    errors = [when(~is_valid_document(document), "not a JSON object")]
    for column in layout.schema:
        raw_value = col("members")[column.name]
        is_missing = raw_value.isNull() | is_variant_null(raw_value)
        typed_value = when(
            _is_valid_value(raw_value, column), _cast_value(raw_value, column)
        )
        value = when(is_missing, layout.default(column.name, run_time)).otherwise(
            typed_value
        )
        values.append(value.alias(column.name))
        errors.append(
            when(~is_missing & typed_value.isNull(), f"wrong type for {column.name}")
        )
        if not column.nullable:
            errors.append(when(value.isNull(), f"missing {column.name}"))
    parsed_df = with_column_computed_once(
        lines_df, "document", parse_document(col("line"))
    )
    raw_fields = struct(
        *[get_json_field(document, name).alias(name) for name in layout.columns]
    )
    return with_column_computed_once(parsed_df, "members", raw_fields).select(
        "line", struct(*values).alias("row"), coalesce(*errors).alias("reason")
    )


def _is_valid_value(value: Column, column: StructField) -> Column:
    type_name = column.dataType.typeName()
    is_valid = lit(False)
    if type_name in _ACCEPTED_JSON_TYPES:
        is_valid |= schema_of_variant(value).rlike(
            f"^(?:{_ACCEPTED_JSON_TYPES[type_name]})"
        )
    if type_name in _ACCEPTED_STRING_PATTERNS:
        is_valid |= as_text(value).rlike(
            rf"^(?:{_ACCEPTED_STRING_PATTERNS[type_name]})\z"
        )
    return is_valid


def _cast_value(value: Column, column: StructField) -> Column:
    if column.dataType != TimestampType():
        return value.try_cast(column.dataType)
    text_with_tz = regexp_replace(
        as_text(value), rf"^{_DATE_PATTERN}[T ][\d:.]+\z", "$0Z"
    )
    return text_with_tz.try_cast(column.dataType)
