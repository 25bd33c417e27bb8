"""Expressions for numeric columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nanvl


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other value."""
    return nanvl(value, lit(None).cast("double"))


def is_http_success(status_col: str) -> Column:
    """Check whether the HTTP status is 2xx. A null status counts as a failure."""
    return coalesce(col(status_col).between(200, 299), lit(False))
