"""UTC date and time helpers that are independent of the session and system time zones."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    isnotnull,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def to_utc_datetime(dt: datetime | None = None) -> datetime:
    """Convert a datetime to UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if dt is None:
        return datetime.now(UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def is_within_last_days(date_col: str, days: int, today: date) -> Column:
    """Check whether the date is at most `days` days before `today`. Future dates also match."""
    return col(date_col) >= lit(today - timedelta(days=days))


def is_in_dates(date_col: str, dates: Collection[date | None]) -> Column:
    """Check whether the date is in `dates`, where None matches null. Never returns null."""
    is_listed = col(date_col).isin(sorted(filter(None, dates)))
    return (
        isnull(date_col) | is_listed
        if None in dates
        else isnotnull(date_col) & is_listed
    )
