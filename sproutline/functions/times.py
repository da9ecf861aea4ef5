"""Strict event timestamp parsing and UTC calendar arithmetic."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    pmod,
    regexp_extract,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# The first day for which the archive has files.
ARCHIVE_START = date(2011, 2, 12)

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = (
    rf"\A{DATE_PATTERN}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:Z|[+-]\d\d:[0-5]\d)\z"
)


def event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with ``Z``, ``+HH:mm`` or ``-HH:mm``; return null if invalid.

    The regex enforces the format, which a cast alone would not; the cast rejects invalid dates.
    """
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp"))


def may_fall_between(text: Column, first_day: date, last_day: date) -> Column:
    """Build a cheap prefilter that matches every timestamp string in the inclusive UTC date range.

    Comparing strings allows Parquet predicate pushdown. The range is padded because a UTC offset
    can shift the date by up to one day.
    """
    one_day = timedelta(days=1)
    return (text >= str(first_day - one_day)) & (text < str(last_day + 2 * one_day))


def written_date(text: Column) -> Column:
    """Extract the date as written in the source, ignoring any time or UTC offset."""
    return regexp_extract(text, rf"\A({DATE_PATTERN})(?:[T ]|\z)", 1).try_cast("date")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since 1970-01-01 00:00 UTC."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert an epoch hour (see :func:`to_epoch_hour`) to its start timestamp."""
    return timestamp_seconds(epoch_hour.cast("bigint") * SECONDS_PER_HOUR)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return from_epoch_hour(to_epoch_hour(timestamp))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(to_epoch_hour(timestamp), 24).cast("int")


def make_hour_timestamp(day: Column, hour: Column | int) -> Column:
    """Build a timestamp from a UTC date and hour."""
    return from_epoch_hour(unix_date(day) * 24 + hour)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def complete_day_cutoff(timestamp: Column) -> Column:
    """Return the final hour (23:00) of the last complete UTC day before ``timestamp``."""
    return make_hour_timestamp(utc_date(timestamp), -1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def last_complete_day(run_time: datetime) -> date:
    """Return the day before the UTC date of ``run_time``."""
    return as_utc(run_time).date() - timedelta(days=1)
