"""Arithmetic and formatting for UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time zone, which shifts
them by an hour at DST transitions. These helpers use interval arithmetic and string operations instead.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lpad,
    month,
    pmod,
    substring,
    translate,
    year,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROS_PER_SECOND = 1_000_000


def as_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def days_before(as_of: datetime, days: int) -> date:
    """Return the UTC date ``days`` days before ``as_of``."""
    return as_utc(as_of).date() - timedelta(days=days)


def timestamp_lit(value: datetime | date) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    value = as_utc(value) if isinstance(value, datetime) else value
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def date_lit(value: date) -> Column:
    """Create a ``DATE`` literal."""
    return expr(f"DATE '{value.isoformat()}'")


def to_micros(interval: Column) -> Column:
    """Convert a day-time interval to microseconds without losing precision."""
    seconds = interval.cast("long")
    fraction = interval - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("long")


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return to_micros(time - timestamp_lit(EPOCH))


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (time - timestamp_lit(EPOCH)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return to_micros(end - start) / MICROS_PER_SECOND


def floor_time(time: Column, interval: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``interval``, aligned to the Unix epoch."""
    return time - pmod(epoch_micros(time), lit(interval // MICROSECOND)) * lit(
        MICROSECOND
    )


def clock_text(time: Column) -> Column:
    """Format a timestamp as 24-hour time, e.g. ``09:00``."""
    return substring(time.cast("string"), 12, 5)


def compact_text(time: Column) -> Column:
    """Format a timestamp for file names, truncated to seconds, e.g. ``20250312_120005``."""
    return translate(substring(time.cast("string"), 1, 19), " -:", "_")


def iso_text(time: Column) -> Column:
    """ISO 8601 text with six decimals, like ``2025-03-12T12:00:05.120000``."""
    seconds = translate(substring(time.cast("string"), 1, 19), " ", "T")
    fraction = pmod(epoch_micros(time), lit(MICROS_PER_SECOND)).cast("string")
    return concat(seconds, lit("."), lpad(fraction, 6, "0"))


def year_and_month(column: str = "date") -> list[Column]:
    """Extract ``year`` and ``month`` grouping columns from a date or timestamp column."""
    return [year(column).alias("year"), month(column).alias("month")]


def month_index(column: str) -> Column:
    """Convert a date or timestamp column to an index that increases by one each calendar month."""
    return year(column) * 12 + month(column)
