"""Timestamp arithmetic based on Unix time, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# A longer interval between a satellite's consecutive records counts as a telemetry gap.
MAX_GAP_SECONDS = 300


def to_timestamp_column(value: datetime | Column | None = None) -> Column:
    """Convert a timezone-aware datetime to a column. Defaults to the current time as a literal."""
    if isinstance(value, Column):
        return value
    if value is not None and value.utcoffset() is None:
        raise ValueError(f"{value} needs a time zone")
    return F.lit(value or datetime.now(UTC))


def period_index(timestamp: Column | str, period_seconds: Column | int) -> Column:
    """Return the index of the period containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: Column | int) -> Column:
    """Return the start of the period containing ``timestamp``."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
