"""Timestamp arithmetic on ``timestamp_ntz`` columns that hold UTC values.

Nothing here depends on the session time zone. ``date_trunc``, ``date_format`` and
``timestamp_diff`` are avoided because they convert through that zone, which shifts timestamps that
fall in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakepub.functions.values import ColumnOrName, as_column, fill_default

SECONDS_PER_HOUR = 3600

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_literal(dt: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal; ``F.lit`` alone would use the system time zone."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def zoned_to_utc(instant: ColumnOrName) -> Column:
    """Convert a timezone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, rounded down; Spark alone truncates towards zero."""
    seconds = F.unix_timestamp(timestamp)
    truncated = F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))
    was_rounded_up = (seconds <= 0) & (truncated > as_column(timestamp))
    return seconds - was_rounded_up.cast("int")


def truncate_to_seconds(timestamp: ColumnOrName) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return F.timestamp_add("SECOND", epoch_seconds(timestamp), F.expr(_EPOCH))


def epoch_hours(timestamp: ColumnOrName) -> Column:
    """Return hours since the Unix epoch, rounded down, so consecutive hours differ by one."""
    return F.floor(epoch_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Convert an :func:`epoch_hours` value to the timestamp at the start of that hour."""
    return F.timestamp_add("HOUR", epoch_hour, F.expr(_EPOCH))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, flooring each timestamp first; null if either is null."""
    return epoch_seconds(end) - epoch_seconds(start)


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return :func:`elapsed_seconds` in fractional hours."""
    return elapsed_seconds(start, end) / SECONDS_PER_HOUR


def duration_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return :func:`elapsed_hours` as a feature, defaulting to 0 if either timestamp is null."""
    return fill_default(elapsed_hours(start, end), 0.0)


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the hour (0 to 23), or 0 for a null timestamp."""
    return fill_default(F.hour(timestamp), 0)


def month_of_year(timestamp: ColumnOrName) -> Column:
    """Return the month (1 to 12), or 0 for a null timestamp."""
    return fill_default(F.month(timestamp), 0)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as 'YYYY-MM-DD HH:MM:SS', appending six-digit microseconds only if non-zero."""
    parts = F.split(as_column(timestamp).cast("string"), r"\.")
    fraction = F.concat(F.lit("."), F.rpad(F.get(parts, 1), 6, "0"))
    return F.concat(F.get(parts, 0), fill_default(fraction, ""))
