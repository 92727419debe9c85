"""Date and time arithmetic. Timestamps are ``timestamp_ntz``, so no result depends on the session time zone."""

import math
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    cos,
    datediff,
    explode,
    hour,
    lit,
    make_dt_interval,
    minute,
    sequence,
    sin,
    when,
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def at_time(day: Column, since_midnight: Column) -> Column:
    """Combine a date and an interval since midnight into a timestamp."""
    return day.cast("timestamp_ntz") + since_midnight


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return at_time(timestamp.cast("date"), make_dt_interval(lit(0), hour(timestamp)))


def hours_between(start: str, end: str) -> Column:
    """Return the fractional wall-clock hours from ``start`` to ``end``."""
    return (col(end) - col(start)).cast("decimal(18,6)").cast("double") / 3600


def decimal_hour(timestamp: Column | str) -> Column:
    """Return the time of day in hours: 21:30 is 21.5."""
    return hour(timestamp) + minute(timestamp) / 60


def days_spanned(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end`` inclusive; null if either is null or the range is reversed."""
    days = datediff(end, start) + 1
    return when(days > 0, days)


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Explode an inclusive date range into one row per day; a null or reversed range yields no rows.

    This turns a range join into an equi-join on the date.
    """
    return explode(when(datediff(end, start) >= 0, sequence(start, end)))


def in_date_range(date_col: str, start: date | None, end: date | None) -> Column:
    """Check whether ``date_col`` is within an inclusive range; a bound of ``None`` is ignored."""
    on_or_after_start = col(date_col) >= start if start else lit(True)
    return on_or_after_start & (col(date_col) <= end if end else lit(True))


def cyclical_encoding(position: Column, period: float) -> tuple[Column, Column]:
    """Encode a position in a cycle as sine and cosine, so the end of the cycle stays close to its start."""
    angle = position * (2 * math.pi) / period
    return sin(angle), cos(angle)
