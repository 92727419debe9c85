"""Numeric expressions that safely handle monetary amounts, empty groups and constant series."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    greatest,
    lit,
    rint,
    stddev_pop,
    try_divide,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents, so that sums and comparisons are exact."""
    return rint(_to_column(amount) * 100)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``; null when ``total`` is 0."""
    return try_divide(100.0 * _to_column(part), total)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Set values within ``tolerance`` of zero to zero, removing floating-point error caused by summation order."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def bucketize(
    value: Column, upper_bounds: Mapping[str, Column | float], overflow_label: str
) -> Column:
    """Return the first label whose upper bound is at least ``value``, else ``overflow_label``; preserves nulls."""
    bucket = when(value.isNull(), None)
    for label, bound in upper_bounds.items():
        bucket = bucket.when(value <= bound, label)
    return bucket.otherwise(overflow_label)


def share_where(condition: Column) -> Column:
    """Aggregate: the fraction of rows that satisfy ``condition``."""
    return avg(when(condition, 1.0).otherwise(0.0))


def varies(value: Column | str) -> Column:
    """Aggregate: whether the values differ by more than floating-point error."""
    return F.max(value) - F.min(value) > 1e-12 * greatest(F.max(F.abs(value)), lit(1.0))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: the Pearson correlation of two non-null columns; null instead of an error if either is constant."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(varies(x) & varies(y), clip(correlation, -1.0, 1.0))
