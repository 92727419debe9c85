"""Lags and rolling statistics for time series with one row per day or period.

Series length is bounded by the date range rather than ticket volume, so one window partition per series is safe.
All expressions from one ``Series`` use the same partitioning and ordering, so they share a single shuffle and sort.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    expr,
    floor,
    isnotnull,
    last,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from bistrolake.errors import InvalidInputError

TREND_ROWS = 7
# Values at least this large are summed separately, so a data entry error cannot cost later sums cent-level precision.
_HUGE = 10_000_000


class LookbackFeature(NamedTuple):
    """A lag or rolling feature over ``rows`` rows. The trend is the last week's mean minus the full lookback mean."""

    source: str
    kind: Literal["lag", "mean", "std", "sum", "trend"]
    rows: int


@dataclass(frozen=True)
class Series:
    """A time series per entity. Lookback features end ``horizon`` rows before the current row."""

    keys: Sequence[str]
    order: Sequence[str]
    horizon: int = 1

    def __post_init__(self):
        if self.horizon < 1:
            raise InvalidInputError(
                "the horizon must be at least 1, or a row would see its own value"
            )

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def position(self) -> Column:
        """Return the row's 0-based index in the series."""
        return row_number().over(self.window) - 1

    def overall(self, aggregate: Column) -> Column:
        """Evaluate an aggregate over the entire series."""
        return aggregate.over(
            self.window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def length(self) -> Column:
        return self.overall(F.count("*"))

    def lag(self, column: str, steps: int) -> Column:
        return F.lag(column, self.horizon + steps - 1).over(self.window)

    def days_before(self, column: str, days: int) -> Column:
        """Return the value ``days`` calendar days earlier in a date-ordered series, or null if that day has no row."""
        window_sql = (
            f"PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(self.order)}"
        )
        return expr(
            f"max({column}) OVER ({window_sql} RANGE BETWEEN {days} PRECEDING AND {days} PRECEDING)"
        )

    def with_memory(
        self, df: DataFrame, features: Mapping[str, LookbackFeature]
    ) -> DataFrame:
        """Add lookback features. Rolling statistics need non-null values in a third of the window, and at least two.

        Spark recomputes a sliding window for every row, so counts, sums and means are derived from differences of
        running totals instead. Only standard deviations, which would lose precision that way, use a sliding window.
        """
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {}
        for source in sorted({feature.source for feature in features.values()}):
            totals[f"_count_{source}"] = F.count(source).over(running_window)
            totals[f"_usual_{source}"] = expr(
                f"sum(IF(abs({source}) < {_HUGE}, {source}, 0))"
            ).over(running_window)
            totals[f"_huge_{source}"] = expr(
                f"sum(IF(abs({source}) >= {_HUGE}, {source}, 0))"
            ).over(running_window)

        @cache
        def rolling_sum(total_col: str, window_size: int) -> Column:
            return self.lag(total_col, 1) - coalesce(
                self.lag(total_col, window_size + 1), lit(0)
            )

        def build_feature(source: str, kind: str, lookback: int) -> Column:
            if kind == "lag":
                return self.lag(source, lookback)
            if kind == "trend":
                return build_feature(source, "mean", TREND_ROWS) - build_feature(
                    source, "mean", lookback
                )
            count = rolling_sum(f"_count_{source}", lookback)
            value = rolling_sum(f"_usual_{source}", lookback) + rolling_sum(
                f"_huge_{source}", lookback
            )
            if kind == "std":
                value = stddev_samp(source).over(
                    self.window.rowsBetween(1 - self.horizon - lookback, -self.horizon)
                )
            return when(
                count >= max(2, lookback // 3),
                value / count if kind == "mean" else value,
            )

        feature_exprs = {
            name: build_feature(*feature) for name, feature in features.items()
        }
        return df.withColumns(totals).withColumns(feature_exprs).drop(*totals)

    def centered_mean(self, column: str, window_size: int) -> Column:
        """Return the centered moving average, or null for an incomplete window. Even sizes look back one extra row."""
        window = self.window.rowsBetween(-(window_size // 2), (window_size - 1) // 2)
        return when(
            F.count(column).over(window) == window_size, avg(column).over(window)
        )

    def nearest_earlier(self, column: Column | str) -> Column:
        """Return the last non-null value at or before the current row (forward fill)."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last(column, ignorenulls=True).over(running_window)

    def nearest_later(self, column: Column | str) -> Column:
        """Return the first non-null value at or after the current row. A descending sort keeps this linear-time."""
        descending_window = Window.partitionBy(*self.keys).orderBy(
            *[desc(name) for name in self.order]
        )
        running_window = descending_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last(column, ignorenulls=True).over(running_window)


def with_ewma(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    span: float,
    output_col: str,
) -> DataFrame:
    """Add the exponentially weighted moving average of all preceding values, as a ratio of two running sums.

    ``position_col`` is the 0-based step index; a null value occupies a step but has no weight. Weighting step j by
    growth ** j would overflow in a long series, so weights restart in blocks, each spanning a factor of 2 ** 256.
    The previous block is rescaled and added; older blocks are negligible at double precision.
    """
    if span <= 1:
        raise InvalidInputError("the span must be greater than 1")
    growth = (span + 1) / (span - 1)
    block_size = max(1, int(256 / math.log2(growth)))
    scale = growth**block_size
    weight = when(isnotnull(value_col), F.pow(growth, col(position_col) % block_size))
    current_block = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_block = Window.partitionBy(*keys).orderBy("_block").rangeBetween(-1, -1)
    terms = {"_weighted": weight * col(value_col), "_weights": weight}

    def sum_or_zero(term: Column, window: WindowSpec) -> Column:
        return coalesce(F.sum(term).over(window), lit(0.0))

    return (
        df.withColumn("_block", floor(col(position_col) / block_size))
        .withColumns(
            {name: sum_or_zero(term, current_block) for name, term in terms.items()}
        )
        .withColumns(
            {
                name: col(name) + sum_or_zero(term, previous_block) / scale
                for name, term in terms.items()
            }
        )
        .withColumn(output_col, try_divide("_weighted", "_weights"))
        .drop("_block", *terms)
    )
