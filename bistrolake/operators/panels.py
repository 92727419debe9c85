"""Operators for building entity-by-period panel data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bistrolake.operators.series import Series
from bistrolake.operators.skew import look_up, spread_by


def with_indexed_periods(
    df: DataFrame, keys: Sequence[str], period_cols: Sequence[str]
) -> DataFrame:
    """Return each group's distinct periods with a 0-based ``period_index`` and the group's ``period_count``."""
    series = Series(keys, period_cols)
    periods_df = df.select(*keys, *period_cols).distinct()
    return periods_df.withColumns(
        {"period_index": series.position(), "period_count": series.length().cast("int")}
    )


def complete_grid(
    entities_df: DataFrame, periods_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per combination of entity and indexed period within each group.

    Period indexes are exploded per entity and then equi-joined to their dates, so building the grid for a large
    group is parallelised across all the tasks that hold its entities.
    """
    period_counts_df = periods_df.filter("period_index = 0").select(
        *keys, "period_count"
    )
    # Entities are usually already partitioned by these columns; reverse them so Spark does not skip the repartition.
    partition_cols = entities_df.columns[::-1]
    return (
        look_up(entities_df, period_counts_df, keys)
        .transform(spread_by, partition_cols)
        .withColumn("period_index", expr("explode(sequence(0, period_count - 1))"))
        .join(periods_df.drop("period_count"), [*keys, "period_index"])
    )
