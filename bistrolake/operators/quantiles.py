"""Exact, linearly interpolated quantiles and histograms for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    percentile,
    sequence,
    size,
    sort_array,
    when,
)

from bistrolake.operators.ordered import range_partitioned_running_totals
from bistrolake.operators.skew import look_up, split_hot_groups


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows for each distinct non-null value per group, returning the count as ``weight``."""
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("weight"))
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute exact quantiles per group, ignoring nulls.

    Returns one row per group with non-null values and one column per named quantile level. ``weight_col`` names
    a frequency column, such as the one produced by ``value_counts``.

    Groups that fit in a single task are sorted within that task. Larger groups are counted by value and ranked
    across tasks, and only the two values bounding each quantile are combined for interpolation.
    """
    regular_df, hot_df = split_hot_groups(
        _weighted_values(df, keys, value_col, weight_col), keys
    )
    quantiles_df = (_weighted_quantiles_in_task if weight_col else _quantiles_in_task)(
        regular_df, keys, levels
    )
    if hot_df is None:
        return quantiles_df
    return quantiles_df.unionByName(
        distributed_quantiles(hot_df, keys, "_value", levels, "_weight")
    )


def _weighted_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None
) -> DataFrame:
    non_null_df = df.filter(isnotnull(value_col))
    return non_null_df.selectExpr(
        *keys, f"double({value_col}) AS _value", f"bigint({weight_col or 1}) AS _weight"
    )


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    return lower + (position - floor(position)) * (upper - lower)


def quantile_of_sorted(values: str, level: float) -> Column:
    """Return the interpolated quantile of an array column that is already sorted."""
    position = (size(values) - 1) * level
    lower, upper = (
        get(values, round_fn(position).cast("int")) for round_fn in (floor, ceil)
    )
    return _interpolate(lower, upper, position)


def _quantiles_in_task(
    values: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    agg_df = values.groupBy(*keys).agg(
        sort_array(collect_list("_value")).alias("_sorted")
    )
    return agg_df.select(
        *keys,
        *[
            quantile_of_sorted("_sorted", level).alias(name)
            for name, level in levels.items()
        ],
    )


def _weighted_quantiles_in_task(
    values: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    agg_df = values.groupBy(*keys).agg(
        percentile("_value", list(levels.values()), col("_weight")).alias("_at")
    )
    return agg_df.select(
        *keys, *[col("_at")[index].alias(name) for index, name in enumerate(levels)]
    )


def distributed_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute ``exact_quantiles`` for known hot keys, using range-partitioned cumulative weights."""

    def build_quantile_expr(level: float) -> Column:
        position = (col("_through_total") - 1) * level
        lower, upper = (
            F.min(when(col("_through") > round_fn(position), col("_value")))
            for round_fn in (floor, ceil)
        )
        return _interpolate(lower, upper, F.max(position))

    values_df = _weighted_values(df, keys, value_col, weight_col)
    counts_df = values_df.groupBy(*keys, "_value").agg(
        F.sum("_weight").alias("_weight")
    )
    ranked_df = range_partitioned_running_totals(
        counts_df, keys, ["_value"], {"_through": col("_weight")}
    )
    return ranked_df.groupBy(*keys).agg(
        *[build_quantile_expr(level).alias(name) for name, level in levels.items()]
    )


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, num_bins: int
) -> DataFrame:
    """Count an integer column in equal-width bins between each group's min and max, including empty bins.

    Integer arithmetic ensures that a value on a bin edge falls in the bin starting at that edge. The maximum is
    included in the last bin.
    """
    bounds_df = df.groupBy(*keys).agg(
        F.min(value_col).alias("low"), F.max(value_col).alias("high")
    )
    bin_no = expr(
        f"IF(high = low, 0, least(({num_bins} * ({value_col} - low)) DIV (high - low), {num_bins - 1}))"
    )
    bin_counts_df = (
        value_counts(df, keys, value_col)
        .transform(look_up, bounds_df, keys)
        .groupBy(*keys, bin_no.cast("int").alias("bin_no"))
        .agg(F.sum("weight").alias("row_count"))
    )
    return (
        bounds_df.withColumn("bin_no", explode(sequence(lit(0), lit(num_bins - 1))))
        .join(bin_counts_df, [*keys, "bin_no"], "left")
        .selectExpr(
            *keys,
            "bin_no",
            f"low + bin_no * (high - low) / {num_bins} AS bin_low",
            f"low + (bin_no + 1) * (high - low) / {num_bins} AS bin_high",
            "coalesce(row_count, 0) AS row_count",
        )
    )
