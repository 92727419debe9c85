"""Helpers for mitigating data skew and balancing partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from bistrolake.operators.reshape import join_null_safe
from bistrolake.storage.scratch import materialize

# Session config for the maximum number of rows per group that a single task may sort or hold.
MAX_GROUP_ROWS = "spark.bistrolake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000
MAX_BROADCAST_KEYS = 100_000


def split_hot_groups(
    frame: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups, which fit in one task, and hot groups, which do not.

    Group sizes come from one pre-aggregated pass over the key columns. The second DataFrame is None when there are
    no hot groups, so the common case has no further overhead.
    """
    max_rows = int(
        frame.sparkSession.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS))
    )
    hot_keys_df = (
        frame.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(f"_rows > {max_rows}")
    )
    if hot_keys_df.isEmpty():
        return frame, None
    if not keys:
        return frame.limit(0), frame
    hot_keys_df = materialize(hot_keys_df.select(*keys))
    if hot_keys_df.count() <= MAX_BROADCAST_KEYS:
        hot_keys_df = broadcast(hot_keys_df)
    return join_null_safe(frame, hot_keys_df, keys, "left_anti"), join_null_safe(
        frame, hot_keys_df, keys, "left_semi"
    )


def look_up(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row per key, in a way that allows AQE skew join handling.

    Spark splits a skewed join partition only when both sides come directly from a shuffle, which an aggregate on the
    same keys does not. Rebalancing the small side adds that shuffle and exposes its size for the broadcast decision.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def coalesce_small_partitions(
    frame: DataFrame, rows_per_task: int = 50_000
) -> DataFrame:
    """Coalesce small partitions, without a shuffle, before a model fit that runs many short jobs over them."""
    return frame.coalesce(frame.count() // rows_per_task + 1)


def spread_by(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` before a fan-out step, since Spark cannot predict the extra rows when sizing tasks."""
    return frame.repartition(
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before costly per-row work. Large scans are not shuffled."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if frame.rdd.getNumPartitions() <= parallelism
        else frame
    )
