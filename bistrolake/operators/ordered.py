"""Order-dependent operators that handle skewed groups.

A plain window sorts an entire group in one task. These operators return the same results while distributing hot
groups across many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from bistrolake.operators.reshape import join_null_safe
from bistrolake.operators.skew import split_hot_groups
from bistrolake.storage.scratch import materialize

Order = Sequence[Column | str]


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a hot group shuffles at most ``k``
    rows per partition.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_k(df, keys, order_by, 1, "_rank").drop("_rank")


def rows_at_maximum(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the rows with the maximum ``value_col`` in each group, including ties."""
    max_df = df.groupBy(*keys).agg(F.max(value_col).alias(value_col))
    return df.join(max_df, [*keys, value_col], "left_semi")


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add each amount's running total, including the current row, as ``<name>`` and group total as ``<name>_total``.

    ``order_by`` must uniquely order the rows within a group, and the amounts must not be null.
    """
    regular_df, hot_df = split_hot_groups(df, keys)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = regular_df.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
        | {
            f"{name}_total": F.sum(amount).over(full_window)
            for name, amount in amounts.items()
        }
    )
    return (
        totals_df
        if hot_df is None
        else totals_df.unionByName(
            range_partitioned_running_totals(hot_df, keys, order_by, amounts)
        )
    )


def range_partitioned_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Compute ``running_totals`` for hot groups: sum within range partitions, then add preceding partitions' totals.

    The partitioned data is materialized because Spark samples to choose range boundaries, and the local sums and
    offsets must use the same ones. The offset window holds only one row per shuffle partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    range_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *range_keys,
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_before_{name}"
                )
                for name in amounts
            ],
            *[F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts],
        )
    )
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_df = partitioned_df.withColumns(
        {name: F.sum(amount).over(local_window) for name, amount in amounts.items()}
    )
    return (
        join_null_safe(local_df, offsets_df, range_keys)
        .withColumns({name: col(name) + col(f"_before_{name}") for name in amounts})
        .drop("_range", *[f"_before_{name}" for name in amounts])
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    data_type: str = "int",
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``."""
    numbered_df = running_totals(df, keys, order_by, {output_col: lit(1)})
    return numbered_df.withColumn(output_col, col(output_col).cast(data_type)).drop(
        f"{output_col}_total"
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    block_size: int = 65_536,
) -> DataFrame:
    """Fill nulls in ``value_col`` with the last preceding non-null value in the group.

    ``position_col`` must be an integer column that is unique within a group. Rows are filled within blocks of
    positions, and each block's last non-null value is carried forward to later blocks.
    """
    blocks_df = df.withColumn("_block", floor(col(position_col) / block_size))
    block_keys = [*keys, "_block"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        blocks_df.groupBy(*block_keys)
        .agg(
            max_by(value_col, when(isnotnull(value_col), col(position_col))).alias(
                "_last"
            )
        )
        .select(
            *block_keys,
            last("_last", ignorenulls=True).over(preceding_window).alias("_handed_on"),
        )
    )
    local_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks_df.withColumn(
            value_col, last(value_col, ignorenulls=True).over(local_window)
        )
        .join(carry_forward_df, block_keys)
        .withColumn(value_col, coalesce(value_col, "_handed_on"))
        .drop("_block", "_handed_on")
    )


def upsert_latest(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Upsert source rows into the target, returning one row per key with the outcome in ``merge_action``.

    Both inputs need a ``recency`` column, whose highest value selects the latest version on each side. Source rows
    always take precedence over target rows. A single aggregation lets Spark combine duplicate keys before the shuffle.
    """
    version = struct("recency", *value_cols)
    versions_df = target_df.select(*keys, version.alias("stored")).unionByName(
        source_df.select(*keys, version.alias("incoming")), allowMissingColumns=True
    )
    latest_df = versions_df.groupBy(*keys).agg(
        F.max("stored").alias("stored"), F.max("incoming").alias("incoming")
    )
    return latest_df.selectExpr(
        *keys,
        *[
            f"IF(incoming IS NULL, stored.{name}, incoming.{name}) AS {name}"
            for name in value_cols
        ],
        "CASE WHEN incoming IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted' ELSE 'replaced' END"
        " AS merge_action",
    )
