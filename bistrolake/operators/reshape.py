"""Helpers for unioning, unpivoting and cross-tabulating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from bistrolake.functions.text import typed_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def melt(columns: Mapping[str, Column], name_col: str, value_col: str) -> Column:
    """Return a generator that unpivots each entry to a row: its key in ``name_col``, its value in ``value_col``."""
    pairs = [
        struct(lit(label).alias(name_col), column.alias(value_col))
        for label, column in columns.items()
    ]
    return inline(array(*pairs))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns while preventing predicate pushdown of later filters on them.

    With ``withColumns``, Spark would inline the expressions into the filter and push it down, evaluating them twice
    and on more rows. The single-row generator used here acts as a pushdown barrier.
    """
    generator = inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )
    output_cols = dict.fromkeys([*df.columns, *columns])
    return df.select(
        *[name for name in output_cols if name not in columns], generator
    ).selectExpr(*output_cols)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching how ``groupBy`` treats null keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per model, from literals so that reading it needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )


def crosstab(
    df: DataFrame, keys: Sequence[str], label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Count rows per group and label, including zero counts, with each label's share of the group's labelled rows."""
    counts = array(*[count_if(col(label_col) == label) for label in labels])
    wide_df = (
        df.groupBy(*keys)
        .agg(counts.alias("_counts"), count(label_col).alias("_rows"))
        .filter("_rows > 0")
    )
    cells = melt(
        {label: col("_counts")[index] for index, label in enumerate(labels)},
        label_col,
        "row_count",
    )
    return (
        wide_df.select(*keys, "_rows", cells)
        .withColumn("row_share", expr("row_count / _rows"))
        .drop("_rows")
    )
