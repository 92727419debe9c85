"""Train/test splits and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, ntile, sequence, xxhash64

from bistrolake.operators.checks import require_empty
from bistrolake.operators.ordered import number_rows
from bistrolake.operators.series import Series

TRAIN_PCT = 80
MIN_SERIES_ROWS = 10


def chronological_split(
    df: DataFrame, position_col: str, length_col: str, skip_rows: int = 0
) -> DataFrame:
    """Drop the first ``skip_rows`` rows of each series and flag the last 20% of the rest as ``is_test``.

    ``position_col`` holds the row's 0-based index and ``length_col`` the series length. Short series are excluded.
    Also adds ``position``, the index among the remaining rows, and ``train_rows``, the series' training row count.
    """
    train_rows = expr(f"({length_col} - {skip_rows}) * {TRAIN_PCT} DIV 100")
    return (
        df.filter(
            f"{position_col} >= {skip_rows} AND {length_col} >= {skip_rows + MIN_SERIES_ROWS}"
        )
        .withColumns(
            {"position": col(position_col) - skip_rows, "train_rows": train_rows}
        )
        .withColumn("is_test", expr("position >= train_rows"))
    )


def expanding_folds(
    df: DataFrame, position_col: str, end: Column, test_size: Column, num_folds: int
) -> DataFrame:
    """Build expanding-window folds, with one copy of each row per ``fold`` that uses it and an ``is_test`` flag.

    The test sets are the last ``num_folds`` blocks of ``test_size`` positions before ``end``. Each fold trains on
    all rows before its test set.
    """
    test_end = end - (num_folds - col("fold")) * test_size
    return (
        df.withColumn("fold", explode(sequence(lit(1), lit(num_folds))))
        .filter(col(position_col) < test_end)
        .withColumn("is_test", col(position_col) >= test_end - test_size)
    )


def consecutive_blocks(series: Series, num_blocks: int) -> Column:
    """Assign rows to equal-sized consecutive blocks numbered from 1. Any remainder goes to the first blocks."""
    return ntile(num_blocks).over(series.window)


def stratified_folds(
    df: DataFrame, label_col: str, id_col: str, num_folds: int, seed: int
) -> DataFrame:
    """Assign each class's rows to folds round-robin in seeded hash order, preserving the class balance."""
    numbered_df = number_rows(
        df, [label_col], [xxhash64(lit(seed), id_col), id_col], "fold", "bigint"
    )
    return numbered_df.withColumn(
        "fold", ((col("fold") - 1) % num_folds + 1).cast("int")
    )


def require_train_before_test(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> None:
    """Guard against temporal leakage: fail if any group has a training row at or after its first test row."""
    bounds_df = df.groupBy(*keys).agg(
        expr(f"max(IF(is_test, NULL, {time_col})) AS last_train"),
        expr(f"min(IF(is_test, {time_col}, NULL)) AS first_test"),
    )
    require_empty(
        bounds_df.filter("last_train >= first_test"),
        "training rows do not all precede the rows they predict",
    )
