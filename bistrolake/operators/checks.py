"""Data quality checks that fail a job before invalid data propagates downstream."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from bistrolake.errors import DataCheckError

MAX_ERROR_EXAMPLES = 5


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise ``DataCheckError`` listing any missing columns."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise DataCheckError(f"{table_name} lacks the required columns {missing}")
    return df


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise ``DataCheckError`` with sample rows if ``invalid_df`` is not empty."""
    examples = invalid_df.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataCheckError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return (
        df.groupBy(*keys)
        .count()
        .withColumnRenamed("count", "row_count")
        .filter("row_count > 1")
    )


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``DataCheckError`` if ``df`` contains duplicate keys."""
    require_empty(
        find_duplicate_keys(df, keys), f"{table_name} repeats its key {list(keys)}"
    )


def require_same_count(
    source_df: DataFrame, result_df: DataFrame, table_name: str
) -> None:
    """Raise ``DataCheckError`` if a step that should only add columns changed the row count."""
    expected_count = source_df.count()
    actual_count = result_df.count()
    if expected_count != actual_count:
        raise DataCheckError(
            f"{table_name} has {actual_count} rows, but its source has {expected_count}"
        )
