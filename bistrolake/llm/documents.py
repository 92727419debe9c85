"""Column expressions for document text, and helpers for joining per-document results back to documents."""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    flatten,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
)

from bistrolake.functions.arrays import let
from bistrolake.operators.ordered import first_per_key

# Split words on ASCII whitespace only, so that word counts are consistent across engines and locales.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = WORD + r"[\x20\x09-\x0D]*"

KEY_TYPE = "struct<doc_id: long, version: int>"
DOCUMENT_KEY = f"document {KEY_TYPE}"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def take_elements(items: Column, positions: Column) -> Column:
    """Return the elements of ``items`` at the given zero-based positions."""
    return let(
        items,
        lambda bound: transform(
            positions, lambda position: get(bound, position.cast("int"))
        ),
    )


def extract_word_ranges(text: Column, ranges: Column) -> Column:
    """Concatenate the words in ``ranges`` (structs of start and exclusive end), keeping their trailing whitespace."""
    non_empty_ranges = F.filter(ranges, lambda span: span["start"] < span["end"])
    positions = flatten(
        transform(
            non_empty_ranges, lambda span: sequence(span["start"], span["end"] - 1)
        )
    )
    return array_join(
        take_elements(regexp_extract_all(text, lit(SPACED_WORD), 0), positions), ""
    )


def document_key() -> Column:
    """Build the document join key. It is never null, and distinguishes different texts that share a ``doc_id``.

    Its type exactly matches a key read from Parquet. Otherwise a join would cast it, causing a second shuffle.
    """
    return struct("doc_id", F.hash("text")).cast(KEY_TYPE).alias("document")


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_passing_{suffix}") not in existing_names
    )


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` as a column."""
    temp_col = temp_column_name(docs)
    df = docs.withColumn(temp_col, result)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns that ``build_columns`` derives from the result struct.

    ``results`` must have at most one row per ``document`` key. The struct is null for unmatched documents.
    """
    key = temp_column_name(docs)
    keyed = docs.withColumn(key, document_key())
    result_col = temp_column_name(keyed)
    joined = keyed.join(
        results.select(col("document").alias(key), struct("*").alias(result_col)),
        key,
        "left",
    )
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key, result_col
    )


def lookup_documents(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each row of ``keys_df`` to its ``document`` as the struct ``row``, deduplicating ``docs`` by key first."""
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    return keys_df.join(
        first_per_key(keyed_docs, ["document"], ["document"]), "document"
    )


def flatten_row_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the struct ``row`` into top-level columns, adding or overwriting fields with ``columns``."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")
