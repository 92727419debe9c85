"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bistrolake.registry import build_equivalent_sql
from bistrolake.schemas import TABLE_SCHEMAS
from bistrolake.storage.lake import Lake


class JobResult(NamedTuple):
    """The rows a job returned and the lake it wrote to."""

    rows: pd.DataFrame
    lake: Lake

    def table(self, name: str) -> pd.DataFrame:
        return pq.read_table(self.lake.path(name)).to_pandas()

    def exported(self, name: str) -> pd.DataFrame:
        return pd.concat(
            map(pd.read_csv, Path(self.lake.path(f"exports/{name}")).glob("*.csv"))
        )


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts; missing columns are null. ``schema`` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_input_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Append a Parquet part file to each named input table under ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet",
        )
    return str(data_dir)


def _sort_key(value) -> tuple:
    return (
        value is None,
        0 if value is None else round(value, 5) if isinstance(value, float) else value,
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted ascending with nulls last, selecting ``columns`` first if given."""
    selected = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()), key=lambda row: tuple(map(_sort_key, row))
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def load_reference_table(name: str, data_dir: str) -> pd.DataFrame:
    """Load an input table, or the result of a job's equivalent SQL, using DuckDB."""
    return run_sql(
        build_equivalent_sql().get(name, f"FROM {name}"), data_dir
    ).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that tables match, ignoring row order and floating-point error caused by summation order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    column_names = [
        name for name in actual.column_names if name not in double_columns
    ] + double_columns

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        columns = [
            (
                table[name].cast(pa.float64())
                if name in double_columns
                else table[name]
            ).to_pylist()
            for name in column_names
        ]
        return sorted(zip(*columns), key=lambda row: tuple(map(_sort_key, row)))

    def values_match(a, b) -> bool:
        return (
            a == b
            or isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
        )

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{dict(zip(column_names, actual_row))} differs from {expected_row}"
