"""Job output storage: Bronze, Silver and Gold tables, reports, exports and models."""

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bistrolake.session import run_in_parallel
from bistrolake.storage import files
from bistrolake.storage.scratch import new_scratch_path

# Escape quotes by doubling them and preserve whitespace, so multi-line text reads back unchanged in any CSV reader.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Lake:
    """Reads and writes tables under a root path, with names like ``silver/tickets``. Writes overwrite existing tables.

    ``root`` defaults to a new directory under the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def note(self, name: str) -> dict:
        """Read a small JSON metadata file, returning an empty dict if it is missing or malformed (e.g. truncated)."""
        try:
            return (
                files.read_json(self.spark, self.path(name)) if self.has(name) else {}
            )
        except json.JSONDecodeError:
            return {}

    def write_note(self, name: str, metadata: dict) -> None:
        files.write_json(self.spark, self.path(name), metadata)

    def read(self, name: str) -> DataFrame:
        """Read a table using its saved schema, since the schema cannot be inferred from an empty table's files."""
        schema = StructType.fromJson(
            files.read_json(self.spark, self.path(f"{name}/_schema.json"))
        )
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path(name))
        files.write_json(
            self.spark, self.path(f"{name}/_schema.json"), df.schema.jsonValue()
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables in parallel and return DataFrames that read them back, keyed by name."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_in_parallel(self.spark, write_tasks)))

    def export_csv(
        self, name: str, df: DataFrame, byte_order_mark: bool = False
    ) -> None:
        """Write ``exports/<name>`` as UTF-8 CSV. Spreadsheets need the byte order mark to display accents correctly."""
        if byte_order_mark:
            df = df.withColumnRenamed(df.columns[0], "\ufeff" + df.columns[0])
        df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
            self.path(f"exports/{name}")
        )

    def export_json(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").json(self.path(f"exports/{name}"))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Gold table as Parquet for downstream jobs and export it as CSV for end users."""
        gold_df = self.write(f"gold/{name}", df)
        self.export_csv(name, gold_df)
        return gold_df
