"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet`` under a data directory."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bistrolake import settings
from bistrolake.errors import DataCheckError
from bistrolake.operators.checks import require_columns
from bistrolake.operators.reshape import create_literal_df, union_all
from bistrolake.schemas import TABLE_SCHEMAS
from bistrolake.storage import files

# Venue IDs to filter by, or None for all venues.
VenueIds = Sequence[int] | None


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select exactly the declared columns of an input table, filling any missing from ``df`` with nulls."""
    empty_df = create_literal_df(df.sparkSession, [], TABLE_SCHEMAS[name])
    return union_all([empty_df, df]).select(*empty_df.columns)


class Tables:
    """Reads input tables by name with their declared schemas: ``Tables(spark, data_dir)["tickets"]``.

    ``data_dir`` may be a comma-separated list of directories; each table is read from the first one that contains it.
    Missing ``optional`` tables are read as empty. ``venues`` filters rows at read time, because a filter on a job's
    result cannot always be pushed down to the scan: Spark does not push predicates past accent folding.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        optional: Iterable[str] = (),
        venues: VenueIds = None,
    ):
        self.spark = spark
        self.venues = venues
        self.data_dir = str(data_dir)
        self.absent = [
            name for name in optional if not files.exists(spark, self.path(name))
        ]

    def path(self, name: str) -> str:
        *preferred_paths, fallback_path = (
            f"{directory}/{name}.parquet" for directory in self.data_dir.split(",")
        )
        return next(
            (path for path in preferred_paths if files.exists(self.spark, path)),
            fallback_path,
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.absent:
            return create_literal_df(self.spark, [], TABLE_SCHEMAS[name])
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))
        if self.venues is None or "venue_id" not in df.columns:
            return df
        return df.filter(df["venue_id"].isin(*self.venues))

    def provenance(self, *names: str) -> dict:
        """Return the file fingerprints, venue filter and settings that a result built from these tables depends on."""
        return {
            "files": {
                path: files.fingerprint(self.spark, path)
                for path in map(self.path, names)
            },
            "venues": None if self.venues is None else sorted(self.venues),
            "settings": settings.get_effective_settings(self.spark),
        }

    def validated(self, name: str) -> DataFrame:
        """Read a table after validating its columns and types; Spark would otherwise read missing columns as null."""
        df = self[name]
        if name not in self.absent:
            actual_types = dict(
                require_columns(
                    self.spark.read.parquet(self.path(name)), df.columns, name
                ).dtypes
            )
            mismatches = {
                col: actual_types[col]
                for col, expected in df.dtypes
                if actual_types[col] != expected
            }
            if mismatches:
                raise DataCheckError(
                    f"{name} stores columns with other types than declared: {mismatches}"
                )
        return df

    def absence_report(self) -> DataFrame:
        return create_literal_df(
            self.spark,
            [{"table_name": name} for name in self.absent],
            "table_name string",
        )
