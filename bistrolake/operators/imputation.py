"""Per-group imputation of missing values and normalisation of category spellings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    xxhash64,
)

from bistrolake.operators.ordered import first_per_key, running_totals
from bistrolake.operators.quantiles import exact_quantiles, value_counts
from bistrolake.operators.skew import look_up
from bistrolake.storage.scratch import materialize


class Imputer:
    """Impute nulls in ``column`` from its per-group distribution in the DataFrame passed to the constructor.

    Each method adds ``output_column``, which equals ``column`` where that is non-null. Nulls remain in groups with
    no observed values. Fit on training rows and impute test rows to avoid data leakage.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], column: str):
        self.keys, self.column = list(keys), column
        self.counts = materialize(
            value_counts(df, keys, column).withColumnRenamed(column, "_fill")
        )

    def _fill(
        self, df: DataFrame, fill_values: DataFrame, output_column: str
    ) -> DataFrame:
        return (
            look_up(df, fill_values, self.keys, "left")
            .withColumn(output_column, coalesce(self.column, "_fill"))
            .drop("_fill")
        )

    def by_mean(self, df: DataFrame, output_column: str) -> DataFrame:
        mean = expr("sum(CAST(_fill AS double) * weight) / sum(weight) AS _fill")
        return self._fill(df, self.counts.groupBy(*self.keys).agg(mean), output_column)

    def by_median(self, df: DataFrame, output_column: str) -> DataFrame:
        return self._fill(
            df,
            exact_quantiles(self.counts, self.keys, "_fill", {"_fill": 0.5}, "weight"),
            output_column,
        )

    def by_mode(self, df: DataFrame, output_column: str) -> DataFrame:
        """Impute with the group's most frequent value, breaking ties by the lowest value."""
        return self._fill(
            df,
            first_per_key(self.counts, self.keys, [desc("weight"), "_fill"]).drop(
                "weight"
            ),
            output_column,
        )

    def by_draw(
        self, df: DataFrame, output_column: str, row_id: str, seed: int
    ) -> DataFrame:
        """Impute by frequency-weighted sampling of observed values, deterministic for a given seed and row ID.

        Each distinct value covers a range of the indices 0 .. n - 1, and each row hashes to one index. Splitting the
        indices into as many buckets as there are distinct values turns the range lookup into an equi-join with two
        candidates per row on average.
        """
        ranges = running_totals(
            self.counts,
            self.keys,
            ["_fill"],
            {"_end": col("weight"), "_values": lit(1)},
        )
        ranges = ranges.withColumn(
            "_width", expr("(_end_total + _values_total - 1) DIV _values_total")
        )
        buckets = ranges.selectExpr(
            *[f"{key} AS _holder_{key}" for key in self.keys],
            "_fill",
            "_end - weight AS _start",
            "_end",
            "explode(sequence((_end - weight) DIV _width, (_end - 1) DIV _width)) AS _cell",
        )
        sample_index = pmod(xxhash64(lit(seed), lit(self.column), row_id), "_end_total")
        join_conditions = [col(key) == col(f"_holder_{key}") for key in self.keys]
        join_conditions.append(
            expr("_ticket DIV _width = _cell AND _ticket >= _start AND _ticket < _end")
        )
        return (
            look_up(
                df,
                ranges.filter("_values = 1").select(*self.keys, "_end_total", "_width"),
                self.keys,
                "left",
            )
            .withColumn("_ticket", sample_index)
            .join(buckets, join_conditions, "left")
            .select(*df.columns, coalesce(self.column, "_fill").alias(output_column))
        )


def normalise_spelling_variants(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Replace spellings that differ only in case, spacing or punctuation with the group's most frequent variant.

    ``<column>_changed`` flags the rows whose value was replaced.
    """
    spellings = materialize(
        value_counts(df, keys, column).withColumn(
            "_word", regexp_replace(lower(column), r"[^\p{L}\p{N}]", "")
        )
    )
    canonical = first_per_key(spellings, [*keys, "_word"], [desc("weight"), column])
    corrections = (
        spellings.join(
            canonical.select(*keys, "_word", col(column).alias("_usual")),
            [*keys, "_word"],
        )
        .filter(col(column) != col("_usual"))
        .select(*keys, column, "_usual")
    )
    return (
        df.join(materialize(corrections), [*keys, column], "left")
        .withColumn(column, coalesce("_usual", column))
        .select(*df.columns, isnotnull("_usual").alias(f"{column}_changed"))
    )
