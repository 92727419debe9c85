"""Conservative outlier detection that requires two independent tests to agree."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr, skewness, stddev_samp

from bistrolake.operators.quantiles import exact_quantiles, value_counts
from bistrolake.storage.scratch import materialize

MIN_VALUES = 3
MOSTLY_ZERO_PCT = 60
IQR_MULTIPLIER = 3
Z_LIMIT = 3
MAD_LIMIT = 8
# The median absolute deviation (MAD) of a standard normal distribution, and the fallback scale for a MAD of zero.
NORMAL_MAD = 0.6744897502
FLAT_SCALE = 0.01

_RULE = f"""CASE
    WHEN 100 * zeros > {MOSTLY_ZERO_PCT} * value_count THEN 'skipped'
    WHEN abs(coalesce(skew, 0) * sqrt(value_count * (value_count - 1D)) / (value_count - 2)) < 1 THEN 'z'
    ELSE 'mad' END"""

_IS_OUTLIER = f"""greatest(q1 - {{0}}, {{0}} - q3) > {IQR_MULTIPLIER} * (q3 - q1) + 1e-9 AND CASE rule_used
    WHEN 'z' THEN abs({{0}} - mean) > {Z_LIMIT} * deviation
    WHEN 'mad' THEN abs({{0}} - median) > {MAD_LIMIT} * IF(mad = 0, {FLAT_SCALE}D, mad / {NORMAL_MAD}D)
    ELSE false END"""


class OutlierRule:
    """Outlier thresholds fitted to each group of ``df`` with at least three non-null values.

    An outlier lies outside the outer IQR fences and also fails a z-score test (symmetric groups) or a MAD test
    (skewed groups). Zero-inflated groups, such as rainfall, are skipped because every non-zero value would be flagged.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], value: str):
        self.keys, self.value = list(keys), value
        self.counts = materialize(value_counts(df, keys, value))
        moments_df = (
            df.groupBy(*keys)
            .agg(
                count(value).alias("value_count"),
                count_if(col(value) == 0).alias("zeros"),
                avg(value).alias("mean"),
                stddev_samp(value).alias("deviation"),
                skewness(value).alias("skew"),
            )
            .filter(f"value_count >= {MIN_VALUES}")
            .withColumn("rule_used", expr(_RULE))
        )
        levels = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p999": 0.999}
        stats_df = materialize(
            moments_df.join(
                exact_quantiles(self.counts, keys, value, levels, "weight"), self.keys
            )
        )
        deviations_df = self.counts.join(stats_df, self.keys).withColumn(
            "distance", expr(f"abs({value} - median)")
        )
        mad_df = exact_quantiles(
            deviations_df, keys, "distance", {"mad": 0.5}, "weight"
        )
        self.limits = materialize(stats_df.join(mad_df, self.keys))

    def audit(self) -> DataFrame:
        """Count outliers per group and, for groups that have any, the values above the 99.9th percentile."""
        return (
            self.counts.join(self.limits, self.keys)
            .groupBy(*self.keys, "value_count", "rule_used", "p999")
            .agg(
                expr(
                    f"sum(IF({_IS_OUTLIER.format(self.value)}, weight, 0)) AS outlier_count"
                ),
                expr(f"sum(IF({self.value} > p999, weight, 0)) AS above"),
            )
            .selectExpr(
                *self.keys,
                "value_count",
                "rule_used",
                "outlier_count",
                "IF(outlier_count > 0, p999, NULL) AS flag_threshold",
                "IF(outlier_count > 0, above, 0) AS flagged_count",
            )
        )

    def mark(self, df: DataFrame, set_null: bool = False) -> DataFrame:
        """Add an ``is_outlier`` flag and, if ``set_null`` is true, replace outlier values with null."""
        limits_df = self.limits.select(
            *self.keys, "rule_used", "q1", "q3", "mean", "deviation", "median", "mad"
        )
        flagged_df = df.join(limits_df, self.keys, "left").selectExpr(
            *df.columns, f"({_IS_OUTLIER.format(self.value)}) IS TRUE AS is_outlier"
        )
        return (
            flagged_df.withColumn(
                self.value, expr(f"IF(is_outlier, NULL, {self.value})")
            )
            if set_null
            else flagged_df
        )
