"""Data quality reports on the Bronze tables, to be reviewed before building downstream tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, lit

from bistrolake.functions.dates import explode_date_range
from bistrolake.operators.outliers import OutlierRule
from bistrolake.operators.profiling import (
    audit_table,
    column_profile,
    describe,
    frequencies,
    null_correlations,
)
from bistrolake.operators.reshape import melt, create_literal_df, union_all
from bistrolake.plans.periods import get_report_periods
from bistrolake.plans.tickets import QUANTILE_LEVELS
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake

# Date column of each Bronze table.
DATE_COLUMN_BY_TABLE = {
    "tickets": "ticket_date",
    "article_sales": "report_start",
    "reservations": "reservation_date",
    "weather_days": "weather_date",
    "local_calendar": "start_date",
}
LOAD_ID_COLUMNS = ("row_id", "entry_id")
RESERVATION_CATEGORIES = [
    "status",
    "shift",
    "origin",
    "referrer",
    "reservation_type",
    "dining_zone",
]

# Source table of each measure.
SUMMARY_MEASURES = {
    "document_total": "tickets",
    "units": "article_sales",
    "amount": "article_sales",
    "people": "reservations",
}
OUTLIER_MEASURES = {
    "document_total": "tickets",
    "people": "reservations",
    "temperature_max": "weather_days",
    "precipitation_mm": "weather_days",
}


def _measure_values(tables: Tables, measures: dict[str, str]) -> DataFrame:
    return union_all(
        tables[table].selectExpr(
            *VENUE_KEY, f"'{name}' AS measure", f"double({name}) AS value"
        )
        for name, table in measures.items()
    )


@job
def bronze_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, exact duplicates, highest null rate and date range of each Bronze table per venue."""
    tables = Tables(spark, data_dir)
    return union_all(
        audit_table(tables[name].drop(*LOAD_ID_COLUMNS), VENUE_KEY, date_col).select(
            lit(name).alias("table_name"), "*"
        )
        for name, date_col in DATE_COLUMN_BY_TABLE.items()
    )


@job
def source_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether weather, reservations and sales reports cover all of each venue's service days."""
    tables = Tables(spark, data_dir)
    dated_sources = ("weather_days", "reservations")
    days_by_source = {
        name: tables[name].selectExpr(
            *VENUE_KEY, f"{DATE_COLUMN_BY_TABLE[name]} AS day"
        )
        for name in dated_sources
    }
    days_by_source["article_sales"] = get_report_periods(
        tables["article_sales"]
    ).select(*VENUE_KEY, explode_date_range("report_start", "report_end").alias("day"))
    sources = list(days_by_source)
    days_by_source["tickets"] = tables["tickets"].selectExpr(
        *VENUE_KEY, "ticket_date AS day"
    )
    coverage_template = """struct(
        min(IF({0}, day, NULL)) AS first_covered,
        max(IF({0}, day, NULL)) AS last_covered,
        count_if(tickets) AS service_days,
        count_if(tickets AND NOT {0}) AS uncovered_days,
        min(IF(tickets AND NOT {0}, day, NULL)) AS first_uncovered,
        max(IF(tickets AND NOT {0}, day, NULL)) AS last_uncovered) AS {0}"""
    return (
        union_all(
            df.withColumn("source", lit(index))
            for index, df in enumerate(days_by_source.values())
        )
        .groupBy(*VENUE_KEY, "day")
        .agg(
            *[
                bool_or(col("source") == index).alias(name)
                for index, name in enumerate(days_by_source)
            ]
        )
        .groupBy(*VENUE_KEY)
        .agg(*[expr(coverage_template.format(name)) for name in sources])
        .select(
            *VENUE_KEY,
            melt({name: col(name) for name in sources}, "source_name", "coverage"),
        )
        .select(*VENUE_KEY, "source_name", "coverage.*")
        .filter("service_days > 0")
    )


@job
def reservation_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each reservations column per venue, and flag candidates to drop."""
    reservations = Tables(spark, data_dir)["reservations"]
    return column_profile(
        reservations, VENUE_KEY, reservations.drop("row_id", *VENUE_KEY).columns
    )


@job
def missing_pattern_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations columns whose nulls are correlated, which suggests a common cause."""
    return null_correlations(Tables(spark, data_dir)["reservations"])


@job
def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for the categorical reservations columns; rare values may be misspellings."""
    return frequencies(
        Tables(spark, data_dir)["reservations"], VENUE_KEY, RESERVATION_CATEGORIES
    )


@job
def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact percentiles for the main measures across all venues."""
    measures = create_literal_df(
        spark, [{"measure": name} for name in SUMMARY_MEASURES], "measure string"
    )
    stats = describe(
        _measure_values(Tables(spark, data_dir), SUMMARY_MEASURES),
        ["measure"],
        "value",
        QUANTILE_LEVELS,
    )
    return measures.join(stats, "measure", "left").fillna(0, "value_count")


@job
def robust_outlier_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    set_null: bool = False,
) -> DataFrame:
    """Count outliers per venue and measure.

    If ``output_dir`` is given, also write all values to ``reports/screened_values`` with outliers flagged.
    If ``set_null`` is true, outliers in that output are replaced with null.
    """
    values = _measure_values(Tables(spark, data_dir), OUTLIER_MEASURES)
    rule = OutlierRule(values, [*VENUE_KEY, "measure"], "value")
    if output_dir:
        Lake(spark, output_dir).write(
            "reports/screened_values", rule.mark(values, set_null)
        )
    return rule.audit()
