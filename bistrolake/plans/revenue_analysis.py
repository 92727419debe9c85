"""Daily revenue driver analysis per venue: group comparisons, correlations and an interpretable regression."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_format,
    expr,
    median,
    percentile,
    stddev_samp,
)

from bistrolake.functions.numeric import bucketize, cents
from bistrolake.operators.association import best_transform, correlation_matrix
from bistrolake.operators.design import with_interactions
from bistrolake.operators.least_squares import (
    cross_validated_r2,
    ols_summary,
    stepwise_selection,
)
from bistrolake.operators.reshape import melt
from bistrolake.operators.splits import consecutive_blocks
from bistrolake.plans.daily import (
    SERVICE_DAYS,
    aggregate_daily_sales,
    build_daily_revenue,
    with_daily_context,
)
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY
from bistrolake.sources.tables import Tables
from bistrolake.storage.scratch import materialize

# Inclusive upper bounds of the rain bands, in millimetres.
RAIN_BANDS = {"none": 0, "light": 1, "moderate": 5}
COLLINEARITY_THRESHOLD = 0.75
CORRELATION_COLUMNS = [
    "revenue",
    "ticket_count",
    "guests_completed",
    "event_intensity",
    "temperature_max",
    "temperature_mean",
    "precipitation_mm",
]
TRANSFORM_COLUMNS = [
    "guests_completed",
    "temperature_mean",
    "precipitation_mm",
    "wind_speed_max",
]
INTERACTIONS = {"weekend_rain": ("is_weekend", "precipitation_mm")}
MAIN_EFFECTS = (
    "is_weekend",
    "is_holiday",
    "event_intensity",
    "temperature_mean",
    "precipitation_mm",
)
REGRESSION_TERMS = (*MAIN_EFFECTS, *INTERACTIONS)
MIN_REGRESSION_DAYS = 30


def _load_regression_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        build_daily_revenue(Tables(spark, data_dir), ("local_calendar", "weather_days"))
        .dropna(subset=["temperature_mean", "precipitation_mm"])
        .transform(with_interactions, INTERACTIONS)
    )


@job
def revenue_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each venue's daily revenue across weekdays, months, event levels, rain and temperature."""
    quartiles = percentile("temperature_mean", [0.25, 0.5, 0.75]).over(
        Window.partitionBy(*VENUE_KEY)
    )
    factors = {
        "weekday": col("weekday").cast("string"),
        "month": date_format("service_date", "yyyy-MM"),
        "event": col("event_level"),
        "rain": bucketize(col("precipitation_mm"), RAIN_BANDS, "heavy"),
        "temperature": bucketize(
            col("temperature_mean"),
            {f"q{n + 1}": col("quartiles")[n] for n in range(3)},
            "q4",
        ),
    }
    return (
        build_daily_revenue(Tables(spark, data_dir), ("local_calendar", "weather_days"))
        .withColumn("quartiles", quartiles)
        .select(*VENUE_KEY, "revenue", melt(factors, "factor", "bucket"))
        .filter("bucket IS NOT NULL")
        .groupBy(*VENUE_KEY, "factor", "bucket")
        .agg(
            count("*").alias("day_count"),
            avg("revenue").alias("mean_revenue"),
            median("revenue").alias("median_revenue"),
            stddev_samp("revenue").alias("std_revenue"),
        )
        .withColumn("std_error", expr("std_revenue / sqrt(day_count)"))
    )


@job
def holiday_weekday_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean revenue with and without holidays and events, controlling for weekday."""
    conditions = {
        "holiday": "is_holiday",
        "non_holiday": "NOT is_holiday",
        "event": "has_event",
        "non_event": "NOT has_event",
    }
    aggregations = [
        expr(agg_sql)
        for name, condition in conditions.items()
        for agg_sql in (
            f"count_if({condition}) AS {name}_days",
            f"avg(IF({condition}, revenue, NULL)) AS {name}_mean",
        )
    ]
    return (
        build_daily_revenue(Tables(spark, data_dir), ("local_calendar",))
        .groupBy(*VENUE_KEY, "weekday")
        .agg(*aggregations)
    )


@job
def daily_correlation_matrix(
    spark: SparkSession, data_dir: str, collinear_above: float = COLLINEARITY_THRESHOLD
) -> DataFrame:
    """Compute each venue's correlation matrix of revenue and its candidate drivers, and flag collinear pairs."""
    tables = Tables(spark, data_dir)
    daily_df = with_daily_context(
        aggregate_daily_sales(tables["tickets"]), tables
    ).withColumn("revenue", cents("revenue") / 100)
    return (
        correlation_matrix(daily_df, VENUE_KEY, CORRELATION_COLUMNS)
        .withColumnRenamed("row_count", "day_count")
        .withColumn(
            "is_collinear", (F.abs("pearson") > collinear_above).eqNullSafe(True)
        )
    )


@job
def revenue_best_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the transformation of each predictor with the strongest linear relationship to a venue's revenue."""
    daily_df = build_daily_revenue(
        Tables(spark, data_dir), ("reservations", "weather_days")
    )
    return best_transform(
        daily_df, VENUE_KEY, TRANSFORM_COLUMNS, "revenue"
    ).withColumnRenamed("row_count", "day_count")


@job
def revenue_ols_summary(
    spark: SparkSession, data_dir: str, with_tests: bool = False
) -> DataFrame:
    """Regress each venue's revenue on calendar and weather features, with each term's significance and contribution.

    ``with_tests`` adds each term's p-value and the model's AIC and BIC.
    """
    summary = ols_summary(
        _load_regression_data(spark, data_dir),
        VENUE_KEY,
        "revenue",
        REGRESSION_TERMS,
        MIN_REGRESSION_DAYS,
    )
    summary = summary.withColumnRenamed("row_count", "day_count")
    return summary if with_tests else summary.drop("p_value", "aic", "bic")


@job
def revenue_stepwise_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stepwise feature selection for each venue's revenue regression."""
    daily_df = _load_regression_data(spark, data_dir)
    return stepwise_selection(
        daily_df, VENUE_KEY, "revenue", REGRESSION_TERMS, MIN_REGRESSION_DAYS
    )


@job
def revenue_kfold_scores(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Score each venue's revenue regression with k-fold cross-validation over contiguous blocks of days."""
    daily_df = _load_regression_data(spark, data_dir).withColumn(
        "fold", consecutive_blocks(SERVICE_DAYS, folds)
    )
    daily_df = materialize(
        daily_df.select(
            *VENUE_KEY, "fold", "service_date", "revenue", *REGRESSION_TERMS
        )
    )
    fold_summary = daily_df.groupBy(*VENUE_KEY, "fold").agg(
        count("*").alias("day_count"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
    )
    scores = cross_validated_r2(
        daily_df, VENUE_KEY, "fold", "revenue", REGRESSION_TERMS, MIN_REGRESSION_DAYS
    )
    return fold_summary.join(scores, [*VENUE_KEY, "fold"])
