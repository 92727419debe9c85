"""Sales report periods and their demand drivers, calendar features and gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    struct,
    weekofyear,
)

from bistrolake.functions.dates import (
    cyclical_encoding,
    days_spanned,
    explode_date_range,
)
from bistrolake.operators.series import Series
from bistrolake.plans.daily import service_days, with_daily_context
from bistrolake.plans.local_calendar import (
    explode_event_dates,
    holidays,
    filter_relevant_events,
)
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY, VENUE_DAY_KEY, VENUE_PERIOD_KEY
from bistrolake.sources.tables import Tables

DAYS_PER_WEEK = 7
VENUE_WEEK_KEY = ["venue_id", "report_start"]

# Aggregate expressions that roll up daily master columns to a period.
PERIOD_AGGREGATIONS = {
    "covered_days": "count(weekday)",
    "main_month": "mode(IF(weekday IS NULL, NULL, month(service_date)), true)",
    "weekend_days": "count_if(is_weekend)",
    "holiday_days": "count_if(is_holiday)",
    "event_days": "count_if(has_event)",
    "event_intensity": "sum(event_intensity)",
    "guests_completed": "sum(guests_completed)",
    "precipitation_mm": "sum(precipitation_mm)",
    "sunshine_duration_h": "sum(sunshine_duration_h)",
    "temperature_mean": "avg(temperature_mean)",
    "no_show_rate": "avg(no_show_rate)",
    "cancellation_rate": "avg(cancellation_rate)",
    "wind_speed_max": "max(wind_speed_max)",
}


def get_report_periods(sales: DataFrame) -> DataFrame:
    """Return each venue's distinct report periods, excluding those with null or reversed dates."""
    return (
        sales.filter("report_start <= report_end").select(*VENUE_PERIOD_KEY).distinct()
    )


def filter_full_weeks(sales: DataFrame) -> DataFrame:
    """Keep rows whose report period spans exactly seven days."""
    return sales.filter(datediff("report_end", "report_start") == DAYS_PER_WEEK - 1)


def aggregate_by_period(
    periods: DataFrame,
    days: DataFrame,
    drivers: tuple[str, ...] = tuple(PERIOD_AGGREGATIONS),
) -> DataFrame:
    """Aggregate the service days within each period; periods may overlap and share days."""
    return (
        periods.withColumn(
            "service_date", explode_date_range("report_start", "report_end")
        )
        .join(days, VENUE_DAY_KEY, "left")
        .groupBy(*VENUE_PERIOD_KEY)
        .agg(*[expr(PERIOD_AGGREGATIONS[name]).alias(name) for name in drivers])
        .select(
            *VENUE_PERIOD_KEY,
            days_spanned("report_start", "report_end").alias("period_days"),
            *drivers,
        )
    )


def assign_periods(dates: DataFrame, date_col: str, periods: DataFrame) -> DataFrame:
    """Assign each date to its venue's earliest period containing it, or to a week extrapolated from the last report."""
    period_lookup = (
        periods.withColumn(date_col, explode_date_range("report_start", "report_end"))
        .groupBy(*VENUE_KEY, date_col)
        .agg(F.min(struct("report_start", "report_end")).alias("known"))
    )
    last_report_ends = periods.groupBy(*VENUE_KEY).agg(
        F.max("report_end").alias("last_end")
    )
    future_start_sql = f"IF({date_col} > last_end, date_sub({date_col}, (datediff({date_col}, last_end) - 1) % {DAYS_PER_WEEK}), NULL)"
    return (
        dates.join(period_lookup, [*VENUE_KEY, date_col], "left")
        .join(last_report_ends, VENUE_KEY, "left")
        .withColumn("future_start", expr(future_start_sql))
        .selectExpr(
            *dates.columns,
            "coalesce(known.report_start, future_start) AS period_start",
            f"coalesce(known.report_end, date_add(future_start, {DAYS_PER_WEEK - 1})) AS period_end",
            "CASE WHEN known IS NOT NULL THEN 'known' WHEN future_start IS NOT NULL THEN 'future' ELSE 'none' END"
            " AS period_kind",
        )
    )


def build_weekly_calendar_context(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build holiday, event and seasonality features for each full sales week."""
    daily_events = (
        explode_event_dates(filter_relevant_events(calendar))
        .groupBy(*VENUE_KEY, col("event_date").alias("day"))
        .agg(
            count("*").alias("events"),
            expr("count_if(event_date = start_date) AS beginning"),
            avg("intensity").alias("mean_intensity"),
            F.max("intensity").alias("max_intensity"),
        )
    )
    week_sin, week_cos = cyclical_encoding(col("iso_week"), 52)
    return (
        get_report_periods(filter_full_weeks(sales))
        .withColumn("day", explode_date_range("report_start", "report_end"))
        .join(
            holidays(calendar).withColumnRenamed("holiday_date", "day"),
            [*VENUE_KEY, "day"],
            "left",
        )
        .join(daily_events, [*VENUE_KEY, "day"], "left")
        .fillna(0, ["events", "beginning", "mean_intensity", "max_intensity"])
        .groupBy(*VENUE_WEEK_KEY)
        .agg(
            count("holiday_name").alias("holiday_days"),
            expr("count_if(events > 0) AS event_days"),
            # Count each event overlapping the week once: it is either active on the first day or starts later.
            expr("sum(IF(day = report_start, events, beginning)) AS distinct_events"),
            avg("events").alias("event_count_mean"),
            F.max("events").alias("event_count_max"),
            expr(
                "coalesce(avg(IF(events > 0, mean_intensity, NULL)), 0) AS intensity_mean"
            ),
            F.max("max_intensity").alias("intensity_max"),
        )
        .withColumn("iso_week", weekofyear("report_start"))
        .withColumns(
            {"week_sin": F.round(week_sin, 9), "week_cos": F.round(week_cos, 9)}
        )
    )


@job
def period_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up holidays, events, weather and bookings from service days to sales periods."""
    tables = Tables(spark, data_dir)
    return aggregate_by_period(
        get_report_periods(tables["article_sales"]),
        with_daily_context(service_days(tables["tickets"]), tables),
    )


@job
def sales_period_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reservation date to its sales week, including future weeks."""
    tables = Tables(spark, data_dir)
    reservation_dates = (
        tables["reservations"]
        .select(*VENUE_KEY, "reservation_date")
        .dropna()
        .distinct()
    )
    return assign_periods(
        reservation_dates,
        "reservation_date",
        get_report_periods(tables["article_sales"]),
    )


@job
def weekly_known_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar features that are available before each sales week starts."""
    tables = Tables(spark, data_dir)
    return build_weekly_calendar_context(
        tables["article_sales"], tables["local_calendar"]
    )


@job
def report_period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each venue's report periods chronologically, with their totals and any gap since the previous period."""
    report_series = Series(VENUE_KEY, ["report_start", "report_end"])
    measures = ["row_count", "article_count", "units", "amount"]
    return (
        Tables(spark, data_dir)["article_sales"]
        .dropna(subset=["report_start", "report_end"])
        .groupBy(*VENUE_PERIOD_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("article_code").alias("article_count"),
            F.sum("units").alias("units"),
            F.sum("amount").alias("amount"),
        )
        .withColumns(
            {
                "period_index": report_series.position(),
                "previous_end": report_series.lag("report_end", 1),
            }
        )
        .withColumn(
            "gap_days", expr("greatest(datediff(report_start, previous_end) - 1, 0)")
        )
        .selectExpr(
            *VENUE_PERIOD_KEY,
            "period_index",
            "datediff(report_end, report_start) + 1 AS period_days",
            *measures,
            "gap_days",
            "IF(gap_days > 0, date_add(previous_end, 1), NULL) AS gap_from",
            "IF(gap_days > 0, date_sub(report_start, 1), NULL) AS gap_to",
        )
    )
