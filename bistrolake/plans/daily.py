"""Daily master table: one row per venue and service day, with sales and potential demand drivers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    date_sub,
    expr,
    lead,
    size,
    sort_array,
    stddev_samp,
    trunc,
)

from bistrolake import settings
from bistrolake.errors import InvalidInputError
from bistrolake.functions.dates import in_date_range
from bistrolake.operators.checks import require_unique
from bistrolake.operators.quantiles import quantile_of_sorted, distributed_quantiles
from bistrolake.operators.series import Series
from bistrolake.operators.skew import split_hot_groups
from bistrolake.plans.local_calendar import (
    EXCLUDED_CATEGORIES,
    EXCLUDED_PROXIMITIES,
    NO_EVENT,
    NO_HOLIDAY,
    EventExclusions,
    event_days,
    holidays,
    filter_relevant_events,
)
from bistrolake.plans.reservations import aggregate_booking_outcomes, clean_reservations
from bistrolake.plans.weather import WEATHER_MEASURES, clean_weather
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY, VENUE_DAY_KEY
from bistrolake.session import run_in_parallel
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake

DAILY_MASTER = "gold/daily_master"
SERVICE_DAYS = Series(VENUE_KEY, ["service_date"])
BOOKING_MEASURES = [
    "bookings_total",
    "guests_completed",
    "no_show_rate",
    "cancellation_rate",
]
CONTEXT_TABLES = ("local_calendar", "reservations", "weather_days")
BUCKET_STEPS = {
    "week": "7 days",
    "month": "1 month",
    "quarter": "3 months",
    "year": "1 year",
}


def _with_service_date(tickets: DataFrame) -> DataFrame:
    return tickets.withColumnRenamed("ticket_date", "service_date")


def service_days(tickets: DataFrame) -> DataFrame:
    """Return the days on which each venue issued at least one ticket."""
    return _with_service_date(tickets).select(*VENUE_DAY_KEY).distinct()


def daily_revenue(tickets: DataFrame) -> DataFrame:
    """Sum ticket totals per venue and service day."""
    return (
        _with_service_date(tickets)
        .groupBy(*VENUE_DAY_KEY)
        .agg(F.sum("document_total").alias("revenue"))
    )


def ticket_statistics(
    tickets: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute revenue, distinct document count, ticket amount statistics and any ``extra_aggs`` per group.

    ``ticket_mean`` is per input row and ``ticket_avg`` is per distinct document. Groups known to fit in one task are
    aggregated in a single shuffle. Skewed groups use a distributed distinct count and median.
    """
    common_aggs = [
        F.sum("document_total").alias("revenue"),
        avg("document_total").alias("ticket_mean"),
        stddev_samp("document_total").alias("ticket_std"),
        *extra_aggs,
    ]
    non_skewed, skewed = split_hot_groups(tickets, keys)
    stats = (
        non_skewed.groupBy(*keys)
        .agg(
            size(collect_set("document_id")).cast("bigint").alias("ticket_count"),
            sort_array(collect_list("document_total")).alias("amounts"),
            *common_aggs,
        )
        .withColumn("ticket_median", quantile_of_sorted("amounts", 0.5))
        .drop("amounts")
    )
    if skewed is not None:
        skewed_stats = skewed.groupBy(*keys).agg(
            count_distinct("document_id").alias("ticket_count"), *common_aggs
        )
        medians = distributed_quantiles(
            skewed, keys, "document_total", {"ticket_median": 0.5}
        )
        stats = stats.unionByName(skewed_stats.join(medians, keys))
    leading_cols = [*keys, "revenue", "ticket_count", "ticket_mean", "ticket_median"]
    return stats.selectExpr(
        *dict.fromkeys(leading_cols + stats.columns),
        "revenue / ticket_count AS ticket_avg",
    )


def aggregate_daily_sales(tickets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ticket statistics per venue and service day."""
    return ticket_statistics(_with_service_date(tickets), VENUE_DAY_KEY, *extra_aggs)


def with_weekday(
    days: DataFrame, weekend: tuple[int, ...] = settings.TRADING_WEEKEND
) -> DataFrame:
    """Add ``weekday`` (Monday = 0) and ``is_weekend``, by default a restaurant's peak days, Friday and Saturday."""
    weekday = F.weekday("service_date")
    return days.withColumns({"weekday": weekday, "is_weekend": weekday.isin(*weekend)})


def with_holidays(days: DataFrame, holiday_days: DataFrame) -> DataFrame:
    """Add a holiday flag and the holiday name."""
    lookup = holiday_days.selectExpr(
        *VENUE_KEY, "holiday_date AS service_date", "true AS is_holiday", "holiday_name"
    )
    return days.join(lookup, VENUE_DAY_KEY, "left").fillna(
        {"is_holiday": False, "holiday_name": NO_HOLIDAY}
    )


def with_events(days: DataFrame, events: DataFrame) -> DataFrame:
    """Add an event flag and the intensity of the day's dominant event."""
    lookup = event_days(events).selectExpr(
        *VENUE_KEY,
        "event_date AS service_date",
        "true AS has_event",
        "event_intensity",
        "event_level",
    )
    no_event_defaults = {
        "has_event": False,
        "event_intensity": 0,
        "event_level": NO_EVENT,
    }
    return days.join(lookup, VENUE_DAY_KEY, "left").fillna(no_event_defaults)


def with_bookings(days: DataFrame, silver_reservations: DataFrame) -> DataFrame:
    """Add booking outcome measures, defaulting to zero on days without bookings."""
    outcomes = aggregate_booking_outcomes(silver_reservations)
    lookup = outcomes.selectExpr(
        *VENUE_KEY, "reservation_date AS service_date", *BOOKING_MEASURES
    )
    return days.join(lookup, VENUE_DAY_KEY, "left").fillna(0, BOOKING_MEASURES)


def with_weather(days: DataFrame, weather: DataFrame) -> DataFrame:
    """Add daily weather measures, leaving missing values null."""
    return days.join(
        weather.selectExpr(
            *VENUE_KEY, "weather_date AS service_date", *WEATHER_MEASURES
        ),
        VENUE_DAY_KEY,
        "left",
    )


def with_daily_context(
    days: DataFrame,
    tables: Tables,
    sources: tuple[str, ...] = CONTEXT_TABLES,
    exclusions: EventExclusions = EventExclusions(),
) -> DataFrame:
    """Enrich each day with its weekday and lookups from the tables named in ``sources``.

    Each lookup is first reduced to one row per venue and day, so the joins preserve the row count. All joins
    reuse the existing partitioning of ``days``.
    """
    days = with_weekday(days)
    if "local_calendar" in sources:
        calendar = tables["local_calendar"]
        days = with_events(
            with_holidays(days, holidays(calendar)),
            filter_relevant_events(calendar, exclusions),
        )
    if "reservations" in sources:
        days = with_bookings(days, clean_reservations(tables["reservations"]))
    if "weather_days" in sources:
        days = with_weather(days, clean_weather(tables["weather_days"]))
    return days


def build_daily_revenue(
    tables: Tables, sources: tuple[str, ...] = CONTEXT_TABLES
) -> DataFrame:
    """Build the daily master with revenue as its only ticket measure, which is much cheaper to compute."""
    return with_daily_context(daily_revenue(tables["tickets"]), tables, sources)


def write_daily_master(
    lake: Lake, days: DataFrame, name: str = DAILY_MASTER
) -> DataFrame:
    """Write the Gold table partitioned by month and sorted by venue and day; check key uniqueness and report nulls."""
    partitioned = (
        days.withColumn("service_month", trunc("service_date", "month"))
        .hint("rebalance", "service_month")
        .sortWithinPartitions("service_month", *VENUE_DAY_KEY)
    )
    gold = lake.write(name, partitioned, partition_by=["service_month"]).drop(
        "service_month"
    )
    null_names_sql = ", ".join(
        f"IF({column} IS NULL, '{column}', NULL)" for column in gold.columns
    )
    days_with_nulls = gold.selectExpr(
        *VENUE_DAY_KEY, f"concat_ws(',', {null_names_sql}) AS null_columns"
    ).filter("null_columns <> ''")
    run_in_parallel(
        lake.spark,
        [
            lambda: require_unique(gold, VENUE_DAY_KEY, name),
            lambda: lake.write("reports/days_with_nulls", days_with_nulls),
        ],
    )
    return gold


def read_daily_master(
    lake: Lake,
    venue_id: int | None = None,
    first: date | None = None,
    last: date | None = None,
    name: str = DAILY_MASTER,
) -> DataFrame:
    """Read the Gold table for an inclusive date range, pruning month partitions outside it."""
    partition_filter = in_date_range(
        "service_month", first and first.replace(day=1), last
    )
    days = (
        lake.read(name)
        .filter(partition_filter & in_date_range("service_date", first, last))
        .drop("service_month")
    )
    return days if venue_id is None else days.filter(col("venue_id") == venue_id)


def fill_calendar(
    df: DataFrame, bucket: str, step: str, measures: list[str]
) -> DataFrame:
    """Fill gaps in each venue's time series with rows that have null measures and ``is_open`` set to false."""
    next_bucket = lead(bucket).over(Series(VENUE_KEY, [bucket]).window)
    return (
        df.withColumn("until", coalesce(date_sub(next_bucket, 1), bucket))
        .selectExpr(
            *VENUE_KEY,
            *measures,
            f"posexplode(sequence({bucket}, until, interval {step})) AS (gap, {bucket})",
        )
        .withColumn("is_open", expr("gap = 0"))
        .selectExpr(
            *VENUE_KEY,
            bucket,
            "is_open",
            *[f"IF(is_open, {name}, NULL) AS {name}" for name in measures],
        )
    )


@job
def gold_daily_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded_categories: Sequence[str] = EXCLUDED_CATEGORIES,
    excluded_titles: Sequence[str] = (),
    excluded_proximities: Sequence[str] = EXCLUDED_PROXIMITIES,
) -> DataFrame:
    """Build, write and validate daily sales enriched with holidays, events, bookings and weather."""
    tables = Tables(spark, data_dir)
    sales = aggregate_daily_sales(tables["tickets"]).drop("ticket_std", "ticket_avg")
    exclusions = EventExclusions(
        excluded_categories, excluded_titles, excluded_proximities
    )
    return write_daily_master(
        Lake(spark, output_dir),
        with_daily_context(sales, tables, exclusions=exclusions),
    )


@job
def revenue_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar day, including closed days, with a centred moving average over seven open days."""
    days = aggregate_daily_sales(Tables(spark, data_dir)["tickets"])
    smoothed = days.withColumn(
        "centered_mean_7", SERVICE_DAYS.centered_mean("revenue", 7)
    )
    return (
        fill_calendar(
            smoothed,
            "service_date",
            "1 day",
            ["revenue", "ticket_count", "ticket_mean", "centered_mean_7"],
        )
        .fillna(0, ["revenue", "ticket_count"])
        .withColumnRenamed("service_date", "calendar_date")
    )


@job
def revenue_history(
    spark: SparkSession,
    data_dir: str,
    bucket: str = "week",
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Aggregate revenue and ticket statistics in a date range by week, month, quarter or year, including empty buckets."""
    if bucket not in BUCKET_STEPS:
        raise InvalidInputError(f"the bucket must be one of {list(BUCKET_STEPS)}")
    tickets = Tables(spark, data_dir)["tickets"].filter(
        in_date_range("ticket_date", first, last)
    )
    bucketed = tickets.withColumn("bucket_start", trunc("ticket_date", bucket))
    stats = ticket_statistics(bucketed, [*VENUE_KEY, "bucket_start"])
    measures = ["revenue", "ticket_count", "ticket_mean", "ticket_median"]
    return fill_calendar(stats, "bucket_start", BUCKET_STEPS[bucket], measures).fillna(
        0, ["revenue", "ticket_count"]
    )
