"""Holidays and nearby events."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from bistrolake.functions.dates import explode_date_range
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY
from bistrolake.sources.csv_files import parse_calendar_entries
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

EVENT_DAY_KEY = ["venue_id", "event_date"]

# Televised sport and distant events do not affect restaurant demand.
EXCLUDED_CATEGORIES = ("evento_deportivo_tv",)
EXCLUDED_PROXIMITIES = ("baja",)
# Titles of recurring local events that the screening job excludes by default.
EXCLUDED_TITLES = (
    "Feria de Rosona",
    "Feria de Lumin",
    "Mercado de Druar",
    "Noches de música de Baleda",
)

# Label for each expected intensity.
EVENT_LEVELS = {
    -2: "Impacto negativo alto",
    -1: "Impacto negativo bajo",
    0: "Ambiguo / mixto",
    1: "Intensidad baja",
    2: "Intensidad media",
    3: "Intensidad alta",
}
NO_EVENT = "Sin evento"
NO_HOLIDAY = "sin_festivo"


def holidays(calendar: DataFrame) -> DataFrame:
    """Deduplicate holidays by venue and ``holiday_date``, keeping the title with the lowest ``entry_id``."""
    return (
        calendar.filter("kind = 'holiday'")
        .groupBy(*VENUE_KEY, col("start_date").alias("holiday_date"))
        .agg(min_by("title", "entry_id").alias("holiday_name"))
    )


class EventExclusions(NamedTuple):
    """Column values that exclude an event from Silver, matched exactly and without normalisation."""

    category: Sequence[str] = EXCLUDED_CATEGORIES
    title: Sequence[str] = ()
    proximity: Sequence[str] = EXCLUDED_PROXIMITIES

    def matched(self) -> Column:
        """Return an array column with the names of the exclusion lists that match the event."""
        return array_compact(
            array(
                *[
                    when(col(name).isin(*values), name)
                    for name, values in self._asdict().items()
                ]
            )
        )


def filter_relevant_events(
    calendar: DataFrame, exclusions: EventExclusions = EventExclusions()
) -> DataFrame:
    """Return the events that match no exclusion, defaulting a null ``end_date`` to ``start_date``."""
    events = calendar.filter(
        (col("kind") == "event") & (size(exclusions.matched()) == 0)
    )
    return events.withColumn("end_date", coalesce("end_date", "start_date")).drop(
        "kind"
    )


def explode_event_dates(events: DataFrame) -> DataFrame:
    """Explode each event into one row per ``event_date`` in its date range."""
    return events.withColumn("event_date", explode_date_range("start_date", "end_date"))


def event_level(intensity_col: str) -> Column:
    """Map an intensity to its label, or to ``NO_EVENT`` if it is outside the scale."""
    labels = [
        when(col(intensity_col) == level, label)
        for level, label in EVENT_LEVELS.items()
    ]
    return coalesce(*labels, lit(NO_EVENT))


def event_days(events: DataFrame) -> DataFrame:
    """Aggregate events per venue and day, keeping the details of the event with the highest absolute intensity."""
    event_details = struct("entry_id", "title", "category", "event_intensity")
    sort_key = struct(-F.abs(col("event_intensity").cast("bigint")), "entry_id")
    return (
        explode_event_dates(events)
        .withColumn("event_intensity", coalesce("intensity", lit(0)))
        .groupBy(*EVENT_DAY_KEY)
        .agg(
            count("*").alias("event_count"),
            sort_array(collect_list(struct("entry_id", "title")))["title"].alias(
                "all_titles"
            ),
            min_by(event_details, sort_key).alias("dominant"),
        )
        .select(*EVENT_DAY_KEY, "event_count", "all_titles", "dominant.*")
        .withColumn("event_level", event_level("event_intensity"))
    )


def join_active_events(days: DataFrame, events: DataFrame) -> DataFrame:
    """Left join each (venue_id, event_date) to its active events, giving one row per event or one with null details.

    ``is_covered`` distinguishes a day with no events from a day outside the date range of the venue's event data.
    """
    coverage = events.groupBy(*VENUE_KEY).agg(
        F.min("start_date").alias("known_from"), F.max("end_date").alias("known_to")
    )
    detail_cols = [
        "entry_id",
        "title",
        "category",
        "intensity",
        "expected_impact",
        "demand_direction",
    ]
    return (
        days.join(coverage, VENUE_KEY, "left")
        .join(explode_event_dates(events), EVENT_DAY_KEY, "left")
        .selectExpr(
            *EVENT_DAY_KEY,
            "(event_date BETWEEN known_from AND known_to) IS TRUE AS is_covered",
            *detail_cols
        )
    )


@job
def bronze_calendar_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest holiday and event files with varying schemas as typed calendar entries."""
    entries = materialize(parse_calendar_entries(Tables(spark, data_dir)["text_files"]))
    Lake(spark, output_dir).write_all(
        {
            "bronze/holidays": entries.filter("kind = 'holidays'").drop(
                "kind", "end_date", "intensity"
            ),
            "bronze/events": entries.filter("kind = 'events'").drop("kind"),
        }
    )
    return entries


@job
def event_relevance_screening(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded_categories: Sequence[str] = EXCLUDED_CATEGORIES,
    excluded_titles: Sequence[str] = EXCLUDED_TITLES,
    excluded_proximities: Sequence[str] = EXCLUDED_PROXIMITIES,
) -> DataFrame:
    """Report which exclusion lists match each event, and write the events with no match to Silver."""
    exclusions = EventExclusions(
        excluded_categories, excluded_titles, excluded_proximities
    )
    calendar = Tables(spark, data_dir)["local_calendar"]
    screening_exprs = [
        "excluded_by",
        "size(excluded_by) = 0 AS is_kept",
        "(end_date < start_date) IS TRUE AS is_reversed",
    ]
    events = calendar.filter("kind = 'event'").withColumn(
        "excluded_by", exclusions.matched()
    )
    screened = events.selectExpr(
        "entry_id", *VENUE_KEY, "start_date", "title", *screening_exprs
    )
    count_exprs = [
        "count(*) AS events_before",
        "count_if(NOT is_kept) AS excluded",
        "count_if(is_kept) AS events_after",
    ]
    report = screened.groupBy(*VENUE_KEY).agg(*map(expr, count_exprs))
    relevant_events = filter_relevant_events(calendar, exclusions)
    Lake(spark, output_dir).write_all(
        {"silver/events": relevant_events, "reports/event_screening": report}
    )
    return screened


@job
def silver_event_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded_categories: Sequence[str] = EXCLUDED_CATEGORIES,
    excluded_titles: Sequence[str] = (),
    excluded_proximities: Sequence[str] = EXCLUDED_PROXIMITIES,
) -> DataFrame:
    """Write the cleaned calendar to Silver and return a daily event summary with each day's dominant event."""
    exclusions = EventExclusions(
        excluded_categories, excluded_titles, excluded_proximities
    )
    calendar = Tables(spark, data_dir)["local_calendar"]
    outputs = Lake(spark, output_dir).write_all(
        {
            "silver/events": filter_relevant_events(calendar, exclusions),
            "silver/holidays": holidays(calendar),
            "reports/reversed_events": calendar.filter(
                "kind = 'event' AND end_date < start_date"
            ),
        }
    )
    return event_days(outputs["silver/events"])


@job
def booked_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearby events for each day on which a venue has bookings."""
    tables = Tables(spark, data_dir)
    days = (
        tables["reservations"]
        .selectExpr(*VENUE_KEY, "reservation_date AS event_date")
        .dropna()
        .distinct()
    )
    return join_active_events(days, filter_relevant_events(tables["local_calendar"]))
