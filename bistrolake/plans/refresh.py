"""Nightly refresh: process newly delivered files through Bronze and Silver into the Gold daily table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from bistrolake.errors import InvalidInputError
from bistrolake.operators.checks import require_columns
from bistrolake.plans import daily
from bistrolake.plans.local_calendar import holidays, filter_relevant_events
from bistrolake.plans.reservations import clean_reservations
from bistrolake.plans.tickets import TICKET_VALUE_COLUMNS, merge_tickets
from bistrolake.plans.weather import (
    WEATHER_DAY_KEY,
    WEATHER_MEASURES,
    clean_weather,
    merge_weather,
)
from bistrolake.plans.workbooks import unreadable_workbooks
from bistrolake.registry import job
from bistrolake.schemas import DOCUMENT_KEY, VENUE_KEY, VENUE_DAY_KEY
from bistrolake.sources.tables import Tables
from bistrolake.sources.weather_files import (
    SERVICE_NAMES,
    block_lines,
    delivered_table,
    rejected_downloads,
)
from bistrolake.sources.workbooks import Workbooks
from bistrolake.storage.lake import Lake

log = logging.getLogger(__name__)

OPTIONAL_SOURCES = (
    "sheet_rows",
    "text_files",
    "reservations",
    "weather_days",
    "local_calendar",
)

# The merged tables are named like input tables so that other jobs can use ``silver/current`` as their ``data_dir``.
CURRENT_TICKETS = "silver/current/tickets.parquet"
CURRENT_WEATHER = "silver/current/weather_days.parquet"
CURRENT_MASTER = "gold/current_daily_master"

# Columns that each layer requires from its upstream tables.
REQUIRED_COLUMNS = {
    "bronze/tickets": [*DOCUMENT_KEY, *TICKET_VALUE_COLUMNS, "source_file", "row_no"],
    "bronze/daily_weather": [
        *VENUE_KEY,
        "file_id",
        "line_no",
        "observed_at",
        *SERVICE_NAMES.values(),
    ],
    CURRENT_TICKETS: [*DOCUMENT_KEY, *TICKET_VALUE_COLUMNS, "merge_action"],
    CURRENT_WEATHER: [*WEATHER_DAY_KEY, *WEATHER_MEASURES],
    "silver/reservations": [
        *VENUE_KEY,
        "reservation_date",
        "status_group",
        "people",
        "reference_code",
    ],
    "silver/holidays": [*VENUE_KEY, "holiday_date", "holiday_name"],
    "silver/events": [
        *VENUE_KEY,
        "entry_id",
        "start_date",
        "end_date",
        "title",
        "category",
        "intensity",
    ],
}


def _read_validated(lake: Lake, table_name: str) -> DataFrame:
    return require_columns(
        lake.read(table_name), REQUIRED_COLUMNS[table_name], table_name
    )


def _build_bronze(sources: Tables, lake: Lake) -> None:
    """Parse new files into typed tables. Stored snapshots are already Bronze tables and are read in place."""
    workbooks = Workbooks(sources.validated("sheet_rows"))
    text_files = sources.validated("text_files")
    lake.write_all(
        {
            "bronze/tickets": workbooks.tickets(),
            "bronze/daily_weather": delivered_table(block_lines(text_files), "daily"),
            "errors/workbooks": unreadable_workbooks(workbooks.inventory()),
            "errors/weather_files": rejected_downloads(text_files),
            "reports/absent_sources": sources.absence_report(),
        }
    )


def _build_silver(sources: Tables, lake: Lake) -> None:
    calendar = sources.validated("local_calendar")
    stored_weather = clean_weather(sources.validated("weather_days"))
    weather = merge_weather(
        stored_weather, _read_validated(lake, "bronze/daily_weather")
    )
    lake.write_all(
        {
            CURRENT_TICKETS: merge_tickets(
                sources.validated("tickets"), _read_validated(lake, "bronze/tickets")
            ),
            CURRENT_WEATHER: weather.withColumn(
                "sunshine_duration_s", col("sunshine_duration_h") * 3600
            ),
            "silver/reservations": clean_reservations(
                sources.validated("reservations")
            ),
            "silver/holidays": holidays(calendar),
            "silver/events": filter_relevant_events(calendar),
        }
    )


def _build_gold(sources: Tables, lake: Lake) -> None:
    tickets = _read_validated(lake, CURRENT_TICKETS)
    sales = daily.aggregate_daily_sales(
        tickets, expr("bool_or(merge_action <> 'kept') AS has_new_tickets")
    )
    daily_df = (
        sales.drop("ticket_std", "ticket_avg")
        .transform(daily.with_weekday)
        .transform(daily.with_holidays, _read_validated(lake, "silver/holidays"))
        .transform(daily.with_events, _read_validated(lake, "silver/events"))
        .transform(daily.with_bookings, _read_validated(lake, "silver/reservations"))
        .transform(daily.with_weather, _read_validated(lake, CURRENT_WEATHER))
    )
    daily.write_daily_master(lake, daily_df, CURRENT_MASTER)


LAYER_BUILDERS = {"bronze": _build_bronze, "silver": _build_silver, "gold": _build_gold}


def refresh(sources: Tables, lake: Lake, until: str = "gold") -> list[str]:
    """Build the layers through ``until`` that are pending for the current files and settings, and return their names."""
    if until not in LAYER_BUILDERS:
        raise InvalidInputError(f"the last layer must be one of {list(LAYER_BUILDERS)}")
    inputs = sources.provenance("tickets", *OPTIONAL_SOURCES)
    progress = lake.note("progress.json")
    finished_layers = progress["finished"] if progress.get("inputs") == inputs else []
    pending_layers = list(LAYER_BUILDERS)[
        len(finished_layers) : list(LAYER_BUILDERS).index(until) + 1
    ]

    def save_progress() -> None:
        lake.write_note(
            "progress.json", {"inputs": inputs, "finished": finished_layers}
        )

    save_progress()
    for layer in pending_layers:
        log.info("building the %s layer in %s", layer, lake.root)
        LAYER_BUILDERS[layer](sources, lake)
        finished_layers.append(layer)
        save_progress()
    return pending_layers


@job
def layered_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new ticket exports and weather downloads and rebuild the daily master, resuming any interrupted run.

    Only ``tickets`` is required. Missing optional sources are listed in ``reports/absent_sources``.
    """
    lake = Lake(spark, output_dir)
    refresh(Tables(spark, data_dir, optional=OPTIONAL_SOURCES), lake)
    return daily.read_daily_master(lake, name=CURRENT_MASTER).select(
        *VENUE_DAY_KEY,
        "revenue",
        "ticket_count",
        "ticket_median",
        "is_holiday",
        "event_intensity",
        "bookings_total",
        "temperature_mean",
        "precipitation_mm",
        "has_new_tickets",
    )
