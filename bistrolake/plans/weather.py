"""Weather: Bronze ingestion, the Silver history table, and an outlook for any date."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    dayofyear,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
    year,
)

from bistrolake import settings
from bistrolake.functions.dates import explode_date_range
from bistrolake.operators.ordered import first_per_key, upsert_latest, rows_at_maximum
from bistrolake.operators.reshape import melt
from bistrolake.operators.skew import spread_by
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY
from bistrolake.sources import weather_files
from bistrolake.sources.tables import Tables
from bistrolake.storage.keyed_table import KeyedTable
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

WEATHER_DAY_KEY = ["venue_id", "weather_date"]
WEATHER_MEASURES = [
    "temperature_max",
    "temperature_min",
    "temperature_mean",
    "precipitation_mm",
    "precipitation_hours",
    "wind_speed_max",
    "sunshine_duration_h",
]

# A daily reading outside these limits (°C, mm, hours, km/h) is a sensor fault. Tables keep it; models ignore it.
VALID_WEATHER_RANGES = {
    "temperature_max": (-60, 60),
    "temperature_min": (-60, 60),
    "temperature_mean": (-60, 60),
    "temperature_range": (-60, 60),
    "precipitation_mm": (0, 1000),
    "precipitation_hours": (0, 25),
    "wind_speed_max": (0, 180),
    "sunshine_duration_h": (0, 25),
}

CLIMATE_WINDOW_DAYS = 7
# Day of year wraps modulo 365, so day 366 of a leap year maps to day 1.
DAYS_PER_YEAR = 365


def _with_sunshine_hours(weather: DataFrame) -> DataFrame:
    return weather.withColumn("sunshine_duration_h", col("sunshine_duration_s") / 3600)


def clean_weather(weather_days: DataFrame) -> DataFrame:
    """Deduplicate by venue and day, and convert sunshine to hours. Duplicate rows are always exact copies."""
    return (
        _with_sunshine_hours(weather_days)
        .groupBy(*WEATHER_DAY_KEY)
        .agg(*[F.max(name).alias(name) for name in WEATHER_MEASURES])
    )


def report_sensor_faults(tables: Tables, lake: Lake) -> DataFrame:
    """Write each reading outside ``VALID_WEATHER_RANGES`` to ``reports/weather_sensor_faults``."""
    fault_cols = {
        name: when(~col(name).between(*VALID_WEATHER_RANGES[name]), col(name))
        for name in WEATHER_MEASURES
    }
    readings = _with_sunshine_hours(tables["weather_days"]).select(
        *WEATHER_DAY_KEY, melt(fault_cols, "measure", "reading")
    )
    return lake.write(
        "reports/weather_sensor_faults",
        readings.filter("reading IS NOT NULL").distinct(),
    )


def merge_weather(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Upsert downloaded daily rows into the stored history. The latest row per venue and day overwrites all measures."""
    incoming = _with_sunshine_hours(
        downloaded.withColumnsRenamed(
            {
                source_col: target_col
                for target_col, source_col in weather_files.SERVICE_NAMES.items()
            }
        )
    ).withColumns(
        {
            "weather_date": col("observed_at").cast("date"),
            "recency": struct("file_id", "line_no"),
        }
    )
    return upsert_latest(
        stored.withColumn("recency", lit(0)),
        incoming,
        WEATHER_DAY_KEY,
        WEATHER_MEASURES,
    )


def parse_weather_downloads(text_files: DataFrame) -> DataFrame:
    """Parse the daily rows of all weather downloads, with the measures stored in the history table."""
    return weather_files.block_table(weather_files.block_lines(text_files), "daily")


def climatology(
    weather: DataFrame, window_days: int = CLIMATE_WINDOW_DAYS
) -> DataFrame:
    """Average each venue's weather in a window around each day of the year, using its overall mean for empty windows.

    Each observation contributes to the days within ``window_days`` of it, wrapping at the year boundary. Rows are
    exploded only after repartitioning by venue, and the exploded rows are aggregated within each partition.
    """
    agg_exprs = {
        "sample_days": count("*"),
        "sample_years": count_distinct(year("weather_date")),
    }
    agg_exprs |= {name: avg(name) for name in WEATHER_MEASURES}
    partitioned = spread_by(weather, VENUE_KEY)
    window_stats = (
        partitioned.withColumn(
            "offset", explode(sequence(lit(-window_days), lit(window_days)))
        )
        .groupBy(
            *VENUE_KEY,
            F.expr(f"pmod(dayofyear(weather_date) + offset, {DAYS_PER_YEAR}) AS place"),
        )
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    fallback_exprs = [
        f"IF(sample_days IS NULL, overall_{name}, {name}) AS {name}"
        for name in agg_exprs
    ]
    return (
        partitioned.groupBy(*VENUE_KEY)
        .agg(*[expr.alias(f"overall_{name}") for name, expr in agg_exprs.items()])
        .withColumn("day_of_year", explode(sequence(lit(1), lit(DAYS_PER_YEAR + 1))))
        .withColumn("place", col("day_of_year") % DAYS_PER_YEAR)
        .join(window_stats, [*VENUE_KEY, "place"], "left")
        .selectExpr(*VENUE_KEY, "day_of_year", *fallback_exprs)
    )


def with_weather_outlook(
    days: DataFrame, weather: DataFrame, text_files: DataFrame
) -> DataFrame:
    """Add observed weather to each (venue_id, weather_date), falling back to the latest forecast, then climatology.

    All measures of a row come from one source, named in ``weather_source``. A venue without any observed weather
    gets nulls.
    """
    measures = struct(*WEATHER_MEASURES)
    forecasts = first_per_key(
        _with_sunshine_hours(weather_files.forecast_days(text_files)),
        WEATHER_DAY_KEY,
        [desc("file_id")],
    )
    sources = ["historical_data", "live_forecast", "climatology"]
    has_history = isnotnull("climatology")
    source_name = coalesce(*[when(isnotnull(source), source) for source in sources])
    climate_normals = climatology(weather).select(
        *VENUE_KEY, "day_of_year", measures.alias("climatology")
    )
    return (
        days.withColumn("day_of_year", dayofyear("weather_date"))
        .join(
            weather.select(*WEATHER_DAY_KEY, measures.alias("historical_data")),
            WEATHER_DAY_KEY,
            "left",
        )
        .join(
            forecasts.select(*WEATHER_DAY_KEY, measures.alias("live_forecast")),
            WEATHER_DAY_KEY,
            "left",
        )
        .join(climate_normals, [*VENUE_KEY, "day_of_year"], "left")
        .withColumn("weather_source", when(has_history, source_name))
        .withColumn("chosen", when(has_history, coalesce(*sources)))
        .selectExpr(*days.columns, "weather_source", "chosen.*")
    )


@job
def bronze_weather_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load weather downloads into an hourly and a daily table, and return every reading with its unit.

    Files that do not contain exactly these two blocks are quarantined in ``errors/weather_files``.
    """
    text_files = Tables(spark, data_dir)["text_files"]
    lines = materialize(weather_files.block_lines(text_files))
    outputs = Lake(spark, output_dir).write_all(
        {
            "bronze/weather_readings": weather_files.readings(lines),
            "bronze/hourly_weather": weather_files.delivered_table(lines, "hourly"),
            "bronze/daily_weather": weather_files.delivered_table(lines, "daily"),
            "errors/weather_files": weather_files.rejected_downloads(text_files),
        }
    )
    return outputs["bronze/weather_readings"]


@job
def silver_weather_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded daily weather into ``silver/weather_history``, seeded from the ``weather_days`` table."""
    tables = Tables(spark, data_dir)
    seed = _with_sunshine_hours(tables["weather_days"]).selectExpr(
        *WEATHER_DAY_KEY, *WEATHER_MEASURES, "'kept' AS merge_action"
    )
    target_table = KeyedTable(
        spark,
        Lake(spark, output_dir).path("silver/weather_history"),
        WEATHER_DAY_KEY,
        seed.schema,
    )
    return target_table.merge(
        seed,
        partial(
            merge_weather, downloaded=parse_weather_downloads(tables["text_files"])
        ),
    )


@job
def silver_hourly_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly weather to Silver, keeping the latest record per venue and hour when downloads overlap."""
    lines = weather_files.block_lines(Tables(spark, data_dir)["text_files"])
    hourly_weather = weather_files.block_table(lines, "hourly")
    latest = first_per_key(
        hourly_weather, [*VENUE_KEY, "observed_at"], [desc("file_id"), desc("line_no")]
    ).selectExpr(
        *VENUE_KEY,
        "observed_at",
        "temperature_2m AS temperature",
        "try_cast(weather_code AS int) AS weather_code",
        "rain AS rain_mm",
    )
    return Lake(spark, output_dir).write("silver/hourly_weather", latest)


@job
def weather_climatology(
    spark: SparkSession, data_dir: str, window_days: int = CLIMATE_WINDOW_DAYS
) -> DataFrame:
    """Compute the historical average weather for each venue and day of the year."""
    return climatology(
        clean_weather(Tables(spark, data_dir)["weather_days"]), window_days
    )


@job
def weather_source_cascade(
    spark: SparkSession,
    data_dir: str,
    first: date = settings.PLANNING_START,
    last: date = settings.PLANNING_END,
) -> DataFrame:
    """Return the best available weather data and its source for each venue and planning date."""
    tables = Tables(spark, data_dir)
    venues = tables["weather_days"].select(*VENUE_KEY).distinct()
    date_spine = venues.withColumn(
        "weather_date", explode_date_range(lit(first), lit(last))
    )
    return with_weather_outlook(
        date_spine, clean_weather(tables["weather_days"]), tables["text_files"]
    )


@job
def weather_record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days with each venue's highest temperature, rainfall and wind speed, to help spot sensor faults."""
    measures = {
        name: col(name)
        for name in ("temperature_max", "precipitation_mm", "wind_speed_max")
    }
    weather = clean_weather(Tables(spark, data_dir)["weather_days"])
    readings = weather.select(*WEATHER_DAY_KEY, melt(measures, "measure", "reading"))
    return rows_at_maximum(readings, [*VENUE_KEY, "measure"], "reading").select(
        *WEATHER_DAY_KEY, "measure", "reading"
    )


@job
def weather_sensor_faults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report out-of-range readings, which all models treat as missing."""
    return report_sensor_faults(Tables(spark, data_dir), Lake(spark, output_dir))
