"""Batch scoring with the daily models: forecasts for past and future dates, and what-if scenarios."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    expr,
    lit,
    struct,
    when,
)

from bistrolake.errors import InvalidInputError
from bistrolake.functions.dates import explode_date_range
from bistrolake.functions.text import typed_literal
from bistrolake.models.daily_forecast import (
    MEMORY,
    REVENUE_LONG_RANGE,
    REVENUE_NEXT_DAY,
    TICKET_LONG_RANGE,
    TICKET_NEXT_DAY,
    daily_history,
    sales_series,
    with_known_inputs,
)
from bistrolake.models.pooled import PooledModel
from bistrolake.operators.reshape import join_null_safe
from bistrolake.plans.daily import SERVICE_DAYS
from bistrolake.plans.daily_features import with_memory, with_weather_flags
from bistrolake.plans.weather import (
    VALID_WEATHER_RANGES,
    WEATHER_MEASURES,
    clean_weather,
    with_weather_outlook,
)
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY, VENUE_DAY_KEY
from bistrolake.session import run_in_parallel
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

NEXT_DAY_MODELS = (REVENUE_NEXT_DAY, TICKET_NEXT_DAY)
ALL_MODELS = (*NEXT_DAY_MODELS, REVENUE_LONG_RANGE, TICKET_LONG_RANGE)

# Lag features remain informative for up to this many days after a venue's last service day.
MAX_LAG_HORIZON_DAYS = 3
DAYS_AHEAD = 30

ALL_LAG_FEATURES = MEMORY["revenue"] | MEMORY["ticket_avg"]
TARGET_DAY = ["venue_id", "target_date"]
EVENT_INPUTS = ["has_event", "event_intensity"]
OVERRIDE_COLUMN_TYPES = {name: "double" for name in WEATHER_MEASURES} | {
    "has_event": "boolean",
    "event_intensity": "int",
}
WEATHER_SCENARIOS = {
    "unchanged": {},
    "rain": {"precipitation_mm": 10},
    "heat": {"temperature_max": 35},
}

_WARNINGS = """array_compact(array(
    IF(forecast_mode = 'long_range', 'too far ahead to use recent days, so less precise', NULL),
    IF(weather_source = 'climatology', 'uses the usual weather of the season, not a forecast', NULL)))"""


def _require_plausible(name: str, value: float | None) -> None:
    """Reject an out-of-range weather value, which the models would otherwise ignore as a sensor fault."""
    low, high = VALID_WEATHER_RANGES.get(name, (value, value))
    if value is not None and not low <= value <= high:
        raise InvalidInputError(
            f"{name} must lie between {low} and {high}, not at {value}"
        )


def _require_complete(overrides: DataFrame | None, columns: list[str]) -> None:
    """Validate that each overridden venue and date has exactly one row, with all ``columns`` non-null and in range.

    A partial override would mix sources in one row, and is usually a mistake.
    """
    if overrides is None:
        return
    required = TARGET_DAY + columns
    if missing := [name for name in required if name not in overrides.columns]:
        raise InvalidInputError(f"the overrides lack {missing}")
    key_checks = overrides.groupBy(*TARGET_DAY).agg(
        expr(f"count(*) > 1 OR count({', '.join(required)}) = 0 AS is_faulty")
    )
    if not key_checks.filter("is_faulty").isEmpty():
        raise InvalidInputError(
            f"each overridden date needs exactly one row with all of {columns}"
        )
    for name in VALID_WEATHER_RANGES.keys() & columns:
        for value in overrides.agg(F.min(name), F.max(name)).first():
            _require_plausible(name, value)


def _apply_overrides(
    days: DataFrame, overrides: DataFrame | None, columns: list[str], **literals: str
) -> DataFrame:
    """Overwrite ``columns`` and set the constant columns in ``literals`` on the days that match ``overrides``."""
    if overrides is None:
        return days
    typed_columns = [
        col(name).cast(OVERRIDE_COLUMN_TYPES[name]).alias(name) for name in columns
    ]
    override_struct = struct(
        *typed_columns, *[lit(value).alias(name) for name, value in literals.items()]
    )
    return (
        days.join(
            overrides.select(*TARGET_DAY, override_struct.alias("given")),
            TARGET_DAY,
            "left",
        )
        .withColumns(
            {name: coalesce(f"given.{name}", name) for name in (*columns, *literals)}
        )
        .drop("given")
    )


def build_scoring_calendar(tables: Tables, days_ahead: int) -> DataFrame:
    """Build feature rows for every service day and the ``days_ahead`` calendar days after each venue's last one.

    Lag features are computed for the first future date and reused for all later dates, so forecasts are not
    recursive and do not depend on which other dates are requested. Lag features make up most of the row width, so
    they are added after the joins.
    """
    sales = materialize(
        sales_series(tables["tickets"], MEMORY).drop("ticket_mean", "ticket_std")
    )
    future_dates = (
        sales.groupBy(*VENUE_KEY)
        .agg(F.max("service_date").alias("last_date"))
        .withColumn(
            "service_date",
            explode_date_range(col("last_date"), date_add("last_date", days_ahead)),
        )
        .selectExpr(*VENUE_DAY_KEY, "datediff(service_date, last_date) AS days_after")
        .filter("days_after > 0")
    )
    days = sales.withColumn("days_after", lit(0)).unionByName(
        future_dates, allowMissingColumns=True
    )
    days = days.withColumn("weather_date", col("service_date"))
    days = with_weather_outlook(
        days, clean_weather(tables["weather_days"]), tables["text_files"]
    )
    position_columns = {
        "day_no": SERVICE_DAYS.position(),
        "day_count": SERVICE_DAYS.overall(expr("count_if(days_after = 0)")),
    }
    days = with_known_inputs(days.drop("weather_date"), tables).withColumns(
        position_columns
    )
    days = materialize(with_memory(days, ALL_LAG_FEATURES))
    latest_lags = days.filter("days_after = 1").select(*VENUE_KEY, *ALL_LAG_FEATURES)
    future_df = join_null_safe(
        days.filter("days_after > 0").drop(*ALL_LAG_FEATURES), latest_lags, VENUE_KEY
    )
    return days.filter("days_after = 0").unionByName(future_df)


def observed_history(days: DataFrame) -> DataFrame:
    """Return the historical rows of ``build_scoring_calendar`` for training, with estimated weather set to null."""
    observed = {
        name: when(col("weather_source") == "historical_data", col(name))
        for name in WEATHER_MEASURES
    }
    return with_weather_flags(days.filter("days_after = 0").withColumns(observed))


def build_scoring_inputs(
    days: DataFrame,
    weather_overrides: DataFrame | None = None,
    event_overrides: DataFrame | None = None,
) -> DataFrame:
    """Add ``target_date`` and ``forecast_mode`` to the output of ``build_scoring_calendar`` and apply any overrides."""
    mode_expr = f"""CASE WHEN days_after = 0 THEN 'historical'
        WHEN days_after <= {MAX_LAG_HORIZON_DAYS} THEN 'forecast' ELSE 'long_range' END"""
    days = days.withColumns(
        {"target_date": col("service_date"), "forecast_mode": expr(mode_expr)}
    )
    days = _apply_overrides(
        days, weather_overrides, WEATHER_MEASURES, weather_source="override"
    )
    return with_weather_flags(_apply_overrides(days, event_overrides, EVENT_INPUTS))


@job
def daily_forecast_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_ahead: int = DAYS_AHEAD,
    weather_overrides: DataFrame | None = None,
    event_overrides: DataFrame | None = None,
) -> DataFrame:
    """Predict revenue and average ticket for past and future dates, selecting the model by forecast horizon.

    Models are loaded from ``output_dir``; missing ones are trained first. Overrides are keyed by venue_id and
    target_date, and must provide either all seven weather measures, or has_event and event_intensity.
    """
    _require_complete(weather_overrides, WEATHER_MEASURES)
    _require_complete(event_overrides, EVENT_INPUTS)
    lake = Lake(spark, output_dir)
    calendar = build_scoring_calendar(Tables(spark, data_dir), days_ahead)
    history = observed_history(calendar)
    days = build_scoring_inputs(calendar, weather_overrides, event_overrides)
    model_loaders = [partial(model.saved, lake, history) for model in ALL_MODELS]
    revenue_next_day, ticket_next_day, revenue_long_range, ticket_long_range = (
        run_in_parallel(spark, model_loaders)
    )

    def add_predictions(
        df: DataFrame, revenue_model: PooledModel, ticket_model: PooledModel
    ) -> DataFrame:
        return ticket_model.predict(
            revenue_model.predict(df, "predicted_revenue"), "predicted_ticket_avg"
        )

    short_range_df = add_predictions(
        days.filter("forecast_mode <> 'long_range'"), revenue_next_day, ticket_next_day
    )
    long_range_df = add_predictions(
        days.filter("forecast_mode = 'long_range'"),
        revenue_long_range,
        ticket_long_range,
    )
    forecasts = short_range_df.unionByName(long_range_df).selectExpr(
        *VENUE_KEY,
        "target_date",
        "forecast_mode",
        "revenue AS actual_revenue",
        "weather_source",
        "predicted_revenue",
        "predicted_ticket_avg",
        f"{_WARNINGS} AS warnings",
    )
    return lake.write("gold/daily_forecasts", forecasts).drop("warnings")


@job
def forecast_weather_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Mapping[str, Mapping[str, float]] = WEATHER_SCENARIOS,
) -> DataFrame:
    """Compare each historical day's next-day forecasts under weather or event scenarios with the baseline.

    This measures model sensitivity, not causal effects.
    """
    override_columns = sorted(
        {name for overrides in scenarios.values() for name in overrides}
    )
    if unsupported := [
        name for name in override_columns if name not in OVERRIDE_COLUMN_TYPES
    ]:
        raise InvalidInputError(
            f"a scenario can set {list(OVERRIDE_COLUMN_TYPES)}, but not {unsupported}"
        )
    for name, value in (
        item for overrides in scenarios.values() for item in overrides.items()
    ):
        _require_plausible(name, value)
    lake = Lake(spark, output_dir)
    history = daily_history(Tables(spark, data_dir), *MEMORY)
    revenue_model, ticket_model = run_in_parallel(
        spark, [partial(model.saved, lake, history) for model in NEXT_DAY_MODELS]
    )
    fields_ddl = "".join(
        f", {name}: {OVERRIDE_COLUMN_TYPES[name]}" for name in override_columns
    )
    scenario_rows = [
        {"name": name, **overrides} for name, overrides in scenarios.items()
    ]
    scenario_df = (
        ticket_model.predict(
            revenue_model.predict(history, "baseline_revenue"), "baseline_ticket"
        )
        .withColumn(
            "scenario",
            explode(
                typed_literal(scenario_rows, f"array<struct<name: string{fields_ddl}>>")
            ),
        )
        .withColumns(
            {name: coalesce(f"scenario.{name}", name) for name in override_columns}
        )
        .transform(with_weather_flags)
    )
    return ticket_model.predict(
        revenue_model.predict(scenario_df, "scenario_revenue"), "scenario_ticket"
    ).selectExpr(
        *VENUE_DAY_KEY,
        "scenario.name AS scenario",
        "temperature_range",
        "is_rainy",
        "is_hot",
        "baseline_revenue",
        "scenario_revenue",
        "scenario_revenue - baseline_revenue AS revenue_difference",
        "scenario_ticket - baseline_ticket AS ticket_difference",
    )
