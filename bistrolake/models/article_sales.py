"""Weekly sales rate forecasts for each venue's regularly sold articles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from bistrolake.errors import InvalidInputError
from bistrolake.models.article_effects import EffectsModel
from bistrolake.models.pooled import ModelSpec, PooledModel
from bistrolake.operators.association import rank_correlation
from bistrolake.operators.metrics import forecast_errors
from bistrolake.operators.ordered import number_rows, top_k
from bistrolake.operators.reshape import melt, union_all
from bistrolake.operators.skew import look_up
from bistrolake.operators.splits import require_train_before_test
from bistrolake.plans.article_panel import (
    PANEL_KEY,
    PERIOD,
    article_names,
    with_memory,
    zero_filled_panel,
)
from bistrolake.plans.periods import PERIOD_AGGREGATIONS, DAYS_PER_WEEK, period_drivers
from bistrolake.plans.weather import VALID_WEATHER_RANGES, report_sensor_faults
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY, VENUE_ARTICLE_KEY, VENUE_PERIOD_KEY
from bistrolake.session import run_in_parallel
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

MODEL = "models/article_sales"
MIN_PERIODS = 8
TEST_PERIODS = 6
WEEKS_AHEAD = 4
LAG_FEATURES = ["lag_1", "ewma_3"]
DRIVERS = [name for name in PERIOD_AGGREGATIONS if name != "main_month"]
PLAUSIBLE_RANGES = {
    name: VALID_WEATHER_RANGES[name] for name in ("temperature_mean", "wind_speed_max")
}
SPEC = ModelSpec(
    VENUE_ARTICLE_KEY,
    "units_per_day",
    [*LAG_FEATURES, *DRIVERS],
    ["is_suggested"],
    plausible=PLAUSIBLE_RANGES,
)
REPORTED_METRICS = [
    "mae",
    "relative_mae_pct",
    "rmse",
    "r2",
    "wape",
    "smape_all_rows",
    "within_25_pct",
    "within_40_pct",
]


def _panel_and_drivers(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    sales = Tables(spark, data_dir)["article_sales"]
    return run_in_parallel(
        spark,
        [
            lambda: materialize(
                zero_filled_panel(sales).filter(col("period_count") >= MIN_PERIODS)
            ),
            lambda: materialize(period_drivers(spark, data_dir)),
        ],
    )


def _with_drivers(df: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add each period's drivers from a per-venue lookup map with one entry per calendar period.

    Joining on period would spread an article's rows across all partitions. That would defeat partial aggregation of the
    models' wide per-article sums, which would then be shuffled once per row.
    """
    period = struct(*PERIOD)
    values = struct(*drivers.drop(*VENUE_PERIOD_KEY).columns)
    driver_maps = drivers.groupBy(*VENUE_KEY).agg(
        map_from_entries(collect_list(struct(period, values))).alias("drivers")
    )
    joined = look_up(df, driver_maps, VENUE_KEY, "left").withColumn(
        "drivers", try_element_at("drivers", period)
    )
    return joined.select(*df.columns, "drivers.*")


def _split_train_test(lagged_panel: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add drivers and ``is_test``, using one cutoff per venue. Drop the first period, which has no lag features."""
    model_df = _with_drivers(
        lagged_panel.filter("period_index BETWEEN 1 AND period_count - 1"), drivers
    )
    return model_df.withColumn(
        "is_test", expr(f"period_index >= period_count - {TEST_PERIODS}")
    )


def prepare_model_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the panel of venues with enough history and its train/test rows, validating that train precedes test."""
    panel, drivers = _panel_and_drivers(spark, data_dir)
    model_df = materialize(_split_train_test(with_memory(panel), drivers))
    require_train_before_test(model_df, VENUE_KEY, "period_index")
    return panel, model_df


@job
def forecastable_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each venue's forecastable articles, numbered by name, with their observed periods and next period."""
    sales = Tables(spark, data_dir)["article_sales"]
    articles = materialize(
        zero_filled_panel(sales)
        .filter(col("period_count") >= MIN_PERIODS)
        .groupBy(*VENUE_ARTICLE_KEY)
        .agg(
            count("*").alias("known_periods"),
            F.min("report_start").alias("first_period_start"),
            date_add(F.max("report_end"), 1).alias("next_period_start"),
            date_add(F.max("report_end"), DAYS_PER_WEEK).alias("next_period_end"),
        )
        .join(article_names(sales), VENUE_ARTICLE_KEY)
    )
    leading_columns = [
        *VENUE_ARTICLE_KEY,
        "article_name",
        "name_count",
        "list_position",
    ]
    numbered = number_rows(
        articles, VENUE_KEY, ["article_name", "article_code"], "list_position", "bigint"
    )
    return numbered.select(*leading_columns, *numbered.drop(*leading_columns).columns)


@job
def article_sales_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the model of weekly article sales rates (units per day), and return its test predictions."""
    lake = Lake(spark, output_dir)
    panel, model_df = prepare_model_data(spark, data_dir)
    model = PooledModel.fit(SPEC, model_df.filter("NOT is_test"))
    predictions = model.predict(model_df.filter("is_test")).selectExpr(
        *PANEL_KEY, "units_per_day AS actual", *LAG_FEATURES, "predicted"
    )
    saved_predictions = lake.write("reports/article_sales_predictions", predictions)
    forecasts = {"model": col("predicted")} | {name: col(name) for name in LAG_FEATURES}
    long_df = saved_predictions.select(
        *VENUE_ARTICLE_KEY, "actual", melt(forecasts, "forecast", "predicted")
    )
    error_reports = {
        "reports/article_sales_errors": forecast_errors(
            long_df, ["forecast"], REPORTED_METRICS
        ),
        "reports/article_errors": forecast_errors(
            long_df, [*VENUE_ARTICLE_KEY, "forecast"], REPORTED_METRICS
        ),
    }

    def report_effects() -> None:
        effects = EffectsModel.fit(model_df.filter("NOT is_test")).effects_with_volume(
            panel
        )
        lake.write(
            "reports/article_effect_ranking",
            rank_correlation(effects, VENUE_KEY, "effect", "total_units"),
        )

    run_in_parallel(
        spark,
        [
            lambda: model.save(lake.path(MODEL)),
            lambda: lake.write_all(error_reports),
            lambda: report_sensor_faults(Tables(spark, data_dir), lake),
            report_effects,
        ],
    )
    return saved_predictions


def _with_next_period(panel: DataFrame) -> DataFrame:
    """Add lag features to the panel, plus a placeholder next-period row per article that holds the latest lags."""
    next_periods = panel.groupBy(*VENUE_ARTICLE_KEY, "period_count").agg(
        F.max("period_count").alias("period_index"),
        F.max("report_end").alias("report_end"),
        avg("units_per_day").alias("mean_pace"),
    )
    return materialize(
        with_memory(panel.unionByName(next_periods, allowMissingColumns=True))
    )


def _build_future_weeks(
    lagged_panel: DataFrame,
    drivers: DataFrame,
    weeks_ahead: int,
    overrides: Mapping[str, float] | None,
) -> DataFrame:
    """Build feature rows for future weeks. Week 1 uses actual lags; later weeks use the article's mean sales rate."""
    driver_exprs = [
        (lit(float(overrides[name])) if overrides else avg(name)).alias(name)
        for name in DRIVERS
    ]
    panel_drivers = drivers.join(
        lagged_panel.select(*VENUE_PERIOD_KEY).distinct(), VENUE_PERIOD_KEY
    )
    return (
        lagged_panel.filter("period_index = period_count")
        .transform(
            look_up, panel_drivers.groupBy(*VENUE_KEY).agg(*driver_exprs), VENUE_KEY
        )
        .withColumn("weeks_ahead", explode(sequence(lit(1), lit(weeks_ahead))))
        .withColumns(
            {
                name: expr(f"IF(weeks_ahead = 1, {name}, mean_pace)")
                for name in LAG_FEATURES
            }
        )
        .withColumn(
            "report_end", date_add("report_end", DAYS_PER_WEEK * col("weeks_ahead"))
        )
        .withColumn("report_start", date_sub("report_end", DAYS_PER_WEEK - 1))
    )


@job
def article_sales_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weeks_ahead: int = WEEKS_AHEAD,
    with_history: bool = True,
    driver_overrides: Mapping[str, float] | None = None,
) -> DataFrame:
    """Forecast weekly sales for each regularly sold article, optionally with historical predictions and actuals.

    Uses the model saved in ``output_dir``, training one first if none exists. Drivers for future weeks default to the
    venue's means. If given, ``driver_overrides`` must cover every driver.
    """
    if driver_overrides and (
        set(driver_overrides) != set(DRIVERS) or None in driver_overrides.values()
    ):
        raise InvalidInputError(
            f"driver overrides must give a value for exactly {DRIVERS}"
        )
    path = Lake(spark, output_dir).path(MODEL)
    panel, drivers = _panel_and_drivers(spark, data_dir)
    lagged_panel = _with_next_period(panel)
    history_df = _split_train_test(lagged_panel, drivers)
    future_df = _build_future_weeks(
        lagged_panel, drivers, weeks_ahead, driver_overrides
    )
    if not PooledModel.is_saved(spark, path):
        PooledModel.fit(SPEC, history_df.filter("NOT is_test")).save(path)
    predictions = PooledModel.load(spark, path).predict(
        union_all([future_df, history_df]) if with_history else future_df
    )
    mode_expr = "CASE WHEN weeks_ahead IS NULL THEN 'historical' WHEN weeks_ahead = 1 THEN 'forecast' ELSE 'long_range' END"
    return predictions.join(
        article_names(Tables(spark, data_dir)["article_sales"]), VENUE_ARTICLE_KEY
    ).selectExpr(
        *VENUE_KEY,
        "weeks_ahead",
        "report_start AS period_start",
        "report_end AS period_end",
        f"{mode_expr} AS forecast_mode",
        "article_code",
        "article_name",
        "greatest(predicted, 0D) AS predicted_units_per_day",
        "(datediff(report_end, report_start) + 1) * predicted_units_per_day AS predicted_units",
        "units AS actual_units",
    )


@job
def article_top_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = 3,
    driver_overrides: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return each venue's ``top`` articles by predicted sales for each of the next four weeks."""
    outlook = article_sales_outlook(
        spark,
        data_dir,
        output_dir,
        with_history=False,
        driver_overrides=driver_overrides,
    )
    venue_week_key = [*VENUE_KEY, "weeks_ahead"]
    ranked = top_k(
        outlook,
        venue_week_key,
        [desc("predicted_units_per_day"), "article_code"],
        top,
        "forecast_rank",
    )
    return ranked.select(
        *venue_week_key,
        "forecast_rank",
        *outlook.drop(*venue_week_key, "article_name", "actual_units").columns,
    )
