"""Panel data for regularly sold articles, where a missing period is treated as zero sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    first,
    lit,
    stddev_samp,
    struct,
    upper,
    when,
)

from bistrolake.functions.dates import days_spanned
from bistrolake.functions.numeric import pearson, percent, share_where, snap_to_zero
from bistrolake.operators.association import panel_correlation
from bistrolake.operators.checks import require_empty, require_unique
from bistrolake.operators.ordered import top_k
from bistrolake.operators.panels import complete_grid, with_indexed_periods
from bistrolake.operators.reshape import melt, union_all
from bistrolake.operators.series import Series, with_ewma
from bistrolake.operators.skew import look_up
from bistrolake.plans.articles import SUGGESTIONS, is_invitation, resolve_departments
from bistrolake.plans.daily import service_days, with_daily_context
from bistrolake.plans.periods import (
    PERIOD_AGGREGATIONS,
    period_drivers,
    get_report_periods,
    aggregate_by_period,
)
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY, VENUE_ARTICLE_KEY, VENUE_PERIOD_KEY
from bistrolake.session import run_in_parallel
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

PERIOD = ["report_start", "report_end"]
PANEL_KEY = [*VENUE_ARTICLE_KEY, *PERIOD]
ARTICLE_HISTORY = Series(VENUE_ARTICLE_KEY, ["period_index"])

REGULAR_FROM_PCT = 90
CATCH_ALL_NAMES = "OTROS|VARIOS"
MIN_FOOTFALL_PERIODS = 5


def filter_paid_sales(sales: DataFrame) -> DataFrame:
    """Keep non-complimentary sales from dated, complete reports. A report generated on its last day is partial."""
    return sales.filter(
        "report_start <= report_end AND NOT report_generated_on <=> report_end"
    ).filter(~is_invitation())


def _fill_from_history(column: str) -> Column:
    earliest = ARTICLE_HISTORY.overall(first(column, ignorenulls=True))
    return coalesce(ARTICLE_HISTORY.nearest_earlier(column), earliest)


def zero_filled_panel(sales: DataFrame) -> DataFrame:
    """Return one row per regularly sold article and venue period, with zero-filled sales and units per day."""
    observed = materialize(
        filter_paid_sales(sales)
        .groupBy(*PANEL_KEY)
        .agg(
            F.sum("units").alias("units"),
            F.sum("amount").alias("amount"),
            bool_or(col("department_name").eqNullSafe(SUGGESTIONS)).alias(
                "is_suggested"
            ),
            bool_or(upper("article_name").rlike(CATCH_ALL_NAMES)).alias("is_catch_all"),
        )
    )
    periods = with_indexed_periods(observed, VENUE_KEY, PERIOD)
    regular_articles = (
        observed.groupBy(*VENUE_ARTICLE_KEY)
        .agg(
            count("*").alias("periods_sold"),
            bool_or("is_catch_all").alias("is_catch_all"),
        )
        .transform(look_up, periods.filter("period_index = 0"), VENUE_KEY)
        .filter(
            f"NOT is_catch_all AND 100 * periods_sold >= {REGULAR_FROM_PCT} * period_count"
        )
    )
    return (
        complete_grid(regular_articles.select(*VENUE_ARTICLE_KEY), periods, VENUE_KEY)
        .join(observed.drop("is_catch_all"), PANEL_KEY, "left")
        .fillna(0, ["units", "amount"])
        .withColumn("units_per_day", col("units") / days_spanned(*PERIOD))
    )


def with_memory(panel: DataFrame) -> DataFrame:
    """Add lag and EWMA features from earlier periods, and fill ``is_suggested`` for periods without sales."""
    lagged = panel.withColumns(
        {
            "is_suggested": _fill_from_history("is_suggested"),
            "lag_1": ARTICLE_HISTORY.lag("units_per_day", 1),
        }
    )
    return with_ewma(
        lagged, VENUE_ARTICLE_KEY, "period_index", "units_per_day", 3, "ewma_3"
    )


def article_panel(sales: DataFrame) -> DataFrame:
    """Build the zero-filled panel with lag and EWMA features."""
    return with_memory(zero_filled_panel(sales))


def with_labels(panel: DataFrame, sales: DataFrame) -> DataFrame:
    """Add each period's article name and resolved department, forward-filling and then backfilling any gaps."""
    join_keys = [*VENUE_ARTICLE_KEY, "report_start"]
    names = sales.groupBy(*join_keys).agg(F.max("article_name").alias("article_name"))
    departments = (
        resolve_departments(sales)
        .groupBy(*join_keys)
        .agg(
            expr(
                "min(struct(final_code AS department_code, final_name AS department_name)) AS department"
            )
        )
    )
    return (
        panel.join(names, join_keys, "left")
        .join(departments, join_keys, "left")
        .withColumns(
            {name: _fill_from_history(name) for name in ("article_name", "department")}
        )
        .selectExpr("* EXCEPT (department)", "department.*")
    )


def article_names(sales: DataFrame) -> DataFrame:
    """Return each article's earliest name and its number of distinct names."""
    earliest_name = F.min(struct(*PERIOD, "article_name"))["article_name"].alias(
        "article_name"
    )
    return (
        filter_paid_sales(sales)
        .groupBy(*VENUE_ARTICLE_KEY)
        .agg(earliest_name, count_distinct("article_name").alias("name_count"))
    )


def article_scales(panel: DataFrame) -> DataFrame:
    """Compute summary statistics of each article's units per day, and its share of zero-sales periods."""
    return panel.groupBy(*VENUE_ARTICLE_KEY).agg(
        avg("units_per_day").alias("mean_pace"),
        stddev_samp("units_per_day").alias("std_pace"),
        F.min("units_per_day").alias("min_pace"),
        F.max("units_per_day").alias("max_pace"),
        expr("try_divide(std_pace, mean_pace) AS pace_cv"),
        share_where(col("units") == 0).alias("zero_share"),
    )


def panel_coverage(panel: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the percentage of each venue's revenue and units that comes from regularly sold articles."""
    panel_totals = panel.groupBy(*VENUE_KEY).agg(
        F.sum("amount").alias("kept_amount"), F.sum("units").alias("kept_units")
    )
    return (
        filter_paid_sales(sales)
        .groupBy(*VENUE_KEY)
        .agg(F.sum("amount").alias("amount"), F.sum("units").alias("units"))
        .join(panel_totals, VENUE_KEY, "left")
        .fillna(0)
        .select(
            *VENUE_KEY,
            percent("kept_amount", "amount").alias("revenue_pct"),
            percent("kept_units", "units").alias("units_pct"),
        )
    )


def require_complete(panel: DataFrame) -> None:
    """Fail unless every article has as many rows as its venue has periods."""
    row_counts = panel.groupBy(*VENUE_ARTICLE_KEY, "period_count").count()
    require_empty(
        row_counts.filter("count <> period_count"),
        "some articles lack a row for every period of their venue",
    )


@job
def gold_article_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and validate the article panel, and report its sales coverage and per-article statistics."""
    sales = Tables(spark, data_dir)["article_sales"]
    lake = Lake(spark, output_dir)
    panel = lake.write(
        "gold/article_panel", with_memory(with_labels(zero_filled_panel(sales), sales))
    )
    run_in_parallel(
        spark,
        [
            lambda: require_unique(panel, PANEL_KEY, "gold/article_panel"),
            lambda: require_complete(panel),
            lambda: lake.write("reports/panel_coverage", panel_coverage(panel, sales)),
            lambda: lake.write("reports/article_scales", article_scales(panel)),
        ],
    )
    return panel.select(
        *PANEL_KEY,
        "units",
        "amount",
        "units_per_day",
        "is_suggested",
        "lag_1",
        "ewma_3",
    )


@job
def article_scale_extremes(
    spark: SparkSession, data_dir: str, per_end: int = 5
) -> DataFrame:
    """Return each venue's fastest- and slowest-selling regular articles, to show the range one model must cover."""
    scales = materialize(
        article_scales(zero_filled_panel(Tables(spark, data_dir)["article_sales"]))
    )
    sales_rate = F.round("mean_pace", 9)
    return union_all(
        top_k(
            scales.withColumn("extreme", lit(name)),
            VENUE_KEY,
            [order, "article_code"],
            per_end,
            "extreme_rank",
        )
        for name, order in (
            ("fastest", sales_rate.desc()),
            ("slowest", sales_rate.asc()),
        )
    )


@job
def panel_memory_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate units per day with its lag features. Pooled results mostly reflect differences in article volume."""
    lag_features = {
        "lag_1": col("lag_1"),
        "lag_2": ARTICLE_HISTORY.lag("units_per_day", 2),
        "mean_3": sum(
            ARTICLE_HISTORY.lag("units_per_day", offset) for offset in (1, 2, 3)
        )
        / 3,
        "ewma_3": col("ewma_3"),
    }
    panel = article_panel(Tables(spark, data_dir)["article_sales"]).withColumns(
        lag_features
    )
    return _sales_rate_correlations(panel, list(lag_features))


@job
def panel_driver_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate units per day with period-level demand drivers, both across and within articles."""
    panel = zero_filled_panel(Tables(spark, data_dir)["article_sales"])
    drivers = [name for name in PERIOD_AGGREGATIONS if name != "main_month"]
    return _sales_rate_correlations(
        panel.join(period_drivers(spark, data_dir), VENUE_PERIOD_KEY), drivers
    )


def _sales_rate_correlations(panel: DataFrame, features: list[str]) -> DataFrame:
    wide_df = materialize(panel.select(*VENUE_ARTICLE_KEY, "units_per_day", *features))
    feature_values = melt(
        {name: col(name).cast("double") for name in features}, "feature", "value"
    )
    long_df = wide_df.select(*VENUE_ARTICLE_KEY, "units_per_day", feature_values)
    return panel_correlation(
        long_df, [*VENUE_KEY, "feature"], "article_code", "value", "units_per_day"
    )


@job
def article_footfall_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate article units with guest counts. Articles that track footfall (bread, water) need no separate model."""
    tables = Tables(spark, data_dir)
    sales = tables["article_sales"]
    days = with_daily_context(
        service_days(tables["tickets"]), tables, ("reservations",)
    )
    guests = aggregate_by_period(
        get_report_periods(sales), days, ("guests_completed",)
    ).dropna()
    correlation = snap_to_zero(pearson("units", "guests_completed"), 1e-9)
    return (
        sales.filter(~is_invitation())
        .groupBy(*PANEL_KEY)
        .agg(F.sum("units").alias("units"))
        .join(guests, VENUE_PERIOD_KEY)
        .groupBy(*VENUE_ARTICLE_KEY)
        .agg(
            count("*").alias("period_count"),
            when(count("*") >= MIN_FOOTFALL_PERIODS, correlation).alias(
                "guest_correlation"
            ),
        )
    )
