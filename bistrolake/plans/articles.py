"""Weekly article sales: cleaning, department resolution, prices and each venue's product mix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    upper,
    when,
)

from bistrolake.errors import InvalidInputError
from bistrolake.functions.dates import days_spanned
from bistrolake.functions.numeric import cents, percent
from bistrolake.operators.checks import require_same_count
from bistrolake.operators.ordered import running_totals, top_k
from bistrolake.operators.panels import complete_grid, with_indexed_periods
from bistrolake.operators.quantiles import exact_quantiles
from bistrolake.operators.series import Series
from bistrolake.operators.skew import look_up
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY, VENUE_ARTICLE_KEY
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

# Temporary departments, which staff assign before an article's launch or while it is a daily special.
SET_ASIDE = "APARTADO"
SUGGESTIONS = "SUGERENCIAS"

# Name keywords that identify catch-all article codes, which tills use for arbitrary items at any price.
GENERIC_WORDS = ("OTROS", "VARIOS", "DESCRIPCIÓN", "SURTIDO", "GENERICO", "GENÉRICO")
NEAR_ZERO_PRICE = 0.01
PARETO_PCTS = (80, 95)


def is_invitation() -> Column:
    """Flag complimentary items: positive units with an amount that is zero, or negative due to rounding."""
    return expr("amount <= 0 AND units > 0")


def clean_article_sales(sales: DataFrame) -> DataFrame:
    """Flag complimentary items and zero their amount, and add the report period length and units per day."""
    period_days = days_spanned("report_start", "report_end")
    return sales.withColumns(
        {
            "amount": when(is_invitation(), 0.0).otherwise(col("amount")),
            "is_invitation": is_invitation(),
            "period_days": period_days,
            "units_per_day": col("units") / period_days,
        }
    )


def resolve_departments(sales: DataFrame) -> DataFrame:
    """Resolve each article's weekly department labels to a permanent department.

    ``SET_ASIDE`` precedes a launch, so it takes the next permanent department. ``SUGGESTIONS`` is a temporary move out
    of a department, so it takes the previous one. Each falls back to the other direction.
    """
    label_cols = ["report_start", "department_code", "department_name"]
    history = Series(VENUE_ARTICLE_KEY, label_cols)
    department = struct("department_code", "department_name")
    permanent_department = when(
        ~col("department_name").isin(SET_ASIDE, SUGGESTIONS), department
    )
    resolved = expr(
        f"IF(department_name = '{SET_ASIDE}', coalesce(later, earlier), coalesce(earlier, later))"
    )
    return (
        sales.select(*VENUE_ARTICLE_KEY, *label_cols)
        .dropna()
        .distinct()
        .withColumns(
            {
                "earlier": history.nearest_earlier(permanent_department),
                "label_set": sort_array(
                    history.overall(collect_set("department_name"))
                ),
                "later": history.nearest_later(permanent_department),
            }
        )
        .withColumns(
            {
                "final": coalesce(resolved, department),
                "always_temporary": resolved.isNull(),
            }
        )
        .selectExpr(
            *VENUE_ARTICLE_KEY,
            *label_cols,
            "final.department_code AS final_code",
            "final.department_name AS final_name",
            "always_temporary",
            "label_set",
        )
    )


@job
def silver_article_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write article sales to Silver, flagging complimentary items, zeroing their amount and adding units per day."""
    bronze = Tables(spark, data_dir).validated("article_sales")
    silver = Lake(spark, output_dir).write(
        "silver/article_sales", clean_article_sales(bronze)
    )
    require_same_count(bronze, silver, "silver/article_sales")
    return silver.select(
        *VENUE_ARTICLE_KEY,
        "report_start",
        "report_end",
        "units",
        "amount",
        "is_invitation",
        "period_days",
        "units_per_day",
    )


@job
def department_label_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved department for every weekly label, including temporary ones."""
    return resolve_departments(Tables(spark, data_dir)["article_sales"])


@job
def department_label_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each venue's articles by the set of departments they have been sold under."""
    return (
        Tables(spark, data_dir)["article_sales"]
        .select(*VENUE_ARTICLE_KEY, "department_name")
        .dropna()
        .distinct()
        .groupBy(*VENUE_ARTICLE_KEY)
        .agg(sort_array(collect_list("department_name")).alias("labels"))
        .groupBy(*VENUE_KEY, "labels")
        .agg(count("*").alias("article_count"))
        .selectExpr(
            *VENUE_KEY,
            "array_join(labels, ' + ') AS signature",
            "size(labels) AS label_count",
            f"size(array_except(labels, array('{SET_ASIDE}', '{SUGGESTIONS}'))) = 0 AS always_temporary",
            "article_count",
        )
    )


@job
def article_price_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each article's unit price variation, which helps identify catch-all codes and rounding errors."""
    return (
        Tables(spark, data_dir)["article_sales"]
        .filter("units > 0 AND amount > 0")
        .withColumn("price", expr("amount / units"))
        .groupBy(*VENUE_ARTICLE_KEY)
        .agg(
            count("*").alias("row_count"),
            avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            expr("IF(stddev_samp(price) < 1e-6, 0, stddev_samp(price)) AS price_std"),
            expr("price_std / mean_price AS price_cv"),
            count_if(col("price") < NEAR_ZERO_PRICE).alias("near_zero_rows"),
            bool_or(upper("article_name").rlike("|".join(GENERIC_WORDS))).alias(
                "is_generic"
            ),
        )
    )


@job
def article_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each venue's articles by revenue, and flag those needed to exceed 80% and 95% of the total."""
    articles = (
        Tables(spark, data_dir)["article_sales"]
        .groupBy(*VENUE_ARTICLE_KEY)
        .agg(F.sum("units").alias("units"), F.sum(cents("amount")).alias("cents"))
    )
    measures = {"sales_rank": lit(1), "sold": col("cents")}
    order_by = [desc("cents"), "article_code"]
    ranked = running_totals(
        materialize(articles), VENUE_KEY, order_by, measures
    ).filter("sold_total > 0")
    cutoff_ranks = ranked.groupBy(*VENUE_KEY).agg(
        *[
            expr(f"count_if(100 * sold <= {pct} * sold_total) + 1 AS reach_{pct}")
            for pct in PARETO_PCTS
        ]
    )
    return look_up(ranked, cutoff_ranks, VENUE_KEY).selectExpr(
        *VENUE_ARTICLE_KEY,
        "units",
        "cents / 100 AS amount",
        "int(sales_rank) AS sales_rank",
        "100 * cents / sold_total AS share_pct",
        "100 * sold / sold_total AS cumulative_pct",
        *[f"sales_rank <= reach_{pct} AS in_top_{pct}" for pct in PARETO_PCTS],
    )


@job
def department_weekly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's revenue, revenue share and centred moving average for every report of its venue."""
    department_key = [*VENUE_KEY, "department_code"]
    week_key = [*VENUE_KEY, "report_start"]
    weekly_sales = materialize(
        Tables(spark, data_dir)["article_sales"]
        .dropna(subset=["report_start", "department_code"])
        .groupBy(*week_key, "department_code")
        .agg(
            F.sum(cents("amount")).alias("cents"),
            count_distinct("article_code").alias("article_count"),
        )
    )
    week_totals = weekly_sales.groupBy(*week_key).agg(
        F.sum("cents").alias("week_cents")
    )
    weeks = with_indexed_periods(weekly_sales, VENUE_KEY, ["report_start"]).join(
        week_totals, week_key
    )
    return (
        complete_grid(weekly_sales.select(*department_key).distinct(), weeks, VENUE_KEY)
        .join(weekly_sales, [*week_key, "department_code"], "left")
        .fillna(0, ["cents", "article_count"])
        .select(
            *week_key,
            "department_code",
            (col("cents") / 100).alias("amount"),
            "article_count",
            percent("cents", "week_cents").alias("share_pct"),
            (
                Series(department_key, ["report_start"]).centered_mean("cents", 4) / 100
            ).alias("centered_mean_4"),
        )
    )


@job
def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article count, units and revenue per department over all reports, ranked by units within each venue."""
    departments = (
        Tables(spark, data_dir)["article_sales"]
        .filter("department_name IS NOT NULL")
        .groupBy(*VENUE_KEY, "department_name")
        .agg(
            count_distinct("article_code").alias("article_count"),
            F.sum("units").alias("units"),
            (F.sum(cents("amount")) / 100).alias("amount"),
        )
    )
    measures = {"units_rank": lit(1), "served": col("units"), "earned": col("amount")}
    return running_totals(
        materialize(departments),
        VENUE_KEY,
        [desc("units"), "department_name"],
        measures,
    ).select(
        *departments.columns,
        percent("units", "served_total").alias("units_pct"),
        percent("amount", "earned_total").alias("amount_pct"),
        col("units_rank").cast("int"),
    )


@job
def top_sales_groups(
    spark: SparkSession,
    data_dir: str,
    by: str = "article_name",
    measure: str = "amount",
    statistic: str = "sum",
    top: int = 15,
) -> DataFrame:
    """Return each venue's top articles or departments by the sum, mean or median of their weekly amounts or units."""
    if statistic not in ("sum", "mean", "median"):
        raise InvalidInputError("the statistic must be sum, mean or median")
    group_key = [*VENUE_KEY, "group_name"]
    sales = (
        Tables(spark, data_dir)["article_sales"]
        .select(*VENUE_KEY, col(by).alias("group_name"), measure)
        .dropna()
    )
    if statistic == "median":
        aggregated = exact_quantiles(sales, group_key, measure, {"group_value": 0.5})
    else:
        aggregated = sales.groupBy(*group_key).agg(
            getattr(F, statistic)(measure).alias("group_value")
        )
    return top_k(
        aggregated,
        VENUE_KEY,
        [F.round("group_value", 6).desc(), "group_name"],
        top,
        "group_rank",
    )
