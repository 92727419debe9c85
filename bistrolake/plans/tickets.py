"""Point-of-sale tickets: cleaning, incremental upserts, and data quality checks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_format,
    explode,
    expr,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    weekday,
    xxhash64,
)

from bistrolake import settings
from bistrolake.functions.numeric import cents
from bistrolake.operators.checks import require_same_count
from bistrolake.operators.ordered import upsert_latest
from bistrolake.operators.outliers import OutlierRule
from bistrolake.operators.quantiles import exact_quantiles, histogram, value_counts
from bistrolake.operators.reshape import melt
from bistrolake.plans.workbooks import delivered_workbooks
from bistrolake.registry import job
from bistrolake.schemas import DOCUMENT_KEY, VENUE_KEY
from bistrolake.sources.tables import Tables
from bistrolake.storage.keyed_table import KeyedTable
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

TICKET_VALUE_COLUMNS = ["ticket_date", "document_total", "receipt_count"]
TICKET_FLAG_COLUMNS = ["weekday", "is_closing_day", "is_amount_outlier"]
QUANTILE_LEVELS = {
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
    "p999": 0.999,
}
CLOSING_DAY_SHARE_THRESHOLD = 0.1
OUTLIER_QUANTILE = 0.999

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# A distinct-count sketch keeps the 2 ** 14 smallest hashes, for a standard error of 0.8%.
SKETCH_BITS = 14


def clean_tickets(
    tickets: DataFrame,
    closing_weekday: int = settings.CLOSING_WEEKDAY,
    outlier_level: float = OUTLIER_QUANTILE,
) -> DataFrame:
    """Flag tickets on the weekly closing day or above their venue's ``outlier_level`` quantile, without dropping rows.

    Amounts repeat often, so the quantile is computed from pre-aggregated counts per amount.
    """
    amount_counts = materialize(value_counts(tickets, VENUE_KEY, "document_total"))
    thresholds = materialize(
        exact_quantiles(
            amount_counts,
            VENUE_KEY,
            "document_total",
            {"amount_limit": outlier_level},
            "weight",
        )
    )
    return tickets.join(thresholds, VENUE_KEY).select(
        *tickets.columns,
        weekday("ticket_date").alias("weekday"),
        (weekday("ticket_date") == closing_weekday).alias("is_closing_day"),
        expr("document_total > amount_limit").alias("is_amount_outlier"),
    )


def compute_weekday_activity(
    tickets: DataFrame, below_share: float = CLOSING_DAY_SHARE_THRESHOLD
) -> DataFrame:
    """Compute tickets per active day by venue and weekday, and compare with the venue's mean across weekdays."""
    return (
        tickets.groupBy(*VENUE_KEY, "ticket_date")
        .count()
        .repartition(*VENUE_KEY)
        .groupBy(*VENUE_KEY, weekday("ticket_date").alias("weekday"))
        .agg(count("*").alias("active_days"), avg("count").alias("rows_per_day"))
        .withColumn(
            "venue_level", avg("rows_per_day").over(Window.partitionBy(*VENUE_KEY))
        )
        .withColumn(
            "is_closing_day", expr("round(rows_per_day / venue_level, 9)") < below_share
        )
    )


def flag_tickets_by_inferred_rules(tickets: DataFrame) -> DataFrame:
    """Flag tickets on an inferred closing day, and the highest amounts at venues where outliers are detected."""
    thresholds = materialize(
        OutlierRule(tickets, VENUE_KEY, "document_total")
        .audit()
        .select(*VENUE_KEY, "flag_threshold")
    )
    weekday_activity = materialize(
        compute_weekday_activity(tickets.filter("ticket_date IS NOT NULL"))
    )
    flag_exprs = [
        "is_closing_day IS TRUE AS is_closing_day",
        "(document_total > flag_threshold) IS TRUE AS is_amount_outlier",
    ]
    return (
        tickets.withColumn("weekday", weekday("ticket_date"))
        .join(weekday_activity, [*VENUE_KEY, "weekday"], "left")
        .join(thresholds, VENUE_KEY, "left")
        .selectExpr(*tickets.columns, "weekday", *flag_exprs)
    )


def merge_tickets(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert tickets, keeping each document's latest delivered row, or else its most recently exported stored row."""
    exported_on = (
        col("report_generated_on")
        if "report_generated_on" in stored.columns
        else lit(0)
    )
    return upsert_latest(
        stored.withColumn("recency", exported_on),
        delivered.withColumn("recency", struct("source_file", "row_no")),
        DOCUMENT_KEY,
        TICKET_VALUE_COLUMNS,
    )


@job
def silver_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    closing_weekday: int = settings.CLOSING_WEEKDAY,
    outlier_level: float = OUTLIER_QUANTILE,
) -> DataFrame:
    """Write tickets to Silver with their weekday, closing-day flag and outlier flag."""
    bronze = Tables(spark, data_dir).validated("tickets")
    silver = Lake(spark, output_dir).write(
        "silver/tickets", clean_tickets(bronze, closing_weekday, outlier_level)
    )
    require_same_count(bronze, silver, "silver/tickets")
    return silver.select(
        *DOCUMENT_KEY, "ticket_date", "document_total", *TICKET_FLAG_COLUMNS
    )


@job
def ticket_report_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered ticket listings into ``silver/current_tickets``, on top of the ``tickets`` table."""
    seed = Tables(spark, data_dir)["tickets"]
    schema = seed.select(
        *DOCUMENT_KEY, *TICKET_VALUE_COLUMNS, lit("kept").alias("merge_action")
    ).schema
    target_table = KeyedTable(
        spark,
        Lake(spark, output_dir).path("silver/current_tickets"),
        DOCUMENT_KEY,
        schema,
    )
    return target_table.merge(
        seed,
        partial(
            merge_tickets, delivered=delivered_workbooks(spark, data_dir).tickets()
        ),
    )


@job
def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate documents and flag those with conflicting versions.

    Duplicates are first detected by key, so only their rows need to be compared across all columns.
    """
    tickets = Tables(spark, data_dir)["tickets"]
    duplicate_keys = materialize(
        tickets.groupBy(*DOCUMENT_KEY).count().filter("count > 1").drop("count")
    )
    return (
        tickets.join(duplicate_keys, DOCUMENT_KEY, "left_semi")
        .groupBy(*tickets.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            count_distinct("source_file").alias("source_files"),
            F.min("document_total").alias("min_total"),
            F.max("document_total").alias("max_total"),
            expr(
                "min_total < max_total OR min(ticket_date) < max(ticket_date) AS is_conflicting"
            ),
        )
    )


@job
def closing_weekday_detection(
    spark: SparkSession, data_dir: str, below_share: float = CLOSING_DAY_SHARE_THRESHOLD
) -> DataFrame:
    """Detect each venue's closing day: a weekday whose ticket volume is under ``below_share`` of the venue's mean."""
    return compute_weekday_activity(Tables(spark, data_dir)["tickets"], below_share)


@job
def silver_generic_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a newly onboarded restaurant's tickets to Silver, flagged using rules inferred from its own data.

    Closing days are inferred, and the highest amounts are flagged only at venues where outliers are detected.
    """
    bronze = Tables(spark, data_dir).validated("tickets")
    silver = Lake(spark, output_dir).write(
        "silver/generic_tickets", flag_tickets_by_inferred_rules(bronze)
    )
    require_same_count(bronze, silver, "silver/generic_tickets")
    return silver.select(
        *DOCUMENT_KEY, "ticket_date", "document_total", *TICKET_FLAG_COLUMNS
    )


@job
def ticket_amount_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute a histogram of ticket amounts per venue, with bins spanning the venue's minimum to maximum."""
    amounts = Tables(spark, data_dir)["tickets"].select(
        *VENUE_KEY, cents("document_total").cast("bigint").alias("cents")
    )
    cents_histogram = histogram(amounts, VENUE_KEY, "cents", bins)
    return cents_histogram.withColumns(
        {edge: col(edge) / 100 for edge in ("bin_low", "bin_high")}
    )


@job
def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ticket amount percentiles per venue and overall, using bounded-size sketches."""
    tickets = Tables(spark, data_dir)["tickets"]
    agg_exprs = [
        count("*").alias("row_count"),
        percentile_approx(
            "document_total", list(QUANTILE_LEVELS.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
    ]
    venue_stats = (
        tickets.groupBy(*VENUE_KEY)
        .agg(*agg_exprs)
        .withColumn("scope_name", col("venue_id").cast("string"))
    )
    scope_stats = venue_stats.drop(*VENUE_KEY).unionByName(
        tickets.agg(*agg_exprs).withColumn("scope_name", lit("all"))
    )
    estimates = {
        name: col("estimates")[index] for index, name in enumerate(QUANTILE_LEVELS)
    }
    return scope_stats.select("*", melt(estimates, "quantile_name", "estimate")).select(
        "scope_name", "quantile_name", "row_count", "estimate"
    )


@job
def approx_distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct document counts per month and overall, without shuffling ticket rows.

    A theta sketch depends only on the set of documents, so duplicates and row order do not affect the estimate.
    """
    monthly_sketches = (
        Tables(spark, data_dir)["tickets"]
        .groupBy(trunc("ticket_date", "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(xxhash64(*DOCUMENT_KEY), SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period_name", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("period_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
                "estimated_documents"
            ),
        )
    )
