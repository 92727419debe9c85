"""Tips: cleaning and aggregation by weekday."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    map_from_entries,
    struct,
    try_divide,
    weekday,
)

from bistrolake.functions.numeric import cents, percent
from bistrolake.plans.workbooks import delivered_workbooks
from bistrolake.registry import job
from bistrolake.schemas import DOCUMENT_KEY, VENUE_KEY, WORKBOOK_KEY
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake


def clean_tips(tips: DataFrame) -> DataFrame:
    """Flag tips that exceed the bill, and rows where bill plus tip differs from the total by more than a cent."""
    diff_cents = cents(col("document_amount") + col("tip")) - cents("document_total")
    return tips.withColumns(
        {
            "is_anomalous": expr("tip > document_amount"),
            "is_incoherent": F.abs(diff_cents) > 1,
        }
    )


@job
def silver_tips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load tip reports into Bronze and write them to Silver with data quality flags, leaving values unchanged."""
    lake = Lake(spark, output_dir)
    bronze = lake.write("bronze/tips", delivered_workbooks(spark, data_dir).tips())
    return lake.write("silver/tips", clean_tips(bronze)).select(
        *WORKBOOK_KEY,
        "row_no",
        "document_id",
        "document_amount",
        "tip",
        "document_total",
        "is_anomalous",
        "is_incoherent",
    )


@job
def tips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tips by venue and weekday. Tip reports have no dates, so each tip uses its ticket's date.

    Tips are pre-aggregated per document to avoid a many-to-many join when both sides contain duplicates.
    """
    tip_pct = percent("tip", "document_amount")
    tips_per_document = (
        clean_tips(delivered_workbooks(spark, data_dir).tips())
        .filter("NOT is_anomalous")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count("*").alias("tips"),
            F.sum("tip").alias("tip_sum"),
            count(tip_pct).alias("pcts"),
            F.sum(tip_pct).alias("pct_sum"),
        )
    )
    tips_with_dates = (
        Tables(spark, data_dir)["tickets"]
        .select(*DOCUMENT_KEY, "ticket_date")
        .join(tips_per_document, DOCUMENT_KEY)
    )
    weekday_stats = (
        tips_with_dates.dropDuplicates([*DOCUMENT_KEY, "ticket_date"])
        .groupBy(*VENUE_KEY, weekday("ticket_date").alias("weekday"))
        .agg(
            struct(
                F.sum("tips").alias("tip_count"),
                (F.sum("tip_sum") / F.sum("tips")).alias("mean_tip"),
                try_divide(F.sum("pct_sum"), F.sum("pcts")).alias("mean_tip_pct"),
            ).alias("tipping")
        )
    )
    return (
        weekday_stats.groupBy(*VENUE_KEY)
        .agg(map_from_entries(collect_list(struct("weekday", "tipping"))).alias("week"))
        .selectExpr(*VENUE_KEY, "week", "explode(sequence(0, 6)) AS weekday")
        .selectExpr(
            *VENUE_KEY,
            "weekday",
            "coalesce(week[weekday].tip_count, 0) AS tip_count",
            "week[weekday].mean_tip AS mean_tip",
            "week[weekday].mean_tip_pct AS mean_tip_pct",
        )
    )
