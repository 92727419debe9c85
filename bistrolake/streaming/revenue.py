"""Daily revenue, updated incrementally as ticket exports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from bistrolake.registry import job
from bistrolake.schemas import VENUE_DAY_KEY
from bistrolake.storage.lake import Lake
from bistrolake.streaming.runner import (
    FILES_PER_BATCH,
    first_sightings,
    upsert_stream,
    read_stream,
)


def aggregate_running_revenue(tickets: DataFrame) -> DataFrame:
    """Aggregate revenue and distinct document counts per venue and day.

    Streaming does not support distinct counts, so deduplicated document ids are unioned with the amounts as separate
    rows. The state holds one small entry per document, partitioned by document, plus one per venue and day.
    """
    daily_tickets = tickets.withColumnRenamed("ticket_date", "service_date")
    distinct_documents = first_sightings(
        daily_tickets.select(*VENUE_DAY_KEY, "document_id")
    )
    return (
        daily_tickets.select(*VENUE_DAY_KEY, "document_total")
        .unionByName(distinct_documents, allowMissingColumns=True)
        .groupBy(*VENUE_DAY_KEY)
        .agg(
            F.sum("document_total").alias("revenue"),
            count("document_id").alias("ticket_count"),
            try_divide(F.sum("document_total"), count("document_id")).alias(
                "ticket_avg"
            ),
            F.max("document_total").alias("ticket_max"),
        )
    )


@job
def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert revenue from new ticket files into ``gold/live_daily_revenue``, rewriting only the affected days."""
    daily_revenue = aggregate_running_revenue(
        read_stream(spark, data_dir, "tickets", files_per_batch)
    )
    return upsert_stream(
        daily_revenue, Lake(spark, output_dir), "gold/live_daily_revenue", VENUE_DAY_KEY
    )
