"""Receipt jobs: Bronze and Silver tables, reconciliation against POS tickets, and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    sequence,
)

from bistrolake.functions.numeric import cents
from bistrolake.operators.baskets import frequent_pairs
from bistrolake.operators.checks import find_duplicate_keys
from bistrolake.operators.skew import look_up
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY
from bistrolake.sources.receipts import (
    BALANCE_TOLERANCE_CENTS,
    HEADER_COLUMNS,
    TOTAL_COLUMNS,
    explode_with_position,
    parse_receipts,
    with_header,
    with_items,
    with_lines,
)
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

TICKET_KEY = ["venue_id", "ticket_id"]


def _load_receipts_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_lines(Tables(spark, data_dir)["receipt_pdfs"])


@job
def receipt_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each receipt's text lines from the word coordinates on the page."""
    return explode_with_position(
        _load_receipts_with_lines(spark, data_dir), "lines", "line_no"
    ).drop("venue_id")


@job
def bronze_receipt_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load receipt line items into Bronze; items with an unparseable price are kept and flagged."""
    items = explode_with_position(
        with_items(_load_receipts_with_lines(spark, data_dir)), "items", "item_no"
    )
    flagged_items = items.withColumn("has_price", isnotnull("amount"))
    return (
        Lake(spark, output_dir)
        .write("bronze/receipt_items", flagged_items)
        .drop("has_price")
    )


@job
def bronze_receipt_headers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load receipt headers (issuer, date and table) into Bronze; unreadable PDFs go to ``errors/receipts``."""
    pdfs = Tables(spark, data_dir)["receipt_pdfs"]
    source_columns = ["receipt_id", "venue_id", "pdf_name"]
    outputs = Lake(spark, output_dir).write_all(
        {
            "bronze/receipt_headers": with_header(with_lines(pdfs)).select(
                *source_columns, *HEADER_COLUMNS
            ),
            "errors/receipts": pdfs.filter("words IS NULL").selectExpr(
                *source_columns, "'unreadable PDF' AS reason"
            ),
        }
    )
    return outputs["bronze/receipt_headers"].drop("pdf_name")


@job
def silver_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Silver receipts with tax, total and payments, and check that the line items sum to the total."""
    lake = Lake(spark, output_dir)
    parsed = parse_receipts(Tables(spark, data_dir)["receipt_pdfs"]).selectExpr(
        "receipt_id",
        "venue_id",
        *HEADER_COLUMNS,
        "vat_pct",
        *TOTAL_COLUMNS,
        "(card > 0) IS TRUE AS paid_by_card"
    )
    receipts = lake.write("silver/receipts", parsed)
    lake.write_all(
        {
            "reports/repeated_receipt_numbers": find_duplicate_keys(
                receipts, TICKET_KEY
            ),
            "reports/unbalanced_receipts": receipts.filter("NOT is_balanced").select(
                "receipt_id", *TICKET_KEY, "total", "item_sum", "difference"
            ),
        }
    )
    return receipts.select("receipt_id", "venue_id", *TOTAL_COLUMNS)


def reconcile_receipts(receipts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Check whether each receipt has a POS ticket with the same document ID, amount and date.

    Each receipt is exploded into the few amounts within tolerance. This allows an equi-join and avoids a
    many-to-many blowup when a document has both many ticket versions and many printed copies.
    """
    receipts = receipts.withColumn("total_cents", cents("total").try_cast("bigint"))
    ticket_amounts = materialize(
        tickets.withColumnRenamed("document_id", "ticket_id")
        .transform(
            look_up, receipts.select(*TICKET_KEY).distinct(), TICKET_KEY, "left_semi"
        )
        .groupBy(
            *TICKET_KEY,
            cents("document_total").try_cast("bigint").alias("listed_cents")
        )
        .agg(
            count("*").alias("ticket_rows"),
            collect_set("ticket_date").alias("listed_dates"),
        )
    )
    candidate_cents = sequence(
        col("total_cents") - BALANCE_TOLERANCE_CENTS,
        col("total_cents") + BALANCE_TOLERANCE_CENTS,
    )
    amount_matches = (
        receipts.select(
            "receipt_id",
            *TICKET_KEY,
            "receipt_date",
            explode(candidate_cents).alias("listed_cents")
        )
        .join(ticket_amounts, [*TICKET_KEY, "listed_cents"])
        .groupBy("receipt_id")
        .agg(
            bool_or(expr("array_contains(listed_dates, receipt_date) IS TRUE")).alias(
                "same_date"
            )
        )
    )
    outcome_sql = """CASE
        WHEN ticket_rows IS NULL THEN 'unknown_document'
        WHEN total IS NULL THEN 'no_total'
        WHEN same_date IS NULL THEN 'amount_differs'
        WHEN NOT same_date THEN 'date_differs'
        ELSE 'matched' END AS outcome"""
    return (
        look_up(
            receipts,
            ticket_amounts.groupBy(*TICKET_KEY).agg(
                F.sum("ticket_rows").alias("ticket_rows")
            ),
            TICKET_KEY,
            "left",
        )
        .join(amount_matches, "receipt_id", "left")
        .selectExpr(
            "receipt_id",
            *TICKET_KEY,
            "total AS receipt_total",
            "coalesce(ticket_rows, 0) AS ticket_rows",
            outcome_sql
        )
    )


@job
def receipt_ticket_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile printed receipts against POS tickets."""
    tables = Tables(spark, data_dir)
    receipts = parse_receipts(tables["receipt_pdfs"]).select(
        "receipt_id", *TICKET_KEY, "total", "receipt_date"
    )
    return reconcile_receipts(materialize(receipts), tables["tickets"])


@job
def receipt_basket_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 2
) -> DataFrame:
    """Find product pairs that co-occur on each venue's receipts and compute their lift."""
    products = expr("filter(items, item -> item.amount IS NOT NULL).product")
    baskets = with_items(_load_receipts_with_lines(spark, data_dir)).withColumn(
        "products", products
    )
    pairs = frequent_pairs(baskets, VENUE_KEY, "receipt_id", "products", min_baskets)
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
