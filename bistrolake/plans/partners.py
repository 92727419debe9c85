"""Ingestion and schema mapping for partner restaurants' exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, to_json

from bistrolake.registry import job
from bistrolake.sources.partner_entities import ENTITIES
from bistrolake.sources.partner_files import (
    ingest_partner_files,
    map_entity_records,
    propose_mappings,
)
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake

_EXTRA_FIELDS = """transform(from_json(extra_json, 'array<struct<header: string, field: string>>'),
    extra -> concat(extra.header, '=', extra.field)) AS extra_fields"""


def _write_entities(
    lake: Lake, files: DataFrame, entities: list[str]
) -> list[DataFrame]:
    tables = {
        f"bronze/partner_{ENTITIES[entity].table}": map_entity_records(files, entity)
        .withColumn("extra_json", to_json("extras"))
        .drop("extras")
        for entity in entities
    }
    return list(lake.write_all(tables).values())


@job
def partner_file_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load partner files with an approved mapping into one Bronze table per entity, and return each file's load status.

    Files that fail to load or reference an unknown entity are listed in ``reports/partner_files_to_review``.
    """
    lake = Lake(spark, output_dir)
    files = ingest_partner_files(Tables(spark, data_dir)["text_files"]).withColumn(
        "entity", col("proposal.entity")
    )
    is_loaded = (col("outcome") == "loaded") & col("entity").isin(*ENTITIES)
    _write_entities(
        lake,
        files,
        sorted(files.filter(is_loaded).agg(collect_set("entity")).first()[0]),
    )
    files_to_review = files.filter(~is_loaded).select(
        "file_id", "venue_id", "file_name", "entity", "outcome"
    )
    lake.write("reports/partner_files_to_review", files_to_review)
    return files.select(
        "file_id",
        "venue_id",
        "outcome",
        "delimiter",
        "header_row",
        "matched_names",
        "data_rows",
    )


@job
def bronze_partner_reservations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load partner booking exports, preserving unmapped columns in ``extra_fields``."""
    files = ingest_partner_files(Tables(spark, data_dir)["text_files"])
    [bookings] = _write_entities(Lake(spark, output_dir), files, ["reservas"])
    columns = ["reservation_date", "reservation_datetime", "people", "status", "shift"]
    return bookings.selectExpr(
        "file_id", "record_no", "venue_id", *columns, _EXTRA_FIELDS
    )


@job
def bronze_partner_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load partner invoice extracts; unparseable values become null and no records are dropped."""
    files = ingest_partner_files(Tables(spark, data_dir)["text_files"])
    [invoices] = _write_entities(Lake(spark, output_dir), files, ["facturas"])
    columns = [
        "ticket_id",
        "fecha AS invoice_date",
        "base",
        "total",
        "cuadra_total AS is_balanced",
        "is_complete",
    ]
    return invoices.selectExpr(
        "file_id", "record_no", "venue_id", *columns, _EXTRA_FIELDS
    )


@job
def partner_mapping_proposal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Draft a mapping for each unmapped partner file. Drafts require manual approval before they are used to load data."""
    drafts = propose_mappings(Tables(spark, data_dir)["text_files"])
    return Lake(spark, output_dir).write("reports/partner_mapping_drafts", drafts)
