"""Parsers for CSV files with a header row: holiday lists, event lists and review engagement samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, posexplode_outer, when

from bistrolake.functions.delimited import (
    parse_csv_records,
    empty_as_null,
    get_field_by_header,
)
from bistrolake.functions.parsing import integer, iso_date


def parse_data_records(text_files: DataFrame, *kinds: str) -> DataFrame:
    """Return one row per data record, numbered from 1, with its ``fields`` and the file's ``headers``."""
    return (
        text_files.filter(col("kind").isin(*kinds))
        .withColumn("records", parse_csv_records("body"))
        .withColumn("headers", get("records", 0))
        .select(
            "file_id",
            "venue_id",
            "kind",
            "headers",
            posexplode_outer("records").alias("record_no", "fields"),
        )
        .filter("record_no > 0")
    )


def _get_field(name: str) -> Column:
    return empty_as_null(get_field_by_header("fields", "headers", name))


def parse_calendar_entries(text_files: DataFrame) -> DataFrame:
    """Parse holidays and events into a common schema.

    Entries without a start date or title are kept and flagged as incomplete.
    """
    is_event = col("kind") == "events"

    def get_field_by_kind(holiday_header: str, event_header: str) -> Column:
        return when(is_event, _get_field(event_header)).otherwise(
            _get_field(holiday_header)
        )

    return (
        parse_data_records(text_files, "holidays", "events")
        .select(
            "file_id",
            "record_no",
            "venue_id",
            "kind",
            iso_date(get_field_by_kind("fecha", "fecha_inicio")).alias("start_date"),
            iso_date(get_field_by_kind("fecha", "fecha_fin")).alias("end_date"),
            get_field_by_kind("festivo_nombre", "nombre_evento").alias("title"),
            get_field_by_kind("nivel", "categoria").alias("category"),
            when(
                is_event, integer(_get_field("intensidad_sugerida")).try_cast("int")
            ).alias("intensity"),
        )
        .withColumn("is_complete", expr("start_date IS NOT NULL AND title IS NOT NULL"))
    )


def parse_engagement_records(text_files: DataFrame) -> DataFrame:
    """Parse the separately collected review sample, including author statistics and reaction counts."""
    local_guide = _get_field("es_local_guide")
    return parse_data_records(text_files, "engagement").select(
        "file_id",
        "record_no",
        "venue_id",
        _get_field("autor").alias("author"),
        _get_field("texto").alias("review_text"),
        when(local_guide.isin("True", "False"), local_guide == "True").alias(
            "is_local_guide"
        ),
        integer(_get_field("n_resenas_autor")).alias("author_reviews"),
        integer(_get_field("n_fotos_autor")).alias("author_photos"),
        integer(_get_field("reacciones_total")).alias("reactions"),
    )
