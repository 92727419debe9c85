"""Split Markdown documents into self-contained chunks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from bistrolake.functions.delimited import empty_as_null
from bistrolake.functions.text import file_stem, strip


def _extract_heading(text: Column | str) -> Column:
    return strip(regexp_extract(text, r"\A#*([^\n]*)", 1))


def chunk_markdown(documents: DataFrame) -> DataFrame:
    """Return one row per non-empty "## " section or preamble, prefixed with the document title and numbered from 0.

    A document with no content below its first line is returned unchanged as a single chunk.
    """

    def parse_section(raw_section: Column, index: Column) -> Column:
        content = strip(regexp_replace(raw_section, r"\A[^\n]*", ""))
        return struct(
            when(index > 0, _extract_heading(raw_section)).alias("heading"),
            content.alias("content"),
        )

    raw_sections = split(replace("body", lit("\r\n"), lit("\n")), r"\n(?=## )")
    sections = F.filter(
        transform(raw_sections, parse_section), lambda section: section["content"] != ""
    )
    title = when(col("body").startswith("#"), _extract_heading("body")).otherwise(
        file_stem("file_name")
    )
    chunk_text = concat_ws(
        "\n",
        concat(lit("# "), "title"),
        concat(lit("## "), empty_as_null(col("section.heading"))),
        "section.content",
    )
    return (
        documents.filter("body IS NOT NULL")
        .withColumns({"title": title, "sections": sections})
        .withColumn("whole", when(size("sections") == 0, col("body")))
        .select(
            "file_id",
            "venue_id",
            "title",
            "whole",
            posexplode_outer("sections").alias("chunk_no", "section"),
        )
        .select(
            "file_id",
            coalesce("chunk_no", lit(0)).alias("chunk_no"),
            "venue_id",
            "section.heading",
            coalesce("whole", chunk_text).alias("chunk_text"),
        )
    )
