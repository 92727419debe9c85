"""Read uploaded text files: weather downloads, calendars, partner exports and Markdown documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from bistrolake.functions.text import regexp_extract_or_null
from bistrolake.operators.ordered import number_rows
from bistrolake.sources.tables import conform_to_schema


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read UTF-8 files in ``<folder>/venue_id=<id>/<kind>/`` as a ``text_files`` table, numbered in delivery order."""
    path_pattern = r"/venue_id=(\d+)/([^/]+)/([^/]+)\z"
    raw_df = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{csv,json,md}",
    )
    text_files = raw_df.filter(col("path").rlike(path_pattern)).select(
        regexp_extract_or_null("path", path_pattern, 1)
        .cast("bigint")
        .alias("venue_id"),
        regexp_extract_or_null("path", path_pattern, 2).alias("kind"),
        regexp_extract_or_null("path", path_pattern, 3).alias("file_name"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
        col("modificationTime").alias("delivered_at"),
    )
    order_by = ["delivered_at", "kind", "venue_id", "file_name"]
    return conform_to_schema(
        number_rows(text_files, [], order_by, "file_id", "bigint"), "text_files"
    )
