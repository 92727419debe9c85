"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results are materialized as
Parquet, so losing an executor recomputes at most part of one stage. All stages but the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from bistrolake.llm import mixing, packing, queries
from bistrolake.llm.line_dedup import drop_shared_lines
from bistrolake.llm.near_dedup import drop_near_duplicates
from bistrolake.llm.quality import evaluate_quality
from bistrolake.storage.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _refresh_document_columns(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` and select the document columns after a stage that may have changed the text."""
    return docs.withColumn(
        "n_chars", coalesce(length("text"), "n_chars").cast("long")
    ).select(DOCUMENT_COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. The line model trains on labels in ``sf_dir``."""
    evaluated = evaluate_quality(
        docs.select(DOCUMENT_COLUMNS), queries.build_line_model(spark, sf_dir)
    )
    return evaluated.filter("kept").select(DOCUMENT_COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in its first document. All rows are retained, even if their text becomes empty."""
    return _refresh_document_columns(drop_shared_lines(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, 0.8 threshold) and drop duplicate rows."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. A document appears up to twice, possibly in part, and never if it has no words."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return _refresh_document_columns(
        mixing.build_mixed_documents(docs, queries.standard_mix(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return its pieces with their token ids and sequence offsets."""
    packed = packing.pack_pieces(queries.standard_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
