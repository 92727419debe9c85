"""Jobs that run each corpus operator on the tables in a data directory and return a compact report of the results."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    transform,
)

from bistrolake.llm import impact_search, mixing, packing, quality
from bistrolake.llm.documents import text_or_empty, words
from bistrolake.llm.language_id import fit_language_model, identify_languages
from bistrolake.llm.line_crf import LineModel
from bistrolake.llm.line_dedup import drop_shared_lines
from bistrolake.llm.near_dedup import SimilarityConfig, flag_near_duplicates
from bistrolake.llm.secret_scan import DETECTORS, scan_secrets
from bistrolake.llm.sharding import assign_shards
from bistrolake.llm.substring_dedup import remove_repeated_spans
from bistrolake.sources.tables import Tables
from bistrolake.storage import files
from bistrolake.storage.scratch import materialize

SEQUENCE_TOKENS = 1024
END_OF_TEXT_ID = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def get_duckdb_sql(name: str) -> str:
    """Return the DuckDB query that produces the same rows as the job ``name``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def build_line_model(spark: SparkSession, data_dir: str) -> LineModel:
    """Train a line model on the labelled documents, or return the prior if there is no ``labels`` table."""
    if not files.exists(spark, Tables(spark, data_dir).path("labels")):
        return quality.PRIOR
    examples = quality.weak_line_labels(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return quality.fit_line_model(examples)


def standard_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix with cyclic source weights 3, 1, 2, a budget of 1.5x the corpus and at most two epochs per source."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, [3, 1, 2]), total_share=1.5, max_epochs=2
    )


def standard_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise documents into pieces that fit in a sequence and add an ``ids_crc32`` checksum to each."""
    pieces = packing.tokenise_into_pieces(
        docs, SEQUENCE_TOKENS, END_OF_TEXT_ID, tokenizer_path
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def substring_dedup(
    spark: SparkSession, data_dir: str, min_words: int = 35
) -> DataFrame:
    """Remove long repeated spans and report each document's removed word count and a hash of the remaining text."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir), min_words)
    digest = sha2(array_join(words(text_or_empty()), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets and linked credential parts in each document."""
    strong_kinds = [detector.kind for detector in DETECTORS if detector.strong]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words used from each document."""
    return mixing.document_usage(standard_mix(read_table(spark, data_dir)))


def top_k_search(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = materialize(
        impact_search.quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    )
    index = materialize(impact_search.build_index(vectors))
    return impact_search.search(
        index, vectors.filter(col("vec_id") % query_every == 0), k
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and report each document's line counts and a hash of the remaining text."""
    deduplicated = drop_shared_lines(read_table(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign each tokenised document piece to a training sequence and offset."""
    pieces = standard_pieces(read_table(spark, data_dir), tokenizer_path)
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def near_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Cluster near duplicates and flag one document to keep per cluster."""
    flagged = flag_near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(shingle_words, threshold)
    )
    return flagged.select("doc_id", "n_shingles", "component_id", "kept")


def stratified_shards(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Assign documents to shards with equal row counts, stratified by source."""
    size = octet_length(text_or_empty()).cast("long") + 8
    checksum = crc32(text_or_empty())
    docs = read_table(spark, data_dir).select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32"), "source"
    )
    return assign_shards(docs, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "source",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality filter."""
    evaluated = quality.evaluate_quality(
        read_table(spark, data_dir).select("doc_id", "text"),
        build_line_model(spark, data_dir),
    )
    return evaluated.drop("text", "content_lines")


JOBS = (
    substring_dedup,
    secret_scan,
    source_mix,
    top_k_search,
    line_dedup,
    sequence_packing,
    language_id,
    near_dedup,
    stratified_shards,
    quality_rules,
)
