"""Passage retrieval over venue documents and reviews, used to ground answers to diners' questions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bistrolake.operators.skew import ensure_min_partitions
from bistrolake.operators.tfidf import LAYOUT, TopKSearch, TfidfIndex
from bistrolake.plans.reviews import clean_reviews
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY
from bistrolake.sources.markdown import chunk_markdown
from bistrolake.sources.tables import Tables, VenueIds
from bistrolake.storage.lake import Lake

TOP_K = 4
MIN_SCORE = 0.05

_REVIEW_PASSAGE = r"""concat_ws('\n',
    format_string('Reseña de %s en %s (%s):',
        coalesce(author, ''), platform, coalesce(string(review_date), 'fecha desconocida')),
    review_text,
    'Aspectos positivos: ' || positive_aspects,
    'Aspectos negativos: ' || negative_aspects) AS chunk_text"""


def build_corpus_chunks(text_files: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union Markdown sections and cleaned reviews into one set of chunks keyed by ``chunk_id``."""
    doc_chunks = chunk_markdown(text_files.filter("kind = 'knowledge'")).selectExpr(
        "concat('doc:', file_id, ':', chunk_no) AS chunk_id",
        *VENUE_KEY,
        "heading",
        "chunk_text",
    )
    review_chunks = reviews.selectExpr(
        "concat('review:', review_id) AS chunk_id", *VENUE_KEY, _REVIEW_PASSAGE
    )
    return doc_chunks.unionByName(review_chunks, allowMissingColumns=True)


def _load_chunks(tables: Tables) -> DataFrame:
    return build_corpus_chunks(tables["text_files"], clean_reviews(tables["reviews"]))


def _build_chunk_index(tables: Tables) -> TfidfIndex:
    return TfidfIndex.build(_load_chunks(tables), VENUE_KEY, "chunk_id", "chunk_text")


def load_or_build_index(
    lake: Lake, name: str, provenance: dict, build_index: Callable[[], TfidfIndex]
) -> TfidfIndex:
    """Load index ``name`` from the lake, building it first if it is missing or its source files or settings changed."""
    provenance = provenance | {"layout": LAYOUT}
    if lake.note(f"{name}/provenance.json") != provenance:
        lake.write_note(f"{name}/provenance.json", {})
        build_index().save(lake, name)
        lake.write_note(f"{name}/provenance.json", provenance)
    return TfidfIndex.load(lake, name)


@job
def knowledge_corpus_chunks(
    spark: SparkSession, data_dir: str, venues: VenueIds = None
) -> DataFrame:
    """Return each venue's searchable chunks: document sections and reviews."""
    return _load_chunks(Tables(spark, data_dir, venues=venues))


@job
def knowledge_tfidf_index(
    spark: SparkSession, data_dir: str, venues: VenueIds = None
) -> DataFrame:
    """Compute TF-IDF weights for each chunk's unigrams and bigrams within its venue's corpus."""
    postings = _build_chunk_index(Tables(spark, data_dir, venues=venues)).postings
    return postings.drop("idf").withColumnRenamed("frequency", "chunk_frequency")


@job
def knowledge_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hits: int = TOP_K,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Retrieve the top-scoring chunks from a venue's corpus for each diner question about that venue.

    The index is stored in ``output_dir`` and rebuilt only when the documents or reviews change.
    """
    tables = Tables(spark, data_dir)
    lake = Lake(spark, output_dir)
    provenance = tables.provenance("text_files", "reviews")
    index = load_or_build_index(
        lake, "indexes/knowledge", provenance, lambda: _build_chunk_index(tables)
    )
    prompts = (
        tables["assistant_answers"]
        .selectExpr(*VENUE_KEY, "prompt", "prompt AS text")
        .distinct()
    )
    return TopKSearch(index, prompts, "prompt", "text", hits, min_score).hits()


@job
def document_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hits: int = TOP_K,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Retrieve the ``documents`` most similar to each ``benchmark`` text, using TF-IDF over one large shared corpus."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, output_dir)

    def build_index() -> TfidfIndex:
        return TfidfIndex.build(
            ensure_min_partitions(tables["documents"].select("doc_id", "text")),
            [],
            "doc_id",
            "text",
        )

    index = load_or_build_index(
        lake, "indexes/documents", tables.provenance("documents"), build_index
    )
    return TopKSearch(
        index, tables["benchmark"], "item_id", "text", hits, min_score
    ).hits()
