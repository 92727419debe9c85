"""Near-duplicate detection using MinHash signatures, chosen-path trees, exact verification and connected components.

Documents with identical shingle sets are deduplicated before the search. The trees generate candidate groups, and edges
within each group are verified against the full sets in tiles of bounded size. Each tile emits only a spanning star per
component, so it never produces more edges than it has members.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from bistrolake.errors import InvalidInputError
from bistrolake.llm.batches import use_small_batches, iter_group_chunks
from bistrolake.llm.chosen_path import Forest, find_candidate_groups
from bistrolake.llm.components import connected_components, label_components
from bistrolake.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    document_key,
    lookup_documents,
    flatten_row_struct,
)
from bistrolake.llm.shingles import pairwise_intersection_sizes, shingle_sets, sketch
from bistrolake.operators.ordered import first_per_key
from bistrolake.operators.reshape import union_all
from bistrolake.operators.skew import MAX_BROADCAST_KEYS, look_up
from bistrolake.settings import SEED
from bistrolake.storage.scratch import materialize, shuffled_joins

# Approximate limit on shingles per tile, applied in addition to the row limit.
TILE_SHINGLES = 1_000_000
# Shingles above this document frequency within a tile are treated as common and get no posting list.
MAX_SHINGLE_DOC_FREQ = 4


class SimilarityConfig(NamedTuple):
    """Similarity criteria and search settings for near-duplicate detection.

    ``recall`` is the minimum probability of finding a pair whose similarity is exactly ``threshold``. ``node_size`` is
    the maximum number of sets compared exhaustively at once; it affects the cost but not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    node_size: int = 128
    seed: int = SEED


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _iter_tiles(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield the rows and shingle sets of each tile."""
    for chunk in iter_group_chunks(batches, "tile"):
        sets = shingle_sets(chunk["text"], shingle_words)
        for start, row_count in zip(
            *np.unique(chunk["tile"].to_numpy(), return_index=True, return_counts=True)[
                1:
            ]
        ):
            yield chunk.slice(start, row_count), sets[start : start + row_count]


def _link_tiles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    for rows, sets in _iter_tiles(batches, similarity.shingle_words):
        ids = rows["doc_id"].to_numpy()
        sizes = np.array(list(map(len, sets)))
        overlaps = pairwise_intersection_sizes(sets)
        adjacency = threshold.denominator * overlaps >= threshold.numerator * (
            sizes[:, None] + sizes - overlaps
        )
        roots = ids[label_components(len(ids), *np.nonzero(np.triu(adjacency, 1)))]
        yield pa.record_batch({"high": ids[roots < ids], "low": roots[roots < ids]})


def _links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare all sets within each ``tile`` exactly and return edges that span the resulting components."""
    sorted_tiles = _partition_by_tile(tiles.select("tile", "doc_id", "text"))
    return sorted_tiles.mapInArrow(
        partial(_link_tiles, similarity), "high long, low long"
    )


def _with_block_count(members: DataFrame, node_size: int, name: str) -> DataFrame:
    """Return the number of blocks needed to hold the members of each ``leader`` group."""
    required_blocks = greatest(
        count("*") / node_size, F.sum("n_shingles") / TILE_SHINGLES
    )
    return members.groupBy("leader").agg(
        least(ceil(required_blocks), count("*")).alias(name)
    )


def _block(block_count_col: str, salt: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id", salt), block_count_col)


def _emit_shingle_postings(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's (document, shingle) postings; a common shingle is emitted once, with a null ``document``."""
    for rows, sets in _iter_tiles(batches, shingle_words):
        shingles = np.concatenate(sets)
        doc_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        _, first_indices, inverse_indices, doc_freqs = np.unique_all(shingles)
        is_common = doc_freqs[inverse_indices] > MAX_SHINGLE_DOC_FREQ
        emit_mask = ~is_common | (
            first_indices[inverse_indices] == np.arange(len(shingles))
        )
        documents = rows["document"].take(
            pa.array(doc_indices[emit_mask], mask=is_common[emit_mask])
        )
        yield pa.record_batch(
            {"document": documents, "shingle": shingles[emit_mask].view(np.int64)}
        )


def _find_rare_shingles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count rare ``shingles`` per ``document`` and ``tile``, a hash of the exact set of documents containing them."""
    postings = materialize(
        _partition_by_tile(
            members.withColumn("tile", xxhash64("leader", _block("blocks", lit(0))))
        ).mapInArrow(
            partial(_emit_shingle_postings, similarity.shingle_words),
            f"{DOCUMENT_KEY}, shingle long",
        )
    )
    shingle_stats = postings.groupBy("shingle").agg(
        expr("IF(count(document) = count(*), count(*), NULL) AS holders"),
        expr("bit_xor(xxhash64(document)) AS tile"),
    )
    rare_postings = look_up(
        postings,
        shingle_stats.filter(col("holders") <= similarity.node_size),
        ["shingle"],
    )
    return materialize(
        rare_postings.groupBy("document", "tile", "holders").agg(
            count("*").alias("shingles")
        )
    )


def _outside_main_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members outside their group's largest component, with the group's minimum set size as ``smallest``."""
    labelled = members.drop("text").join(components, "doc_id", "left")
    labelled = labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
    group_stats = (
        labelled.groupBy("leader", "component_id")
        .agg(count("*").alias("members"), F.min("n_shingles").alias("smallest"))
        .groupBy("leader")
        .agg(
            expr("max((members, component_id)).component_id AS main"),
            F.min("smallest").alias("smallest"),
        )
    )
    return materialize(
        look_up(labelled, group_stats, ["leader"]).filter("component_id <> main")
    )


def _build_cross_join_tiles(
    probes: DataFrame, members: DataFrame, grid_rows: DataFrame
) -> DataFrame:
    """Tile the cross join of each group's probes and members; ``grid_rows`` gives the number of rows in each grid."""
    probe_side = look_up(probes, grid_rows, ["leader"]).withColumn(
        "column", expr("explode(sequence(0L, blocks - 1))")
    )
    member_side = look_up(members, grid_rows, ["leader"]).withColumn(
        "row", expr("explode(sequence(0L, rows - 1))")
    )
    grid = probe_side.withColumn("row", _block("rows", lit(0))).unionByName(
        member_side.withColumn("column", _block("blocks", lit(0)))
    )
    return grid.withColumn("tile", xxhash64("leader", "row", "column"))


def _build_unmatched_tiles(
    members: DataFrame, unmatched: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that pair each unmatched document with every possible match in its group.

    At threshold t, sets of sizes a and b match only if they share at least t / (1 + t) * (a + b) shingles. A document
    with too few common shingles to reach that overlap is compared only with documents that share one of its rare ones.
    """
    # Broadcast the unmatched keys when there are few enough, to avoid shuffling the texts by group.
    maybe_broadcast = (
        broadcast if unmatched.count() <= MAX_BROADCAST_KEYS else lambda df: df
    )
    unique_members = first_per_key(
        members.join(maybe_broadcast(unmatched), "leader", "left_semi"),
        ["document"],
        ["leader"],
    )
    rare_counts = _find_rare_shingles(unique_members, similarity)
    min_overlap = (
        expr("n_shingles + smallest")
        * (similarity.threshold / (1 + similarity.threshold))
        - 1e-6
    )
    with_counts = unmatched.join(
        rare_counts.groupBy("document").agg(F.sum("shingles").alias("rare")),
        "document",
        "left",
    )
    cross_join_docs = with_counts.filter(
        expr("n_shingles - coalesce(rare, 0)") >= min_overlap
    )
    probes = materialize(
        members.join(
            maybe_broadcast(cross_join_docs), ["leader", "document"], "left_semi"
        )
    )
    candidate_tiles = rare_counts.filter("holders > 1").join(
        unmatched, "document", "left_semi"
    )
    rare_shingle_tiles = rare_counts.join(candidate_tiles, "tile", "left_semi").join(
        unique_members, "document"
    )
    grid_rows = maybe_broadcast(_with_block_count(probes, similarity.node_size, "rows"))
    return union_all(
        [rare_shingle_tiles, _build_cross_join_tiles(probes, members, grid_rows)]
    )


def _find_verified_components(
    members: DataFrame, known_edges: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute connected components over the known edges and all verified edges within groups.

    Most groups fit in one tile. Larger groups are randomly partitioned into tiles twice, which connects a cluster of
    near duplicates at linear cost. The smallest member is replicated to every first-round tile, since pages that share
    a template connect through the shortest one. Members left outside the main component get a second, complete search.
    """
    large_groups = members.filter("blocks > 1")
    smallest_members = first_per_key(
        large_groups, ["leader"], ["n_shingles", "document"]
    )
    tiles = (
        members.withColumn("deal", expr("explode(sequence(1, IF(blocks > 1, 2, 1)))"))
        .withColumn("block", _block("blocks", col("deal")))
        .unionByName(
            smallest_members.selectExpr(
                "*", "1 AS deal", "explode(sequence(0L, blocks - 1)) AS block"
            )
        )
        .withColumn("tile", xxhash64("leader", "deal", "block"))
    )
    components = connected_components(
        _links(tiles, similarity).unionByName(known_edges)
    )
    unmatched = _outside_main_component(large_groups, components)
    if unmatched.isEmpty():
        return components
    second_pass_edges = _links(
        _build_unmatched_tiles(large_groups, unmatched, similarity), similarity
    )
    return connected_components(
        components.toDF("high", "low").unionByName(second_pass_edges)
    )


def cluster_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``document``, ``n_shingles`` and ``component_id`` for each distinct document that contains words.

    Texts are read twice and shuffled once; only candidate texts are processed further. The intermediate tables grow
    with the corpus, so keys are broadcast only after their count has been checked.
    """
    if similarity.shingle_words < 1 or similarity.node_size < 2:
        raise InvalidInputError(
            "a shingle has at least one word, and a node holds at least two sets"
        )
    forest = Forest.for_recall(similarity.threshold, similarity.recall)
    use_small_batches(docs.sparkSession)
    sketches = materialize(
        docs.select(document_key(), "text").mapInArrow(
            partial(sketch, similarity.shingle_words, similarity.seed),
            f"{DOCUMENT_KEY}, n_shingles long, digest binary, signature binary",
        )
    )
    unique_sets = materialize(
        sketches.filter("document.doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles")
        .agg(F.min("document").alias("document"), F.min("signature").alias("signature"))
        .withColumn("doc_id", col("document.doc_id"))
    )
    with shuffled_joins(docs.sparkSession):
        groups = find_candidate_groups(
            unique_sets.select("doc_id", "signature"), forest, similarity.node_size
        )
        candidates = materialize(
            groups.join(
                unique_sets.select("doc_id", "document", "n_shingles"), "doc_id"
            )
        )
        with_blocks = look_up(
            candidates,
            _with_block_count(candidates, similarity.node_size, "blocks"),
            ["leader"],
        )
        members = lookup_documents(with_blocks, docs.select("doc_id", "text")).select(
            *with_blocks.columns, "row.text"
        )
        digest_matches = sketches.selectExpr("digest", "document.doc_id AS high").join(
            unique_sets, "digest"
        )
        duplicate_edges = materialize(
            digest_matches.selectExpr("high", "doc_id AS low").filter("high > low")
        )
        components = _find_verified_components(
            materialize(members), duplicate_edges, similarity
        )
    shingle_counts = sketches.select(
        "document", "n_shingles", "document.doc_id"
    ).distinct()
    return shingle_counts.join(components.hint("merge"), "doc_id", "left").select(
        "document",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def flag_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the component) and ``kept`` to every row.

    Two documents match when the Jaccard similarity of their word shingle sets, after lowercasing A-Z, is at least the
    threshold. Every match is verified against the full sets.

    A null or empty text has no shingles and matches nothing; a text shorter than a shingle counts as one shingle. A row
    with a null ``doc_id`` matches nothing, has no component and is kept. Rows that share a ``doc_id`` are treated as
    one document, and all of them are returned.
    """

    def build_result_columns(result: Column) -> dict[str, Column]:
        component_id = coalesce(result["component_id"], col("doc_id").cast("long"))
        return {
            "n_shingles": coalesce(result["n_shingles"], lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("doc_id")),
        }

    return join_document_results(
        docs,
        cluster_similar_documents(docs, similarity).hint("merge"),
        build_result_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the distinct rows that ``flag_near_duplicates`` marks as kept, with only the input columns."""
    duplicates = (
        cluster_similar_documents(docs, similarity)
        .filter("component_id <> document.doc_id")
        .hint("merge")
    )
    return flatten_row_struct(
        lookup_documents(
            docs.select(document_key())
            .distinct()
            .join(duplicates, "document", "left_anti"),
            docs,
        )
    )
