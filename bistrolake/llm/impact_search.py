"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Each dimension is a term, and a vector's quantised component in that dimension is the impact of its posting. Postings
with the same term and impact form a segment. Segments are stored by descending absolute impact and added to the score
accumulators in that order. The norm of a vector's residual bounds its remaining contribution, so a query can terminate
early once that bound prunes all but a few vectors. The remaining candidates are rescored exactly.

The index is hash-partitioned by id into shards of bounded size, and queries are partitioned into blocks. Each task
searches one shard for one block, so neither side is broadcast and duplicate vectors do not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)

from bistrolake.errors import InvalidInputError
from bistrolake.llm.batches import to_list_array, concat_ranges
from bistrolake.operators.ordered import first_per_key, top_k

# Impacts range from -LEVELS to LEVELS.
LEVELS = 32
# Check for early termination after processing the segments down to each of these impact thresholds.
PROOF_IMPACTS = (8, 4, 3, 2, 1)
# A query terminates once at most this many candidates remain per requested result.
RESCORED_PER_RESULT = 8
# Number of queries whose accumulators are held in memory at once.
QUERY_BATCH_SIZE = 256

INDEX_SCHEMA = (
    "shard long, step double, vec_ids array<long>, components array<long>,"
    " dimensions array<int>, impacts array<int>, starts array<int>, postings array<int>"
)


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each ``embedding`` value x to floor(scale * x) for exact scoring.

    Drops rows with a null id, and vectors that are null, contain null or non-finite values, or have a norm large enough
    for a score to overflow 64 bits. Deduplicates by id, keeping the greatest vector.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.filter(isnotnull("vec_id") & (squared_norm < 9e18))
    vectors = valid_df.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    return first_per_key(vectors, ["vec_id"], [desc("vector")])


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to at least ``min_width`` columns."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(min_width, lengths.max())), np.int64)
    matrix[np.repeat(np.arange(len(lists)), lengths), concat_ranges(lengths)] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _index_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_padded_matrix(rows["vector"])
    step = max(np.abs(vectors).max() / LEVELS, 1.0)
    quantised = np.rint(vectors / step).astype(np.int32)
    postings, dimensions = np.nonzero(quantised)
    impacts = quantised[postings, dimensions]
    order = np.lexsort((impacts, dimensions, -np.abs(impacts)))
    postings = postings[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    starts = np.flatnonzero(
        np.diff(dimensions, prepend=-1) | np.diff(impacts, prepend=0)
    )
    segments = {
        "dimensions": dimensions[starts],
        "impacts": impacts[starts],
        "starts": starts,
        "postings": postings,
    }
    arrays = {"vec_ids": rows["vec_id"].to_numpy(), "components": vectors.ravel()}
    arrays |= {name: values.astype(np.int32) for name, values in segments.items()}
    header = {"shard": rows["shard"][:1], "step": [step]}
    return pa.table(
        header
        | {
            name: to_list_array(values, np.array([len(values)]))
            for name, values in arrays.items()
        }
    )


def build_index(vectors: DataFrame, shard_postings: int = 1 << 18) -> DataFrame:
    """Index the output of ``quantise_embeddings``, returning one row per shard of about ``shard_postings`` postings.

    Each row holds the shard's segments and its vectors for rescoring. Write the index to a table to reuse it.
    """
    postings = vectors.agg(
        count("*") * greatest(F.max(size("vector")), lit(64))
    ).first()[0]
    sharded = vectors.select(
        "vec_id", "vector", pmod(xxhash64("vec_id"), postings // shard_postings + 1)
    )
    return (
        sharded.toDF("vec_id", "vector", "shard")
        .groupBy("shard")
        .applyInArrow(_index_shard, INDEX_SCHEMA)
    )


class IndexShard:
    """A searchable shard loaded from one index row. ``postings_read`` counts postings processed across searches."""

    def __init__(self, row: pa.Table):
        list_columns = [
            field.name for field in row.schema if pa.types.is_list(field.type)
        ]
        arrays = {
            name: row[name].combine_chunks().flatten().to_numpy()
            for name in list_columns
        }
        self.vec_ids = arrays["vec_ids"]
        self.vectors = arrays["components"].reshape(len(self.vec_ids), -1)
        self.postings_read = 0
        values = (arrays["impacts"] * row["step"][0].as_py()).astype(np.float32)
        segments = list(
            zip(
                arrays["dimensions"],
                values,
                np.split(arrays["postings"], arrays["starts"][1:]),
            )
        )
        residuals = self.vectors.astype(np.float64)
        # Accumulators are float32, so add their worst-case rounding error to keep the bound valid.
        rounding_error = (
            np.linalg.norm(residuals, axis=1) * (residuals.shape[1] + 8) * 2.0**-22
        )
        self.tiers, tier_start = [], 0
        for min_impact in PROOF_IMPACTS:
            tier = segments[
                tier_start : np.count_nonzero(np.abs(arrays["impacts"]) >= min_impact)
            ]
            for dimension, value, postings in tier:
                residuals[postings, dimension] -= value
            self.tiers.append(
                (
                    tier,
                    (np.linalg.norm(residuals, axis=1) + rounding_error).astype(
                        np.float32
                    ),
                )
            )
            tier_start += len(tier)

    def _entry_scores(
        self, accumulators: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray | float:
        """Return a lower bound on each query's k-th best score: the lowest exact score among its current top k."""
        if len(self.vec_ids) <= k:
            return -np.inf
        top_indices = np.argpartition(accumulators.T, -k, axis=1)[:, -k:]
        return np.einsum("qkd,qd->qk", self.vectors[top_indices], queries).min(axis=1)

    def search(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's row index with the ids and scores of its top ``k`` vectors, skipping ``excluded`` ones."""
        active = np.arange(len(queries))
        accumulators = np.where(excluded, np.float32(-np.inf), np.float32(0))
        for tier_number, (segments, residual_norms) in enumerate(self.tiers, 1):
            term_weights = np.ascontiguousarray(queries[active].T, np.float32)
            for dimension, value, postings in segments:
                accumulators[postings] += value * term_weights[dimension]
                self.postings_read += len(postings) * len(active)
            max_scores = accumulators + np.outer(
                residual_norms, np.linalg.norm(term_weights, axis=0)
            )
            eligible = (
                max_scores >= self._entry_scores(accumulators, queries[active], k)
            ) & np.isfinite(max_scores)
            finished = (eligible.sum(axis=0) <= RESCORED_PER_RESULT * k) | (
                tier_number == len(self.tiers)
            )
            for query_idx, candidates in zip(
                active[finished], map(np.flatnonzero, eligible.T[finished])
            ):
                scores = self.vectors[candidates] @ queries[query_idx]
                top_indices = np.argsort(-scores, kind="stable")[:k]
                yield query_idx, self.vec_ids[candidates[top_indices]], scores[
                    top_indices
                ]
            if finished.all():
                return
            active = active[~finished]
            accumulators = np.compress(~finished, accumulators, axis=1)


def _search_tile(
    k: int, skip_own: bool, index_row: pa.Table, queries: pa.Table
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(index_row) and len(queries):
        shard = IndexShard(index_row)
        width = shard.vectors.shape[1]
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries.slice(start, QUERY_BATCH_SIZE)
            query_ids = batch["vec_id"].to_numpy()
            vectors = _to_padded_matrix(batch["vector"], width)[:, :width]
            for query_idx, ids, scores in shard.search(
                vectors, (shard.vec_ids[:, None] == query_ids) & skip_own, k
            ):
                hits.append([np.full(len(ids), query_ids[query_idx]), ids, scores])
    return pa.table(
        dict(zip(["query_id", "vec_id", "score"], np.concatenate(hits, axis=1)))
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    block_queries: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    ``queries`` must also come from ``quantise_embeddings``. ``skip_own`` excludes the vector with the query's own id.
    Ties are broken by the smaller ``vec_id``. If there are fewer than ``k`` candidates, all are returned. Missing
    components are treated as zero.
    """
    if k < 1:
        raise InvalidInputError("k must be at least 1")
    max_shard = index.agg(F.max("shard")).first()[0] or 0
    num_blocks = queries.count() // block_queries + 1
    replicated_shards = index.withColumn(
        "block", expr(f"explode(sequence(0L, {num_blocks - 1}))")
    )
    replicated_queries = queries.select(
        "vec_id",
        "vector",
        pmod(xxhash64("vec_id"), num_blocks).alias("block"),
        expr(f"explode(sequence(0L, {max_shard})) AS shard"),
    )
    tiles = replicated_shards.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    schema = "query_id long, vec_id long, score long"
    hits = tiles.applyInArrow(
        lambda index_row, query_block: _search_tile(
            k, skip_own, index_row, query_block
        ),
        schema,
    )
    ranked = top_k(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
