"""TF-IDF over unigrams and bigrams, with exact top-k cosine similarity search.

A corpus is hash-partitioned into index partitions (``part``) of bounded size, and a task builds the postings for one
partition at a time. As rows, postings are many times larger than their texts, so they are never shuffled: only the
texts and each partition's vocabulary are. The vocabulary is unbounded and is never collected on one node. ``corpus``
lists the key columns that identify independent corpora; it is empty for a single shared corpus.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    lower,
    regexp_extract_all,
    rint,
    struct,
)

from bistrolake.functions.text import unaccent
from bistrolake.operators.ordered import top_k
from bistrolake.operators.skew import look_up
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

TOKEN = r"[\p{L}\p{N}_]{2,}+"
SCORE_DECIMALS = 9
# Approximate limits on the postings in an index partition and the queries scored against it in one batch (tile).
POSTINGS_PER_PART = 500_000
QUESTIONS_PER_TILE = 20_000
# The index columns that follow the document key columns.
LAYOUT = ["part", "parts", "corpus_size", "tokens", "first_term", "frequencies"]
# Tolerance on pruning thresholds, so that rounding errors can never drop a hit or a tie.
_MARGIN = 1e-8


def _tokenise(df: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    lowercased = df.select(*keys, lower(coalesce(text, lit(""))).alias("_lower"))
    return lowercased.select(
        *keys, regexp_extract_all(unaccent("_lower"), lit(TOKEN), 0).alias("tokens")
    )


def term_counts(df: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram in each text."""
    return (
        _tokenise(df, keys, text)
        .selectExpr(
            *keys,
            "inline(arrays_zip(tokens, slice(tokens, 2, size(tokens)))) AS (one, next)",
        )
        .selectExpr(*keys, "stack(2, one, concat(one, ' ', next)) AS term")
        .where("term IS NOT NULL")
        .groupBy(*keys, "term")
        .agg(count("*").alias("term_count"))
    )


def _join_corpus_stats(
    df: DataFrame, stats: DataFrame, corpus: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-corpus statistics, materialized first so that Spark knows they are small before it shuffles ``df``."""
    return df.join(materialize(stats), list(corpus) or lit(True), how)


def _build_schema(df: DataFrame, kept: Sequence[str], extra_fields: str) -> str:
    return ", ".join(
        [
            *(f"{name} {data_type}" for name, data_type in df.select(*kept).dtypes),
            extra_fields,
        ]
    )


def _to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def _repeat_first_row(
    rows: pa.Table, columns: Sequence[str], num_rows: int
) -> dict[str, pa.Array]:
    return {name: pa.repeat(rows[name][0], num_rows) for name in columns}


class _IndexPartition:
    """One partition's postings, sorted by ``term``. Each has a ``doc`` (an index into ``ids``) and a ``count``.

    Unigrams get lower term ids than bigrams, and term ids do not depend on the order of the input rows.
    """

    def __init__(self, rows: pa.Table, doc_id: str):
        self.rows = rows.sort_by([(doc_id, "ascending"), ("tokens", "ascending")])
        ids = (
            self.rows[doc_id].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        tokens = pc.split_pattern(self.rows["tokens"].combine_chunks(), " ")
        words = tokens.flatten().dictionary_encode()
        row_idx = pc.list_parent_indices(tokens).to_numpy()
        self.ids = ids.dictionary
        self.words = words.dictionary
        word_ids = words.indices.to_numpy().astype(np.int64)
        is_same_row = row_idx[1:] == row_idx[:-1]
        bigram_ids, bigrams = pd.factorize(
            (word_ids[:-1] * len(self.words) + word_ids[1:])[is_same_row]
        )
        self.firsts, self.seconds = np.divmod(bigrams, len(self.words))
        term_ids = np.append(word_ids, len(self.words) + bigram_ids)
        doc_idx = ids.indices.to_numpy()[np.append(row_idx, row_idx[1:][is_same_row])]
        postings, self.count = np.unique(
            term_ids * len(self.ids) + doc_idx, return_counts=True
        )
        self.term, self.doc = np.divmod(postings, len(self.ids))
        self.holders = np.bincount(self.term).astype(np.int32)

    def vocabulary(self) -> pa.Array:
        space = pa.scalar(" ", self.words.type)
        bigrams = pc.binary_join_element_wise(
            self.words.take(self.firsts), self.words.take(self.seconds), space
        )
        return pa.concat_arrays([self.words, bigrams])

    def buckets(self) -> np.ndarray:
        """Return each term's hash bucket for summing document frequencies. There are as many buckets as partitions."""
        hashes = pd.util.hash_array(
            self.words.to_numpy(zero_copy_only=False), categorize=False
        ).view(np.int64)
        return (
            np.append(hashes, (hashes[self.firsts] >> 1) ^ hashes[self.seconds])
            % self.rows["parts"][0].as_py()
        )

    def weights(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-term document frequency and IDF, and L2-normalised posting weights. Requires a built index."""
        doc_freq = (
            pc.list_flatten(self.rows.sort_by("first_term")["frequencies"])
            .to_numpy()
            .astype(np.int64)
        )
        idf = np.log((1 + self.rows["corpus_size"][0].as_py()) / (1 + doc_freq)) + 1
        tfidf = self.count * idf[self.term]
        return (
            doc_freq,
            idf,
            tfidf / np.sqrt(np.bincount(self.doc, tfidf * tfidf))[self.doc],
        )


def _document_frequencies(
    texts: DataFrame, corpus: Sequence[str], doc_id: str
) -> DataFrame:
    """Compute the corpus-wide document frequencies of the terms in each ``part`` and ``bucket``."""
    keys = [*corpus, "part"]

    def bucket_terms(rows: pa.Table) -> pa.Table:
        partition = _IndexPartition(rows, doc_id)
        buckets = partition.buckets()
        order, (bucket_ids, sizes) = np.argsort(buckets, kind="stable"), np.unique(
            buckets, return_counts=True
        )
        terms = pc.binary_join(
            _to_list_array(partition.vocabulary().take(order), sizes),
            pa.scalar(",", partition.words.type),
        )
        bucket_cols = {
            "bucket": bucket_ids,
            "terms": terms,
            "holders": _to_list_array(partition.holders[order], sizes),
        }
        return pa.table(_repeat_first_row(rows, keys, len(bucket_ids)) | bucket_cols)

    def sum_frequencies(bucket_rows: pa.Table) -> pa.Table:
        terms = pc.split_pattern(bucket_rows["terms"].combine_chunks(), ",")
        term_ids = terms.flatten().dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            term_ids, pc.list_flatten(bucket_rows["holders"]).to_numpy()
        ).astype(np.int32)
        frequencies = _to_list_array(totals[term_ids], terms.value_lengths().to_numpy())
        return bucket_rows.select([*keys, "bucket"]).append_column(
            "frequencies", frequencies
        )

    return (
        texts.groupBy(*keys)
        .applyInArrow(
            bucket_terms,
            _build_schema(
                texts, keys, "bucket bigint, terms string, holders array<int>"
            ),
        )
        .groupBy(*corpus, "bucket")
        .applyInArrow(
            sum_frequencies,
            _build_schema(texts, keys, "bucket bigint, frequencies array<int>"),
        )
    )


class TfidfIndex(NamedTuple):
    """A partitioned TF-IDF index. ``texts`` has one row per document, with its ``part`` and space-separated ``tokens``.
    To keep rows small, a partition's document frequencies are split across its rows, each at offset ``first_term``.
    """

    corpus: Sequence[str]
    doc_id: str
    texts: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, corpus: Sequence[str], doc_id: str, text: str
    ) -> "TfidfIndex":
        """Build the index, tokenising once. Empty documents are counted, and rows with the same id share their terms.

        Tokenisation uses the input partitioning, so call ``ensure_min_partitions`` first on a scan with few splits.
        Checking the partition count of any other input here would run its shuffles an extra time.
        """
        keys = [*corpus, "part"]
        doc_key = [*corpus, doc_id]
        hashed_docs = documents.select(*doc_key, text).withColumn(
            "digest", F.hash(coalesce(text, lit("")))
        )
        tokenised = materialize(
            _tokenise(hashed_docs, [*doc_key, "digest"], text).selectExpr(
                *doc_key,
                "digest",
                "2 * size(tokens) AS postings",
                "array_join(tokens, ' ') AS tokens",
            )
        )
        corpus_stats = tokenised.groupBy(*corpus).agg(
            count_distinct(struct(doc_id, "digest")).alias("corpus_size"),
            expr(f"sum(postings) DIV {POSTINGS_PER_PART} + 1 AS parts"),
        )
        texts = _join_corpus_stats(tokenised, corpus_stats, corpus).selectExpr(
            *doc_key,
            f"pmod(xxhash64({doc_id}), parts) AS part",
            "parts",
            "corpus_size",
            "nullif(tokens, '') tokens",
        )

        def attach_frequencies(rows: pa.Table, totals: pa.Table) -> pa.Table:
            partition = _IndexPartition(rows, doc_id)
            doc_freq = partition.holders.copy()
            if len(totals):
                global_freq = pc.list_flatten(
                    totals.sort_by("bucket")["frequencies"]
                ).to_numpy()
                doc_freq[np.argsort(partition.buckets(), kind="stable")] = global_freq
            offsets = np.arange(len(rows) + 1) * len(doc_freq) // len(rows)
            chunks = _to_list_array(doc_freq, np.diff(offsets))
            return partition.rows.append_column(
                "first_term", [offsets[:-1]]
            ).append_column("frequencies", chunks)

        # A single-partition corpus needs no aggregation: its local frequencies are already corpus-wide.
        frequencies = _document_frequencies(
            texts.where("parts > 1") if corpus else texts, corpus, doc_id
        )
        schema = _build_schema(
            texts, texts.columns, "first_term bigint, frequencies array<int>"
        )
        cogrouped = (
            texts.toDF(*texts.columns)
            .groupBy(*keys)
            .cogroup(frequencies.groupBy(*keys))
        )
        return cls(corpus, doc_id, cogrouped.applyInArrow(attach_frequencies, schema))

    @property
    def postings(self) -> DataFrame:
        """One row per document and term, with its count, document frequency, IDF and L2-normalised weight."""
        corpus, doc_id = self.corpus, self.doc_id

        def expand_postings(rows: pa.Table) -> pa.Table:
            partition = _IndexPartition(rows, doc_id)
            doc_freq, idf, weights = partition.weights()
            key_cols = {
                doc_id: partition.ids.take(partition.doc),
                "term": partition.vocabulary().take(partition.term),
            }
            stats = {
                "term_count": partition.count,
                "frequency": doc_freq[partition.term],
                "idf": idf[partition.term],
            }
            return pa.table(
                _repeat_first_row(rows, corpus, len(weights))
                | key_cols
                | stats
                | {"weight": weights}
            )

        extra_fields = "term string, term_count bigint, frequency bigint, idf double, weight double"
        postings_df = self.texts.groupBy(*corpus, "part").applyInArrow(
            expand_postings, _build_schema(self.texts, [*corpus, doc_id], extra_fields)
        )
        return postings_df.select(
            doc_id, "term", *corpus, "term_count", "frequency", "idf", "weight"
        )

    def save(self, lake: Lake, name: str) -> None:
        lake.write(f"{name}/texts", self.texts)

    @classmethod
    def load(cls, lake: Lake, name: str) -> "TfidfIndex":
        texts = lake.read(f"{name}/texts")
        *corpus, doc_id = texts.drop(*LAYOUT).columns
        return cls(corpus, doc_id, texts)


def _top_k_candidates(scores: np.ndarray, k: int, tolerance: float) -> np.ndarray:
    """Return the indices of the positive scores above the k-th highest minus ``tolerance``, highest score first.

    Ties are broken by lowest id, so among equal scores (e.g. of duplicate documents) only the first k can be hits.
    """
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else 0
    indices = np.flatnonzero(scores > max(threshold - tolerance, 0))
    indices = indices[np.argsort(-scores[indices], kind="stable")]
    return indices[
        np.arange(len(indices)) - np.searchsorted(-scores[indices], -scores[indices])
        < k
    ]


def _search_partition(
    partition: _IndexPartition, queries: pa.Table, k: int
) -> pa.Table:
    """Add each query's unnormalised ``weights`` (0 for absent terms), candidate ``ids`` and their dot ``products``."""
    _, idf, doc_weights = partition.weights()
    terms = queries["terms"].combine_chunks()
    counts = pc.list_flatten(queries["counts"]).to_numpy()
    term_ids = (
        pc.index_in(terms.flatten(), partition.vocabulary())
        .fill_null(len(idf))
        .to_numpy()
    )
    query_weights = counts * np.append(idf, 0)[term_ids]
    local_freq = np.append(partition.holders, 0)[term_ids]
    starts = np.searchsorted(partition.term, term_ids)
    query_sizes = terms.value_lengths().to_numpy()
    has_id = partition.ids.is_valid().to_numpy(zero_copy_only=False)
    max_idf = np.log(1 + partition.rows["corpus_size"][0].as_py()) + 1
    candidates, scores = [], []
    for query_slice in (
        slice(*bounds) for bounds in pairwise(np.append(0, np.cumsum(query_sizes)))
    ):
        lengths = local_freq[query_slice]
        postings = np.arange(lengths.sum()) + np.repeat(
            starts[query_slice] + lengths - np.cumsum(lengths), lengths
        )
        dot_products = np.bincount(
            partition.doc[postings],
            doc_weights[postings] * np.repeat(query_weights[query_slice], lengths),
            len(partition.ids),
        )
        candidates.append(
            _top_k_candidates(
                dot_products * has_id, k, _MARGIN * max_idf * counts[query_slice].sum()
            )
        )
        scores.append(dot_products[candidates[-1]])
    candidate_counts = list(map(len, candidates))
    return (
        queries.append_column("weights", _to_list_array(query_weights, query_sizes))
        .append_column(
            "ids",
            _to_list_array(
                partition.ids.take(np.concatenate(candidates)), candidate_counts
            ),
        )
        .append_column(
            "products",
            _to_list_array(np.concatenate(scores, dtype=float), candidate_counts),
        )
    )


class TopKSearch:
    """Search an index for the ``k`` documents most similar to each query.

    Each partition scores its corpus's queries from the postings of their terms and emits only its top candidates. A
    query's L2 norm depends on which of its terms occur in any partition, but scales all its scores equally, so
    normalisation is applied afterwards. The result is exact.
    """

    def __init__(
        self,
        index: TfidfIndex,
        queries: DataFrame,
        query_id: str,
        text: str,
        k: int,
        min_score: float,
    ):
        corpus = index.corpus
        doc_id = index.doc_id
        query_key = [*index.corpus, query_id]
        self.doc_id = doc_id
        self.question = query_key
        self.k = k
        self.min_score = min_score
        query_terms = materialize(
            term_counts(queries, query_key, text)
            .groupBy(*query_key)
            .agg(expr("sort_array(collect_list((term, term_count))) AS counted"))
            .selectExpr(
                *query_key, "counted.term AS terms", "counted.term_count AS counts"
            )
        )
        partition_counts = index.texts.groupBy(*corpus).agg(
            F.max("parts").alias("parts")
        )
        num_tiles = expr(f"count(*) DIV {QUESTIONS_PER_TILE} + 1 AS tiles")
        multi_tile_corpora = (
            query_terms.groupBy(*corpus).agg(num_tiles).where("tiles > 1")
        )
        index_side, query_side = (
            _join_corpus_stats(side, multi_tile_corpora, corpus, "left").fillna(
                1, "tiles"
            )
            for side in (
                index.texts,
                _join_corpus_stats(query_terms, partition_counts, corpus),
            )
        )
        index_side = index_side.selectExpr(
            "*", "explode(sequence(0L, tiles - 1)) AS tile"
        )
        query_side = query_side.selectExpr(
            "*",
            "explode(sequence(0L, parts - 1)) AS part",
            f"pmod(xxhash64({query_id}), tiles) AS tile",
        )

        def search(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
            if not (len(index_rows) and len(query_rows)):
                return pa.table({})
            return _search_partition(
                _IndexPartition(index_rows, doc_id), query_rows, k
            ).select([*query_key, "weights", "ids", "products"])

        extra_fields = f"weights array<double>, ids array<{dict(index.texts.dtypes)[doc_id]}>, products array<double>"
        cogrouped = index_side.groupBy(*corpus, "part", "tile").cogroup(
            query_side.groupBy(*corpus, "part", "tile")
        )
        self.leaders = materialize(
            cogrouped.applyInArrow(
                search, _build_schema(query_terms, query_key, extra_fields)
            )
        )

    def candidates(self) -> DataFrame:
        """Return candidates with their cosine ``score``, pruning those below the k-th highest partition maximum."""
        query_norms = (
            self.leaders.selectExpr(
                *self.question, "posexplode(weights) AS (place, weight)"
            )
            .where("weight > 0")
            .groupBy(*self.question, "place")
            .agg(F.max("weight").alias("weight"))
            .groupBy(*self.question)
            .agg(expr("sqrt(sum(weight * weight)) AS length"))
        )
        maxima = self.leaders.selectExpr(*self.question, "get(products, 0) AS floor")
        thresholds = top_k(
            maxima, self.question, [desc("floor")], self.k, "place"
        ).where(col("place") == self.k)
        return (
            self.leaders.selectExpr(
                *self.question,
                f"inline(arrays_zip(ids, products)) AS ({self.doc_id}, product)",
            )
            .transform(
                look_up,
                query_norms.join(thresholds, self.question, "left"),
                self.question,
            )
            .where(expr("(product - coalesce(floor, 0)) / length") >= -_MARGIN)
            .selectExpr(*self.question, self.doc_id, "product / length AS score")
            .where(col("score") >= self.min_score)
        )

    def hits(self) -> DataFrame:
        """Return each query's top-k hits as (hit_rank, document id, score)."""
        order_by = [rint(col("score") * 10**SCORE_DECIMALS).desc(), self.doc_id]
        ranked = top_k(self.candidates(), self.question, order_by, self.k, "hit_rank")
        return ranked.select(*self.question, "hit_rank", self.doc_id, "score")
