"""Exact substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own dictionary. It is split into reference blocks, each indexed by a suffix array, and the text
is greedily factorised against them. Factors of at least ``min_words`` words are the duplicate spans.

Parsing all text against all blocks would be quadratic, so blocks are partitioned by content such that only one block
can contain a long factor for a given span. Every window of ``min_words`` words has an *anchor* (a minimizer): the
smallest hash among its short word n-grams. Consecutive windows with the same anchor form a *passage*, and a block
contains all passages for its anchors. Identical windows have identical anchors, so parsing a passage against its own
block is equivalent to parsing it against every block. A passage whose anchor occurs only once has no long factor, so
its text is never shuffled to a block.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from bistrolake.errors import InvalidInputError
from bistrolake.llm.batches import (
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    iter_text_chunks,
    use_small_batches,
    iter_group_chunks,
)
from bistrolake.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    document_key,
    extract_word_ranges,
    text_or_empty,
    word_count,
)
from bistrolake.operators.skew import look_up
from bistrolake.storage.scratch import checkpoint

# Composite key of two 64-bit hashes that identifies a passage's content.
PASSAGE_KEY = ["anchor", "fingerprint"]


class ReferenceBlock:
    """Concatenated passages, each followed by a unique separator, indexed by a prefix-doubling suffix array."""

    def __init__(self, texts: pa.Array, repeated: np.ndarray):
        words = TokenizedTexts(texts)
        self.starts = words.bounds[:-1] + np.arange(len(texts))
        self.ends = self.starts + words.counts
        self.repeated = repeated
        symbols = np.insert(
            words.ids, words.bounds[1:], len(words.vocabulary) + np.arange(len(texts))
        )
        # ranks[j] is equal at two positions if and only if the 2**j symbols starting at each are equal.
        self.ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
        while self.ranks[-1].max() < len(symbols) - 1:
            rank = self.ranks[-1].astype(np.int64)
            width = 1 << (len(self.ranks) - 1)
            rank_pairs = rank * len(symbols) + np.roll(rank, -width)
            self.ranks.append(
                np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32)
            )
        self.suffixes = np.argsort(self.ranks[-1])

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self.ranks) - 1)):
            length += (
                self.ranks[level][left + length] == self.ranks[level][right + length]
            ) << level
        return length

    def longest_match(self, passages: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest match elsewhere in the block, for each start position.

        The longest match is always adjacent in the suffix array. A passage stored once for multiple copies matches
        those copies through to its end.
        """
        suffix_ranks = self.ranks[-1][positions]
        neighbours = (
            self.suffixes.take(suffix_ranks + step, mode="wrap") for step in (-1, 1)
        )
        match_lengths = np.maximum(
            *(self._common_prefix(positions, neighbour) for neighbour in neighbours)
        )
        return np.where(
            self.repeated[passages], self.ends[passages] - positions, match_lengths
        )

    def greedy_factors(self, min_words: int) -> np.ndarray:
        """Greedily factorise each passage until fewer than ``min_words`` words remain.

        Returns an array with three rows: passage, position and length.
        """
        passages = np.arange(len(self.starts))
        positions = self.starts
        factors = []
        while len(passages):
            lengths = self.longest_match(passages, positions)
            factors.append(np.stack([passages, positions, lengths]))
            positions = positions + np.maximum(lengths, 1)
            unfinished = positions + min_words <= self.ends[passages]
            passages = passages[unfinished]
            positions = positions[unfinished]
        return np.concatenate(factors, axis=1)

    def long_factors(self, min_words: int) -> np.ndarray:
        """Return greedy factors of at least ``min_words`` words, plus such repeats that cross a factor boundary.

        A greedy factor can end in the middle of a repeat, splitting it into two parts that are both too short, so
        windows that straddle a boundary are checked as well.
        """
        passages, positions, lengths = greedy = self.greedy_factors(min_words)
        boundaries = positions + lengths
        first_starts = np.maximum(positions, boundaries - min_words) + 1
        window_counts = np.maximum(
            np.minimum(boundaries, self.ends[passages] - min_words + 1) - first_starts,
            0,
        )
        passages = np.repeat(passages, window_counts)
        positions = np.repeat(first_starts, window_counts) + concat_ranges(
            window_counts
        )
        factors = np.concatenate(
            [greedy, [passages, positions, self.longest_match(passages, positions)]],
            axis=1,
        )
        factors = factors[:, factors[2] >= min_words]
        factors = factors[:, np.argsort(factors[1])]
        return factors[:, np.unique(factors[1] + factors[2], return_index=True)[1]]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _locate_passages(
    min_words: int, gram: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngrams_per_window = min_words - gram + 1
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        windows = words.window_starts(min_words)
        if not len(windows):
            continue
        ngram_hashes = words.fingerprints(np.arange(len(words.ids) - gram + 1), gram)
        anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[windows]
        doc_indices = words.owner[windows]
        run_bounds = np.flatnonzero(
            np.r_[
                True,
                (anchors[1:] != anchors[:-1]) | (doc_indices[1:] != doc_indices[:-1]),
                True,
            ]
        )
        # Periodic text keeps the same anchor indefinitely, so split long runs to bound the passage length.
        first_windows = np.flatnonzero(
            concat_ranges(np.diff(run_bounds)) % ngrams_per_window == 0
        )
        starts = windows[first_windows]
        lengths = np.diff(first_windows, append=len(windows)) + min_words - 1
        ngram_counts = lengths - gram + 1
        is_anchor = ngram_hashes[
            np.repeat(starts, ngram_counts) + concat_ranges(ngram_counts)
        ] == np.repeat(anchors[first_windows], ngram_counts)
        yield pa.record_batch(
            {
                "document": chunk["document"].take(doc_indices[first_windows]),
                "copies": chunk["copies"].take(doc_indices[first_windows]),
                "start": (starts - words.bounds[doc_indices[first_windows]]).astype(
                    np.int32
                ),
                "length": lengths.astype(np.int32),
                "anchor": anchors[first_windows].view(np.int64),
                "fingerprint": words.fingerprints(starts, lengths).view(np.int64),
                "anchor_hits": np.add.reduceat(
                    is_anchor, counts_to_offsets(ngram_counts)[:-1], dtype=np.int32
                ),
            }
        )


def _extract_passage_text(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        passages = pa.RecordBatch.from_struct_array(chunk["passages"].flatten())
        doc_offsets = np.repeat(
            words.bounds[:-1], chunk["passages"].value_lengths().to_numpy()
        )
        lengths = passages["length"].to_numpy()
        positions = np.repeat(
            doc_offsets + passages["start"].to_numpy(), lengths
        ) + concat_ranges(lengths)
        passage_words = to_list_array(
            words.vocabulary.take(words.ids[positions]), lengths
        )
        texts = pc.binary_join(passage_words, pa.scalar(" ", words.vocabulary.type))
        yield passages.select([*PASSAGE_KEY, "copies"]).append_column("text", texts)


def _parse_blocks(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_group_chunks(batches, "anchor"):
        block = ReferenceBlock(chunk["text"], chunk["copies"].to_numpy() > 1)
        passages, positions, lengths = block.long_factors(min_words)
        factors = (
            chunk.select(PASSAGE_KEY)
            .take(passages)
            .append_column("skip", pa.array(positions - block.starts[passages]))
        )
        yield factors.append_column("matched", pa.array(lengths))


def _with_passage_text(distinct_passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the text of each distinct passage from the first document that contains it."""
    passage = struct(*PASSAGE_KEY, "copies", "first.start", "first.length")
    passages_by_doc = distinct_passages.groupBy("first.document").agg(
        collect_list(passage).alias("passages")
    )
    source_docs = join_document_results(
        texts, passages_by_doc, lambda result: {"passages": result["passages"]}
    ).filter("passages IS NOT NULL")
    # Keep doc_id so this shuffle of the texts matches the later one for span removal and Spark reuses the exchange.
    return source_docs.select("doc_id", "text", "passages").mapInArrow(
        _extract_passage_text, "anchor long, fingerprint long, copies long, text string"
    )


def _find_factors(
    texts: DataFrame, min_words: int, gram: int, max_anchor_passages: int
) -> DataFrame:
    """Implement ``find_duplicate_factors`` with anchors of ``gram`` words, counting each text ``copies`` times."""
    passages = checkpoint(
        texts.select(document_key(), "copies", "text").mapInArrow(
            partial(_locate_passages, min_words, gram),
            f"{DOCUMENT_KEY}, copies long, start int, length int, anchor long, fingerprint long, anchor_hits int",
        )
    )
    anchor_counts = passages.groupBy("anchor").agg(
        expr("sum(copies * anchor_hits) AS hits")
    )
    occurrences = checkpoint(
        look_up(
            passages.drop("anchor_hits"),
            anchor_counts.filter("hits > 1").drop("hits"),
            ["anchor"],
        )
    )
    distinct_passages = checkpoint(
        occurrences.groupBy(*PASSAGE_KEY).agg(
            F.sum("copies").alias("copies"),
            F.min(struct("document", "start", "length")).alias("first"),
        )
    )
    hot_anchors = checkpoint(
        distinct_passages.groupBy("anchor")
        .count()
        .filter(col("count") > max_anchor_passages)
    )
    factors = (
        _with_passage_text(
            distinct_passages.join(hot_anchors, "anchor", "left_anti"), texts
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_parse_blocks, min_words),
            "anchor long, fingerprint long, skip long, matched long",
        )
    )
    if not hot_anchors.isEmpty():
        hot_passages = _with_passage_text(
            distinct_passages.join(hot_anchors, "anchor", "left_semi"), texts
        )
        hot_passages = checkpoint(hot_passages.withColumn("doc_id", col("fingerprint")))
        hot_spans = duplicate_spans(
            _find_factors(hot_passages, min_words, min_words, max_anchor_passages)
        )
        hot_spans = hot_spans.join(
            hot_passages.select(document_key(), *PASSAGE_KEY), "document"
        ).select(*PASSAGE_KEY, inline("spans"))
        factors = factors.unionByName(
            hot_spans.selectExpr(
                *PASSAGE_KEY, "start AS skip", "end - start AS matched"
            )
        )
    doc_factors = occurrences.join(factors, PASSAGE_KEY)
    return doc_factors.selectExpr(
        "document", "start + skip AS start", "start + skip + matched AS end"
    )


def find_duplicate_factors(
    docs: DataFrame, min_words: int = 50, max_anchor_passages: int = 256
) -> DataFrame:
    """Find factors that together cover exactly the windows of ``min_words`` words that occur more than once.

    Returns ``document``, ``start`` and exclusive ``end``, as word offsets. Factors may overlap.

    Identical passages are parsed once, so any number of copies adds only one passage to a block. If an anchor has more
    than ``max_anchor_passages`` distinct passages, they are parsed as a separate corpus in which every window is its
    own anchor. This avoids skew by spreading them across all blocks, without changing the result.
    """
    if min(min_words, max_anchor_passages) < 1:
        raise InvalidInputError(
            "a repeat has at least one word, and an anchor at least one passage"
        )
    use_small_batches(docs.sparkSession)
    return _find_factors(
        docs.selectExpr("doc_id", "text", "1L AS copies"),
        min_words,
        min_words // 3 + 1,
        max_anchor_passages,
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def duplicate_spans(factors: DataFrame) -> DataFrame:
    """Merge the factors of each ``document`` into ``spans``, a sorted array of disjoint ranges."""
    starts, ends = col("starts"), col("ends")
    endpoints = (
        factors.distinct()
        .groupBy("document")
        .agg(
            sort_array(collect_list("start")).alias("starts"),
            sort_array(collect_list("end")).alias("ends"),
        )
    )
    # With starts and ends sorted independently, there is a gap wherever starts[i + 1] > ends[i].
    span_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    span_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    return endpoints.select(
        "document", zip_with(span_starts, span_ends, _span).alias("spans")
    )


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 50, max_anchor_passages: int = 256
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once, within or across documents.

    All occurrences are removed, including the first, and duplicates are detected on the original input. Returns every
    row with the remaining ``text`` (each word keeps its trailing whitespace), ``duplicate_spans`` (start and exclusive
    end, as word offsets), ``n_words`` (before removal) and ``n_removed``.

    Texts that are null, empty or shorter than ``min_words`` are unchanged. A null ``doc_id`` is treated as a regular
    id. Identical rows count as duplicates of each other, and all of them are returned.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], array())
        n_words = word_count(text_or_empty())
        retained_ranges = zip_with(
            array_prepend(spans["end"], 0), array_append(spans["start"], n_words), _span
        )
        return {
            "text": when(result.isNull(), col("text")).otherwise(
                extract_word_ranges(col("text"), retained_ranges)
            ),
            "duplicate_spans": spans,
            "n_words": n_words,
            "n_removed": aggregate(
                spans,
                lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
        }

    return join_document_results(
        docs,
        duplicate_spans(find_duplicate_factors(docs, min_words, max_anchor_passages)),
        build_output_columns,
    )
