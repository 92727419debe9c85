"""Pack tokenised documents into as few fixed-length training sequences as possible, splitting only long documents.

Spark tokenises the documents and builds a histogram of piece lengths. Bin completion needs only this histogram, whose
size is bounded by the sequence length, so the corpus is packed globally rather than in partitions that each waste space.
Spark then ranks the pieces of each length and joins them to the slots that the chosen bin patterns reserve for them.
"""

import logging
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from bistrolake.errors import InvalidInputError
from bistrolake.llm.batches import (
    counts_to_offsets,
    concat_ranges,
    iter_text_chunks,
    use_small_batches,
)
from bistrolake.llm.bin_completion import BinPattern, bin_completion
from bistrolake.llm.documents import flatten_row_struct
from bistrolake.llm.ordering import range_bucket, with_running_offsets, uniform
from bistrolake.llm.tokenising import Encoder, read_tokenizer
from bistrolake.settings import SEED
from bistrolake.storage.scratch import materialize

logger = logging.getLogger(__name__)

ID_TYPE = np.dtype("<u4")


def _get_cached_encoder(tokenizer: Broadcast) -> Encoder:
    """Return an encoder cached on the broadcast. Workers reuse broadcasts, so its word cache persists across tasks."""
    if not hasattr(tokenizer, "encoder"):
        tokenizer.encoder = Encoder(tokenizer.value)
    return tokenizer.encoder


def _tokenise_and_split(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, max_bytes=1 << 22):
        ids, offsets = _get_cached_encoder(tokenizer).encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = concat_ranges(piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        buffers = [
            None,
            pa.py_buffer(
                (counts_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
            ),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
            }
        )


def tokenise_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32) per piece.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than ``capacity`` are split;
    the first piece may be shorter and the rest are full. A null or empty text yields only ``end_id``. Null ids and
    duplicate rows are processed normally, and other columns are ignored. Only the driver needs the tokenizer file.
    """
    if capacity < 1:
        raise InvalidInputError("a sequence holds at least one token")
    use_small_batches(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        partial(_tokenise_and_split, tokenizer, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_placements(spark: SparkSession, bins: Counter[BinPattern]) -> DataFrame:
    """Return the assigned range of piece ranks and the first slot's position for each length in each bin pattern."""
    columns = [
        "stratum",
        "first_rank",
        "end_rank",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    rows, sequence_id, next_rank = [], 0, Counter()
    for pattern, n_sequences in sorted(bins.items(), reverse=True):
        offset = 0
        for length, n_slots in Counter(pattern).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n_slots * n_sequences,
                    n_slots,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += n_slots * n_sequences
            offset += n_slots * length
        sequence_id += n_sequences
    return spark.createDataFrame(
        pa.table(
            dict(zip(columns, np.array(rows, np.int64).reshape(-1, len(columns)).T))
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, max_steps: int = 10_000_000, seed: int = SEED
) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    ``max_steps`` limits the branch-and-bound search. Regardless of the limit, all pieces are packed into no more
    sequences than best-fit decreasing needs. Pieces of equal length are assigned in a seeded order. Sequences with the
    same bin pattern have consecutive ids, so shuffle them before training. Empty input returns no rows.
    """
    by_length = materialize(
        pieces.select(
            col("length").cast("long").alias("stratum"), struct("*").alias("row")
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        by_length.groupBy("stratum").count().limit(capacity + 1).collect()
    ):
        if not 1 <= (length or 0) <= capacity:
            raise InvalidInputError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        histogram[length] = count
    packing = bin_completion(histogram, max_steps)
    logger.info(
        "%d sequences; no packing has fewer than %d",
        packing.bins.total(),
        packing.lower_bound,
    )
    sort_key = uniform(lit(seed), "row.doc_id", "row.piece")
    ranked = with_running_offsets(
        by_length,
        range_bucket(by_length, sort_key),
        [sort_key, xxhash64("row")],
        lit(1),
    )
    # Safe to broadcast: there are only a few placements per possible length, regardless of the number of pieces.
    joined = ranked.join(
        broadcast(_build_placements(pieces.sparkSession, packing.bins)), "stratum"
    )
    return flatten_row_struct(
        joined.filter("offset >= first_rank AND offset < end_rank"),
        sequence_id=expr("first_sequence + (offset - first_rank) DIV per_sequence"),
        offset=expr("first_offset + (offset - first_rank) % per_sequence * stratum"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return concatenated ``ids`` and ``pieces`` (offset, length and doc_id, for attention masks) per ``sequence_id``."""
    sorted_parts = sort_array(collect_list(struct("offset", "length", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts", lit(b""), lambda acc, part: concat(acc, part["ids"])
            ).alias("ids"),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
