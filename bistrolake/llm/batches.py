"""Chunking, word tokenisation and hashing of Arrow text batches, using flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Limits on the text processed per chunk. Derived arrays are tens of times larger.
CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 4096

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches this session sends to Python workers to about one chunk.

    Spark's default batch size is 10,000 rows. For whole documents that is tens of megabytes, with several off-heap
    copies per running task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", CHUNK_BYTES * 7 // 8)


def iter_chunk_slices(
    texts: pa.Array, max_rows: int = CHUNK_ROWS, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits; a text larger than ``max_bytes`` gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        max_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                side="right",
            )
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller chunks based on the byte size of ``column``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch[column], max_bytes=max_bytes)
    )


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Like ``iter_text_chunks``, but never split a group across chunks. Rows must be sorted by the integer ``key``."""
    pending: list[pa.RecordBatch] = []
    for chunk in iter_text_chunks(batches, column):
        keys = chunk[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or pending and pending[0][key][0].as_py() != keys[0]:
            yield pa.concat_batches([*pending, chunk[:last_group_start]])
            pending = []
        pending.append(chunk[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to boundary offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. count - 1`` for each count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedTexts:
    """The flattened words of a batch of texts: ``ids`` index ``vocabulary``; ``owner`` is each word's text index."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids: np.ndarray = encoded.indices.to_numpy()[non_empty]
        self.owner: np.ndarray = pc.list_parent_indices(token_lists).to_numpy()[
            non_empty
        ]
        self.bounds = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.counts = np.diff(self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all ``width``-word windows that lie within a single text."""
        end_text_indices = self.owner[width - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_indices)] == end_text_indices)

    def fingerprints(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of each word span, independent of its position and batch."""
        prefix_sums, inverse_powers = self._polynomial
        return splitmix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.ids]
        powers, inverse_powers = (
            np.cumprod(np.full(len(hashes), base, np.uint64))
            for base in (_BASE, _INVERSE_BASE)
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)]),
            inverse_powers,
        )
