"""Word shingling, MinHash signatures and exact intersection sizes of shingle sets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bistrolake.llm.batches import TokenizedTexts, iter_text_chunks

# Number of two-byte MinHash values per signature.
NUM_PERMUTATIONS = 128
# Maximum number of membership matrix cells held in memory while counting intersections.
MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A non-empty text with fewer than ``shingle_words`` words yields a single shingle.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    short_text_starts = words.bounds[:-1][
        (words.counts > 0) & (words.counts < shingle_words)
    ]
    starts = np.sort(
        np.concatenate([words.window_starts(shingle_words), short_text_starts]),
        kind="stable",
    )
    hashes = words.fingerprints(
        starts, np.minimum(words.counts, shingle_words)[words.owner[starts]]
    )
    sorted_hashes = map(
        np.sort, np.split(hashes, np.searchsorted(starts, words.bounds[1:-1]))
    )
    return [
        np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        for shingles in sorted_hashes
    ]


def minhash_signatures(sets: list[np.ndarray], seed: int) -> np.ndarray:
    """Return one MinHash signature per non-empty set. The fraction of equal positions estimates Jaccard similarity."""
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    offsets = np.cumsum([0, *map(len, sets[:-1])])
    permutations = np.random.default_rng(seed).integers(
        1 << 32, size=(NUM_PERMUTATIONS, 2), dtype=np.uint32
    ) | np.uint32(1)
    min_hashes = np.stack(
        [
            np.minimum.reduceat(hashes * scale + shift, offsets)
            for scale, shift in permutations
        ],
        axis=1,
    )
    return min_hashes.astype(np.uint16)


def sketch(
    shingle_words: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingle count, 128-bit shingle set digest and MinHash signature. Skip texts with no words."""
    for chunk in iter_text_chunks(batches, max_bytes=1 << 20):
        sets = shingle_sets(chunk["text"], shingle_words)
        non_empty_rows = [row for row, shingles in enumerate(sets) if len(shingles)]
        if non_empty_rows:
            sets = [sets[row] for row in non_empty_rows]
            yield pa.record_batch(
                {
                    "document": chunk["document"].take(non_empty_rows),
                    "n_shingles": list(map(len, sets)),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "signature": [
                        row.tobytes() for row in minhash_signatures(sets, seed)
                    ],
                }
            )


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, columns, doc_frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies > 1
    rows = rows[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    block_width = MATRIX_CELLS // len(sets)
    for block_start in range(0, num_shared := int(is_shared.sum()), block_width):
        in_block = (columns >= block_start) & (columns < block_start + block_width)
        membership = np.zeros(
            (len(sets), min(block_width, num_shared - block_start)), np.float32
        )
        membership[rows[in_block], columns[in_block] - block_start] = 1
        intersection_sizes += (membership @ membership.T).astype(np.int64)
    return intersection_sizes
