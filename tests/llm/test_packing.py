import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bistrolake.errors import InvalidInputError
from bistrolake.llm.bin_completion import (
    best_fit_decreasing,
    bin_completion,
    is_dominated,
    lower_bound,
)
from bistrolake.llm.packing import assemble_sequences, pack_pieces, tokenise_into_pieces
from bistrolake.llm.tokenising import Encoder, read_tokenizer
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted

EDGE_CASE_FRAGMENTS = [
    *"ab Z9 .,'!\n\t\r\x1c\x85  　é中😀",
    "'s",
    "  ",
    "\n\n",
    "<|endoftext|>",
    "the",
    "...",
]


@cache
def encoder(name: str = "byte_bpe_50k.json") -> Encoder:
    return Encoder(read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}"))


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count using bitmask DP, storing (bins used, load of the last bin) per subset."""
    dp = [(0, capacity)]
    for mask in range(1, 1 << len(sizes)):
        prev_states = [
            (*dp[mask ^ 1 << i], size) for i, size in enumerate(sizes) if mask >> i & 1
        ]
        dp.append(
            min(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for bins, load, size in prev_states
            )
        )
    return dp[-1][0]


def assert_valid_packing(bins: Counter, sizes: list[int], capacity: int) -> None:
    assert Counter(size for pattern in bins.elements() for size in pattern) == Counter(
        sizes
    )
    assert all(0 < sum(pattern) <= capacity for pattern in bins)


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.one_of(
        st.lists(st.integers(1, 40), max_size=11),
        st.lists(st.integers(7, 21), min_size=8, max_size=11),
    )
)
def test_small_problems_are_solved_optimally(sizes):
    counts = np.bincount(np.array(sizes, int), minlength=41)
    packing = bin_completion(counts)
    assert_valid_packing(packing.bins, sizes, 40)
    assert_valid_packing(best_fit_decreasing(counts), sizes, 40)
    assert (
        lower_bound(counts)
        <= packing.bins.total()
        == packing.lower_bound
        == optimal_bin_count(sizes, 40)
    )


def test_bin_completion_beats_best_fit_with_large_item_counts():
    counts = (
        np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, minlength=101) * 10**9
    )
    assert (
        best_fit_decreasing(counts).total(),
        bin_completion(counts).bins.total(),
    ) == (11 * 10**9, 9 * 10**9)


def test_packs_all_items_when_step_limit_is_reached():
    sizes = np.random.default_rng(6).integers(150, 520, 3000).tolist()
    counts = np.bincount(sizes, minlength=1025)
    for max_steps in (0, 100_000):
        packing = bin_completion(counts, max_steps)
        assert_valid_packing(packing.bins, sizes, 1024)
        assert (
            packing.lower_bound
            == lower_bound(counts)
            <= packing.bins.total()
            <= best_fit_decreasing(counts).total()
        )
    assert bin_completion(counts).bins.total() < best_fit_decreasing(counts).total()


def test_detects_dominated_completions():
    def dominated(sizes: tuple, waste: int, excluded_size: int) -> bool:
        return is_dominated(sizes, waste, 1 << excluded_size)

    assert (
        dominated((3, 2), 0, 5)
        and dominated((3, 2), 1, 4)
        and dominated((3, 2), 1, 1)
        and dominated((), 2, 2)
    )
    assert not (
        dominated((3, 2), 0, 3) or dominated((3, 2), 0, 4) or dominated((3, 2), 1, 7)
    )


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_tokenizer_ids(texts):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ids, offsets = encoder(name).encode(pa.array(["before", *texts])[1:])
        expected = encoder(name).tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            encoding.ids for encoding in expected
        ]


def test_documents_round_trip_through_packed_sequences():
    rng = random.Random(7)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    texts = [None, "", " a" * 63, " a" * 64, random_sentence(rng, 30_000)]
    texts += [random_sentence(rng, rng.randrange(1, 40)) for _ in range(300)]
    packed = pack_pieces(
        tokenise_into_pieces(documents(enumerate(texts)).repartition(3), 64, end_id=2),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    reconstructed = [[] for _ in texts]
    for piece in sorted(packed.collect()):
        assert piece.start == len(reconstructed[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert reconstructed == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )
    assert (
        sum(map(len, sequences.values()))
        == sum(map(len, reconstructed))
        > 0.99 * 64 * len(sequences)
    )


def test_handles_edge_case_inputs_and_rejects_oversized_pieces():
    docs = with_clashing_columns(documents([(1, "a"), (1, "a"), (None, None)]), "ids")
    packed = pack_pieces(tokenise_into_pieces(docs, 5, end_id=2), 5)
    assert collect_sorted(packed, "doc_id", "sequence_id", "offset", "length") == [
        (1, 0, 0, 2),
        (1, 0, 2, 2),
        (None, 0, 4, 1),
    ]
    pieces = (
        with_clashing_columns(make_df("doc_id bigint, piece int", [(1, 0)]))
        .drop("length")
        .selectExpr("*", "3 length")
    )
    assert_clashing_columns_survive(pack_pieces(pieces, 5), "length", "offset")
    with pytest.raises(InvalidInputError):
        pack_pieces(pieces, 2)
    assert (
        pack_pieces(tokenise_into_pieces(documents([]), 5, end_id=2), 5).collect() == []
    )
