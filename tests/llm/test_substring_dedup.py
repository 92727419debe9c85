import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bistrolake.llm.substring_dedup import ReferenceBlock, remove_repeated_spans
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_sorted


def brute_force_duplicate_positions(
    texts: list[str | None], ngram_size: int
) -> list[set[int]]:
    ngrams_by_doc = [
        [tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(ngram_size)
        }
        for ngrams in ngrams_by_doc
    ]


def assert_equals_brute_force(
    texts: list[str | None], ngram_size: int, **kwargs
) -> None:
    result = sorted(
        remove_repeated_spans(
            documents(enumerate(texts)).repartition(3), ngram_size, **kwargs
        ).collect()
    )
    assert len(result) == len(texts)
    for row, text, duplicate_positions in zip(
        result, texts, brute_force_duplicate_positions(texts, ngram_size)
    ):
        assert [i for span in row.duplicate_spans for i in range(*span)] == sorted(
            duplicate_positions
        )
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.duplicate_spans, row.duplicate_spans[1:])
        )
        assert words_of(row.text) == [
            word
            for i, word in enumerate(words_of(text))
            if i not in duplicate_positions
        ]
        assert (row.n_words, row.n_removed) == (
            len(words_of(text)),
            len(duplicate_positions),
        )


def test_boundary_check_recovers_repeat_split_by_greedy_parse():
    block = ReferenceBlock(
        pa.array(["a b c d e", "a b c x", "y b c d e"]), np.zeros(3, bool)
    )
    greedy_factors = block.greedy_factors(1)
    long_factors = block.long_factors(4)
    assert greedy_factors[1:, greedy_factors[0] == 0].T.tolist() == [[0, 3], [3, 2]]
    assert long_factors[1:, long_factors[0] == 0].T.tolist() == [[1, 4]]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text("abc", min_size=5, max_size=20), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_long_factors_cover_exactly_the_repeated_ngrams(letters, ngram_size):
    texts = [" ".join(text) for text in letters]
    block = ReferenceBlock(pa.array(texts), np.zeros(len(texts), bool))
    covered = [set() for _ in texts]
    for passage, position, length in block.long_factors(ngram_size).T:
        covered[passage] |= {
            position - block.starts[passage] + i for i in range(length)
        }
    assert covered == brute_force_duplicate_positions(texts, ngram_size)


@pytest.mark.parametrize("max_anchor_passages", [2000, 1])
def test_removes_injected_duplicate_spans(max_anchor_passages):
    rng = random.Random(1)
    passage = random_words(rng, 80)
    long_doc = random_words(rng, 60_000)
    texts = [
        [
            *random_words(rng, 40),
            *passage[start : start + length],
            *random_words(rng, 40),
        ]
        for start, length in [
            (0, 80),
            (0, 35),
            (40, 34),
            (30, 50),
            (10, 36),
            *[(5, 45)] * 20,
        ]
    ]
    texts += [
        long_doc + long_doc[100:140],
        long_doc[50_000:50_035],
        ["la"] * 36,
        ["le"] * 35,
        ["tic", "tac"] * 500,
    ]
    assert_equals_brute_force(
        [*map(" ".join, texts), None, "", " \n "],
        35,
        max_anchor_passages=max_anchor_passages,
    )


@pytest.mark.parametrize("width", [1, 9])
def test_small_vocabulary_matches_brute_force(width):
    rng = random.Random(width)
    texts = [" ".join(random_words(rng, rng.randrange(60), 3)) for _ in range(60)]
    assert_equals_brute_force([*texts, "only once"], width, max_anchor_passages=20)


def test_matches_words_exactly_and_preserves_whitespace_of_retained_words():
    texts = ["Uno\n\ndos  a b\tc\x0bfin\n", "a\r\nb\x0cc", "A b c", "a b c d"]
    assert collect_sorted(
        remove_repeated_spans(documents(enumerate(texts)), 3), "doc_id", "text"
    ) == [
        (0, "Uno\n\ndos  fin\n"),
        (1, ""),
        (2, "A b c"),
        (3, "a b c d"),
    ]


def test_handles_nulls_duplicates_column_collisions_and_empty_input():
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "p q r s"),
        (None, "x y z 1"),
        (2, "2 x y z"),
        (None, None),
    ]
    result = remove_repeated_spans(with_clashing_columns(documents(rows), "n_words"), 3)
    assert collect_sorted(result, "doc_id", "text", "n_words", "n_removed") == [
        (1, "", 3, 3),
        (1, "", 3, 3),
        (1, "p q r s", 4, 0),
        (2, "2 ", 4, 3),
        (None, "1", 4, 3),
        (None, None, 0, 0),
    ]
    assert_clashing_columns_survive(result)
    assert remove_repeated_spans(documents([])).collect() == []
