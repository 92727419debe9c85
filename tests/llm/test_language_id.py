import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from bistrolake.llm import language_id, queries
from bistrolake.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    extract_ngram_features,
    identify_languages,
)
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.support import collect_sorted

# Synthetic languages; adjacent ones have overlapping syllables.
SYLLABLES = "ka lo mi ren tu sha ve on dri zu pé ña gor üb sel ты да ро 山 川 ith qua bex".split()
LANGUAGES = {f"l{i}": " ".join(SYLLABLES[2 * i : 2 * i + 6]) for i in range(9)}


def make_examples(seed: int, per_language: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (None, random_sentence(rng, 25, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for _ in range(per_language)
    ]


@pytest.fixture(scope="module")
def model() -> LanguageModel:
    return fit_language_model(
        documents(
            [*make_examples(1, 150), (1, "no label"), (2, None, "xx"), (3, "12", "yy")]
        ),
        120,
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 8, 9, 100])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(languages):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        ~np.eye(languages, dtype=bool)
    ]
    assert (
        2 * distances.min() >= codewords.shape[1]
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )


def test_decode_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(9)
    margins = 3.0 * codewords
    margins[:, :3] *= -1
    assert LanguageModel([], codewords, None, np.ones(codewords.shape)).decode(
        margins
    ).argmax(axis=1).tolist() == list(range(9))
    two_class_codewords = np.array([[1, 1], [-1, -1]])
    for reliability, expected_class in (([1.0, 0.2], 0), ([0.2, 1.0], 1)):
        assert (
            LanguageModel([], two_class_codewords, None, np.array([reliability] * 2))
            .decode(np.array([[2.0, -2.0]]))
            .argmax()
            == expected_class
        )


def test_held_out_accuracy(model):
    assert model.languages == list(LANGUAGES)
    result = identify_languages(documents(make_examples(2, 30)), model).toPandas()
    assert (
        result.lang == result.lang_pred
    ).mean() > 0.99 and result.ambiguous.mean() < 0.02
    assert result.score.between(0, 1).all()


def test_prediction_uses_full_text_and_flags_even_mixtures_as_ambiguous(model):
    rng = random.Random(3)
    long_text = f"{random_sentence(rng, 20_000, LANGUAGES['l0'])} {random_sentence(rng, 400_000, LANGUAGES['l3'])}"
    mixed_texts = [
        f"{random_sentence(rng, n, LANGUAGES['l0'])} {random_sentence(rng, 400 - n, LANGUAGES['l3'])}"
        for n in range(0, 401, 10)
    ]
    long_row, *mixed_rows = sorted(
        identify_languages(documents(enumerate([long_text, *mixed_texts])), model)
        .drop("text")
        .collect()
    )
    assert (long_row.lang_pred, mixed_rows[0].lang_pred, mixed_rows[-1].lang_pred) == (
        "l3",
        "l3",
        "l0",
    )
    assert any(row.ambiguous for row in mixed_rows[15:26]) and not any(
        row.ambiguous for row in mixed_rows[:5] + mixed_rows[-5:]
    )


def test_features_are_independent_of_batching_and_chunk_size(monkeypatch):
    texts = pa.array(["Ab", random_sentence(random.Random(4), 40), "", "é"])
    expected = np.concatenate(
        [extract_ngram_features(texts[i : i + 1]) for i in range(len(texts))]
    )
    monkeypatch.setattr(language_id, "CHUNK_BYTES", 7)
    assert np.array_equal(extract_ngram_features(texts), expected)


def test_handles_edge_cases(model):
    text = make_examples(5, 1)[0][1]
    docs = with_clashing_columns(
        documents([(1, text), (1, text), (2, None), (3, ""), (None, "12 + 3 😀")]),
        "score",
    )
    result = identify_languages(docs, model)
    expected = [(1, "l0", True)] * 2 + [
        (doc_id, "und", False) for doc_id in (2, 3, None)
    ]
    assert collect_sorted(result, "doc_id", "lang_pred", "score > 0") == expected
    assert_clashing_columns_survive(result)
    assert identify_languages(documents([]), model).collect() == []
    assert set(
        collect_sorted(
            identify_languages(docs, fit_language_model(documents([]))),
            "lang_pred",
            "score",
        )
    ) == {("und", 0)}
    single_language_model = fit_language_model(
        with_clashing_columns(documents([(1, "a", "only")] * 2))
    )
    assert set(
        collect_sorted(
            identify_languages(docs, single_language_model), "lang_pred", "score"
        )
    ) == {("only", 1), ("und", 0)}
