"""Tests for quality filtering. All boilerplate lines are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from bistrolake.llm.line_crf import LineModel
from bistrolake.llm.quality import (
    PRIOR,
    QualityThresholds,
    fit_line_model,
    evaluate_quality,
    weak_line_labels,
)
from bistrolake.llm.queries import read_table
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    get_query_plan,
    random_sentence,
    with_clashing_columns,
    words_of,
)
from tests.support import make_df, collect_sorted

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def path_scores(model: LineModel, features: np.ndarray) -> dict[tuple, float]:
    return {
        path: features @ model.weights @ path
        + sum(model.transitions[pair] for pair in zip(path, path[1:]))
        for path in product((0, 1), repeat=len(features))
    }


def menu(rng: random.Random) -> str:
    return " | ".join(random_sentence(rng, 12).split())


def test_counts_match_reference_implementation():
    rng = random.Random(13)
    fragments = [
        "a",
        "b",
        "é😀",
        "<c>",
        "$",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        " ",
    ]
    texts = [
        None,
        "",
        "\n\n",
        "a b",
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)),
    ]
    numbers = list(map(str, range(100)))
    texts += [
        " ".join(words)
        for words in (
            numbers[:49],
            numbers[:50],
            numbers[:75] + numbers[:25],
            numbers[:74] + numbers[:25],
        )
    ]
    texts.append("\n".join(random_sentence(rng, 5) for _ in range(80_000)))
    result = evaluate_quality(documents(enumerate(texts)))
    assert collect_sorted(result, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert result.filter("base_failed AND kept").isEmpty()


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_log_loss_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    line_counts = np.array([6, 0, 1, 4])
    params = rng.normal(size=7)
    features = rng.normal(size=(11, 3))
    labels = rng.integers(2, size=11)

    def make_model(values: np.ndarray) -> LineModel:
        return LineModel(values[:3], values[3:].reshape(2, 2))

    rows_by_doc = [
        rows for rows in np.split(np.arange(11), np.cumsum(line_counts)) if len(rows)
    ]
    scores_by_doc = [
        path_scores(make_model(params), features[rows]) for rows in rows_by_doc
    ]
    assert make_model(params).viterbi(features, line_counts).tolist() == [
        label for scores in scores_by_doc for label in max(scores, key=scores.get)
    ]
    loss, gradient = make_model(params).log_loss(features, line_counts, labels)
    expected_losses = [
        np.logaddexp.reduce(list(scores.values())) - scores[tuple(labels[rows])]
        for scores, rows in zip(scores_by_doc, rows_by_doc)
    ]
    assert loss == pytest.approx(sum(expected_losses))
    numerical_gradient = [
        (make_model(params + step).log_loss(features, line_counts, labels)[0] - loss)
        / 1e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)


def test_labels_ambiguous_lines_from_context_and_filters_by_content_share():
    rng = random.Random(14)

    def make_page(num_content: int, num_boilerplate: int) -> tuple[str, list[bool]]:
        body = [random_sentence(rng, 23) for _ in range(num_content)]
        menus = [menu(rng) for _ in range(num_boilerplate)]
        body.insert(1, random_sentence(rng, 2))
        menus.insert(1, random_sentence(rng, 2))
        return "\n".join(menus + body), [False] * len(menus) + [True] * len(body)

    pages = [make_page(rng.randint(2, 6), rng.randint(2, 6)) for _ in range(100)]
    model = fit_line_model(
        make_df(
            "text string, content_lines array<boolean>",
            [*pages, (None, None), ("a\nb", [True])],
        )
    )
    (good_text, good_labels), (bad_text, bad_labels) = make_page(6, 2), make_page(2, 6)
    result = evaluate_quality(documents([(1, good_text), (2, bad_text)]), model)
    assert collect_sorted(
        result, "doc_id", "content_lines", "content_share", "kept"
    ) == [
        (1, good_labels, 140 / 188, True),
        (2, bad_labels, 48 / 188, False),
    ]
    assert (
        evaluate_quality(
            documents([(2, bad_text)]), model, QualityThresholds(min_content_share=0.25)
        )
        .first()
        .kept
    )


def test_very_long_document_is_used_in_training():
    rng = random.Random(18)
    long_text = "\n".join(random_sentence(rng, 3).upper() for _ in range(30_000))
    fitted_model = fit_line_model(
        make_df(
            "text string, content_lines array<boolean>", [(long_text, [True] * 30_000)]
        )
    )
    assert [
        evaluate_quality(documents([(1, long_text[:2000])]), model).first().kept
        for model in (PRIOR, fitted_model)
    ] == [False, True]


def test_held_out_accuracy_from_document_labels(spark, medium_dir):
    docs = read_table(spark, medium_dir)
    labels = read_table(spark, medium_dir, "labels")
    model = fit_line_model(weak_line_labels(docs, labels.filter("doc_id % 2 = 0")))
    held_out = evaluate_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    retention_rates = dict(
        held_out.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.15


def test_handles_edge_case_inputs_and_evaluates_udf_once(capsys):
    text = f"{random_sentence(random.Random(15), 60)}\n\n"
    docs = with_clashing_columns(
        documents([(1, text), (1, text), (None, text), (2, None), (3, "")]), "kept"
    )
    labels = make_df(
        "doc_id bigint, quality int",
        [(1, 1), (1, 1), (2, 0), (3, 0), (None, 1), (9, None)],
    )
    result = evaluate_quality(docs, fit_line_model(weak_line_labels(docs, labels)))
    good = ([True, False, False], 1, True)
    empty = ([False], 0, False)
    expected = [(1, *good), (1, *good), (2, *empty), (3, *empty), (None, *good)]
    assert (
        collect_sorted(result, "doc_id", "content_lines", "content_share", "kept")
        == expected
    )
    assert_clashing_columns_survive(result)
    assert (
        len(
            re.findall(
                r"^\(\d+\) ArrowEvalPython",
                get_query_plan(result.filter("kept"), capsys),
                re.MULTILINE,
            )
        )
        == 1
    )
    assert fit_line_model(weak_line_labels(documents([]), labels)) is PRIOR
    assert evaluate_quality(documents([])).collect() == []
