"""Tests that the TF-IDF index stores one row per document and that partitioning does not affect weights or hits."""

import pytest

from bistrolake.operators import tfidf
from tests.support import make_df, collect_sorted

TEXTS = [
    "arroz negro con sepia",
    "Arroz NEGRO",
    "sepia a la plancha",
    "jamón",
    "",
    None,
    "arroz negro",
    "arroz negro",
]


def test_index_sums_frequencies_across_partitions_and_stores_one_row_per_document(
    lake, monkeypatch
):
    monkeypatch.setattr(tfidf, "POSTINGS_PER_PART", 3)
    documents_df = make_df(
        "doc int, text string", [*enumerate(TEXTS), (3, "jamón"), (None, "sepia")]
    )
    tfidf.TfidfIndex.build(documents_df, [], "doc", "text").save(lake, "index")
    index = tfidf.TfidfIndex.load(lake, "index")
    assert index.texts.count() == len(TEXTS) + 2
    postings_pdf = index.postings.toPandas()
    assert (
        postings_pdf.frequency == postings_pdf.groupby("term").term.transform("size")
    ).all()
    assert postings_pdf.query("term == 'arroz negro'").doc.sort_values().tolist() == [
        0,
        1,
        6,
        7,
    ]
    assert postings_pdf.query("doc == 3")[
        ["term", "term_count", "weight"]
    ].values.tolist() == [["jamon", 2, 1]]


def test_partitions_emit_only_top_k_and_partitioning_preserves_scores(monkeypatch):
    passages = [
        *((1, f"a{i}", text) for i, text in enumerate(TEXTS)),
        (2, "b", "arroz"),
        (3, "c", None),
    ]
    documents_df = make_df("venue int, chunk string, text string", passages)
    prompts = [
        (venue, text, text)
        for venue in (1, 2, 3, 4)
        for text in ("arroz negro", "jamon y sepia", "nada")
    ]
    queries_df = make_df("venue int, prompt string, text string", prompts)

    def build_search() -> tfidf.TopKSearch:
        index = tfidf.TfidfIndex.build(documents_df, ["venue"], "chunk", "text")
        return tfidf.TopKSearch(index, queries_df, "prompt", "text", 2, 0.05)

    baseline_search = build_search()
    assert max(collect_sorted(baseline_search.leaders, "size(ids)")) == (2,)
    hits = collect_sorted(baseline_search.hits())
    assert [(venue, chunk) for venue, _, _, chunk, _ in hits] == [
        (1, "a1"),
        (1, "a6"),
        (1, "a3"),
        (1, "a2"),
        (2, "b"),
    ]
    monkeypatch.setattr(tfidf, "POSTINGS_PER_PART", 5)
    monkeypatch.setattr(tfidf, "QUESTIONS_PER_TILE", 1)
    assert collect_sorted(build_search().hits()) == [
        (*hit, pytest.approx(score)) for *hit, score in hits
    ]
