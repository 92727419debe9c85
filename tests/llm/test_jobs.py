"""Test the corpus jobs against their reference SQL, and each stage of the pipeline."""

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from bistrolake.llm import queries
from bistrolake.storage.scratch import materialize
from tests.llm.corpus import documents, random_sentence, with_clashing_columns, words_of
from tests.support import assert_same_rows, collect_sorted, run_sql


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(
        data_root / "odd" if (data_root / "odd").is_dir() else data_root / "sf0.01"
    )


@pytest.mark.parametrize(
    "name", ["substring_dedup", "top_k_search", "line_dedup", "near_dedup"]
)
def test_job_matches_reference_sql(spark, data_dir, name):
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(queries.get_duckdb_sql(name), data_dir))


def test_shard_report_has_size_and_checksum_per_document(spark, data_dir):
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in collect_sorted(
            queries.read_table(spark, data_dir), "doc_id", "text"
        )
    }
    report = collect_sorted(
        queries.stratified_shards(spark, data_dir),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "grown_shard",
    )
    assert report == [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(16)
    footer = "This footer is on many pages."
    texts = [f"{random_sentence(rng, 200)}\n{footer}" for _ in range(40)]
    texts += [
        " | ".join(random_sentence(rng, 200).split()),
        random_sentence(rng, 10),
        None,
        f"Changed {texts[5]}",
    ]
    rows = [
        (doc_id, text, "xx", "ab"[doc_id % 2], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs = queries.read_table(spark, str(tmp_path))
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs.append(sorted(docs.collect()))
    filtered, line_deduped, near_deduped, mixed, pieces = outputs
    assert (
        [row.doc_id for row in filtered]
        == [row.doc_id for row in line_deduped]
        == [*range(40), 43]
    )
    assert [row.doc_id for row in line_deduped if footer in row.text] == [0]
    assert [row.doc_id for row in near_deduped] == list(range(40))
    assert all(row.n_chars == len(row.text) for row in near_deduped + mixed)
    assert Counter(row.source for row in mixed for _ in words_of(row.text)) == {
        "a": 2 * 4006,
        "b": 12_009 - 2 * 4006,
    }
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == pieces


@pytest.mark.parametrize("number, kept", [(0, 4), (1, 6), (2, 5), (3, None), (4, 6)])
def test_stages_handle_edge_cases_and_empty_input(spark, tmp_path, number, kept):
    rng, (_, stage) = random.Random(17), corpus_pipeline.STAGES[number]
    text = random_sentence(rng, 80)
    rows = [
        (1, text),
        (1, text),
        (None, random_sentence(rng, 80)),
        (2, None),
        (3, ""),
        (4, random_sentence(rng, 50_000)),
    ]
    result = stage(
        spark, with_clashing_columns(documents(rows), "kept", "epoch"), str(tmp_path)
    )
    if stage is corpus_pipeline.pack_sequences:
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == documents([]).dtypes
    if stage is corpus_pipeline.mix_sources:
        assert sum(len(words_of(row.text)) for row in result.collect()) == 1.5 * 50_240
    else:
        assert result.count() == kept
    assert stage(spark, documents([]), str(tmp_path)).collect() == []
