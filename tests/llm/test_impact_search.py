import numpy as np
import pytest

from bistrolake.llm.impact_search import (
    IndexShard,
    build_index,
    quantise_embeddings,
    search,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, collect_sorted

SCHEMA = "vec_id bigint, embedding array<float>"


def make_vectors(matrix: np.ndarray):
    return quantise_embeddings(make_df(SCHEMA, list(enumerate(matrix.tolist()))))


def brute_force_top_k(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    quantised = np.floor(256 * matrix.astype(np.float32).astype(float)).astype(np.int64)
    hits = []
    for query_id in query_ids:
        scored = sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(quantised @ quantised[query_id])
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("kind", ["dense", "ties", "sparse", "wide range"])
def test_search_on_persisted_index_matches_brute_force(spark, tmp_path, kind):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(900, 24))
    if kind == "ties":
        matrix = rng.integers(-1, 2, (900, 3)) / 256
    elif kind == "sparse":
        matrix *= rng.random(matrix.shape) < 0.1
    elif kind == "wide range":
        matrix *= 10.0 ** rng.integers(-3, 6, (900, 1))
    matrix[600:] = matrix[3]
    vectors = make_vectors(matrix)
    build_index(vectors, shard_postings=15_000).write.parquet(str(tmp_path / "index"))
    hits = search(
        spark.read.parquet(str(tmp_path / "index")),
        vectors.filter("vec_id % 3 = 0"),
        5,
        block_queries=280,
    )
    assert collect_sorted(hits) == brute_force_top_k(matrix, range(0, 900, 3), 5)


def test_segments_sorted_by_descending_impact_and_search_terminates_early():
    rng = np.random.default_rng(5)
    matrix = np.tile(rng.laplace(size=(200, 32)), (10, 1)) + rng.normal(
        0, 0.3, (2000, 32)
    )
    index_table = build_index(make_vectors(matrix)).toArrow()
    impacts = np.abs(index_table["impacts"][0].as_py())
    assert (np.diff(impacts) <= 0).all()
    shard = IndexShard(index_table)
    assert (
        len(list(shard.search(shard.vectors[:50], np.eye(2000, 50, dtype=bool), 5)))
        == 50
    )
    assert shard.postings_read < 0.6 * 50 * len(index_table["postings"][0])


def test_handles_edge_cases():
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [float("nan")]),
        (13, [float("-inf")]),
        (14, [3e38]),
        (None, [1.0]),
    ]
    rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [-1.0]),
        (3, []),
        (4, [0.0, 2.0, 9.0]),
        *invalid_rows,
    ]
    vectors = quantise_embeddings(
        with_clashing_columns(make_df(SCHEMA, rows), "vector", "shard")
    )
    index = build_index(vectors)
    query_vectors = vectors.filter("vec_id = 1")
    assert collect_sorted(search(index, query_vectors, 5)) == [
        (1, 1, 3, 0),
        (1, 2, 4, -512),
        (1, 3, 2, -65536),
    ]
    assert collect_sorted(search(index, query_vectors, 1, skip_own=False)) == [
        (1, 1, 1, 65537)
    ]
    assert search(build_index(query_vectors), query_vectors, 5).collect() == []
    empty_df = quantise_embeddings(make_df(SCHEMA, []))
    assert (
        search(index, empty_df, 5).collect()
        == search(build_index(empty_df), query_vectors, 5).collect()
        == []
    )
