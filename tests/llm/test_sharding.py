from collections import Counter

import pyarrow.parquet as pq
import pytest

from bistrolake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    with_clashing_columns,
)
from tests.support import collect_sorted

SOURCES = ["hot"] * 1500 + ["mid"] * 700 + [None] * 250 + ["rare"] * 13
ROWS = [
    (doc_id, f"text {doc_id}", None, source) for doc_id, source in enumerate(SOURCES)
]


@pytest.fixture(scope="module")
def placed() -> list[tuple]:
    return collect_sorted(
        assign_shards(documents(ROWS), 7), "shard", "slot", "doc_id", "source"
    )


def test_shards_are_balanced_contiguous_and_contain_each_row_once(placed):
    sizes = Counter(row[0] for row in placed)
    assert (
        sorted(sizes) == list(range(7))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert [row[:2] for row in placed] == [
        (shard, slot) for shard in range(7) for slot in range(sizes[shard])
    ]
    assert sorted(row[2] for row in placed) == list(range(len(ROWS)))


def test_each_shard_and_its_prefix_match_source_distribution(placed):
    for shard in range(7):
        sources = [row[3] for row in placed if row[0] == shard]
        for sample in (sources, sources[:40]):
            for source, total in Counter(SOURCES).items():
                assert (
                    abs(sample.count(source) - total * len(sample) / len(SOURCES)) < 2
                )


def test_shuffle_depends_on_seed_not_input_order_or_partitioning(placed):
    hot_ids = [row[2] for row in placed if row[3] == "hot"]
    assert (
        0.4
        < sum(prev_id < next_id for prev_id, next_id in zip(hot_ids, hot_ids[1:]))
        / len(hot_ids)
        < 0.6
    )
    columns = ["shard", "slot", "doc_id", "source"]
    assert placed == collect_sorted(
        assign_shards(documents(ROWS[::-1]).repartition(5), 7), *columns
    )
    assert placed != collect_sorted(assign_shards(documents(ROWS), 7, seed=1), *columns)


def test_written_shards_read_back_in_slot_order(placed, tmp_path):
    rows = [(0, "long " * 500_000, None, "hot"), *ROWS[1:]]
    write_shards(documents(rows), str(tmp_path / "out"), 7)
    for shard in range(7):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        texts = [
            text for file in files for text in pq.read_table(file)["text"].to_pylist()
        ]
        assert texts == [rows[row[2]][1] for row in placed if row[0] == shard]


def test_handles_nulls_duplicates_column_collisions_and_empty_input():
    result = assign_shards(
        with_clashing_columns(
            documents([(1, "a"), (1, "a"), (None, None), (2, "")]), "shard"
        ),
        8,
    )
    assert collect_sorted(result, "shard", "slot") == [(0, 0), (2, 0), (4, 0), (6, 0)]
    assert collect_sorted(result, "doc_id", "text") == [
        (1, "a"),
        (1, "a"),
        (2, ""),
        (None, None),
    ]
    assert_clashing_columns_survive(result)
    assert assign_shards(documents([]), 3).collect() == []
