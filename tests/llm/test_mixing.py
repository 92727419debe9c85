import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from bistrolake.functions.arrays import permute
from bistrolake.llm import mixing
from bistrolake.llm.queries import standard_mix
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    with_clashing_columns,
    words_of,
)
from tests.support import make_df, collect_sorted

BLOCK, SHARD = 16, 40


def reference_mix_targets(
    sizes: dict, weights: dict, budget_ratio: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = budget_ratio * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build rows in which every word is unique, so each token in the mix can be traced back to its document."""
    rng = random.Random(3)
    sources = ["big"] * 300 + ["Z"] * 5 + ["mid"] * 100 + ["é"] * 60 + [None] * 90
    sizes = [5000, *(rng.randrange(60) for _ in sources[1:])]
    texts = [
        "\n".join(f"{doc_id}.{position}" for position in range(size))
        for doc_id, size in enumerate(sizes)
    ]
    return [
        *(
            (doc_id, text, None, source)
            for doc_id, (text, source) in enumerate(zip(texts, sources))
        ),
        (999, None, None, "x"),
    ]


def make_mix(docs, seed: int = 1) -> mixing.Mix:
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, [3, 1, 2]), 1.5, 2, BLOCK, SHARD, seed
    )


@pytest.fixture(scope="module")
def mix(rows) -> mixing.Mix:
    return make_mix(documents(rows))


def test_permute_is_bijective_for_each_size_and_varies_by_key(spark):
    indices = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS i"
    )
    permuted = indices.select(
        "size", "i", *[permute(col("i"), col("size"), lit(key)) for key in (1, 2)]
    )
    table = np.array(collect_sorted(permuted))
    for size in range(1, 70):
        assert sorted(table[table[:, 0] == size, 2]) == list(range(size))
    assert (table[:, 1] == table[:, 2]).mean() < 0.06 and (
        table[:, 2] == table[:, 3]
    ).mean() < 0.06


def test_each_source_meets_exact_token_target(rows, mix):
    usage = mixing.document_usage(mix).collect()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    targets = reference_mix_targets(
        sizes, {"Z": 3, "big": 1, "mid": 2, "x": 3, "é": 1, None: 2}, 1.5, 2
    )
    assert (
        targets["Z"] == 2 * sizes["Z"]
        and sizes["big"] < targets["big"] < 2 * sizes["big"]
    )
    assert sorted(row.doc_id for row in usage) == [row[0] for row in rows]
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == int(target)
    assert all(row.size <= row.taken <= 2 * row.size for row in usage)


def test_blocks_and_documents_contain_exactly_the_sampled_tokens(rows, mix):
    docs = documents(rows)
    blocks = sorted(
        mixing.build_mixed_blocks(docs, mix).collect(), key=lambda block: block[:2]
    )
    assert [block[:2] for block in blocks] == [
        divmod(position, SHARD) for position in range(len(blocks))
    ]
    assert (
        max(
            Counter(
                block.source for block in blocks if len(block.tokens) != BLOCK
            ).values()
        )
        <= 2
    )
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert token_counts == Counter(
        word
        for row in mixing.build_mixed_documents(docs, mix).collect()
        for word in words_of(row.text)
    )
    tokens_per_doc = Counter(
        int(token.split(".")[0]) for token in token_counts.elements()
    )
    assert (
        tokens_per_doc
        == Counter(dict(collect_sorted(mixing.document_usage(mix), "doc_id", "taken")))
        and max(token_counts.values()) == 2
    )


def test_shard_counts_are_multinomial_and_quotas_are_met_exactly():
    quotas = make_df("stratum string, quota bigint", [("a", 6000), ("b", 14_000)])
    slots = mixing.sample_slots(quotas, 100, seed=5).toPandas()
    assert sorted(slots.position) == list(range(20_000))
    assert sorted(slots.draw[slots.stratum == "a"]) == list(range(6000))
    counts = (slots.stratum == "a").groupby(slots.position // 100).sum()[:-10]
    assert counts.mean() == pytest.approx(30, abs=1) and counts.var() == pytest.approx(
        100 * 0.3 * 0.7, rel=0.3
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(rows, mix):
    def collect_segments(plan: mixing.Mix) -> list[tuple]:
        return collect_sorted(
            plan.segments, "shard", "slot", "document.doc_id", "start", "end"
        )

    assert (
        collect_segments(mix)
        == collect_segments(make_mix(documents(rows[::-1]).repartition(5)))
        != collect_segments(make_mix(documents(rows), seed=2))
    )


def test_handles_edge_cases():
    rows = [
        (1, " a  b", None, "s"),
        (1, " a  b", None, "s"),
        (None, "c", None, None),
        (2, "d", None, "unweighted"),
    ]
    docs = with_clashing_columns(documents([*rows, (3, None, None, "s")]), "epoch")
    plan = mixing.plan_mix(
        docs, make_df("source string, weight double", [("s", 4.0), (None, 1.0)])
    )
    assert collect_sorted(mixing.document_usage(plan), "doc_id", "taken") == [
        (1, 2),
        (1, 2),
        (2, 0),
        (3, 0),
        (None, 1),
    ]
    mixed = mixing.build_mixed_documents(docs, plan)
    assert collect_sorted(mixed, "doc_id", "text", "epoch") == [
        (1, " a  b", 0),
        (1, " a  b", 0),
        (None, "c", 0),
    ]
    assert_clashing_columns_survive(mixed)
    assert mixing.document_usage(standard_mix(documents([]))).collect() == []
