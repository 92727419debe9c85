import random
import string

import numpy as np
import pyarrow as pa
import pytest

from bistrolake.errors import InvalidInputError
from bistrolake.llm import near_dedup, shingles
from bistrolake.llm.chosen_path import Forest
from bistrolake.llm.components import connected_components, label_components
from bistrolake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    flag_near_duplicates,
)
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support import make_df, collect_sorted

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = words_of((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_connected_components(num_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def assert_equals_brute_force(
    texts: list[str | None], config: SimilarityConfig
) -> list[int]:
    shingle_sets = [get_shingles(text, config.shingle_words) for text in texts]
    threshold_pct = round(100 * config.threshold)
    edges = [
        (i, j)
        for i, a in enumerate(shingle_sets)
        for j, b in enumerate(shingle_sets[:i])
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    labels = reference_connected_components(len(texts), edges)
    result = flag_near_duplicates(documents(enumerate(texts)).repartition(3), config)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    assert (
        collect_sorted(result, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )
    return labels


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"new{rng.randrange(10**9)}"
    return edited


def test_pairs_match_at_threshold_but_not_below():
    rng, texts = random.Random(8), []
    for pair_index in range(200):
        words = random_words(rng, 104, 10**9)
        texts += [" ".join(words), " ".join(words[: 84 - pair_index % 2])]
    labels = assert_equals_brute_force(texts, SimilarityConfig())
    assert len(set(labels)) == 300


@pytest.mark.parametrize("node_size", [256, 12])
def test_large_cluster_with_outliers_chains_and_boilerplate_matches_brute_force(
    node_size,
):
    rng = random.Random(9)
    base, template, chain = (random_words(rng, length) for length in (150, 60, 900))
    cluster = [apply_random_edits(rng, base, rng.randrange(8)) for _ in range(200)]
    cluster += (
        [apply_random_edits(rng, member, 2) for member in cluster[:60]]
        + [base] * 50
        + [base[:n] for n in (120, 97, 60)]
    )
    templated = [template + random_words(rng, rng.randrange(2, 90)) for _ in range(150)]
    texts = [
        " ".join(words)
        for words in cluster
        + templated
        + [chain[i : i + 100] for i in range(0, 800, 10)]
    ]
    rng.shuffle(texts)
    assert_equals_brute_force(texts, SimilarityConfig(4, node_size=node_size))


def test_large_cluster_and_shared_template_avoid_all_pairs_comparison(monkeypatch):
    rng = random.Random(13)
    pair_counts = []
    original_links = near_dedup._links
    base = random_words(rng, 150)
    template = random_words(rng, 100)
    texts = [apply_random_edits(rng, base, rng.randrange(9)) for _ in range(1500)]
    texts += [template + random_words(rng, rng.randrange(1, 70)) for _ in range(1500)]
    texts += [random_words(rng, 50) for _ in range(1500)]

    def links_spy(tiles, similarity):
        pair_counts.append(
            tiles.groupBy("tile")
            .count()
            .selectExpr("sum(count * count / 2)")
            .first()[0]
            or 0
        )
        return original_links(tiles, similarity)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    flag_near_duplicates(
        documents(enumerate(map(" ".join, texts))), SimilarityConfig(4, node_size=16)
    )
    assert sum(pair_counts) < 1500**2 / 5


def test_short_empty_and_very_long_texts_with_custom_threshold():
    long_doc = random_words(random.Random(10), 400_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        "x " * 50,
        "x x x",
        "a b",
    ]
    assert_equals_brute_force(
        [
            *texts,
            " ".join(long_doc),
            " ".join(long_doc[150_000:]),
            " ".join(long_doc[:100]),
        ],
        SimilarityConfig(3, 0.5),
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input():
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "c d"),
        (3, "c d"),
        (None, "a b"),
        (4, None),
    ]
    docs = with_clashing_columns(documents(rows), "kept")
    result = flag_near_duplicates(docs)
    assert collect_sorted(result, "doc_id", "component_id", "kept") == [
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
        (4, 4, True),
        (None, None, True),
    ]
    assert_clashing_columns_survive(result)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (1, "a b"),
        (4, None),
        (None, "a b"),
    ]
    assert flag_near_duplicates(documents([])).collect() == []


def test_minhash_estimates_jaccard_and_intersection_sizes_are_exact(monkeypatch):
    words = random_words(random.Random(11), 2000, 10**9)
    shingle_sets = shingles.shingle_sets(
        pa.array([" ".join(words[i : i + 1000]) for i in (0, 100, 600)]), 1
    )
    estimates = np.mean(
        [
            (signatures := shingles.minhash_signatures(shingle_sets, seed))[0]
            == signatures
            for seed in range(20)
        ],
        axis=(0, 2),
    )
    assert estimates == pytest.approx([1, 900 / 1100, 400 / 1600], abs=0.03)
    monkeypatch.setattr(shingles, "MATRIX_CELLS", 100)
    assert shingles.pairwise_intersection_sizes(shingle_sets)[
        np.triu_indices(3, 1)
    ].tolist() == [900, 400, 500]


def test_higher_recall_requires_more_trees():
    tree_counts = [
        Forest.for_recall(0.8, recall).trees for recall in (0.9, 0.99, 0.999, 0.9999)
    ]
    assert (
        tree_counts == sorted(set(tree_counts))
        and Forest.for_recall(1.0, 0.999).trees == 1
    )
    with pytest.raises(InvalidInputError):
        Forest.for_recall(0.8, 1.0)


def test_connected_components_on_path_star_and_random_graphs():
    rng = random.Random(12)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((599, leaf) for leaf in range(300, 599))]
    edges += [tuple(rng.sample(range(600, 1000), 2)) for _ in range(250)]
    expected = reference_connected_components(1000, edges)
    assert label_components(1000, *np.array(edges).T).tolist() == expected
    result = connected_components(
        make_df("high bigint, low bigint", [(max(edge), min(edge)) for edge in edges])
    )
    assert collect_sorted(result) == [
        (node, label) for node, label in enumerate(expected) if label < node
    ]


def test_avoids_broadcast_joins_and_preserves_session_broadcast_threshold(
    spark, monkeypatch, capsys
):
    docs = documents([(1, "a b"), (2, "A b"), (3, "c")])
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(conf_key)
    original_write = type(docs).write
    monkeypatch.setattr(
        type(docs),
        "write",
        property(lambda df: df.explain() or original_write.fget(df)),
    )
    flag_near_duplicates(docs).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    assert spark.conf.get(conf_key) == original_threshold
