"""Candidate generation for set similarity joins using chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

Each node has a few branches. A branch selects signature positions by hashing the path so far, and assigns each member
to the child keyed by its MinHash tokens at those positions. Similar sets tend to share a child, while dissimilar ones
separate quickly. Small nodes are compared exhaustively. Large nodes are split again, unless their members are too
similar for splitting to separate them. Independent trees are added until the target recall is reached.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from bistrolake.errors import InvalidInputError
from bistrolake.llm.batches import get_bytes_and_offsets, iter_group_chunks
from bistrolake.llm.components import label_components
from bistrolake.llm.shingles import NUM_PERMUTATIONS
from bistrolake.operators.reshape import union_all
from bistrolake.operators.skew import look_up
from bistrolake.storage.scratch import materialize

# A node that is still large at this depth is emitted as a single candidate group.
MAX_DEPTH = 8
# Approximate sample size for estimating a large node's similarity. Affects only the search strategy, not the results.
PROBES = 24


class Forest(NamedTuple):
    """Tree parameters, and the minimum number of matching tokens for a pair in a small node to be a candidate."""

    trees: int
    branches: int
    branch_tokens: int
    min_agreement: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> "Forest":
        """Size a forest so that a pair with similarity exactly ``threshold`` shares a node with probability ``recall``,
        even at the maximum depth. Pairs that are more similar, or in shallower nodes, are missed far less often.
        """
        if not (0.2 <= threshold <= 1 and 0 < recall <= 1 - 1e-9):
            raise InvalidInputError(
                "the threshold must lie between 0.2 and 1, and the recall below 1"
            )
        branch_tokens = max(
            tokens for tokens in range(1, 9) if tokens == 1 or threshold**tokens >= 0.5
        )
        branches = math.ceil(1.5 / threshold**branch_tokens)
        match_counts = np.arange(NUM_PERMUTATIONS + 1)
        binomial_coeffs = np.array(
            [math.comb(NUM_PERMUTATIONS, tokens) for tokens in match_counts], float
        )
        pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** match_counts[::-1]
        )
        min_agreement = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 1000))
        collision_prob = (match_counts >= min_agreement).astype(float)
        for _ in range(MAX_DEPTH):
            collision_prob = (
                1
                - (
                    1
                    - (match_counts / NUM_PERMUTATIONS) ** branch_tokens
                    * collision_prob
                )
                ** branches
            )
        trees = next(
            trees
            for trees in count(1)
            if pmf @ (1 - collision_prob) ** trees <= 1 - recall or trees > 1000
        )
        if trees > 1000:
            raise InvalidInputError(
                f"a recall of {recall} at {threshold} would take more than 1000 trees"
            )
        return cls(trees, branches, branch_tokens, min_agreement)

    @property
    def dense_from(self) -> float:
        """The similarity threshold at which a node's non-singleton children hold as many rows as the node itself."""
        shared_fraction = self.branches ** (-1 / self.branch_tokens)
        return shared_fraction / (2 - shared_fraction)

    def child(self, branch: Column) -> Column:
        positions = [
            pmod(xxhash64("node", branch, lit(n)), NUM_PERMUTATIONS)
            for n in range(self.branch_tokens)
        ]
        return xxhash64(
            "node",
            branch,
            *[_signature_token(col("signature"), pos) for pos in positions],
        )


def _signature_token(signature: Column, position: Column) -> Column:
    return substring(signature, (2 * position + 1).cast("int"), lit(2))


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(1), lit(n)))


def _estimate_node_similarity(
    large_nodes: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Estimate each ``node``'s ``similarity`` as the fraction of matching tokens in a few sampled member pairs."""
    sample_hash = xxhash64("node", "doc_id")
    probes = large_nodes.filter(pmod(sample_hash, "size") < PROBES).join(
        signatures, "doc_id"
    )
    samples = probes.groupBy("node").agg(
        sort_array(collect_list(struct(sample_hash, "signature"))).alias("probes")
    )

    def count_matches(probe: Column, index: Column) -> Column:
        left = probe["signature"]
        right = col("probes")[(index + 1) % size("probes")]["signature"]
        positions = sequence(lit(0), lit(NUM_PERMUTATIONS - 1))
        return size(
            F.filter(
                positions,
                lambda pos: _signature_token(left, pos) == _signature_token(right, pos),
            )
        )

    total_matches = aggregate(
        transform("probes", count_matches), lit(0), lambda acc, x: acc + x
    )
    return samples.select(
        "node", (total_matches / size("probes") / NUM_PERMUTATIONS).alias("similarity")
    )


def _compare_small_nodes(
    min_agreement: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_group_chunks(batches, "node", "signature"):
        nodes = chunk["node"].to_numpy()
        doc_ids = chunk["doc_id"].to_numpy()
        tokens = (
            get_bytes_and_offsets(chunk["signature"])[0]
            .view(np.uint16)
            .reshape(-1, NUM_PERMUTATIONS)
        )
        following_counts = (
            np.searchsorted(nodes, nodes, side="right") - np.arange(len(nodes)) - 1
        )
        pairs = []
        for offset in range(1, following_counts.max() + 1):
            left = np.flatnonzero(following_counts >= offset)
            left = left[
                (tokens[left] == tokens[left + offset]).sum(axis=1) >= min_agreement
            ]
            pairs.append([left, left + offset])
        labels = label_components(len(doc_ids), *np.concatenate(pairs, axis=1))
        has_match = np.bincount(labels)[labels] > 1
        yield pa.record_batch(
            {"leader": doc_ids[labels][has_match], "doc_id": doc_ids[has_match]}
        )


def find_candidate_groups(
    signatures: DataFrame, forest: Forest, max_leaf_size: int
) -> DataFrame:
    """Return overlapping groups of similar sets as ``leader`` and ``doc_id`` rows, without enumerating pairs.

    ``signatures`` has one ``signature`` per ``doc_id``. Each group is keyed by its smallest id, so the many nodes
    that contain the same cluster of near-duplicates merge into a few groups.
    """
    frontier = signatures.withColumn("node", _explode_range(forest.trees))
    small_dfs, dense_dfs = [], []
    for depth in range(1, MAX_DEPTH + 1):
        branched = frontier.withColumn("branch", _explode_range(forest.branches))
        members = branched.select("doc_id", forest.child(col("branch")).alias("node"))
        node_stats = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("leader")
        )
        assignments = materialize(
            look_up(members, node_stats.filter("size > 1"), ["node"])
        )
        small_dfs.append(assignments.filter(col("size") <= max_leaf_size))
        large_nodes = assignments.filter(col("size") > max_leaf_size)
        if depth == MAX_DEPTH or large_nodes.isEmpty():
            dense_dfs.append(large_nodes)
            break
        dense_nodes = materialize(
            _estimate_node_similarity(large_nodes, signatures).filter(
                col("similarity") >= forest.dense_from
            )
        )
        dense_dfs.append(large_nodes.join(dense_nodes, "node", "left_semi"))
        frontier = large_nodes.join(dense_nodes, "node", "left_anti").join(
            signatures, "doc_id"
        )
    small_node_groups = (
        union_all(small_dfs)
        .join(signatures, "doc_id")
        .select("node", "doc_id", "signature")
        .repartition("node")
        .sortWithinPartitions("node", "doc_id")
        .mapInArrow(
            partial(_compare_small_nodes, forest.min_agreement),
            "leader long, doc_id long",
        )
    )
    return small_node_groups.unionByName(
        union_all(dense_dfs).select("leader", "doc_id")
    ).distinct()
