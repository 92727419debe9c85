"""Connected components, both distributed (for an edge DataFrame) and in memory (for a small graph within a task)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, expr, greatest, least

from bistrolake.operators.skew import look_up
from bistrolake.storage.scratch import materialize


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component, given edges between ``src`` and ``dst``."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for every id connected to a smaller one.

    ``input_edges`` has the columns ``high`` and ``low``, with ``high > low``. Each id takes its smallest neighbour as
    its parent, and every edge is rewired to the parents of its endpoints, until only star graphs remain (based on Liu
    and Tarjan, 2019). Path lengths halve in each iteration, and an id's neighbours are never collected in one task.
    """
    edges = materialize(input_edges.select("high", "low"))
    while True:
        parents = edges.groupBy("high").agg(F.min("low"))
        with_parents = look_up(edges, parents.toDF("high", "above_high"), ["high"])
        with_parents = look_up(
            with_parents, parents.toDF("low", "above_low"), ["low"], "left"
        )
        src = expr("IF(low = above_high, high, above_high)")
        dst = coalesce("above_low", "low")
        edges = materialize(
            with_parents.filter(src != dst)
            .groupBy(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
            .agg(
                bool_or(expr("low <> above_high OR above_low IS NOT NULL")).alias(
                    "moved"
                )
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS doc_id", "low AS component_id")
