"""Market basket analysis: frequent item pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    sort_array,
    struct,
)

from bistrolake.operators.skew import look_up
from bistrolake.storage.scratch import materialize


def frequent_pairs(
    baskets: DataFrame,
    keys: Sequence[str],
    basket_id: str,
    items: str,
    min_baskets: int,
) -> DataFrame:
    """Return item pairs found in at least ``min_baskets`` baskets of a group, with support, confidence and lift.

    ``items`` is an array column. Pairs are generated per basket, never across a whole group, after two lossless
    reductions: items in fewer than ``min_baskets`` baskets are pruned because they cannot form a frequent pair, and
    baskets that are identical after pruning are deduplicated and weighted by their count.
    """
    itemsets = materialize(
        baskets.select(*keys, basket_id, array_distinct(items).alias("items"))
    )
    basket_counts = (
        itemsets.filter("size(items) > 0")
        .groupBy(*keys)
        .agg(count("*").alias("baskets"))
    )
    basket_items = itemsets.select(*keys, basket_id, explode("items").alias("item"))
    frequent_items = (
        basket_items.groupBy(*keys, "item")
        .agg(count("*").alias("holders"))
        .filter(f"holders >= {min_baskets}")
    )
    distinct_baskets = (
        look_up(basket_items, frequent_items, [*keys, "item"])
        .groupBy(*keys, basket_id)
        .agg(sort_array(collect_list(struct("item", "holders"))).alias("members"))
        .filter("size(members) > 1")
        .groupBy(*keys, "members")
        .agg(count("*").alias("copies"))
    )
    return (
        distinct_baskets.selectExpr(
            *keys, "copies", "members", "posexplode(members) AS (place, a)"
        )
        .selectExpr(
            *keys,
            "copies",
            "a",
            "explode(slice(members, place + 2, size(members))) AS b",
        )
        .groupBy(*keys, col("a.item").alias("item_a"), col("b.item").alias("item_b"))
        .agg(
            F.sum("copies").alias("pair_baskets"),
            F.max("a.holders").alias("holders_a"),
            F.max("b.holders").alias("holders_b"),
        )
        .filter(f"pair_baskets >= {min_baskets}")
        .transform(look_up, basket_counts, keys)
        .selectExpr(
            *keys,
            "item_a",
            "item_b",
            "pair_baskets",
            "pair_baskets / baskets AS support",
            "pair_baskets / holders_a AS confidence",
            "(pair_baskets / holders_a) / (holders_b / baskets) AS lift",
        )
    )
