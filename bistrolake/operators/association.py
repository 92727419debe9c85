"""Measures of association: correlations, Cramer's V and the best linearising transformation."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    element_at,
    expr,
    inline,
    isnotnull,
    map_from_entries,
    rank,
    regr_intercept,
    regr_slope,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from bistrolake.functions.numeric import pearson, varies
from bistrolake.functions.text import typed_literal
from bistrolake.operators.ordered import running_totals
from bistrolake.operators.quantiles import exact_quantiles, value_counts
from bistrolake.operators.reshape import melt
from bistrolake.operators.skew import spread_by
from bistrolake.storage.scratch import materialize

# Candidate transformations of a positive variable x, in order of preference.
TRANSFORMS = {
    "identity": "x",
    "log": "ln(x)",
    "exp": "exp(x)",
    "square": "pow(x, 2)",
    "sqrt": "sqrt(x)",
    "fourth_power": "pow(x, 4)",
    "fourth_root": "pow(x, 0.25)",
}
QUINTILES = {"p0": 0.0, "p20": 0.2, "p40": 0.4, "p60": 0.6, "p80": 0.8, "p100": 1.0}


def average_rank(keys: Sequence[str], column: str) -> Column:
    """Rank rows within each group, averaging tied ranks. Intended for small groups, such as one row per day."""
    window = Window.partitionBy(*keys).orderBy(column)
    return (rank().over(window) + count("*").over(window)) / 2


def rank_correlation(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute Spearman's correlation of two non-null columns, for groups of any size."""
    ranked = df = materialize(df.select(*keys, x, y))
    for column in (x, y):
        cumulative_counts = running_totals(
            value_counts(df, keys, column), keys, [column], {"through": col("weight")}
        )
        ranks = cumulative_counts.selectExpr(
            *keys, column, f"through - (weight - 1) / 2 AS {column}_rank"
        )
        ranked = ranked.join(ranks, [*keys, column])
    spearman = pearson(f"{x}_rank", f"{y}_rank")
    return ranked.groupBy(*keys).agg(
        count("*").alias("row_count"), spearman.alias("spearman")
    )


def correlation_matrix(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], min_rows: int = 3
) -> DataFrame:
    """Compute Pearson, Spearman and the least-squares line for each column pair, over rows where both are non-null.

    Ranking requires a sort per group, so this is intended for series with one row per day or period.
    """
    names = sorted(columns)
    pairs = typed_literal(
        [
            {"variable_a": a, "variable_b": b, "a": i, "b": j}
            for (i, a), (j, b) in combinations(enumerate(names), 2)
        ],
        "array<struct<variable_a: string, variable_b: string, a: int, b: int>>",
    )
    pair_keys = [*keys, "variable_a", "variable_b"]
    is_defined = (count("x") >= min_rows) & varies("x") & varies("y")
    return (
        df.select(
            *keys, array(*[col(name).cast("double") for name in names]).alias("row")
        )
        .transform(spread_by, keys)
        .select(*keys, "row", inline(pairs))
        .selectExpr(
            *pair_keys,
            "IF(row[b] IS NULL, NULL, row[a]) AS x",
            "IF(row[a] IS NULL, NULL, row[b]) AS y",
        )
        .withColumns({"x_rank": when(isnotnull("x"), average_rank(pair_keys, "x"))})
        .withColumns({"y_rank": when(isnotnull("y"), average_rank(pair_keys, "y"))})
        .groupBy(*pair_keys)
        .agg(
            count("x").alias("row_count"),
            when(is_defined, pearson("x", "y")).alias("pearson"),
            when(is_defined, pearson("x_rank", "y_rank")).alias("spearman"),
            when(is_defined, regr_slope("y", "x")).alias("slope"),
            when(is_defined, regr_intercept("y", "x")).alias("intercept"),
        )
    )


def panel_correlation(
    df: DataFrame, keys: Sequence[str], entity: str, x: str, y: str
) -> DataFrame:
    """Compute the pooled and within-entity (demeaned) correlations of ``x`` and ``y`` in panel data.

    Both are derived from aggregated moments, which avoids joining entity means back to the rows.
    """
    paired = df.withColumns(
        {"_x": when(isnotnull(y), col(x)), "_y": when(isnotnull(x), col(y))}
    )
    moments = paired.groupBy(*keys, entity).agg(
        count("_x").alias("n"),
        covar_pop("_x", "_y").alias("xy"),
        when(varies("_x"), var_pop("_x")).alias("xx"),
        when(varies("_y"), var_pop("_y")).alias("yy"),
    )
    within = moments.groupBy(*keys).agg(
        expr(
            "try_divide(sum(n * xy), sqrt(sum(n * xx) * sum(n * yy))) AS within_correlation"
        )
    )
    pooled = paired.groupBy(*keys).agg(
        count("_x").alias("row_count"), pearson("_x", "_y").alias("pooled_correlation")
    )
    return pooled.join(within, list(keys))


def best_transform(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], target: str
) -> DataFrame:
    """Select the transformation with the highest absolute correlation with ``target``, per group and column.

    Each column is first standardised and shifted just above zero so that every candidate is defined. Intended for
    small groups, such as one row per day.
    """
    group_keys = [*keys, "variable_name"]
    value = col("value")
    agg_funcs = (avg, stddev_pop, F.min, F.max)
    mean, stddev, min_value, max_value = (
        func(value).over(Window.partitionBy(*group_keys)) for func in agg_funcs
    )
    unpivot_expr = melt(
        {name: col(name).cast("double") for name in columns}, "variable_name", "value"
    )
    best_index_expr = "int(array_position(transform(strengths, r -> r >= array_max(strengths) - 1e-9), true))"
    return (
        df.select(*keys, target, unpivot_expr)
        .filter("value IS NOT NULL")
        .withColumns(
            {
                "x": try_divide(value - mean, stddev)
                + 1.0001 * try_divide(F.abs(min_value - mean), stddev),
                "is_inner": (value > min_value) & (value < max_value),
            }
        )
        .withColumns({name: expr(formula) for name, formula in TRANSFORMS.items()})
        .groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            array(*[F.abs(pearson(name, target)) for name in TRANSFORMS]).alias(
                "strengths"
            ),
            bool_or("is_inner").alias("has_three_values"),
        )
        .filter("has_three_values AND strengths[0] IS NOT NULL")
        .withColumn("best", expr(best_index_expr))
        .select(
            *group_keys,
            "row_count",
            element_at(
                typed_literal(list(TRANSFORMS), "array<string>"), col("best")
            ).alias("best_transform"),
            element_at("strengths", col("best")).alias("best_abs_correlation"),
            col("strengths")[0].alias("identity_abs_correlation"),
        )
    )


def _contingency_cells(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], target: str
) -> DataFrame:
    """Count rows per variable, category and class, binning numeric variables at their distinct quintile edges."""
    values = {
        name: expr(f"struct(string({name}) AS text, double(NULL) AS number)")
        for name in categorical
    }
    values |= {
        name: expr(f"struct(string(NULL) AS text, double({name}) AS number)")
        for name in numeric
    }
    counts = materialize(
        df.select(col(target).alias("class"), melt(values, "variable_name", "value"))
        .groupBy("variable_name", "value.text", "value.number", "class")
        .agg(count("*").alias("weight"))
    )
    bin_edges = exact_quantiles(
        counts, ["variable_name"], "number", QUINTILES, "weight"
    ).select(
        "variable_name",
        F.slice(array_distinct(array(*QUINTILES)), 2, len(QUINTILES)).alias(
            "upper_bounds"
        ),
    )
    return (
        counts.filter("class IS NOT NULL AND (text IS NOT NULL OR number IS NOT NULL)")
        .join(broadcast(bin_edges), "variable_name", "left")
        .withColumn(
            "category",
            expr(
                "coalesce(text, string(size(filter(upper_bounds, bound -> number > bound))))"
            ),
        )
        .groupBy("variable_name", "category", "class")
        .agg(F.sum("weight").alias("observed"))
    )


def cramers_v(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], target: str
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for each variable against a low-cardinality ``target``.

    Yates' correction is applied to 2x2 tables. Only DataFrames with one row per variable are broadcast.
    """
    cells = materialize(_contingency_cells(df, categorical, numeric, target))
    class_sizes = (
        cells.groupBy("variable_name", "class")
        .agg(F.sum("observed").alias("class_rows"))
        .groupBy("variable_name")
        .agg(
            F.sum("class_rows").alias("row_count"),
            collect_list(struct("class", "class_rows")).alias("classes"),
        )
    )
    return (
        cells.groupBy("variable_name", "category")
        .agg(
            F.sum("observed").cast("double").alias("category_rows"),
            map_from_entries(collect_list(struct("class", "observed"))).alias(
                "observed"
            ),
        )
        .join(broadcast(class_sizes), "variable_name")
        .selectExpr("*", "size(classes) AS class_count", "inline(classes)")
        .withColumn("expected", expr("category_rows * class_rows / row_count"))
        .withColumn("gap", expr("abs(coalesce(observed[class], 0) - expected)"))
        .groupBy("variable_name", "row_count", "class_count")
        .agg(
            expr("CAST(count(*) DIV class_count AS int) AS category_count"),
            expr("sum(pow(gap, 2) / expected) AS plain"),
            expr("sum(pow(greatest(gap - 0.5, 0), 2) / expected) AS corrected"),
        )
        .withColumn("freedom", expr("least(category_count, class_count) - 1"))
        .withColumn(
            "statistic",
            expr("IF(category_count = 2 AND class_count = 2, corrected, plain)"),
        )
        .withColumn("chi_square", expr("IF(freedom > 0, statistic, NULL)"))
        .selectExpr(
            "variable_name",
            "row_count",
            "category_count",
            "chi_square",
            "sqrt(try_divide(chi_square, row_count * freedom)) AS cramers_v",
        )
    )
