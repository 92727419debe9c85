"""Per-group ordinary least-squares regression for groups of any size.

A single Spark aggregation reduces each group to the Gram matrix of its variables. These small matrices are sufficient
to fit a model on any subset of the terms and evaluate it on any block of rows. Executors solve them with NumPy.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from bistrolake.functions.numeric import varies
from bistrolake.operators.selection import (
    DIRECTIONS,
    INTERCEPT,
    Terms,
    criterion_costs,
    greedy_search,
)
from bistrolake.storage.scratch import materialize

# Residuals below this fraction of the sum of squares are treated as floating-point error.
NUMERICAL_TOLERANCE = 1e-13


class GramMatrix:
    """Sums of cross products of (1, terms..., target) over a set of rows."""

    def __init__(self, upper_triangle: Sequence[float], terms: Sequence[str]):
        self.terms = tuple(terms)
        upper = np.zeros((len(terms) + 2,) * 2)
        upper[np.triu_indices(len(upper))] = upper_triangle
        self.sums = upper + np.triu(upper, 1).T
        self.rows = round(self.sums[0, 0])

    def _design(self, terms: Terms) -> tuple[list[int], np.ndarray, np.ndarray]:
        indices = [0, *(1 + self.terms.index(term) for term in terms)]
        xtx = self.sums[np.ix_(indices, indices)]
        norms = np.sqrt(np.where(np.diag(xtx) > 0, np.diag(xtx), 1.0))
        scale = np.outer(norms, norms)
        return indices, xtx / scale, scale

    def has_independent_terms(self) -> bool:
        return (
            np.linalg.eigvalsh(self._design(self.terms)[1])[0]
            > 100 * NUMERICAL_TOLERANCE
        )

    def inverse(self) -> np.ndarray:
        _, scaled_xtx, scale = self._design(self.terms)
        return np.linalg.inv(scaled_xtx) / scale

    def fit(self, terms: Terms) -> np.ndarray:
        """Fit on ``terms`` and return all coefficients, intercept first, with 0 for excluded terms."""
        indices, scaled_xtx, scale = self._design(terms)
        norms = np.sqrt(np.diag(scale))
        coefficients = np.zeros(len(self.terms) + 1)
        coefficients[indices] = (
            np.linalg.solve(scaled_xtx, self.sums[indices, -1] / norms) / norms
        )
        return coefficients

    def squared_error(self, coefficients: np.ndarray) -> float:
        residual_weights = np.append(coefficients, -1.0)
        rss = float(residual_weights @ self.sums @ residual_weights)
        return rss if rss > NUMERICAL_TOLERANCE * self.sums[-1, -1] else 0.0

    def deviance(self, terms: Terms) -> float:
        """Return -2 times the Gaussian log-likelihood of the model fitted on ``terms``."""
        rss = self.squared_error(self.fit(terms))
        return self.rows * (np.log(2 * np.pi * rss / self.rows) + 1) if rss else -np.inf

    def r2(self, coefficients: np.ndarray) -> float | None:
        tss = self.squared_error(self.fit(()))
        return 1 - self.squared_error(coefficients) / tss if tss else None


def _aggregate_cross_products(
    df: DataFrame, keys: Sequence[str], target: str, terms: Sequence[str]
) -> DataFrame:
    variables = ["1D", *(f"CAST({name} AS double)" for name in (*terms, target))]
    sums = ", ".join(
        f"sum({a} * {b})"
        for index, a in enumerate(variables)
        for b in variables[index:]
    )
    return df.groupBy(*keys).agg(
        expr(f"array({sums})").alias("products"), varies(target).alias("varies")
    )


def _solve_per_group(
    groups: DataFrame, keys: Sequence[str], solve: Callable[..., Iterable], schema: str
) -> DataFrame:
    """Call ``solve`` on the non-key columns of each row of ``groups`` and prepend the keys to each row it yields."""
    key_count = len(keys)

    def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch.itertuples(index=False, name=None)
            rows = [
                (*group[:key_count], *row)
                for group in groups
                for row in solve(*group[key_count:])
            ]
            if rows:
                yield pd.DataFrame(rows)

    key_schema = [
        f"{name} {data_type}" for name, data_type in groups.dtypes[:key_count]
    ]
    return groups.mapInPandas(solve_batches, ", ".join([*key_schema, schema]))


def student_p_value(t_value: float, dof: int) -> float:
    """Return the two-sided Student's t p-value, using the finite series for integer degrees of freedom."""
    angle = math.atan(abs(t_value) / math.sqrt(dof))
    is_odd = dof % 2
    steps = np.arange(2 + is_odd, dof - 1, 2)
    series = math.sin(angle) * (
        1 + np.cumprod((steps - 1) / steps * math.cos(angle) ** 2).sum()
    )
    return max(
        0.0,
        1
        - (
            (angle + (dof > 1) * series * math.cos(angle)) * 2 / math.pi
            if is_odd
            else series
        ),
    )


def ols_summary(
    df: DataFrame, keys: Sequence[str], target: str, terms: Terms, min_rows: int
) -> DataFrame:
    """Fit OLS per group and return each term's coefficient, classical standard error, p-value and drop in R-squared
    when it is removed, along with the model's R-squared, AIC and BIC.

    Groups with too few rows, a constant target or linearly dependent terms are omitted. The same applies to
    ``stepwise_selection`` and ``cross_validated_r2``.
    """

    def solve(upper_triangle: np.ndarray) -> Iterator[tuple]:
        gram = GramMatrix(upper_triangle, terms)
        if (
            gram.rows < max(min_rows, len(terms) + 2)
            or not gram.has_independent_terms()
        ):
            return
        coefficients = gram.fit(terms)
        variance = gram.squared_error(coefficients) / (gram.rows - len(coefficients))
        std_errors = np.sqrt(variance * np.diag(gram.inverse()))
        r2 = gram.r2(coefficients)
        dof = gram.rows - len(coefficients)
        criteria = [
            gram.deviance(terms) + penalty * len(coefficients)
            for penalty in criterion_costs(gram.rows).values()
        ]
        for term, coefficient, std_error in zip(
            (INTERCEPT, *terms), coefficients, std_errors
        ):
            reduced_r2 = gram.r2(
                gram.fit(tuple(other for other in terms if other != term))
            )
            r2_loss = None if term == INTERCEPT or r2 is None else r2 - reduced_r2
            t_value = coefficient / std_error if std_error else None
            p_value = student_p_value(t_value, dof) if std_error else None
            yield term, gram.rows, coefficient, std_error, t_value, r2, r2_loss, p_value, *criteria

    schema = """term string, row_count bigint, coefficient double, std_error double, t_value double, r2 double,
        r2_loss double, p_value double, aic double, bic double"""
    return _solve_per_group(
        _aggregate_cross_products(df, keys, target, terms)
        .where("varies")
        .drop("varies"),
        keys,
        solve,
        schema,
    )


def stepwise_selection(
    df: DataFrame, keys: Sequence[str], target: str, terms: Terms, min_rows: int
) -> DataFrame:
    """Run forward, backward and stepwise feature selection per group, under both AIC and BIC."""

    def solve(upper_triangle: np.ndarray) -> Iterator[tuple]:
        gram = GramMatrix(upper_triangle, terms)
        if gram.rows < min_rows or not gram.has_independent_terms():
            return
        for criterion, penalty in criterion_costs(gram.rows).items():
            for direction in DIRECTIONS:
                steps = greedy_search(
                    lambda models: [
                        gram.deviance(model) + penalty * (len(model) + 1)
                        for model in models
                    ],
                    terms,
                    direction,
                )
                yield direction, criterion, list(steps[-1].terms), len(
                    steps
                ) - 1, steps[-1].score

    schema = "direction string, criterion string, selected_terms array<string>, move_count int, final_score double"
    return _solve_per_group(
        _aggregate_cross_products(df, keys, target, terms)
        .where("varies")
        .drop("varies"),
        keys,
        solve,
        schema,
    )


def cross_validated_r2(
    df: DataFrame,
    keys: Sequence[str],
    fold_column: str,
    target: str,
    terms: Terms,
    min_rows: int,
) -> DataFrame:
    """Compute the held-out R-squared per group and fold, using a regression fitted on all other folds."""

    def solve(folds: Sequence[dict]) -> Iterator[tuple]:
        full_gram = GramMatrix(
            sum(np.asarray(fold["products"]) for fold in folds), terms
        )
        if (
            full_gram.rows < min_rows
            or not full_gram.has_independent_terms()
            or full_gram.r2(full_gram.fit(())) is None
        ):
            return
        for fold in folds:
            train_gram = GramMatrix(
                sum(
                    np.asarray(other["products"])
                    for other in folds
                    if other is not fold
                ),
                terms,
            )
            can_score = fold["varies"] and train_gram.has_independent_terms()
            yield fold[fold_column], (
                GramMatrix(fold["products"], terms).r2(train_gram.fit(terms))
                if can_score
                else None
            )

    groups = (
        _aggregate_cross_products(df, [*keys, fold_column], target, terms)
        .groupBy(*keys)
        .agg(collect_list(struct(fold_column, "products", "varies")).alias("blocks"))
    )
    return _solve_per_group(groups, keys, solve, f"{fold_column} int, r2 double")


def ridge_with_effects(
    df: DataFrame,
    keys: Sequence[str],
    entity: str,
    target: str,
    terms: Terms,
    penalty: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Fit a ridge regression per group on ``terms`` and a one-hot encoded ``entity``, with an unpenalised intercept.

    Returns each group's ``coefficients`` (intercept first) and each entity's ``effect``. The entity indicators are
    mutually exclusive, so each is eliminated independently and the remaining system does not grow with their number.
    """
    gram_size = len(terms) + 2
    entity_products = materialize(
        _aggregate_cross_products(df, [*keys, entity], target, terms)
    )
    # An entity's leading products are the intercept row of its Gram matrix: row count, term sums and target sum.
    reduced_exprs = [
        f"sum(products[{index}] - products[{a}] * products[{b}] / (products[0] + {penalty}))"
        for index, (a, b) in enumerate(zip(*np.triu_indices(gram_size)))
    ]

    def solve(upper_triangle: np.ndarray) -> Iterator[tuple]:
        sums = GramMatrix(upper_triangle, terms).sums
        yield (
            np.linalg.solve(
                sums[:-1, :-1] + np.diag([0] + [penalty] * len(terms)), sums[:-1, -1]
            ),
        )

    groups = entity_products.groupBy(*keys).agg(
        expr(f"array({', '.join(reduced_exprs)}) AS products")
    )
    coefficients = materialize(
        _solve_per_group(groups, keys, solve, "coefficients array<double>")
    )
    fitted_sum_expr = " + ".join(
        f"coefficients[{index}] * products[{index}]" for index in range(gram_size - 1)
    )
    effect_expr = f"(products[{gram_size - 1}] - ({fitted_sum_expr})) / (products[0] + {penalty}) AS effect"
    return coefficients, entity_products.join(coefficients, list(keys)).selectExpr(
        *keys, entity, effect_expr
    )
