"""Tests for regressions solved from aggregated sums, with row-level reference fits."""

import numpy as np
import pandas as pd
import pytest

from bistrolake.operators.least_squares import cross_validated_r2, ols_summary
from bistrolake.operators.logistic import LogisticData
from bistrolake.operators.selection import DIRECTIONS, greedy_search
from bistrolake.plans import revenue_analysis
from tests.support import make_df, collect_sorted, load_reference_table

TERMS = list(revenue_analysis.REGRESSION_TERMS)


def build_design_matrix(pdf: pd.DataFrame, terms) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(pdf)), *(pdf[term].to_numpy(float) for term in terms)]
    )


def squared_error(
    train_pdf: pd.DataFrame, terms, test_pdf: pd.DataFrame | None = None
) -> float:
    test_pdf = train_pdf if test_pdf is None else test_pdf
    coefficients = np.linalg.lstsq(
        build_design_matrix(train_pdf, terms), train_pdf.revenue
    )[0]
    return (
        (test_pdf.revenue - build_design_matrix(test_pdf, terms) @ coefficients) ** 2
    ).sum()


def has_full_rank(daily_pdf: pd.DataFrame) -> bool:
    return np.linalg.matrix_rank(build_design_matrix(daily_pdf, TERMS)) == 7


@pytest.fixture(scope="module")
def venues(medium_dir) -> dict[int, pd.DataFrame]:
    daily_pdf = load_reference_table("gold_daily_master", medium_dir).sort_values(
        "service_date"
    )
    daily_pdf = daily_pdf.dropna(subset=["temperature_mean", "precipitation_mm"])
    daily_pdf["weekend_rain"] = daily_pdf.is_weekend * daily_pdf.precipitation_mm
    return {
        venue_id: pdf
        for venue_id, pdf in daily_pdf.groupby("venue_id")
        if len(pdf) >= 30 and has_full_rank(pdf)
    }


def test_stepwise_search_can_remove_previously_added_term():
    scores = {"": 10, "a": 7, "b": 8, "c": 8, "ab": 6, "ac": 6, "abc": 4, "bc": 3}

    def score_models(models: list[tuple]) -> list[int]:
        return [scores["".join(model)] for model in models]

    paths = {
        direction: [
            step.moved for step in greedy_search(score_models, "abc", direction)
        ]
        for direction in DIRECTIONS
    }
    assert paths == {
        "forward": [None, *"abc"],
        "backward": [None, "a"],
        "stepwise": [None, *"abca"],
    }


def test_ols_handles_degenerate_groups():
    def make_group(key: str, size: int, z_fn, y_fn) -> list[tuple]:
        return [
            (key, n % 2, float(n), float(z_fn(n)), float(y_fn(n))) for n in range(size)
        ]

    points_df = make_df(
        "key string, fold int, x double, z double, y double",
        make_group("exact", 12, lambda n: n * n, lambda n: 3 + 2 * n)
        + make_group("short", 4, lambda n: n * n, lambda n: n % 3)
        + make_group("flat", 12, lambda n: n * n, lambda n: 0.1)
        + make_group("dependent", 12, lambda n: 0.1 * n + 7, lambda n: n % 3)
        + make_group("lopsided", 12, lambda n: n == 3, lambda n: n % 5),
    )
    summary = collect_sorted(
        ols_summary(points_df, ["key"], "y", ("x", "z"), 10),
        "key",
        "term",
        "coefficient",
        "t_value",
        "r2",
    )
    assert {row[0] for row in summary} == {"exact", "lopsided"}
    assert summary[1] == ("exact", "x", pytest.approx(2), None, 1.0)
    scores = collect_sorted(
        cross_validated_r2(points_df, ["key"], "fold", "y", ("x", "z"), 10),
        "key",
        "fold",
        "r2 IS NULL",
    )
    assert scores == [
        ("exact", 0, False),
        ("exact", 1, False),
        ("lopsided", 0, False),
        ("lopsided", 1, True),
    ]


def fit_reference_logistic(
    pdf: pd.DataFrame, terms
) -> tuple[np.ndarray, float, np.ndarray]:
    design_matrix = build_design_matrix(pdf, terms)
    labels = pdf.is_no_show.to_numpy(float)
    coefficients = np.zeros(design_matrix.shape[1])
    penalty = np.diag([0] + [1] * len(terms))
    for _ in range(15):
        probabilities = 1 / (1 + np.exp(-design_matrix @ coefficients))
        fisher_info = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
        )
        coefficients += np.linalg.solve(
            fisher_info + penalty,
            design_matrix.T @ (labels - probabilities) - penalty @ coefficients,
        )
    return (
        coefficients,
        np.log(np.where(labels, probabilities, 1 - probabilities)).sum(),
        fisher_info,
    )


def test_logistic_fit_handles_separable_classes_and_all_zero_feature():
    df = make_df(
        "label boolean, x double, never double",
        [(n >= 10, 100.0 * n, 0.0) for n in range(20)],
    )
    summary = {
        row.term: row
        for row in LogisticData(df, "label", ["x", "never"])
        .summary(("x", "never"))
        .collect()
    }
    assert 0 < summary["x"].coefficient < 1
    assert (summary["never"].coefficient, summary["never"].std_error) == (0, None)
    assert LogisticData(df.where("label"), "label", ["x"]).summary(("x",)).isEmpty()
