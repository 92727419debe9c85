"""Tests for articles, departments and demand on small tables with hand-computed results."""

from datetime import date, timedelta

import pytest

from bistrolake.models.article_sales import forecastable_articles
from bistrolake.plans import article_panel, articles
from tests.support import write_input_tables, make_df, collect_sorted


def monday(week: int) -> date:
    return date(2026, 1, 5) + timedelta(weeks=week)


def make_sale(
    article_code: int,
    week: int | None,
    units: float = 7,
    amount: float = 10,
    **overrides
) -> dict:
    period = (
        {}
        if week is None
        else {"report_start": monday(week), "report_end": monday(week) + timedelta(6)}
    )
    row = {
        "venue_id": 1,
        "article_code": article_code,
        "article_name": "PLATO",
        "units": units,
        "amount": amount,
    }
    return row | period | overrides


def test_temporary_departments_are_forward_or_backward_filled_by_label():
    department_codes = {
        "APARTADO": 90,
        "SUGERENCIAS": 91,
        "CARNES": 1,
        "POSTRES": 2,
        "apartado": 3,
        None: None,
    }
    departments_by_article = {
        1: ["SUGERENCIAS", "CARNES", "APARTADO", "SUGERENCIAS", "POSTRES", "APARTADO"],
        2: ["APARTADO", None, "SUGERENCIAS"],
        3: ["apartado"],
    }
    rows = [
        make_sale(
            article, week, department_code=department_codes[name], department_name=name
        )
        for article, names in departments_by_article.items()
        for week, name in enumerate(names)
    ]
    resolved_df = articles.resolve_departments(make_df("article_sales", rows * 2))
    actual = collect_sorted(
        resolved_df, "article_code", "report_start", "final_code", "always_temporary"
    )
    assert [
        (article, code, always_temporary)
        for article, _, code, always_temporary in actual
    ] == [
        *[(1, code, False) for code in (1, 1, 2, 1, 2, 2)],
        (2, 90, True),
        (2, 91, True),
        (3, 3, False),
    ]
    assert resolved_df.filter("article_code = 1").first().label_set == [
        "APARTADO",
        "CARNES",
        "POSTRES",
        "SUGERENCIAS",
    ]


def test_panel_keeps_articles_with_90_percent_coverage_and_zero_fills_gaps():
    rows = [make_sale(1, week) for week in [0, 0, *range(2, 10)]] + [
        make_sale(2, week) for week in range(8)
    ]
    rows += [
        make_sale(3, week, article_name="Varios" if week == 4 else "PAN")
        for week in range(10)
    ]
    rows += [
        make_sale(1, 1, amount=0),
        make_sale(2, 8, amount=-0.01),
        make_sale(2, None),
    ]
    rows += [make_sale(2, 10, report_generated_on=monday(10) + timedelta(6))]
    panel_df = article_panel.article_panel(make_df("article_sales", rows))
    actual = collect_sorted(
        panel_df,
        "article_code",
        "period_index",
        "amount",
        "units_per_day",
        "lag_1",
        "round(ewma_3, 4)",
    )
    assert [row[0] for row in actual] == [1] * 10
    assert actual[:4] == [
        (1, 0, 20, 2, None, None),
        (1, 1, 0, 0, 2, 2),
        (1, 2, 10, 1, 0, 0.6667),
        (1, 3, 10, 1, 1, 0.8571),
    ]


def test_pareto_includes_next_article_when_cumulative_share_equals_threshold(
    spark, tmp_path
):
    rows = [
        make_sale(5, 0, amount=30.004),
        make_sale(5, 1, amount=30.004),
        make_sale(4, 0, amount=20),
        make_sale(3, 0, amount=8),
    ]
    rows += [
        make_sale(2, 0, amount=8),
        make_sale(1, None, amount=4),
        make_sale(1, 0, amount=0, venue_id=2),
    ]
    ranked_df = articles.article_pareto(
        spark, write_input_tables(tmp_path, article_sales=rows)
    )
    assert collect_sorted(
        ranked_df,
        "sales_rank",
        "article_code",
        "amount",
        "cumulative_pct",
        "in_top_80",
        "in_top_95",
    ) == [
        (1, 5, 60, 60, True, True),
        (2, 4, 20, 80, True, True),
        (3, 2, 8, 88, True, True),
        (4, 3, 8, 96, False, True),
        (5, 1, 4, 100, False, False),
    ]


def test_weekly_mix_zero_fills_missing_departments(spark, tmp_path):
    sales = [
        (1, 0, 10, 1),
        (1, 0, 10, 1),
        (2, 0, 10, 1),
        (3, 0, 10, 2),
        (1, 1, 0, 1),
        (3, 5, 8, 2),
        (1, 6, 2, 1),
        (4, 9, 1, None),
    ]
    rows = [
        make_sale(article, week, amount=amount, department_code=code)
        for article, week, amount, code in sales
    ]
    mix_df = articles.department_weekly_mix(
        spark, write_input_tables(tmp_path, article_sales=rows)
    ).filter("department_code = 1")
    assert collect_sorted(
        mix_df,
        "report_start",
        "amount",
        "article_count",
        "share_pct",
        "centered_mean_4",
    ) == [
        (monday(0), 30, 2, 75, None),
        (monday(1), 0, 1, None, None),
        (monday(5), 0, 0, 0, 8),
        (monday(6), 2, 1, 100, None),
    ]


def test_forecastable_articles_use_earliest_name(spark, tmp_path):
    rows = [
        make_sale(1, week, article_name="TARTA" if week == 0 else "BIZCOCHO")
        for week in range(8)
    ]
    rows += [make_sale(2, week) for week in range(8)] * 2 + [
        make_sale(2, 0, amount=0, article_name="GRATIS")
    ]
    rows += [make_sale(1, week, venue_id=2) for week in range(7)]
    expected_periods = (8, monday(0), monday(8), monday(8) + timedelta(6))
    assert collect_sorted(
        forecastable_articles(spark, write_input_tables(tmp_path, article_sales=rows))
    ) == [
        (1, 1, "TARTA", 2, 2, *expected_periods),
        (1, 2, "PLATO", 1, 1, *expected_periods),
    ]


@pytest.mark.parametrize(
    "statistic, leader",
    [("sum", ("A", 24)), ("mean", ("B", 7)), ("median", ("C", 6.5))],
)
def test_top_sales_groups_ranks_by_selected_statistic(
    spark, tmp_path, statistic, leader
):
    amounts_by_article = {"A": [6, 6, 6, 6], "B": [1, 1, 19], "C": [6, 7], "D": [6.5]}
    rows = [
        make_sale(1, 0, amount=amount, article_name=name)
        for name, amounts in amounts_by_article.items()
        for amount in amounts
    ]
    top_groups_df = articles.top_sales_groups(
        spark,
        write_input_tables(tmp_path, article_sales=rows),
        statistic=statistic,
        top=1,
    )
    assert collect_sorted(top_groups_df) == [(1, *leader, 1)]
