"""Test cleaning rules and statistics on small DataFrames with hand-calculated expected results."""

from datetime import date

import pytest
from pytest import approx
from bistrolake.operators import association
from bistrolake.operators.least_squares import ols_summary, student_p_value
from bistrolake.plans import reservations, tickets, tips, weather
from tests.support import write_input_tables, make_df, collect_sorted

MONDAY = date(2026, 6, 1)
TUESDAY = date(2026, 6, 2)
NEXT_TUESDAY = date(2026, 6, 9)


def test_only_totals_strictly_above_quantile_are_outliers():
    rows = [
        (1, "a", MONDAY, -5.0),
        (1, "b", TUESDAY, 10.0),
        (1, "c", TUESDAY, 11.0),
        *[(2, "a", TUESDAY, 0.1)] * 2,
    ]
    columns = ["venue_id", "document_total", *tickets.TICKET_FLAG_COLUMNS]
    expected = [
        (1, -5, 0, True, False),
        (1, 10, 1, False, False),
        (1, 11, 1, False, True),
        *[(2, 0.1, 1, False, False)] * 2,
    ]
    assert (
        collect_sorted(tickets.clean_tickets(make_df("tickets", rows)), *columns)
        == expected
    )
    for level, outlier_count in ((0.5, 1), (0.49, 2)):
        assert (
            tickets.clean_tickets(make_df("tickets", rows), outlier_level=level)
            .filter("is_amount_outlier")
            .count()
            == outlier_count
        )


def test_clean_tips_allows_tip_equal_to_bill_and_one_cent_total_mismatch():
    rows = [
        (10.0, 10.0, 20.01),
        (10.0, 10.01, 20.01),
        (20.1, 0.2, 20.28),
        (20.1, 0.2, 20.29),
    ]
    cleaned_df = tips.clean_tips(
        make_df("document_amount double, tip double, document_total double", rows)
    )
    assert [row[3:] for row in collect_sorted(cleaned_df)] == [
        (False, False),
        (True, False),
        (False, True),
        (False, False),
    ]


def test_weekday_exactly_at_activity_threshold_is_open():
    counts = {
        (1, MONDAY): 1,
        (1, TUESDAY): 18,
        (1, NEXT_TUESDAY): 20,
        (2, MONDAY): 1,
        (2, TUESDAY): 20,
    }
    rows = [
        (venue, "same", day, 1.0)
        for (venue, day), count in counts.items()
        for _ in range(count)
    ]
    assert collect_sorted(
        tickets.compute_weekday_activity(make_df("tickets", rows))
    ) == [
        (1, 0, 1, 1, 10, False),
        (1, 1, 2, 19, 10, False),
        (2, 0, 1, 1, 10.5, True),
        (2, 1, 1, 20, 10.5, False),
    ]


def test_booking_counts_require_reference_code_and_rate_denominator_excludes_released():
    monday_rows = [
        ("completada", "a", 2),
        ("completada", "a", None),
        ("completada", None, 5),
        ("cancelada", "b", 3),
    ]
    monday_rows += [
        ("no_show", "c", None),
        *[("liberada", "d", 1)] * 5,
        ("pendiente", "e", 9),
    ]
    rows = [
        *((1, MONDAY, *row) for row in monday_rows),
        (1, TUESDAY, "liberada", "f", 4),
        (1, None, "no_show", "g", 1),
    ]
    silver_df = make_df(
        "venue_id bigint, reservation_date date, status_group string, reference_code string, people bigint",
        rows,
    )
    assert collect_sorted(reservations.aggregate_booking_outcomes(silver_df)) == [
        (1, MONDAY, 2, 1, 1, 5, 7, 3, 0, 5, 4, 25, 25, 125),
        (1, TUESDAY, 0, 0, 0, 1, 0, 0, 0, 4, 0, None, None, None),
    ]


def test_sensor_faults_flag_implausible_temperature_but_not_heavy_rain(spark, tmp_path):
    weather_row = {
        "venue_id": 1,
        "weather_date": MONDAY,
        "temperature_max": 99.9,
        "temperature_min": -60.0,
        "precipitation_mm": 300.0,
    }
    faults_df = weather.weather_sensor_faults(
        spark, write_input_tables(tmp_path, weather_days=[weather_row, weather_row])
    )
    assert collect_sorted(faults_df) == [(1, MONDAY, "temperature_max", 99.9)]


def test_correlations_use_complete_pairs_and_average_tied_ranks():
    rows = [
        (1, 1, 1),
        (1, 2, 3),
        (1, 3, 3),
        (1, 4, 9),
        (1, 0, None),
        (1, None, 2),
        (2, 1, 1),
        (2, 2, 2),
    ]
    rows += [(3, x, 7) for x in range(3)]
    matrix_df = association.correlation_matrix(
        make_df("key int, a int, b int", rows), ["key"], ["b", "a"]
    )
    assert collect_sorted(matrix_df) == [
        (
            1,
            "a",
            "b",
            4,
            approx(12 / 180**0.5),
            approx(0.9**0.5),
            approx(2.4),
            approx(-2),
        ),
        (2, "a", "b", 2, None, None, None, None),
        (3, "a", "b", 3, None, None, None, None),
    ]


def test_pooled_and_within_entity_correlations_can_have_opposite_signs():
    rows = [
        (1, "a", 0.0, 2.0),
        (1, "a", 2.0, 0.0),
        (1, "b", 4.0, 6.0),
        (1, "b", 6.0, 4.0),
        (1, "b", None, 99.0),
    ]
    rows += [(2, "a", 1.0, 1.0), (2, "b", 2.0, 2.0)]
    result_df = association.panel_correlation(
        make_df("key int, entity string, x double, y double", rows),
        ["key"],
        "entity",
        "x",
        "y",
    )
    assert collect_sorted(result_df) == [
        (1, 4, approx(0.6), approx(-1)),
        (2, 2, approx(1), None),
    ]


def test_best_transform_recovers_transform_used_to_generate_target():
    rows = [(1, n, n * n, n**4, n % 2, -float(n * n)) for n in range(5)] + [
        (1, None, None, None, None, 1e6)
    ]
    df = make_df("key int, root int, same int, squared int, flag int, y double", rows)
    result_df = association.best_transform(
        df, ["key"], ["root", "same", "squared", "flag"], "y"
    )
    assert collect_sorted(
        result_df,
        "variable_name",
        "row_count",
        "best_transform",
        "round(best_abs_correlation, 4)",
    ) == [
        ("root", 5, "square", 1),
        ("same", 5, "identity", 1),
        ("squared", 5, "sqrt", 1),
    ]


def test_ols_statistics_and_p_values_match_reference_values():
    points_df = make_df(
        "key int, x int, y int", [(1, 1, 1), (1, 2, 3), (1, 3, 3), (1, 4, 9)]
    )
    slope = ols_summary(points_df, ["key"], "y", ("x",), 3).filter("term = 'x'").first()
    assert (slope.t_value, slope.p_value, slope.aic, slope.bic) == approx(
        (8**0.5, 0.105573, 17.70265, 16.47524), rel=1e-5
    )
    critical_values = {1: 12.706, 2: 4.303, 3: 3.182, 5: 2.571, 10: 2.228, 1000: 1.962}
    assert [student_p_value(-t, dof) for dof, t in critical_values.items()] == approx(
        [0.05] * 6, abs=1e-4
    )
