"""Test that models recover synthetic signals and that their coefficients match a direct solution."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from bistrolake.models import (
    article_insights,
    daily_explanations,
)
from tests.support import write_input_tables, collect_sorted

START = date(2024, 1, 1)


def write_synthetic_days(
    data_dir, revenue_fn, ticket_count_fn=lambda weather: 1, num_days: int = 420
) -> str:
    """Write input tables for three venues, deriving revenue and ticket counts from random weather."""
    rng = np.random.default_rng(1)
    weather_rows = []
    ticket_rows = []
    for venue_id in (1, 2, 3):
        for day in (START + timedelta(offset) for offset in range(num_days)):
            measures = dict(
                zip(
                    ["temperature_mean", "precipitation_mm", "wind_speed_max"],
                    rng.uniform(0, 30, 3),
                )
            )
            weather_rows.append({"venue_id": venue_id, "weather_date": day, **measures})
            count, total = ticket_count_fn(measures), revenue_fn(measures) + rng.normal(
                0, 5
            )
            ticket_rows += [
                (venue_id, f"T{i}", day, total / count) for i in range(count)
            ]
    return write_input_tables(
        data_dir,
        tickets=ticket_rows,
        weather_days=weather_rows,
        reservations=[],
        local_calendar=[],
    )


def make_weekly_sales_row(
    venue_id: int, article_code: int, week: int, units: float
) -> tuple:
    start = START + timedelta(weeks=week)
    return (
        venue_id,
        article_code,
        f"PLATO {article_code}",
        1,
        "CARNES",
        float(units),
        10.0,
        "v.xls",
        start,
        start + timedelta(6),
    )


def test_explanations_recover_true_driver_of_each_target(spark, tmp_path, lake):
    def compute_ticket_count(weather: dict) -> int:
        return 2 + int(weather["precipitation_mm"])

    data_dir = write_synthetic_days(
        tmp_path,
        lambda weather: compute_ticket_count(weather)
        * (99 + weather["wind_speed_max"]),
        compute_ticket_count,
    )
    top_drivers_df = daily_explanations.daily_forecast_explanations(
        spark, data_dir, lake.root, drivers=1, repeats=3
    )
    assert collect_sorted(
        top_drivers_df.groupBy("target", "driver_rank", "driver").count()
    ) == [
        ("revenue", 1, "precipitation_mm", 3 * 420),
        ("ticket_avg", 1, "wind_speed_max", 3 * 420),
    ]
    importance_df = daily_explanations.revenue_permutation_importance(
        spark, data_dir, repeats=3
    )
    assert (
        importance_df.where("importance_rank = 1").first().feature == "precipitation_mm"
    )


def test_fitted_article_models_outperform_lag_baseline(spark, medium_dir):
    leaderboard = article_insights.article_model_comparison(
        spark, medium_dir, max_rounds=20
    ).toPandas()
    leaderboard = leaderboard.sort_values("leaderboard_rank").set_index("model_name")
    assert (
        leaderboard.index[-1] == "lag_1"
        and leaderboard.test_mae.is_monotonic_increasing
        and leaderboard.gain_pct["ewma_3"] == 0
    )
    assert (
        leaderboard.rounds["boosting"]
        == 20
        >= leaderboard.rounds["boosting_regularised"]
        and leaderboard.rounds.count() == 2
    )
    assert (
        leaderboard.train_mae["boosting"]
        < leaderboard.train_mae["boosting_regularised"]
    )


def make_booking(row_id: int, day: date, status: str, **overrides) -> dict:
    reservation_time = datetime.combine(day, datetime.min.time()) + timedelta(hours=21)
    time_fields = {
        "reservation_date": day,
        "reservation_datetime": reservation_time,
        "created_datetime": reservation_time - timedelta(hours=5 + row_id % 11),
    }
    defaults = {
        "venue_id": 1,
        "shift": "Cena",
        "origin": "software",
        "people": 2 + row_id % 3,
        "dining_zone": "Sala",
    }
    return {"row_id": row_id, "status": status, **time_fields, **defaults, **overrides}


@pytest.fixture(scope="module")
def planted_bookings(tmp_path_factory) -> str:
    """Write synthetic bookings in which every no-show comes from a channel unknown to the booking system."""
    no_show_mask = np.random.default_rng(3).random(1500) < 0.2
    rows = [
        make_booking(
            row_id,
            START + timedelta(row_id // 5),
            "No show" if is_no_show else "Sentada",
            origin="bot" if is_no_show else "software",
        )
        for row_id, is_no_show in enumerate(no_show_mask)
    ]
    future_dates = [date(2026, 8, day) for day in (1, 2, 3)]
    rows += [
        make_booking(2001, future_dates[0], "Pendiente"),
        make_booking(2002, future_dates[1], "Pendiente", people=None, dining_zone=None),
        make_booking(2003, future_dates[2], "Pendiente", reservation_date=None),
        make_booking(2004, future_dates[0], "Pendiente", venue_id=2),
        make_booking(2005, future_dates[0], "Pendiente", shift="Brunch"),
    ]
    measures = [
        (future_dates[0], 30.0, 0.0),
        (future_dates[1], 20.0, None),
        *[(START, 5.0, 3.0)] * 3,
    ]
    weather_rows = [
        (1, day, None, None, temperature, precipitation)
        for day, temperature, precipitation in measures
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("bookings"),
        reservations=rows,
        weather_days=weather_rows,
        local_calendar=[],
    )
