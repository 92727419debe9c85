"""Test models on held-out data for accuracy against naive baselines, leakage and consistent scores after reloading."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from bistrolake.errors import InvalidInputError
from bistrolake.models import article_sales, daily_scoring
from bistrolake.plans.weather import WEATHER_MEASURES
from tests.support import make_df

DAY_KEY = ["venue_id", "service_date"]


def error(predictions: pd.DataFrame, forecast_col: str) -> float:
    assert np.isfinite(predictions[forecast_col]).all()
    return (predictions[forecast_col] - predictions.actual).abs().sum()


@pytest.mark.job("daily_forecast_scoring")
def test_rescoring_uses_saved_models_and_changes_only_overridden_dates(
    spark, outcome, medium_dir, monkeypatch
):
    monkeypatch.setattr(daily_scoring, "daily_history", None)
    monkeypatch.setattr(daily_scoring, "observed_history", lambda days: None)
    tomorrow = outcome.rows.query(
        "venue_id == 2 and forecast_mode == 'forecast'"
    ).target_date.min()
    key_schema = "venue_id bigint, target_date date"
    weather_df = make_df(
        f"{key_schema}, {', '.join(f'{name} double' for name in WEATHER_MEASURES)}",
        [(2, tomorrow, *[9.0] * 7)],
    )
    events_df = make_df(
        f"{key_schema}, has_event boolean, event_intensity int",
        [(2, tomorrow + timedelta(4), True, 9)],
    )
    rescored = daily_scoring.daily_forecast_scoring(
        spark, medium_dir, outcome.lake.root, 5, weather_df, events_df
    ).toPandas()
    merged = rescored.merge(outcome.rows, on=["venue_id", "target_date"]).sort_values(
        "target_date"
    )
    changed = merged[
        ~np.isclose(merged.predicted_revenue_x, merged.predicted_revenue_y, rtol=1e-9)
    ]
    assert changed.target_date.tolist() == [tomorrow, tomorrow + timedelta(4)]
    assert changed.weather_source_x.iloc[0] == "override"


def test_invalid_overrides_are_rejected(spark, small_dir):
    schema = "venue_id bigint, target_date date, has_event boolean, event_intensity int"
    incomplete_df = make_df(schema, [(1, date(2026, 7, 10), True)])
    for overrides in (
        {"weather_overrides": incomplete_df},
        {"event_overrides": incomplete_df},
    ):
        with pytest.raises(InvalidInputError):
            daily_scoring.daily_forecast_scoring(spark, small_dir, **overrides)
    with pytest.raises(InvalidInputError):
        daily_scoring.forecast_weather_scenarios(
            spark, small_dir, scenarios={"wish": {"revenue": 1}}
        )
    with pytest.raises(InvalidInputError, match="between"):
        daily_scoring.forecast_weather_scenarios(
            spark, small_dir, scenarios={"oven": {"temperature_max": 99}}
        )
    with pytest.raises(InvalidInputError):
        article_sales.article_top_forecast(
            spark, small_dir, driver_overrides={"holiday_days": 1}
        )


@pytest.mark.job("forecast_weather_scenarios")
def test_weather_scenarios(outcome):
    scenarios = {
        name: rows.set_index(DAY_KEY).sort_index()
        for name, rows in outcome.rows.groupby("scenario")
    }
    assert (
        scenarios["unchanged"][["revenue_difference", "ticket_difference"]] == 0
    ).all(axis=None)
    assert scenarios["rain"].baseline_revenue.equals(scenarios["heat"].baseline_revenue)
    assert scenarios["rain"].is_rainy.all() and scenarios["heat"].is_hot.all()
    assert scenarios["rain"].revenue_difference.mean() < 0


@pytest.mark.job("revenue_permutation_importance")
def test_weekday_has_highest_permutation_importance(outcome):
    importances = outcome.rows.sort_values("importance_rank")
    assert (
        len(importances)
        == len(outcome.exported("revenue_permutation_importance"))
        == 10
    )
    assert (
        importances.feature.iloc[0] == "weekday"
        and importances.importance_mean.is_monotonic_decreasing
    )


@pytest.mark.job("article_sales_model")
def test_article_sales_model_outperforms_baselines(outcome):
    assert (outcome.rows.groupby(["venue_id", "article_code"]).size() == 6).all()
    assert error(outcome.rows, "predicted") < min(
        error(outcome.rows, "lag_1"), error(outcome.rows, "ewma_3")
    )
    assert len(outcome.table("reports/article_errors")) == 3 * len(outcome.rows) / 6
    assert outcome.table("reports/article_effect_ranking").spearman.median() > 0.8
