"""Permutation importance of the next-day models' features, and the daily values of the top drivers."""

from collections.abc import Sequence
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from bistrolake import settings
from bistrolake.models.daily_forecast import (
    MEMORY,
    REVENUE_NEXT_DAY,
    TICKET_NEXT_DAY,
    DailyModel,
    daily_history,
)
from bistrolake.models.pooled import PooledModel, with_prediction
from bistrolake.operators.permutation import additive_trials, importance_table
from bistrolake.operators.reshape import union_all
from bistrolake.plans.daily_features import driver_levels
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY, VENUE_DAY_KEY
from bistrolake.session import run_in_parallel
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

REPEATS = 30
PERMUTED_FEATURES = [
    "weekday",
    "is_holiday",
    "event_intensity",
    "temperature_mean",
    "precipitation_mm",
    "advance_count",
    "advance_guests",
    "lag_1",
    "lag_7",
    "mean_28",
]


def _contribution_exprs(fitted_model: PooledModel) -> dict[str, str]:
    """Return each feature's contribution to a linear prediction, as SQL over the output of ``Levels.apply``."""
    inputs_by_feature = fitted_model.levels.spec.inputs()
    if fitted_model.regressor is None:
        return dict.fromkeys(inputs_by_feature, "0D")
    terms = (
        f"inputs[{index}] * {coef}D"
        for index, coef in enumerate(fitted_model.regressor.coefficients.toArray())
    )
    return {
        name: f"size * ({' + '.join(islice(terms, len(inputs)))})"
        for name, inputs in inputs_by_feature.items()
    }


def compute_permutation_importance(
    model: DailyModel,
    history: DataFrame,
    repeats: int,
    seed: int,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Fit the model and rank its features by the increase in test MAE when each is permuted within venues.

    The model is additive and all days of a venue share one scale, so permuting a feature is equivalent to permuting
    its contribution.
    """
    split_df = model.split(history)
    fitted_model = model.fit(split_df)
    contributions = _contribution_exprs(fitted_model)
    features = list(features or contributions)
    scored = with_prediction(
        fitted_model.levels.apply(split_df.filter("is_test")),
        fitted_model.regressor,
        "predicted",
    )
    contributions_expr = (
        f"array({', '.join(contributions[name] for name in features)}) AS inputs"
    )
    test_df = materialize(
        scored.selectExpr(
            *VENUE_DAY_KEY, "predicted - actual AS error", contributions_expr
        )
    )
    test_days, base_mae = test_df.selectExpr("count(*)", "avg(abs(error))").first()
    trials = additive_trials(
        test_df, VENUE_KEY, ["service_date"], features, repeats, seed
    )
    metadata_exprs = [
        f"{test_days}L AS test_days",
        f"{repeats} AS repeats",
        f"{base_mae or 0}D AS base_mae",
    ]
    return importance_table(trials, base_mae or 0, *metadata_exprs)


@job
def revenue_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    repeats: int = REPEATS,
    seed: int = settings.SEED,
) -> DataFrame:
    """Rank the main features of the revenue model by permutation importance on the test set."""
    history = daily_history(Tables(spark, data_dir), "revenue")
    importance = compute_permutation_importance(
        REVENUE_NEXT_DAY, history, repeats, seed, PERMUTED_FEATURES
    )
    Lake(spark, output_dir).export_csv("revenue_permutation_importance", importance)
    return importance


@job
def daily_forecast_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drivers: int = 8,
    repeats: int = REPEATS,
    seed: int = settings.SEED,
) -> DataFrame:
    """Explain each day's revenue and average-ticket forecast using the fitted model's most important features.

    Each model's full feature ranking is exported to ``exports/<target>_input_importance``. For the top ``drivers``
    features, the result gives each day's value and how it compares with the venue's other days.
    """
    lake = Lake(spark, output_dir)
    history = daily_history(Tables(spark, data_dir), *MEMORY)

    def explain_model(model: DailyModel) -> DataFrame:
        importance = compute_permutation_importance(model, history, repeats, seed)
        lake.export_csv(f"{model.target}_input_importance", importance)
        top_drivers = importance.filter(
            col("importance_rank") <= drivers
        ).withColumnRenamed("feature", "driver")
        days = history.join(
            model.split(history).select(*VENUE_KEY).distinct(), VENUE_KEY
        )
        levels = driver_levels(
            days, [row.driver for row in top_drivers.collect()] or ["weekday"]
        )
        return levels.join(broadcast(top_drivers), "driver").selectExpr(
            *VENUE_DAY_KEY,
            f"'{model.target}' AS target",
            "importance_rank AS driver_rank",
            "driver",
            "importance_mean AS impact_mae",
            "driver_value",
            "history_pct",
            "driver_level",
        )

    return union_all(
        run_in_parallel(
            spark,
            [
                partial(explain_model, model)
                for model in (REVENUE_NEXT_DAY, TICKET_NEXT_DAY)
            ],
        )
    )
