"""Baseline comparisons, coefficients and feature importance for the article sales models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit, pmod, xxhash64

from bistrolake import settings
from bistrolake.models.article_effects import INPUTS, EffectsModel
from bistrolake.models.article_sales import LAG_FEATURES, SPEC, prepare_model_data
from bistrolake.models.pooled import RIDGE, Levels, fit_regressors, with_prediction
from bistrolake.operators.association import rank_correlation
from bistrolake.operators.boosting import BoostedTrees
from bistrolake.operators.metrics import forecast_errors
from bistrolake.operators.ordered import top_k
from bistrolake.operators.permutation import additive_trials, importance_table
from bistrolake.operators.reshape import melt, create_literal_df, union_all
from bistrolake.operators.selection import INTERCEPT
from bistrolake.operators.skew import coalesce_small_partitions
from bistrolake.plans.article_panel import PANEL_KEY, article_names
from bistrolake.registry import job
from bistrolake.schemas import VENUE_KEY, VENUE_ARTICLE_KEY
from bistrolake.sources.tables import Tables
from bistrolake.storage.lake import Lake
from bistrolake.storage.scratch import materialize

TOP_N_EFFECTS = 5


def _build_leaderboard(model_df: DataFrame, max_rounds: int, seed: int) -> list[dict]:
    boosting_params = {"maxIter": max_rounds, "stepSize": 0.05, "seed": seed}
    regularisation_params = {
        "maxDepth": 3,
        "minInstancesPerNode": 20,
        "validationIndicatorCol": "is_held_back",
        "validationTol": 1e-4,
    }
    candidates = {
        "ridge": ("linear", RIDGE),
        "boosting": ("block_boosting", boosting_params | {"maxDepth": 4}),
        "boosting_regularised": (
            "block_boosting",
            boosting_params | regularisation_params,
        ),
    }
    prepared = materialize(
        Levels.fit(SPEC, model_df.filter("NOT is_test"))
        .apply(
            model_df.withColumn(
                "is_held_back", pmod(xxhash64(lit(seed), *PANEL_KEY), 5) == 0
            )
        )
        .select(
            "is_test",
            "is_held_back",
            "units_per_day",
            *LAG_FEATURES,
            "inputs",
            "label",
            "level",
            "size",
        )
    )
    models = dict(
        zip(
            candidates,
            fit_regressors(
                coalesce_small_partitions(prepared.filter("NOT is_test")),
                list(candidates.values()),
            ),
        )
    )
    for name, regressor in models.items():
        prepared = with_prediction(prepared, regressor, name)
    model_names = [*LAG_FEATURES, *candidates]
    long_df = prepared.select(
        "is_test",
        "units_per_day",
        melt({name: col(name) for name in model_names}, "name", "predicted"),
    )
    errors = forecast_errors(
        long_df, ["name", "is_test"], ["row_count", "mae", "rmse"], "units_per_day"
    ).collect()
    train_metrics, test_metrics = (
        {row.name: row for row in errors if row.is_test == is_test}
        for is_test in (False, True)
    )
    baseline_mae = test_metrics["ewma_3"].mae
    rounds = {
        name: len(model.trees)
        for name, model in models.items()
        if isinstance(model, BoostedTrees)
    }
    return [
        {
            "model_name": name,
            "train_rows": train_metrics[name].row_count,
            "test_rows": test_metrics[name].row_count,
            "rounds": rounds.get(name),
            "train_mae": train_metrics[name].mae,
            "test_mae": test_metrics[name].mae,
            "test_rmse": test_metrics[name].rmse,
            "baseline_mae": baseline_mae,
            "gain_pct": (
                100 * (1 - test_metrics[name].mae / baseline_mae)
                if baseline_mae
                else None
            ),
            "leaderboard_rank": rank,
        }
        for rank, name in enumerate(
            sorted(model_names, key=lambda name: (test_metrics[name].mae, name)), 1
        )
    ]


@job
def article_model_comparison(
    spark: SparkSession, data_dir: str, max_rounds: int = 200, seed: int = settings.SEED
) -> DataFrame:
    """Rank ridge, plain and regularised boosting, and two naive article sales baselines by test MAE.

    Training MAE is included to reveal overfitting. Regularised boosting holds out 20% of the training rows as a
    validation set for early stopping.
    """
    _, model_df = prepare_model_data(spark, data_dir)
    schema = """model_name string, train_rows bigint, test_rows bigint, rounds int, train_mae double, test_mae double,
        test_rmse double, baseline_mae double, gain_pct double, leaderboard_rank int"""
    return create_literal_df(
        spark,
        [] if model_df.isEmpty() else _build_leaderboard(model_df, max_rounds, seed),
        schema,
    )


@job
def article_model_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each venue's ridge coefficients (per standard deviation of each feature) and article effects."""
    panel, model_df = prepare_model_data(spark, data_dir)
    model = EffectsModel.fit(model_df.filter("NOT is_test"))
    effects = model.effects_with_volume(panel)
    named_effects = effects.join(
        article_names(Tables(spark, data_dir)["article_sales"]), VENUE_ARTICLE_KEY
    )
    extremes = union_all(
        top_k(
            named_effects, VENUE_KEY, [order, "article_code"], TOP_N_EFFECTS, "place"
        ).withColumn("side", lit(side))
        for side, order in {"highest": desc("effect"), "lowest": asc("effect")}.items()
    )
    Lake(spark, output_dir).write_all(
        {
            "reports/article_effect_ranking": rank_correlation(
                effects, VENUE_KEY, "effect", "total_units"
            ),
            "reports/extreme_article_effects": extremes.drop("name_count"),
        }
    )
    terms = {
        name: col("coefficients")[index]
        for index, name in enumerate((INTERCEPT, *INPUTS))
    }
    venue_coefficients = model.coefficients.select(
        *VENUE_KEY, melt(terms, "term", "coefficient")
    ).selectExpr(
        *VENUE_KEY,
        "term",
        f"IF(term = '{INTERCEPT}', term, 'input') AS term_kind",
        "coefficient",
    )
    article_exprs = [
        "string(article_code) AS term",
        "'article' AS term_kind",
        "effect AS coefficient",
        "total_units",
    ]
    return union_all(
        [venue_coefficients, effects.selectExpr(*VENUE_KEY, *article_exprs)]
    )


@job
def article_permutation_importance(
    spark: SparkSession, data_dir: str, repeats: int = 30, seed: int = settings.SEED
) -> DataFrame:
    """Rank the sales model's features, including the article, by permutation importance (increase in test MAE).

    The model is additive, so permuting a feature is equivalent to permuting its contribution.
    """
    _, model_df = prepare_model_data(spark, data_dir)
    test_df = EffectsModel.fit(model_df.filter("NOT is_test")).contributions(
        model_df.filter("is_test")
    )
    features = ["article_code", *INPUTS]
    predicted = sum(
        (col("inputs")[index] for index in range(len(features))), col("intercept")
    )
    test_df = materialize(
        test_df.select(
            *PANEL_KEY, (predicted - col("units_per_day")).alias("error"), "inputs"
        )
    )
    test_row_count, base_mae = test_df.selectExpr("count(*)", "avg(abs(error))").first()
    trials = additive_trials(test_df, VENUE_KEY, PANEL_KEY[1:], features, repeats, seed)
    metadata_exprs = [
        f"{test_row_count}L AS test_rows",
        f"{repeats} AS repeats",
        f"{base_mae or 0}D AS base_mae",
    ]
    return importance_table(trials, base_mae or 0, *metadata_exprs)
