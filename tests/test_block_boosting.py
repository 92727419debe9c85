"""Tests for gradient boosting on cached blocks, which fits the same model as Spark ML's row-based trainer."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import array
from bistrolake.models import article_insights
from bistrolake.models.article_sales import SPEC

EARLY_STOP = {
    "validationIndicatorCol": "held",
    "validationTol": 0.05,
    "minInstancesPerNode": 20,
    "maxIter": 30,
}


def make_training_data(spark, num_rows: int):
    """Generate training data with continuous, sparse, low-cardinality and constant features."""
    rng = np.random.default_rng(num_rows)
    a, b, noise = rng.normal(size=(3, num_rows))
    features_pdf = pd.DataFrame(
        {
            "a": a,
            "b": b.clip(0),
            "c": rng.integers(-1, 3, num_rows) / 2,
            "d": 1.0,
            "e": b * noise,
        }
    )
    labeled_pdf = features_pdf.assign(
        label=np.sin(2 * a) + features_pdf.b * features_pdf.c + noise / 3,
        held=np.arange(num_rows) % 5 == 0,
    )
    features = array_to_vector(array(*features_pdf.columns)).alias("features")
    return spark.createDataFrame(labeled_pdf).select(features, "label", "held")


def test_article_leaderboard_does_not_call_spark_gbt_fit(spark, monkeypatch):
    monkeypatch.setattr(GBTRegressor, "fit", None)
    model_df = spark.range(300).selectExpr(
        "1L AS venue_id",
        "id % 3 AS article_code",
        *[
            f"date_add(DATE '2026-01-01', int(id DIV 3)) AS {name}"
            for name in ("report_start", "report_end")
        ],
        *[
            f"sin(id * {index}) AS {name}"
            for index, name in enumerate(SPEC.measures, 1)
        ],
        "false AS is_suggested",
        "id >= 270 AS is_test",
        "IF(sin(id) > 0, 9D, 1D) AS units_per_day",
    )
    leaderboard = article_insights._build_leaderboard(model_df, 2, 1)
    assert leaderboard[0]["model_name"].startswith("boosting")
    assert {row["model_name"]: row["rounds"] for row in leaderboard}["boosting"] == 2
