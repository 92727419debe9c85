"""Per-venue ridge regression of article sales with a separate effect for each article."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bistrolake.operators.least_squares import ridge_with_effects
from bistrolake.operators.skew import look_up
from bistrolake.schemas import VENUE_KEY, VENUE_ARTICLE_KEY
from bistrolake.storage.scratch import materialize

INPUTS = (
    "is_suggested",
    "lag_1",
    "ewma_3",
    "holiday_days",
    "event_intensity",
    "temperature_mean",
    "precipitation_mm",
    "wind_speed_max",
    "sunshine_duration_h",
    "guests_completed",
    "no_show_rate",
    "cancellation_rate",
)


def _standardise(df: DataFrame, scaling: DataFrame) -> DataFrame:
    """Z-score the features, imputing nulls with the mean. Constant features become 0, excluding them from the fit."""
    z_score_template = (
        "IF({0}_std >= 1e-9, coalesce((double({0}) - {0}_mean) / {0}_std, 0), 0)"
    )
    return df.join(scaling, VENUE_KEY).withColumns(
        {name: expr(z_score_template.format(name)) for name in INPUTS}
    )


class EffectsModel(NamedTuple):
    """Fitted per-venue feature ``scaling`` and ``coefficients`` (intercept first), and per-article ``effects``."""

    scaling: DataFrame
    coefficients: DataFrame
    effects: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "EffectsModel":
        moments = [
            "avg(double({0})) AS {0}_mean",
            "sqrt(var_pop(double({0})) * count({0}) / count(*)) AS {0}_std",
        ]
        scaling = materialize(
            train_df.groupBy(*VENUE_KEY).agg(
                *[expr(moment.format(name)) for name in INPUTS for moment in moments]
            )
        )
        standardised = _standardise(train_df, scaling)
        return cls(
            scaling,
            *ridge_with_effects(
                standardised, VENUE_KEY, "article_code", "units_per_day", INPUTS
            ),
        )

    def contributions(self, df: DataFrame) -> DataFrame:
        """Add the ``intercept`` and an ``inputs`` array of contributions: the article effect, then one per feature."""
        terms = [
            "effect",
            *(
                f"coefficients[{index}] * {name}"
                for index, name in enumerate(INPUTS, 1)
            ),
        ]
        joined = look_up(
            _standardise(df, self.scaling), self.coefficients, VENUE_KEY
        ).join(self.effects, VENUE_ARTICLE_KEY)
        return joined.selectExpr(
            "*", "coefficients[0] AS intercept", f"array({', '.join(terms)}) AS inputs"
        )

    def effects_with_volume(self, panel: DataFrame) -> DataFrame:
        """Return each article's effect, controlling for lag features and drivers, with its ``total_units``."""
        return self.effects.join(
            panel.groupBy(*VENUE_ARTICLE_KEY).agg(F.sum("units").alias("total_units")),
            VENUE_ARTICLE_KEY,
        )
