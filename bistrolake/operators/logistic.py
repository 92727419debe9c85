"""Batch fitting of logistic regression models for statistical inference.

Spark ML fits one model at a time and provides no standard errors for a regularised fit. Variable selection needs
dozens of small models, so each pass over the data here runs one Newton step for all of them. Tasks aggregate the
log-likelihood, gradient and information matrix, and only those sums are collected to the driver.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from bistrolake.errors import DataCheckError
from bistrolake.operators.reshape import create_literal_df
from bistrolake.operators.selection import INTERCEPT, Terms, criterion_costs
from bistrolake.storage.scratch import materialize

MAX_ITERATIONS = 100
# Newton's method converges quadratically, so a step this small can be applied without another pass over the data.
CONVERGENCE_TOLERANCE = 1e-5


class LogisticFit(NamedTuple):
    """Model coefficients (intercept first), with the unpenalised log-likelihood and its derivatives at that point."""

    terms: Terms
    coefficients: np.ndarray
    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray

    @property
    def objective(self) -> float:
        """The log-likelihood with an L2 penalty on the slopes, which keeps them finite on separable data."""
        return self.log_likelihood - self.coefficients[1:] @ self.coefficients[1:] / 2

    def newton_step(self) -> np.ndarray:
        penalty = np.diag([0.0] + [1.0] * len(self.terms))
        return np.linalg.solve(
            self.information + penalty, self.gradient - penalty @ self.coefficients
        )

    def advanced(self, step: np.ndarray) -> "LogisticFit":
        """Return the fit after a very small step, using a quadratic approximation of the log-likelihood."""
        gain = float(self.gradient @ step - step @ self.information @ step / 2)
        return self._replace(
            coefficients=self.coefficients + step,
            log_likelihood=self.log_likelihood + gain,
        )

    def guess_for(self, terms: Terms) -> np.ndarray:
        """Return warm-start coefficients: new terms start at 0, and retained terms compensate for dropped ones."""
        names = np.array([INTERCEPT, *self.terms])
        retained = np.isin(names, [INTERCEPT, *terms])
        dropped_effect = (
            self.information[np.ix_(retained, ~retained)] @ self.coefficients[~retained]
        )
        adjustment = np.linalg.lstsq(
            self.information[np.ix_(retained, retained)], dropped_effect
        )[0]
        initial_coefs = dict(
            zip(names[retained], self.coefficients[retained] + adjustment)
        )
        return np.array([initial_coefs.get(name, 0.0) for name in (INTERCEPT, *terms)])

    def standard_errors(self) -> list[float | None]:
        """Return standard errors from the inverse information matrix, with None for unidentifiable coefficients."""
        cov = np.linalg.pinv(self.information, rcond=1e-13, hermitian=True)
        identified = np.isclose(np.diag(cov @ self.information), 1.0)
        return [
            math.sqrt(var) if is_identified else None
            for var, is_identified in zip(np.diag(cov), identified)
        ]

    def log_odds(self) -> Column:
        intercept, *slopes = map(float, self.coefficients)
        return sum(
            (
                col(term).cast("double") * slope
                for term, slope in zip(self.terms, slopes)
            ),
            lit(intercept),
        )


class LogisticData:
    """Training data aggregated to row counts, or sums of weights, per distinct combination of term values."""

    def __init__(
        self,
        df: DataFrame,
        label: str,
        terms: Sequence[str],
        weight: Column | None = None,
    ):
        weight = lit(1) if weight is None else weight
        self.cells = materialize(
            df.groupBy(*[col(term).cast("double").alias(term) for term in terms]).agg(
                F.sum(weight).alias("_rows"),
                F.sum(when(col(label), weight).otherwise(0)).alias("_positives"),
            )
        )
        row_count, positive_count = self.cells.agg(
            F.sum("_rows"), F.sum("_positives")
        ).first()
        self.rows = row_count or 0
        self.positives = positive_count or 0
        self._fitted: dict[Terms, LogisticFit] = {}

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.positives < self.rows

    def _evaluate(
        self, coefs_by_model: Mapping[Terms, np.ndarray]
    ) -> list[LogisticFit]:
        models = list(coefs_by_model.items())

        def compute_partial_sums(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            totals = [np.zeros(1 + len(coefs) + len(coefs) ** 2) for _, coefs in models]
            for batch in batches:
                counts = batch["_rows"].to_numpy(float)
                positives = batch["_positives"].to_numpy(float)
                for total, (terms, coefs) in zip(totals, models):
                    design = np.column_stack(
                        [
                            np.ones(len(batch)),
                            *(batch[term].to_numpy() for term in terms),
                        ]
                    )
                    log_odds = design @ coefs
                    log_normaliser = np.logaddexp(0, log_odds)
                    probs = np.exp(log_odds - log_normaliser)
                    total[0] += np.sum(positives * log_odds - counts * log_normaliser)
                    total[1 : 1 + len(coefs)] += design.T @ (positives - counts * probs)
                    total[1 + len(coefs) :] += (
                        (design.T * (counts * probs * (1 - probs))) @ design
                    ).ravel()
            yield pd.DataFrame({"model": range(len(models)), "sums": totals})

        sums_df = (
            self.cells.mapInPandas(
                compute_partial_sums, "model int, sums array<double>"
            )
            .selectExpr("model", "posexplode_outer(sums)")
            .groupBy("model", "pos")
            .sum("col")
        )
        sum_rows = sorted(sums_df.collect())
        fits = []
        for index, (terms, coefs) in enumerate(models):
            sums = np.array([value for model, _, value in sum_rows if model == index])
            num_coefs = len(coefs)
            information = sums[1 + num_coefs :].reshape(num_coefs, num_coefs)
            fits.append(
                LogisticFit(
                    terms, coefs, float(sums[0]), sums[1 : 1 + num_coefs], information
                )
            )
        return fits

    def _starting_point(self, terms: Terms) -> np.ndarray:
        """Return initial coefficients from the most similar fitted model, or from the base rate if there is none."""
        if not self._fitted:
            return np.array(
                [math.log(self.positives / (self.rows - self.positives))]
                + [0.0] * len(terms)
            )
        nearest_fit = min(
            self._fitted.values(),
            key=lambda fit: (len(set(fit.terms) ^ set(terms)), -fit.objective),
        )
        return nearest_fit.guess_for(terms)

    def fit_all(self, models: Sequence[Terms]) -> list[LogisticFit]:
        """Fit each model to convergence, halving any step that lowers its objective."""
        pending_coefs = {
            terms: self._starting_point(terms)
            for terms in models
            if terms not in self._fitted
        }
        best_fits: dict[Terms, LogisticFit] = {}
        for _ in range(MAX_ITERATIONS):
            if not pending_coefs:
                return [self._fitted[terms] for terms in models]
            for fit in self._evaluate(pending_coefs):
                previous = best_fits.get(fit.terms)
                if previous and fit.objective < previous.objective - 1e-10 * abs(
                    previous.objective
                ):
                    pending_coefs[fit.terms] = (
                        fit.coefficients + previous.coefficients
                    ) / 2
                    continue
                best_fits[fit.terms], step = fit, fit.newton_step()
                pending_coefs[fit.terms] = fit.coefficients + step
                if np.abs(step).max() < CONVERGENCE_TOLERANCE:
                    self._fitted[fit.terms] = fit.advanced(step)
                    del pending_coefs[fit.terms]
        raise DataCheckError(
            f"the logistic models {list(pending_coefs)} did not converge in {MAX_ITERATIONS} passes"
        )

    def deviances(self, models: Sequence[Terms], penalty: float = 0.0) -> list[float]:
        """Return each model's deviance (-2 * log-likelihood) plus ``penalty`` per coefficient."""
        return [
            penalty * len(fit.coefficients) - 2 * fit.log_likelihood
            for fit in self.fit_all(models)
        ]

    def summary(self, terms: Terms) -> DataFrame:
        """Return one row per coefficient, with its significance and the McFadden R-squared lost by dropping it.

        The result is empty unless the data contains both classes.
        """
        schema = """term string, row_count bigint, coefficient double, std_error double, z_value double,
            p_value double, odds_ratio double, log_likelihood double, aic double, bic double, pseudo_r2 double,
            pseudo_r2_loss double"""
        if not self.has_both_classes:
            return create_literal_df(self.cells.sparkSession, [], schema)
        reduced_models = [
            tuple(other for other in terms if other != term) for term in terms
        ]
        full, base, *reduced = self.fit_all([terms, (), *reduced_models])
        model_stats = {
            "row_count": self.rows,
            "log_likelihood": full.log_likelihood,
            "pseudo_r2": 1 - full.log_likelihood / base.log_likelihood,
            **{
                name: self.deviances([terms], penalty)[0]
                for name, penalty in criterion_costs(self.rows).items()
            },
        }
        std_errors = self._evaluate({terms: full.coefficients})[0].standard_errors()
        r2_losses = [
            None,
            *(
                (fit.log_likelihood - full.log_likelihood) / base.log_likelihood
                for fit in reduced
            ),
        ]
        rows = [
            {
                **model_stats,
                "term": term,
                "coefficient": coef,
                "std_error": std_error,
                "z_value": std_error and coef / std_error,
                "p_value": std_error
                and math.erfc(abs(coef / std_error) / math.sqrt(2)),
                "odds_ratio": math.exp(coef),
                "pseudo_r2_loss": r2_loss,
            }
            for term, coef, std_error, r2_loss in zip(
                (INTERCEPT, *terms), full.coefficients, std_errors, r2_losses
            )
        ]
        return create_literal_df(self.cells.sparkSession, rows, schema)
