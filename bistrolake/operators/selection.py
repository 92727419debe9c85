"""Forward, backward and stepwise variable selection."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from bistrolake.errors import InvalidInputError

INTERCEPT = "intercept"
DIRECTIONS = ("forward", "backward", "stepwise")

Terms = tuple[str, ...]


class SelectionStep(NamedTuple):
    """The term added or removed in one step, with the resulting model and its score."""

    moved: str | None
    terms: Terms
    score: float


def criterion_costs(row_count: int) -> dict[str, float]:
    """Return the per-coefficient penalties for AIC and BIC."""
    return {"aic": 2.0, "bic": math.log(row_count)}


def greedy_search(
    score_models: Callable[[list[Terms]], list[float]],
    terms: Sequence[str],
    direction: str,
    min_gain: float = 0.0,
) -> list[SelectionStep]:
    """Return the initial model and each greedy step that lowered the score by more than ``min_gain``.

    Ties are broken by term name. ``score_models`` receives all candidate models for a step in one batch, so it can
    fit them in the same passes over the data.
    """
    if direction not in DIRECTIONS:
        raise InvalidInputError(f"the direction must be one of {DIRECTIONS}")
    initial_terms = tuple(sorted(terms)) if direction == "backward" else ()
    steps = [SelectionStep(None, initial_terms, score_models([initial_terms])[0])]
    while True:
        current = steps[-1]
        candidate_terms = sorted(
            term
            for term in terms
            if direction == "stepwise"
            or (term in current.terms) == (direction == "backward")
        )
        candidate_models = [
            tuple(sorted(set(current.terms) ^ {term})) for term in candidate_terms
        ]
        candidate_steps = map(
            SelectionStep,
            candidate_terms,
            candidate_models,
            score_models(candidate_models),
        )
        best = min(
            candidate_steps, key=lambda step: round(step.score, 9), default=current
        )
        if not current.score - best.score > min_gain:
            return steps
        steps.append(best)
