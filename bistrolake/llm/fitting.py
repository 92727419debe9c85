"""The L-BFGS optimiser shared by the small linear models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(
    objective: Objective, x0: np.ndarray, iterations: int = 60, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimise a smooth convex ``objective`` returning (value, gradient), by L-BFGS with backtracking line search."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(np.vdot(delta_x, direction) / np.vdot(delta_x, delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            direction = (
                direction
                * np.vdot(*history[-1])
                / np.vdot(history[-1][1], history[-1][1])
            )
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (
                    alpha
                    - np.vdot(delta_grad, direction) / np.vdot(delta_x, delta_grad)
                )
                * delta_x
            )
        step = direction if history else direction / max(1.0, np.linalg.norm(direction))
        while (trial := objective(x + step))[0] > value + 1e-4 * np.vdot(
            gradient, step
        ):
            if np.abs(step).max() < 1e-12:
                return x
            step = step / 2
        if np.vdot(step, trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        x, improvement, (value, gradient) = x + step, value - trial[0], trial
        if improvement <= tolerance * max(abs(value), 1.0):
            break
    return x
