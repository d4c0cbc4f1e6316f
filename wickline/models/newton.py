"""Newton's method for L2-regularised logistic regression.

The objective is `|w|^2 / 2 + C * sum(weight * log loss)`; the intercept is the last coefficient and is not
penalised. `compute_loss_and_derivatives` is additive over rows and `take_newton_step` only needs its totals,
so the same two functions fit a model within one task or across the cluster, in about six passes either way.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 1000
_TOLERANCE = 1e-5


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-margin, 700)))


def compute_balanced_weights(y: np.ndarray) -> np.ndarray:
    """Return sample weights that give each of the two classes half of the total weight."""
    return len(y) / (2 * np.where(y == 1, y.sum(), len(y) - y.sum()))


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def compute_loss_and_derivatives(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Return the weighted log loss, gradient and Hessian at `point` as one flat vector."""
    margin = x @ point
    probability = sigmoid(margin)
    loss = weight @ (np.logaddexp(0, margin) - y * margin)
    weighted_x = x * np.sqrt(weight * probability * (1 - probability))[:, None]
    return np.concatenate(
        [
            [loss],
            x.T @ (weight * (probability - y)),
            (weighted_x.T @ weighted_x).ravel(),
        ]
    )


class NewtonState(NamedTuple):
    """Solver state: the next point to evaluate, the last step, and the objective before that step."""

    point: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    iterations: int = 0
    converged: bool = False

    @property
    def finished(self) -> bool:
        return self.converged or self.iterations >= MAX_ITERATIONS


def take_newton_step(
    state: NewtonState, loss_stats: np.ndarray, c_value: float
) -> NewtonState:
    """Take the next Newton step, or backtrack by half of the last step if the objective increased."""
    if not np.isfinite(loss_stats).all():
        return state._replace(iterations=MAX_ITERATIONS)
    n_params = len(state.point)
    penalty = np.append(np.ones(n_params - 1), 0)
    objective = c_value * loss_stats[0] + penalty @ state.point**2 / 2
    if objective > state.objective * (1 + 1e-12):
        return NewtonState(
            state.point - state.step / 2,
            state.step / 2,
            state.objective,
            state.iterations + 1,
        )
    gradient = c_value * loss_stats[1 : n_params + 1] + penalty * state.point
    hessian = c_value * loss_stats[n_params + 1 :].reshape(
        n_params, n_params
    ) + np.diag(np.maximum(penalty, 1e-12))
    step = -np.linalg.solve(hessian, gradient)
    return NewtonState(
        state.point + step,
        step,
        objective,
        state.iterations + 1,
        bool(np.abs(step).max() < _TOLERANCE),
    )


def minimise(
    x: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray,
    c_value: float,
    start: np.ndarray | None = None,
) -> NewtonState:
    """Run the solver to completion on in-memory data. Warm-starting from `start` only speeds up convergence."""
    x = add_intercept(x)
    zeros = np.zeros(x.shape[1])
    # Initialise with the objective at zero so that a poor warm start triggers backtracking.
    state = (
        NewtonState(zeros, zeros)
        if start is None
        else NewtonState(start, start, c_value * weight.sum() * np.log(2))
    )
    while not state.finished:
        state = take_newton_step(
            state, compute_loss_and_derivatives(x, y, weight, state.point), c_value
        )
    return state
