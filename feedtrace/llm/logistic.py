"""Logistic regression on soft labels, for a bounded sample of sparse rows.

MLlib's implementation scales every feature to unit variance. This gives rare hashed features very large weights or,
if the regularisation is adjusted to undo the scaling, prevents convergence.
"""

import warnings
from collections import deque

import numpy as np

REG_PARAM = 3e-6
TOLERANCE = 1e-6
LBFGS_HISTORY_SIZE = 20


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    num_features: int,
    max_iterations: int,
) -> tuple[np.ndarray, float]:
    """Fit ``targets`` on a sparse matrix in COO format, returning ``num_features`` weights and the intercept.

    Optimises with L-BFGS and warns if it reaches ``max_iterations`` without converging.
    """

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = params[-1] + np.bincount(
            row_indices, values * params[col_indices], len(targets)
        )
        errors = (sigmoid(margins) - targets) / max(len(targets), 1)
        loss = (np.logaddexp(0, margins) - targets * margins).sum() / max(
            len(targets), 1
        )
        gradient = np.append(
            np.bincount(col_indices, values * errors[row_indices], num_features),
            errors.sum(),
        )
        return loss + REG_PARAM * (params @ params) / 2, gradient + REG_PARAM * params

    params, history = np.zeros(num_features + 1), deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = compute_loss_and_gradient(params)
    for _ in range(max_iterations):
        if np.abs(gradient).max() < TOLERANCE:
            break
        step = _compute_search_direction(gradient, history)
        while (trial := compute_loss_and_gradient(params + step))[0] > loss + 1e-4 * (
            step @ gradient
        ):
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    else:
        warnings.warn(
            f"The scorer had not converged after {max_iterations} iterations.",
            stacklevel=2,
        )
    return params[:-1], float(params[-1])


def _compute_search_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction from recent steps and gradient deltas using the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction = direction - alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        direction = (
            direction * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
        )
    for step, gradient_delta in history:
        direction = direction + step * (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
