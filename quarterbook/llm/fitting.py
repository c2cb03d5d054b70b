"""Fit weights for hashed features."""

from collections import deque
from collections.abc import Callable

import numpy as np

FEATURE_SLOTS = 1 << 20

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Objective, n_weights: int, ridge: float, max_iter: int = 60
) -> np.ndarray:
    """Return the weights that minimize a convex loss plus the L2 penalty ``ridge / 2 * ||w||^2``.

    ``objective`` returns the loss and its gradient. Uses L-BFGS with backtracking line search.
    """

    def regularized_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(weights)
        return loss + ridge / 2 * (weights @ weights), gradient + ridge * weights

    weights, history = np.zeros(n_weights), deque(maxlen=8)
    loss, gradient = regularized_objective(weights)
    for _ in range(max_iter):
        step = -_newton_direction(gradient, history)
        while (trial := regularized_objective(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        weights = weights + step
        if loss - trial[0] <= 1e-6 * abs(loss):
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return weights


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian to the gradient (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step
    return direction
