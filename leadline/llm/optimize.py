"""Limited-memory BFGS (L-BFGS) with a backtracking line search, used to fit small models."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

LBFGS_HISTORY_SIZE = 12
SUFFICIENT_DECREASE = 1e-4
RELATIVE_TOLERANCE = 1e-9


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Find a local minimum of a smooth ``objective``, which returns its value and gradient."""
    x = x0
    loss, gradient = objective(x)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(x + step)
        while new_loss > loss + SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(x + step)
        if loss - new_loss <= RELATIVE_TOLERANCE * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        loss = new_loss
        gradient = new_gradient
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over previous steps and their gradient differences."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step
    return direction
