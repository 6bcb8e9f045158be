"""Unconstrained minimisation of a smooth function by limited-memory BFGS (Liu and Nocedal, 1989)."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-12


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    iterations: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise ``objective``, which returns a value and a gradient, and return the final point.

    Stops when the relative decrease is at most ``tolerance``, the line search fails, or ``iterations`` is reached.
    """
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        new_value, new_gradient = objective(point + direction)
        while not new_value <= value + _SUFFICIENT_DECREASE * step_size * (
            gradient @ direction
        ):
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return point
            new_value, new_gradient = objective(point + step_size * direction)
        step = step_size * direction
        gradient_delta = new_gradient - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        decrease = value - new_value
        point = point + step
        value = new_value
        gradient = new_gradient
        if decrease <= tolerance * abs(value):
            break
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ result) / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - (gradient_delta @ result) / (step @ gradient_delta)) * step
    return result
