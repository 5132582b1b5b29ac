"""Minimization of a smooth convex objective where each evaluation is a full pass over a table.

Implements L-BFGS with a strong Wolfe line search, from Nocedal and Wright, "Numerical Optimization"
(2006). The settings match MLlib's, so both converge to the same coefficients.
"""

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
"""A function that returns the objective value and gradient at a point."""

_STEP_HISTORY_SIZE = 10
_VALUE_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 20
_WOLFE_SUFFICIENT_DECREASE = 1e-4
_WOLFE_CURVATURE = 0.9
_GRADIENT_TOLERANCE = 1e-8


class _LineSearchTrial(NamedTuple):
    length: float
    value: float
    slope: float
    gradient: np.ndarray


def minimize(
    objective: Objective, point: np.ndarray, max_iter: int, tolerance: float
) -> np.ndarray:
    """Run L-BFGS from ``point`` until the gradient vanishes or the objective stops decreasing."""
    value, gradient = objective(point)
    history = deque(maxlen=_STEP_HISTORY_SIZE)
    recent_values = deque([math.inf], _VALUE_HISTORY_SIZE)
    min_decrease = tolerance * value
    for iteration in range(max_iter):
        grad_norm = np.linalg.norm(gradient)
        if (
            grad_norm <= max(tolerance * value, _GRADIENT_TOLERANCE)
            or max(recent_values) - value <= min_decrease
        ):
            break
        direction = _compute_search_direction(gradient, history)
        start = _LineSearchTrial(0.0, value, gradient @ direction, gradient)
        accepted = _line_search(
            objective, point, direction, start, 1.0 if iteration else 1 / grad_norm
        )
        if accepted is not None:
            step = accepted.length * direction
            history.append((step, accepted.gradient - gradient))
            point = point + step
            value = accepted.value
            gradient = accepted.gradient
            recent_values.append(value)
        elif history:
            history.clear()
        else:
            break
    return point


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction from the step history using the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def _line_search(
    objective: Objective,
    point: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
    step_size: float,
) -> _LineSearchTrial | None:
    """Return a step along ``direction`` that satisfies the strong Wolfe conditions, or ``None``."""
    best, bracket_end = start, None
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        value, gradient = objective(point + step_size * direction)
        trial = _LineSearchTrial(step_size, value, gradient @ direction, gradient)
        if (
            value > start.value + _WOLFE_SUFFICIENT_DECREASE * step_size * start.slope
            or value >= best.value
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _WOLFE_CURVATURE * abs(start.slope):
            return trial
        else:
            if (
                trial.slope * (bracket_end.length - best.length if bracket_end else 1)
                >= 0
            ):
                bracket_end = best
            best = trial
        step_size = (
            _interpolate_cubic_minimum(best, bracket_end)
            if bracket_end
            else 1.5 * step_size
        )
    return None


def _interpolate_cubic_minimum(a: _LineSearchTrial, b: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic through two trials, clipped away from both endpoints."""
    lower, upper = (a, b) if a.length < b.length else (b, a)
    width = upper.length - lower.length
    d1 = lower.slope + upper.slope - 3 * (upper.value - lower.value) / width
    d2 = math.sqrt(max(d1**2 - lower.slope * upper.slope, 0.0))
    fraction = (upper.slope + d2 - d1) / (upper.slope - lower.slope + 2 * d2)
    return upper.length - width * np.clip(np.nan_to_num(fraction), 0.1, 0.9)
