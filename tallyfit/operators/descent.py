"""Reproduce the first iterations of Spark ML's solvers: L-BFGS, and OWL-QN for an L1 penalty.

A fit that stops after a few iterations depends on the optimisation path, so the search directions
and line searches match Spark ML exactly. A search is a generator that yields each point to evaluate
and receives its loss and gradient. This lets many searches share one pass over the data.
"""

from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.linalg import norm

# Spark ML applies an additional convergence check from iteration 20 onwards.
MAX_ITERATIONS = 19
HISTORY_SIZE = 10
TOLERANCE = 1e-6
# Wolfe condition constants: sufficient decrease (c1) and curvature (c2).
DESCENT, FLATNESS = 1e-4, 0.9


class Point(NamedTuple):
    """A coefficient vector with its loss and gradient, excluding any L1 penalty."""

    x: np.ndarray
    value: float
    gradient: np.ndarray


class LineSearchTrial(NamedTuple):
    """A trial step size with its loss and directional derivative."""

    step: float
    value: float
    slope: float


def run_batched_searches(
    searches: Sequence[Generator], evaluate: Callable[[dict], dict]
) -> list:
    """Run all searches and return their results.

    ``evaluate`` handles all pending requests in one batch, keyed by search index.
    """
    results = [None] * len(searches)
    responses = dict.fromkeys(range(len(searches)))
    while responses:
        requests = {}
        for i, response in responses.items():
            try:
                requests[i] = searches[i].send(response)
            except StopIteration as stop:
                results[i] = stop.value
        responses = evaluate(requests) if requests else {}
    return results


def minimise_lbfgs(start: Point, l1: np.ndarray, max_iter: int) -> Generator:
    """Minimise the loss and return all iterates from ``start``, stopping if converged or stalled."""
    point = start
    path = [start.x]
    history = []
    has_failed = False
    while len(path) <= max_iter:
        value, gradient = _apply_l1_penalty(point, l1)
        if norm(gradient) <= max(TOLERANCE * abs(value), 1e-8):
            break
        direction = _compute_search_direction(gradient, history)
        is_first = len(path) == 1
        next_point = None
        if direction is not None and l1.any():
            next_point = yield from _backtracking_line_search(
                point, direction, l1, is_first
            )
        elif direction is not None:
            next_point = yield from _strong_wolfe_line_search(
                point, direction, 1 / norm(direction) if is_first else 1.0
            )
        if next_point is None:
            if has_failed:
                break
            history, has_failed = [], True
            continue
        history = [
            (next_point.x - point.x, next_point.gradient - point.gradient),
            *history,
        ][:HISTORY_SIZE]
        point, has_failed = next_point, False
        path.append(point.x)
    return path


def _apply_l1_penalty(point: Point, l1: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the L1-penalised loss and its minimum-norm subgradient."""
    x, value, gradient = point
    subgradient_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
    return value + l1 @ np.abs(x), np.where(
        x == 0, subgradient_at_zero, gradient + np.sign(x) * l1
    )


def _compute_search_direction(
    gradient: np.ndarray, history: list[tuple]
) -> np.ndarray | None:
    """Return the quasi-Newton direction, or None if the history violates the curvature condition."""
    if not all(step @ grad_delta > 0 for step, grad_delta in history):
        return None
    direction, alphas = gradient.copy(), []
    for step, grad_delta in history:
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    for step, grad_delta in history[:1]:
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(reversed(history), reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return -direction


def _strong_wolfe_line_search(
    start: Point, direction: np.ndarray, step: float
) -> Generator:
    """Bracket the step size, then zoom in until it satisfies the strong Wolfe conditions."""
    origin = low = LineSearchTrial(0.0, start.value, start.gradient @ direction)
    high = None
    attempts_left = 10 if origin.slope <= 0 else 0
    while attempts_left:
        attempts_left -= 1
        is_bracketing = high is None
        if not is_bracketing:
            step = _cubic_minimum(*sorted([low, high]))
        x = start.x + step * direction
        point = Point(x, *(yield x))
        trial = LineSearchTrial(step, point.value, point.gradient @ direction)
        no_improvement = trial.value >= low.value and not (
            is_bracketing and low is origin
        )
        if trial.value > origin.value + DESCENT * step * origin.slope or no_improvement:
            high = trial
        elif abs(trial.slope) <= FLATNESS * abs(origin.slope):
            return point
        else:
            if trial.slope * (1 if is_bracketing else high.step - low.step) >= 0:
                high = low
            low, step = trial, 1.5 * step
        if is_bracketing and high is not None:
            attempts_left = 10
    return None


def _cubic_minimum(left: LineSearchTrial, right: LineSearchTrial) -> float:
    span = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / span
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    step = right.step - span * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return min(max(step, left.step + 0.1 * span), left.step + 0.9 * span)


def _backtracking_line_search(
    start: Point, direction: np.ndarray, l1: np.ndarray, is_first: bool
) -> Generator:
    """Shrink or grow the step for up to 20 trials, zeroing coefficients that would change sign."""
    initial_value, gradient = _apply_l1_penalty(start, l1)
    direction = np.where(direction * gradient < 0, direction, 0)
    orthant = np.sign(np.where(start.x == 0, -gradient, start.x))
    initial_slope = gradient @ direction
    step, shrink_factor = (0.5 / norm(start.gradient), 0.1) if is_first else (1.0, 0.5)
    for attempt in range(20):
        x = start.x + step * direction
        x[np.sign(x) != orthant] = 0
        point = Point(x, *(yield x))
        value, gradient = _apply_l1_penalty(point, l1)
        slope = gradient @ direction
        # Spark ML checks the first attempt using the initial loss without its L1 penalty.
        if (
            value if attempt else start.value
        ) > initial_value + DESCENT * step * initial_slope:
            step *= shrink_factor
        elif slope < FLATNESS * initial_slope:
            step *= 2.1
        elif slope > -FLATNESS * initial_slope:
            step *= shrink_factor
        else:
            break
        if not 1e-10 <= step <= 1e10:
            return None
    return point
