"""A small quadratic programming solver for non-negative weights that sum to 1."""

from __future__ import annotations

import numpy as np

# Keeps the system non-singular when ensemble members are identical or collinear.
_DAMPING = 1e-10


def minimise_quadratic(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the quadratic with this gradient and Hessian at `start`.

    Uses an active-set method: step towards the minimum over the free weights, fixing any that
    reaches 0, then free the weight with the largest KKT violation, until no violations remain.
    """
    size = len(start)
    scale = np.trace(hessian) + np.abs(gradient).max()
    if scale == 0:
        return start
    gradient = gradient / scale
    hessian = hessian / scale + _DAMPING * np.eye(size)

    weights, is_free = start.copy(), start > 0
    for _ in range(20 * size):
        current_gradient = gradient + hessian @ (weights - start)
        rhs = np.column_stack([current_gradient[is_free], np.ones(is_free.sum())])
        descent, correction = np.linalg.solve(hessian[np.ix_(is_free, is_free)], rhs).T
        multiplier = descent.sum() / correction.sum()
        step = np.zeros(size)
        step[is_free] = multiplier * correction - descent

        step_limits = np.divide(
            weights, -step, out=np.full(size, np.inf), where=step < 0
        )
        weights = np.maximum(weights + min(step_limits.min(), 1.0) * step, 0.0)
        if step_limits.min() < 1:
            weights[step_limits.argmin()], is_free[step_limits.argmin()] = 0.0, False
            continue
        violations = np.where(
            is_free, 0.0, multiplier - gradient - hessian @ (weights - start)
        )
        if violations.max() <= 1e-12 * abs(multiplier):
            break
        is_free[violations.argmax()] = True
    return weights / weights.sum()
