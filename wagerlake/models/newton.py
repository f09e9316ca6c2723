"""Newton's method, for the convex fits of bounded size that run inside a task."""

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

# Sent along with each task, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MatrixVectorProduct = Callable[[np.ndarray], np.ndarray]

_MAX_STEPS = 200
_TOLERANCE = 1e-8

# Near the optimum, a change in the loss below this fraction is rounding error.
_LOSS_NOISE = 1e-12


def _conjugate_gradients(times: MatrixVectorProduct, target: np.ndarray) -> np.ndarray:
    """The vector whose product with a positive definite matrix is ``target``."""
    solution = np.zeros_like(target)
    residual = target
    direction = target
    while (size := residual @ residual) > _TOLERANCE * (target @ target):
        image = times(direction)
        distance = size / (direction @ image)
        solution = solution + distance * direction
        residual = residual - distance * image
        direction = residual + (residual @ residual) / size * direction
    return solution


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray, MatrixVectorProduct]],
    start: np.ndarray,
) -> np.ndarray:
    """The minimum of a strictly convex function.

    ``objective`` returns the loss, its gradient, and a function that multiplies by its Hessian.
    """
    point = start
    for _ in range(_MAX_STEPS):
        loss, gradient, times_hessian = objective(point)
        step = _conjugate_gradients(times_hessian, gradient)
        if np.abs(step).max() < _TOLERANCE:
            return point - step
        while objective(point - step)[0] > loss + _LOSS_NOISE * abs(loss):
            step = step / 2
        point = point - step
    raise ArithmeticError(f"No convergence in {_MAX_STEPS} steps")
