"""Newton and quasi-Newton optimisers for models whose derivatives come from Spark aggregations."""

from collections import deque
from collections.abc import Callable

import numpy as np

Derivatives = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_MAX_STEPS = 200
_MAX_GRADIENT_STEPS = 1_000
_LBFGS_HISTORY_SIZE = 40
_TOLERANCE = 1e-8


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(derivatives: Derivatives, n_params: int) -> np.ndarray:
    """Minimise a strictly convex logistic loss by Newton's method, given its gradient and Hessian.

    The quadratic approximation of such a loss only holds locally, so large steps are damped.
    """
    params = np.zeros(n_params)
    for _ in range(_MAX_STEPS):
        gradient, hessian = derivatives(params)
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max(initial=0)
        params -= step / (1 + step_norm)
        if step_norm < _TOLERANCE:
            return params
    raise ArithmeticError(f"the fit did not converge in {_MAX_STEPS} steps")


def minimise_lbfgs(derivatives: Derivatives, tolerances: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex loss until each gradient component is within tolerance of zero.

    ``derivatives`` returns the gradient and only the Hessian diagonal. L-BFGS approximates the
    remaining curvature from recent steps, so memory is linear in the number of parameters.
    """
    params = np.zeros(len(tolerances))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    gradient, diagonal = derivatives(params)
    step = None
    for _ in range(_MAX_GRADIENT_STEPS):
        if (np.abs(gradient) <= tolerances).all():
            return params
        if step is None:
            step = -_apply_inverse_hessian(gradient, diagonal, history)
            step /= max(1, np.abs(step).max())
        new_gradient, new_diagonal = derivatives(params + step)
        if new_gradient @ step > -0.9 * (gradient @ step):
            step /= 2
            continue
        history.append((step, new_gradient - gradient))
        params = params + step
        gradient = new_gradient
        diagonal = new_diagonal
        step = None
    raise ArithmeticError(f"the fit did not converge in {_MAX_GRADIENT_STEPS} steps")


def _apply_inverse_hessian(
    gradient: np.ndarray, diagonal: np.ndarray, history: deque
) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    direction /= diagonal
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
