"""L-BFGS optimiser for small models, with orthant-wise updates for L1 regularisation."""

from collections import deque
from collections.abc import Callable

import numpy as np

from roomtally.errors import NotConvergedError

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    l1: np.ndarray | float = 0.0,
    tolerance: float = 1e-4,
    max_iterations: int = 5000,
) -> np.ndarray:
    """Return the parameters that minimise a smooth loss plus an L1 penalty weighted by ``l1``.

    ``objective`` returns the smooth loss and its gradient. Stops once the relative improvement over
    five iterations is below ``tolerance``, or raises ``NotConvergedError`` after ``max_iterations``.
    """

    def evaluate(x: np.ndarray) -> tuple[float, np.ndarray]:
        smooth_loss, gradient = objective(x)
        return smooth_loss + np.sum(l1 * np.abs(x)), gradient

    params, (loss, gradient) = initial_params, evaluate(initial_params)
    history = deque(maxlen=10)
    recent_losses = deque([np.inf], maxlen=5)
    for _ in range(max_iterations):
        soft_thresholded = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        pseudo_gradient = np.where(
            params == 0, soft_thresholded, gradient + l1 * np.sign(params)
        )
        if not pseudo_gradient.any() or recent_losses[0] - loss < tolerance * max(
            loss, 1
        ):
            return params
        recent_losses.append(loss)
        direction = -_compute_lbfgs_step(pseudo_gradient, history)
        orthant = np.where(params == 0, -np.sign(pseudo_gradient), np.sign(params))
        for step_size in 0.5 ** np.arange(60):
            trial_params = params + step_size * direction
            trial_params[(trial_params * orthant <= 0) & (l1 > 0)] = 0
            trial_loss, trial_gradient = evaluate(trial_params)
            if trial_loss <= loss + 1e-4 * min(
                pseudo_gradient @ (trial_params - params), 0
            ):
                break
        param_delta = trial_params - params
        grad_delta = trial_gradient - gradient
        if param_delta @ grad_delta > 1e-12:
            history.append((param_delta, np.where(param_delta == 0, 0, grad_delta)))
        params, loss, gradient = trial_params, trial_loss, trial_gradient
    raise NotConvergedError(f"The loss was still falling after {max_iterations} steps")


def _compute_lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    step, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step += (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
    return step
