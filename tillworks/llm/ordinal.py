"""Cumulative-link (proportional odds) regression on an in-memory sample, based on McCullagh (1980).

A single weight vector scores each row. The probability of a level above ``k`` is the logistic
function of the score minus threshold ``k``.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    features: np.ndarray, levels: np.ndarray, penalty: float, max_iter: int = 80
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by maximum likelihood, with an L2 ``penalty`` on the weights.

    ``levels`` must be 0-based, and every level must occur. Thresholds stay ordered because all but
    the first are parameterised as the log of the gap from the previous one.
    """
    n_features = features.shape[1]
    cum_probs = np.cumsum(np.bincount(levels))[:-1] / max(len(levels), 1)
    if not len(cum_probs):
        return np.zeros(n_features), cum_probs

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features], np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :])]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = features @ weights.astype(features.dtype)
        edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
        upper_margin = edges[levels + 1] - scores
        lower_margin = scores - edges[levels]
        # A level's probability factors into logistic(upper_margin) * logistic(lower_margin) * gap_factor.
        gap_factor = np.maximum(-np.expm1(-(upper_margin + lower_margin)), 1e-300)
        loss = np.sum(
            np.logaddexp(0, -upper_margin)
            + np.logaddexp(0, -lower_margin)
            - np.log(gap_factor)
        )
        grad_upper = 1 - 1 / gap_factor - logistic(-upper_margin)
        grad_lower = 1 - 1 / gap_factor - logistic(-lower_margin)
        grad_edges = np.bincount(levels + 1, grad_upper, len(edges)) - np.bincount(
            levels, grad_lower, len(edges)
        )
        grad_gaps = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.concatenate(
            ([1], np.diff(thresholds))
        )
        grad_weights = (grad_lower - grad_upper).astype(
            features.dtype
        ) @ features + penalty * weights
        return loss + penalty / 2 * weights @ weights, np.concatenate(
            (grad_weights, grad_gaps)
        )

    initial_params = np.log(cum_probs / (1 - cum_probs))
    initial_params = np.concatenate(
        (np.zeros(n_features), initial_params[:1], np.log(np.diff(initial_params)))
    )
    return unpack_params(_minimise_lbfgs(loss_and_gradient, initial_params, max_iter))


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        step /= max(1.0, np.abs(step).max() / 5)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (step @ gradient):
            step /= 2
            if np.abs(step).max() < 1e-9:
                return params
        grad_delta = trial[1] - gradient
        improvement = loss - trial[0]
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
        if improvement < 1e-7 * max(loss, 1.0):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
