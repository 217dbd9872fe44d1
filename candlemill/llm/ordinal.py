"""Cumulative-link (proportional odds) regression on sparse features: P(grade > k) = sigmoid(x @ w - theta_k)."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * residuals[self.rows], self.shape[1]
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    features: SparseMatrix, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by L2-penalised maximum likelihood and return the shared weights and increasing class thresholds.

    ``labels`` encodes the grades as consecutive integers from 0. Each threshold is parameterised as the previous
    one plus an exponential, which keeps them ordered.
    """
    n_weights = features.shape[1]
    n_thresholds = int(labels.max(initial=0))
    if not n_thresholds:
        return np.zeros(n_weights), np.zeros(0)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_weights], np.append(
            params[n_weights], np.exp(np.clip(params[n_weights + 1 :], -30, 30))
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = unpack(params)
        thresholds = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
        scores = features.times(weights)
        lower_margin = scores - thresholds[labels]
        upper_margin = thresholds[labels + 1] - scores
        # Avoid catastrophic cancellation by computing sigmoid(upper_margin) - sigmoid(-lower_margin) as
        # sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)), where gap is the distance between thresholds.
        gap_factor = -np.expm1(-np.concatenate([[np.inf], increments[1:], [np.inf]]))[
            labels
        ]
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        ).sum()
        lower_term = sigmoid(-lower_margin)
        upper_term = sigmoid(-upper_margin)
        gap_term = 1 / gap_factor - 1
        threshold_grad = (
            np.bincount(labels, lower_term + gap_term)[1:]
            - np.bincount(labels, upper_term + gap_term)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, increments[1:]
        )
        weight_grad = (
            features.transposed_times(upper_term - lower_term) + penalty * weights
        )
        return loss + penalty * (weights @ weights) / 2, np.concatenate(
            [weight_grad, increment_grad]
        )

    weights, increments = unpack(
        _minimize(loss_and_gradient, np.zeros(n_weights + n_thresholds))
    )
    return weights, np.cumsum(increments)


def _minimize(
    objective: Callable,
    params: np.ndarray,
    max_steps: int = 500,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS (L-BFGS) with a backtracking line search."""
    history = deque(maxlen=10)
    loss, grad = objective(params)
    for _ in range(max_steps):
        direction, alphas = grad.copy(), []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        param_delta, grad_delta = (
            history[-1] if history else (np.ones(1), np.ones(1) + np.linalg.norm(grad))
        )
        direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += param_delta * (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            )

        while (trial := objective(params - direction))[0] > loss - 1e-4 * (
            grad @ direction
        ):
            direction /= 2
        if direction @ (grad - trial[1]) > 0:
            history.append((-direction, trial[1] - grad))
        params, improvement, (loss, grad) = params - direction, loss - trial[0], trial
        if improvement <= tolerance * max(loss, 1):
            break
    return params
