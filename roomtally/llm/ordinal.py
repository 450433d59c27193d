"""Cumulative-link ordinal regression: one weight per feature, shared across ordered thresholds.

The probability that a text's grade exceeds g is ``sigmoid(score - thresholds[g])``.
"""

from dataclasses import dataclass

import numpy as np

from roomtally.llm.optimizing import minimize


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector.take(self.columns), self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector.take(self.rows), self.shape[1]
        )


def compute_exceedance_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the probability of exceeding each threshold, with one row per score."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, l1: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by penalised maximum likelihood.

    Grades must be consecutive integers starting at 0. To keep the thresholds ordered, they are
    parameterised as the first threshold followed by the log of each increment.
    """
    n_weights = features.shape[1]
    n_thresholds = grades.max(initial=0)
    if not n_thresholds:
        return np.zeros(n_weights), np.zeros(0)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_weights], np.cumsum(
            [params[n_weights], *np.exp(params[n_weights + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        edges = np.array([-np.inf, *thresholds, np.inf])
        scores = features.times(weights)
        lower_logits = edges[grades] - scores
        upper_logits = scores - edges[grades + 1]
        width_factor = -np.expm1(-np.diff(edges))[grades]
        loss = (
            np.logaddexp(0, lower_logits)
            + np.logaddexp(0, upper_logits)
            - np.log(width_factor)
        )

        width_term = (1 - width_factor) / width_factor
        grad_lower = _sigmoid(lower_logits) + width_term
        grad_upper = -_sigmoid(upper_logits) - width_term
        grad_thresholds = (
            np.bincount(grades, grad_lower)[1:] + np.bincount(grades, grad_upper)[:-1]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *np.diff(thresholds),
        ]
        grad_weights = (
            features.transposed_times(-grad_lower - grad_upper) + l2 * weights
        )
        return loss.sum() + l2 / 2 * (weights @ weights), np.concatenate(
            [grad_weights, grad_increments]
        )

    l1_penalties = np.concatenate([l1, np.zeros(n_thresholds)])
    return unpack(minimize(objective, np.zeros(n_weights + n_thresholds), l1_penalties))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
