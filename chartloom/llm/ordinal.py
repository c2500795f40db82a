"""Cumulative-link ordinal regression on sparse binary features.

All grades share one weight per feature. The probability that an example's grade exceeds `k` is the
sigmoid of its summed weights minus the `k`th threshold. Thresholds are in increasing order.
"""

from dataclasses import dataclass

import numpy as np

from chartloom.llm.learning import Weights, optimize_with_adam, sigmoid


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in coordinate (COO) format, with a 1 at each `rows`, `columns` pair."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, column_weights[self.columns], self.shape[0])

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, row_weights[self.rows], self.shape[1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold `k`."""
    return sigmoid(scores[:, None] - thresholds)


def gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    """Build increasing thresholds from the first threshold and the log gaps that follow it."""
    return np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))


def compute_gradients(
    weights: Weights, features: SparseBinaryMatrix, grades: np.ndarray
) -> Weights:
    """Compute the gradient of the examples' negative log-likelihood."""
    scores = features.row_sums(weights["features"])
    gaps = weights["gaps"]
    cutpoints = np.concatenate([[-np.inf], gaps_to_thresholds(gaps), [np.inf]])
    p_at_least = sigmoid(scores - cutpoints[grades])
    p_above = sigmoid(scores - cutpoints[grades + 1])
    gap_term = 1 / np.expm1(np.diff(cutpoints))[grades]
    lower_terms = np.bincount(grades, 1 - p_at_least + gap_term, len(gaps) + 1)[1:]
    upper_terms = np.bincount(grades, p_above + gap_term, len(gaps) + 1)[:-1]
    suffix_sums = np.cumsum((lower_terms - upper_terms)[::-1])[::-1]
    return {
        "features": features.column_sums(p_at_least + p_above - 1),
        "gaps": suffix_sums * np.concatenate([[1], np.exp(gaps[1:])]),
    }


def fit_ordinal(
    features: SparseBinaryMatrix, grades: np.ndarray, penalties: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to 0-based `grades`, with a ridge penalty per feature."""
    weights = {
        "features": np.zeros(features.shape[1]),
        "gaps": np.zeros(grades.max(initial=0)),
    }

    def compute_regularized_gradients() -> Weights:
        gradients = compute_gradients(weights, features, grades)
        return gradients | {
            "features": gradients["features"] + penalties * weights["features"]
        }

    if len(weights["gaps"]):
        optimize_with_adam(weights, compute_regularized_gradients, steps, rate=0.3)
    return weights["features"], gaps_to_thresholds(weights["gaps"])
