"""Logistic regression over sparse features, fitted on a bounded sample."""

from __future__ import annotations

import numpy as np

Rows = list[tuple[list[int], list[float]]]


def _sparse(rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = [len(index) for index, _ in rows]
    return (np.repeat(np.arange(len(rows)), lengths),
            np.fromiter((i for index, _ in rows for i in index), np.int64, sum(lengths)),
            np.fromiter((v for _, values in rows for v in values), np.float64, sum(lengths)))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(rows: Rows, labels: np.ndarray, size: int, ridge: float = 1e-4, steps: int = 300,
                 differences: Rows = (), invariance: float = 0.0) -> np.ndarray:
    """Weights of ``size`` features, and the intercept last.

    ``labels`` may be probabilities. ``differences`` are feature rows whose
    score should be zero: the mean of its square is penalised by
    ``invariance``. Full-batch gradient steps with adaptive step sizes.
    """
    weights = np.zeros(size + 1)
    if not rows:
        return weights
    row, column, value = _sparse(rows)
    diff_row, diff_column, diff_value = _sparse(differences)
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = np.bincount(row, value * weights[column], len(rows)) + weights[-1]
        error = (sigmoid(score) - labels) / len(rows)
        slope = np.append(np.bincount(column, value * error[row], size), error.sum())
        slope[:-1] += ridge * weights[:-1]
        if differences:
            change = np.bincount(diff_row, diff_value * weights[diff_column], len(differences))
            slope[:-1] += 2 * invariance / len(differences) * np.bincount(diff_column, diff_value * change[diff_row], size)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return weights
