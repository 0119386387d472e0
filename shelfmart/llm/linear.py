"""Logistic regression on a bounded sample, and folds for out-of-fold predictions."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights by Newton's method, the last one the intercept, which is not penalised."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    weights = np.zeros(x.shape[1])
    keep = np.full(x.shape[1], penalty)
    keep[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) + keep * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(keep)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(x @ weights[:-1] + weights[-1])


def out_of_fold(x: np.ndarray, y: np.ndarray, folds: np.ndarray) -> np.ndarray:
    """For each row, the probability by a model that was fitted without its fold."""
    found = np.zeros(len(y))
    for k in np.unique(folds):
        held = folds == k
        found[held] = predict(x[held], fit_logistic(x[~held], y[~held]))
    return found


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability that gives the highest F1 score, midway to the next lower one;
    above 1 if no row is positive, so that nothing is flagged."""
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    if not len(y) or not hits[-1]:
        return 2.0
    score = 2 * hits / (np.arange(1, len(y) + 1) + hits[-1])
    score[:-1][np.diff(p[order]) == 0] = 0  # equal probabilities can't be told apart
    i = int(np.argmax(score))
    return float((p[order][i] + (p[order][i + 1] if i + 1 < len(p) else 0)) / 2)
