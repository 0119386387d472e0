"""Gradient-boosted regression trees for a yes-or-no answer, in numpy arrays.

Each tree is complete: node i has the children 2i+1 and 2i+2, so all trees lie in three
flat arrays and a whole batch of rows walks down them at once. A feature can be held to
one direction: then a higher value never moves the answer the other way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes: larger values go right
    value: np.ndarray  # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log odds of each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, direction: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.2,
              bins: int = 32, penalty: float = 1.0) -> Trees:
    """Fit to 0/1 answers ``y``. ``direction`` has 1, -1 or 0 (free) for each feature."""
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    place = np.stack([np.searchsorted(cuts[f], x[:, f], "left") for f in range(width)], axis=1)  # in bin b: <= cut b
    mean = float(np.clip(y.mean(), 1e-6, 1 - 1e-6))
    base = float(np.log(mean / (1 - mean)))
    inner, leaves = 2 ** depth - 1, 2 ** depth
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), base)
    score = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        for i in range(inner):
            left, right = 2 * i + 1, 2 * i + 2
            low[[left, right]], high[[left, right]] = low[i], high[i]
            rows = np.flatnonzero(node == i)
            best, middle = 1e-6, 0.0
            g_all, h_all = slope[rows].sum(), curve[rows].sum()
            for f in range(width):
                if len(rows) < 20 or not len(cuts[f]):
                    continue
                g = np.bincount(place[rows, f], slope[rows], len(cuts[f]) + 1).cumsum()[:-1]
                h = np.bincount(place[rows, f], curve[rows], len(cuts[f]) + 1).cumsum()[:-1]
                a = np.clip(g / (h + penalty), low[i], high[i])
                b = np.clip((g_all - g) / (h_all - h + penalty), low[i], high[i])
                worth = lambda v, g, h: 2 * g * v - (h + penalty) * v * v
                gain = worth(a, g, h) + worth(b, g_all - g, h_all - h) - g_all ** 2 / (h_all + penalty)
                gain[(direction[f] * (b - a) < 0) | (h < 1) | (h_all - h < 1)] = 0
                k = int(np.argmax(gain))
                if gain[k] > best:
                    best, middle = gain[k], (a[k] + b[k]) / 2
                    model.feature[t, i], model.threshold[t, i] = f, cuts[f][k]
            if np.isfinite(model.threshold[t, i]):
                f = model.feature[t, i]
                if direction[f]:  # all below one side stay on their side of the middle
                    up, down = (right, left) if direction[f] > 0 else (left, right)
                    low[up], high[down] = max(low[up], middle), min(high[down], middle)
            node[rows] = np.where(x[rows, model.feature[t, i]] > model.threshold[t, i], right, left)
        leaf = node - inner
        g, h = np.bincount(leaf, slope, leaves), np.bincount(leaf, curve, leaves)
        model.value[t] = rate * np.clip(g / (h + penalty), low[inner:], high[inner:])
        score += model.value[t][leaf]
    return model
