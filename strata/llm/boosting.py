"""Gradient-boosted trees for a 0/1 label, kept as flat node arrays and scored a batch at a time.

Every tree is a complete binary tree: the children of node ``i`` are ``2 * i + 1`` and
``2 * i + 2``. A node that does not split has an infinite threshold, so every row goes left.
A feature with constraint +1 can only raise the score as it grows, one with -1 only lower it:
a split that breaks this is never taken, and the children's values stay on their side of the
middle between them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float
    depth: int

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of the label being 1."""
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += value[node]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(rows)))


def fit(rows: np.ndarray, label: np.ndarray, constraints: np.ndarray, *, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, smoothing: float = 5.0) -> Trees:
    """Fit on rows of finite numbers. With one class only, every row gets that class's smoothed rate."""
    n, n_features = rows.shape
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for j in range(n_features)]
    binned = np.stack([np.searchsorted(e, rows[:, j], side="left") for j, e in enumerate(edges)], axis=1) if n_features else rows
    base = (label.sum() + 1) / (n + 2)
    start = float(np.log(base / (1 - base)))
    if n == 0 or label.min() == label.max():
        trees = 0
    size = 2 ** (depth + 1) - 1
    feature, threshold, value = np.zeros((trees, size), np.int64), np.full((trees, size), np.inf), np.zeros((trees, size))
    margin = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        pull, weight = label - p, p * (1 - p)
        node, low, high = np.zeros(n, np.int64), np.full(size, -np.inf), np.full(size, np.inf)
        for i in range(size // 2):
            own = np.flatnonzero(node == i)
            g, h = pull[own].sum(), weight[own].sum()
            value[t, i] = np.clip(g / (h + smoothing), low[i], high[i])
            best = (1e-6, 0, np.inf, 0.0, 0.0)
            for j, edge in enumerate(edges):
                if not len(edge) or not len(own):
                    continue
                left_g = np.cumsum(np.bincount(binned[own, j], pull[own], len(edge) + 1))[:-1]
                left_h = np.cumsum(np.bincount(binned[own, j], weight[own], len(edge) + 1))[:-1]
                a = np.clip(left_g / (left_h + smoothing), low[i], high[i])
                b = np.clip((g - left_g) / (h - left_h + smoothing), low[i], high[i])
                gain = _gain(left_g, left_h, a, smoothing) + _gain(g - left_g, h - left_h, b, smoothing) - _gain(g, h, value[t, i], smoothing)
                gain[constraints[j] * (b - a) < 0] = 0
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (gain[k], j, edge[k], a[k], b[k])
            _, feature[t, i], threshold[t, i], a, b = best
            left, right = 2 * i + 1, 2 * i + 2
            low[[left, right]], high[[left, right]] = low[i], high[i]
            if np.isinf(threshold[t, i]):
                low[left] = high[left] = value[t, i]
            elif sign := constraints[feature[t, i]]:
                middle = (a + b) / 2
                (high if sign > 0 else low)[left] = middle
                (low if sign > 0 else high)[right] = middle
            node[own] = np.where(rows[own, feature[t, i]] > threshold[t, i], right, left)
        for i in range(size // 2, size):
            own = node == i
            value[t, i] = np.clip(pull[own].sum() / (weight[own].sum() + smoothing), low[i], high[i])
        value[t] *= rate
        margin += value[t, node]
    return Trees(feature, threshold, value, start, depth)


def _gain(g: np.ndarray, h: np.ndarray, value: np.ndarray, smoothing: float) -> np.ndarray:
    """How much a leaf of this value lowers the loss, to second order."""
    return g * value - 0.5 * (h + smoothing) * value**2
