"""Gradient-boosted trees for two classes, kept as flat numpy arrays.

Every tree is a full binary tree of one depth, so scoring walks all rows down
one level at a time by index arithmetic.  A feature may be declared monotonic:
the score then never moves against its sign as the feature grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """``feature`` and ``threshold`` hold the inner nodes of each tree in
    breadth-first order, ``leaf`` the values below them."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        rows = np.arange(len(x))
        total = np.full(len(x), self.base)
        depth = self.leaf.shape[1].bit_length() - 1
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 40, depth: int = 4,
               rate: float = 0.25, bins: int = 64, l2: float = 1.0,
               least_weight: float = 1.0, weight: np.ndarray | None = None) -> Forest:
    """Fit on a table that fits in memory; ``signs`` has +1, -1 or 0 per feature.

    With ``weight`` a row stands for so many equal ones, and ``y`` is the share of
    class 1 among them.  With no rows, or rows of one class only, the forest gives that class's
    smoothed share everywhere.
    """
    n, width = x.shape
    weight = np.ones(n) if weight is None else weight
    share = ((weight * y).sum() + 1) / (weight.sum() + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if n == 0 or y.min() == y.max():
        return Forest(base, feature, threshold, leaf)
    edges = [_edges(x[:, f], bins) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
    score = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = weight * (p - y), weight * p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high = np.full(1, -np.inf), np.full(1, np.inf)
        for level in range(depth):
            count = 2 ** level
            best = np.full(count, 1e-9)
            choice = np.zeros((count, 2), np.int64) - 1
            middle = np.zeros(count)
            lo, hi = low[:, None], high[:, None]
            for f in range(width):
                if not len(edges[f]):
                    continue
                cell = node * (bins + 1) + binned[:, f]
                g = np.bincount(cell, slope, count * (bins + 1)).reshape(count, -1).cumsum(1)
                h = np.bincount(cell, curve, count * (bins + 1)).reshape(count, -1).cumsum(1)
                gl, hl, gr, hr = g, h, g[:, -1:] - g, h[:, -1:] - h
                wl = np.clip(-gl / (hl + l2), lo, hi)
                wr = np.clip(-gr / (hr + l2), lo, hi)
                whole = np.clip(-g[:, -1:] / (h[:, -1:] + l2), lo, hi)
                gain = (_loss(g[:, -1:], h[:, -1:], whole, l2) - _loss(gl, hl, wl, l2)
                        - _loss(gr, hr, wr, l2))
                gain[(hl < least_weight) | (hr < least_weight)] = 0
                if signs[f]:
                    gain[signs[f] * (wr - wl) < 0] = 0
                gain[:, len(edges[f]):] = 0
                at = gain.argmax(1)
                found = gain[np.arange(count), at]
                better = found > best
                best[better] = found[better]
                choice[better] = np.stack([np.full(count, f), at], 1)[better]
                middle[better] = ((wl + wr) / 2)[np.arange(count), at][better]
            first = count - 1
            next_low, next_high = np.repeat(low, 2), np.repeat(high, 2)
            for k in np.flatnonzero(choice[:, 0] >= 0):
                f, at = choice[k]
                feature[t, first + k], threshold[t, first + k] = f, edges[f][at]
                if signs[f] > 0:
                    next_high[2 * k], next_low[2 * k + 1] = middle[k], middle[k]
                elif signs[f] < 0:
                    next_low[2 * k], next_high[2 * k + 1] = middle[k], middle[k]
            low, high = next_low, next_high
            at = first + node
            node = 2 * node + (x[np.arange(n), feature[t, at]] > threshold[t, at])
        g = np.bincount(node, slope, inner + 1)
        h = np.bincount(node, curve, inner + 1)
        leaf[t] = rate * np.clip(-g / (h + l2), low, high)
        score += leaf[t][node]
    return Forest(base, feature, threshold, leaf)


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Where a feature can be split: at all its values if they are few, else at quantiles."""
    found = np.unique(values)
    return found[:-1] if len(found) <= bins else np.unique(np.quantile(values, np.linspace(0, 1, bins)[:-1]))


def _loss(g: np.ndarray, h: np.ndarray, w: np.ndarray, l2: float) -> np.ndarray:
    return g * w + 0.5 * (h + l2) * w * w
