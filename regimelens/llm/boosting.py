"""Gradient-boosted decision trees for small tables of numeric features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier: a sum of shallow trees fitted to the logistic loss.

    Every tree is a full binary tree of ``depth`` levels stored as arrays; a node
    that gains nothing sends all rows to its left child.
    """

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 24, ridge: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.ridge = trees, depth, rate, bins, ridge
        self.base = 0.0
        self.nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-4, 1 - 1e-4)
        self.base = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
        score = np.full(len(y), self.base)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            score += self._grow(binned, cuts, y - p, p * (1 - p))
        return self

    def _grow(self, binned, cuts, gradient, curvature) -> np.ndarray:
        """Add one tree; returns its values for the training rows."""
        feature = np.zeros(2 ** self.depth - 1, int)
        threshold = np.full(len(feature), np.inf)
        node = np.zeros(len(binned), int)
        for k in range(len(feature)):
            rows = np.flatnonzero(node == k)
            best = 1e-6
            for f, c in enumerate(cuts):
                g, h = (np.bincount(binned[rows, f], v[rows], len(c) + 1).cumsum() for v in (gradient, curvature))
                gain = (g ** 2 / (h + self.ridge) + (g[-1] - g) ** 2 / (h[-1] - h + self.ridge)
                        - g[-1] ** 2 / (h[-1] + self.ridge))[:-1]
                if len(gain) and gain.max() > best:
                    best, feature[k], threshold[k] = gain.max(), f, c[gain.argmax()]
            right = binned[rows, feature[k]] > np.searchsorted(cuts[feature[k]], threshold[k])
            node[rows] = 2 * k + 1 + right
        leaf = node - len(feature)
        g, h = (np.bincount(leaf, v, len(feature) + 1) for v in (gradient, curvature))
        value = self.rate * g / (h + self.ridge)
        self.nodes.append((feature, threshold, value))
        return value[leaf]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        score = np.full(len(x), self.base)
        for feature, threshold, value in self.nodes:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
            score += value[node - len(feature)]
        return 1 / (1 + np.exp(-score))
