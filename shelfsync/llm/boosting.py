"""Gradient-boosted trees for a few thousand labelled rows, fitted once and sent to every task."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier: trees of fixed depth, each fitted to the logistic loss that the others leave."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.3):
        self.depth, self.rate = depth, rate
        self.feature = np.zeros((trees, 2 ** depth), np.int64)
        self.split = np.full((trees, 2 ** depth), np.inf)
        self.leaf = np.zeros((trees, 2 ** (depth + 1)))
        share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
        self.start = np.log(share / (1 - share))
        cuts = [np.unique(np.quantile(c, np.linspace(0.02, 0.98, 31))) for c in rows.T] if len(rows) else []
        margin = np.full(len(rows), self.start)
        for t in range(trees if len(rows) else 0):
            p = 1 / (1 + np.exp(-margin))
            slope, bend = labels - p, p * (1 - p)
            node = np.ones(len(rows), np.int64)
            for _ in range(depth):
                for k in np.unique(node):
                    here = node == k
                    self.feature[t, k], self.split[t, k] = self._best(rows[here], slope[here], bend[here], cuts)
                node = 2 * node + (rows[np.arange(len(rows)), self.feature[t, node]] > self.split[t, node])
            size = 2 ** (depth + 1)
            self.leaf[t] = np.bincount(node, slope, size) / (np.bincount(node, bend, size) + 1)
            margin += rate * self.leaf[t, node]

    @staticmethod
    def _best(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
        total, weight, best = slope.sum(), bend.sum(), (1e-6, 0, np.inf)
        for f, at in enumerate(cuts):
            above = rows[:, f, None] > at
            s, b = slope @ above, bend @ above
            gain = s ** 2 / (b + 1) + (total - s) ** 2 / (weight - b + 1) - total ** 2 / (weight + 1)
            k = int(np.argmax(gain))
            best = max(best, (gain[k], f, at[k]), key=lambda x: x[0])
        return best[1], best[2]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        margin, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, split, leaf in zip(self.feature, self.split, self.leaf):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (rows[every, feature[node]] > split[node])
            margin += self.rate * leaf[node]
        return 1 / (1 + np.exp(-margin))
