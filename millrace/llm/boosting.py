"""Gradient-boosted trees in numpy, for a few numeric features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees that ask one question per level, fitted to the logistic loss."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3):
        self.size, self.depth, self.rate = trees, depth, rate
        self.trees: list[tuple[list[tuple[int, float]], np.ndarray]] = []

    def fit(self, rows: np.ndarray, answers: np.ndarray) -> "BoostedTrees":
        cuts = [(f, c) for f in range(rows.shape[1]) for c in np.unique(np.quantile(rows[:, f], np.linspace(0, 1, 17)))[:-1]]
        above = np.stack([rows[:, f] > c for f, c in cuts])
        total = np.zeros(len(rows))
        for _ in range(self.size):
            chance = 1 / (1 + np.exp(-total))
            slope, weight = answers - chance, chance * (1 - chance)
            leaf, asked = np.zeros(len(rows), np.int64), []
            for level in range(self.depth):
                gains = []
                for side in above:
                    at = leaf * 2 + side
                    g, h = (np.bincount(at, x, 2 << level) for x in (slope, weight))
                    gains.append((g * g / (h + 1)).sum())
                best = int(np.argmax(gains))
                asked.append(cuts[best])
                leaf = leaf * 2 + above[best]
            g, h = (np.bincount(leaf, x, 1 << self.depth) for x in (slope, weight))
            values = self.rate * g / (h + 1)
            self.trees.append((asked, values))
            total += values[leaf]
        return self

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """The probability of a positive answer for each row."""
        total = np.zeros(len(rows))
        for asked, values in self.trees:
            leaf = np.zeros(len(rows), np.int64)
            for feature, cut in asked:
                leaf = leaf * 2 + (rows[:, feature] > cut)
            total += values[leaf]
        return 1 / (1 + np.exp(-total))


def threshold(chances: np.ndarray, answers: np.ndarray, precision: float) -> float:
    """The lowest chance from which on the wanted share of rows is positive."""
    order = np.argsort(-chances, kind="stable")
    share = np.cumsum(answers[order]) / np.arange(1, len(order) + 1)
    last = np.nonzero(share >= precision)[0]
    return float(chances[order][last[-1]]) if len(last) else 1.0
