"""Small gradient-boosted trees: fitted on a bounded sample, applied in SQL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 24
RATE = 0.3
DEPTH = 3
MAX_CUTS = 16
MIN_LEAF = 5


@dataclass(frozen=True)
class Split:
    """``value`` at or below the cut goes to ``low``; leaves are floats."""

    feature: int
    cut: float
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class Trees:
    """A sum of trees: the log-odds of the positive class."""

    base: float
    trees: list[Split | float]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.base + sum((_apply(t, x) for t in self.trees), np.zeros(len(x)))

    def score(self, features: Column) -> Column:
        """The same sum as an expression over an array of features."""
        total = F.lit(self.base)
        for tree in self.trees:
            total = total + _expression(tree, features)
        return total


def _apply(node: Split | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(node, Split):
        return np.full(len(x), node)
    return np.where(x[:, node.feature] <= node.cut, _apply(node.low, x), _apply(node.high, x))


def _expression(node: Split | float, features: Column) -> Column:
    if not isinstance(node, Split):
        return F.lit(float(node))
    low, high = _expression(node.low, features), _expression(node.high, features)
    return F.when(F.get(features, F.lit(node.feature)) <= node.cut, low).otherwise(high)


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Logistic loss with Newton steps; deterministic."""
    rate = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    base = float(np.log(rate / (1 - rate)))
    score = np.full(len(y), base)
    trees = []
    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-score))
        tree = _grow(x, y - p, np.maximum(p * (1 - p), 1e-6), DEPTH)
        trees.append(tree)
        score += _apply(tree, x)
    return Trees(base, trees)


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> Split | float:
    g, h = gradient.sum(), weight.sum()
    best, gain = None, 1e-6
    for j in range(x.shape[1]) if depth and len(x) >= 2 * MIN_LEAF else ():
        values = np.unique(x[:, j])
        cuts = (values[:-1] + values[1:]) / 2
        if len(cuts) > MAX_CUTS:
            cuts = np.unique(np.quantile(x[:, j], np.linspace(0, 1, MAX_CUTS + 2)[1:-1]))
        for cut in cuts:
            low = x[:, j] <= cut
            if not MIN_LEAF <= low.sum() <= len(x) - MIN_LEAF:
                continue
            gl, hl = gradient[low].sum(), weight[low].sum()
            better = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
            if better > gain:
                best, gain = (j, float(cut), low), better
    if best is None:
        return float(RATE * g / (h + 1))
    j, cut, low = best
    return Split(
        j,
        cut,
        _grow(x[low], gradient[low], weight[low], depth - 1),
        _grow(x[~low], gradient[~low], weight[~low], depth - 1),
    )
