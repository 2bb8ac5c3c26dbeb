"""Small decision trees and forests in NumPy, trained on labelled tables of a few hundred rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """Nodes as arrays; a leaf has feature -1 and its share of positive rows as value."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Share of positive training rows in each row's leaf."""
        at = np.zeros(len(x), np.int64)
        while (inner := self.feature[at] >= 0).any():
            rows = np.flatnonzero(inner)
            node = at[rows]
            below = x[rows, self.feature[node]] <= self.limit[node]
            at[rows] = np.where(below, self.left[node], self.right[node])
        return self.value[at]


def _best_split(x: np.ndarray, y: np.ndarray, features: np.ndarray, least: int) -> tuple[int, float] | None:
    """The split with the lowest Gini impurity that leaves ``least`` rows on either side."""
    best, found = y.mean() * (1 - y.mean()) * len(y) - 1e-9, None
    for f in features:
        order = np.argsort(x[:, f], kind="stable")
        v, ones = x[order, f], np.cumsum(y[order])
        n = np.arange(1, len(y))
        at = np.flatnonzero((v[1:] > v[:-1]) & (n >= least) & (len(y) - n >= least))
        if not len(at):
            continue
        low, high = ones[at], ones[-1] - ones[at]
        size = at + 1
        impurity = low * (1 - low / size) + high * (1 - high / (len(y) - size))
        if impurity.min() < best:
            k = at[np.argmin(impurity)]
            best, found = impurity.min(), (int(f), float(v[k] + v[k + 1]) / 2)
    return found


def fit_tree(
    x: np.ndarray,
    y: np.ndarray,
    depth: int = 6,
    least: int = 2,
    tried: int | None = None,
    rng: np.random.Generator | None = None,
) -> Tree:
    """A binary classification tree; ``tried`` random features are looked at per split (default: all)."""
    nodes: list[list] = []

    def grow(rows: np.ndarray, level: int) -> int:
        k = len(nodes)
        nodes.append([-1, 0.0, 0, 0, float(y[rows].mean())])
        features = np.arange(x.shape[1]) if tried is None else rng.choice(x.shape[1], tried, replace=False)
        split = _best_split(x[rows], y[rows], features, least) if level < depth else None
        if split:
            below = x[rows, split[0]] <= split[1]
            nodes[k][:4] = [*split, grow(rows[below], level + 1), grow(rows[~below], level + 1)]
        return k

    grow(np.arange(len(y)), 0)
    feature, limit, left, right, value = zip(*nodes)
    return Tree(np.array(feature), np.array(limit), np.array(left), np.array(right), np.array(value))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 8, seed: int = 0) -> list[Tree]:
    """Trees on bootstrap rows that each look at the square root of the features per split."""
    rng = np.random.default_rng(seed)
    tried = max(1, round(x.shape[1] ** 0.5))
    picks = [rng.integers(0, len(y), len(y)) for _ in range(trees)]
    return [fit_tree(x[p], y[p], depth, tried=tried, rng=rng) for p in picks]


def forest_score(forest: list[Tree], x: np.ndarray) -> np.ndarray:
    """Mean of the trees' leaf shares."""
    return np.mean([t.predict(x) for t in forest], axis=0) if len(x) else np.zeros(0)
