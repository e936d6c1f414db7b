"""Gradient-boosted trees for two classes, small enough to send along with the tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Full binary trees of one depth; node i's children are 2i + 1 and 2i + 2."""

    depth: int
    start: float
    feature: np.ndarray  #: (trees, inner nodes)
    above: np.ndarray  #: values greater than this go to the second child
    leaf: np.ndarray  #: (trees, leaves)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows, out = np.arange(len(x)), np.full(len(x), self.start)
        for feature, above, leaf in zip(self.feature, self.above, self.leaf):
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > above[at])
            out += leaf[at - len(feature)]
        return out


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 1.0, bins: int = 32) -> Trees:
    """Fits ``y`` (0 or 1) by Newton steps on the logistic loss; splits are sought at quantiles."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, inner = np.full(len(y), start), 2**depth - 1
    features, limits, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        at = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best, gained = [(0, np.inf)] * width, np.full(width, 1e-6)
            for f, cut in enumerate(cuts):
                cell = (at - first) * bins + binned[:, f]
                g, h = (np.cumsum(np.bincount(cell, w, width * bins).reshape(width, bins), 1) for w in (slope, curve))
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (total_g - g) ** 2 / (total_h - h + ridge) - total_g**2 / (total_h + ridge)
                gain = gain[:, : len(cut)]
                for n in np.flatnonzero(gain.max(1, initial=0) > gained):
                    gained[n], k = gain[n].max(), int(gain[n].argmax())
                    best[n] = (f, cut[k])
            for n, (f, limit) in enumerate(best):
                features[t, first + n], limits[t, first + n] = f, limit
            at = 2 * at + 1 + (x[np.arange(len(y)), features[t, at]] > limits[t, at])
        g, h = (np.bincount(at - inner, w, inner + 1) for w in (slope, curve))
        leaves[t] = rate * g / (h + ridge)
        score += leaves[t, at - inner]
    return Trees(depth, start, features, limits, leaves)
