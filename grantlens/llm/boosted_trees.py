"""Gradient-boosted regression trees for a yes-or-no label, in numpy.

Features are cut at quantiles into at most 32 bins once; each tree grows level
by level, choosing for every node the bin border with the highest gain of the
logistic loss. All trees are complete and stored as arrays, so scoring is a
few array lookups for each level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``border`` have a row for each tree and a column for
    each inner node, ``leaf`` a column for each leaf. ``base``: log odds."""

    feature: np.ndarray
    border: np.ndarray
    leaf: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, border, leaf in zip(self.feature, self.border, self.leaf, strict=True):
            node = np.zeros(len(rows), int)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > border[node])
            total += leaf[node - inner]
        return total


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, shrink: float = 1.0
) -> Trees:
    """Fit ``trees`` trees of ``depth`` levels to 0/1 ``labels``."""
    borders = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(b, column) for b, column in zip(borders, rows.T, strict=True)], 1)
    mean = labels.mean()
    base = float(np.log(mean / (1 - mean)))
    score, width, inner = np.full(len(rows), base), rows.shape[1], 2**depth - 1
    feature, border = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, 2**depth))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), int)
        for level in range(depth):
            first = 2**level - 1
            cells = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            shape = (2**level, width, BINS)
            sums = [
                np.bincount(cells.ravel(), np.repeat(x, width), minlength=np.prod(shape)).reshape(shape).cumsum(2)
                for x in (slope, curve)
            ]
            left, right = [s[..., :-1] for s in sums], [s[..., -1:] - s[..., :-1] for s in sums]
            gain = left[0] ** 2 / (left[1] + shrink) + right[0] ** 2 / (right[1] + shrink)
            best = gain.reshape(2**level, -1).argmax(1)
            for i, at in enumerate(best):
                column, cut = divmod(int(at), BINS - 1)
                if cut < len(borders[column]):
                    feature[t, first + i], border[t, first + i] = column, borders[column][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > border[t, node])
        node -= inner
        up, down = (np.bincount(node, x, minlength=2**depth) for x in (slope, curve))
        leaf[t] = rate * up / (down + shrink)
        score += leaf[t, node]
    return Trees(feature, border, leaf, base)
