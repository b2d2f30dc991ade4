"""Gradient-boosted trees on feature histograms, for samples that fit in one task.

Trees are complete binary trees of one depth, kept as flat arrays, so both
growing a level and scoring a batch are a few numpy operations.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of all rounds and classes: ``feature`` and ``above`` (rounds, classes, nodes), ``leaf`` (rounds, classes, leaves)."""

    base: np.ndarray
    feature: np.ndarray
    above: np.ndarray
    leaf: np.ndarray

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        np.savez_compressed(file, base=self.base, feature=self.feature, above=self.above, leaf=self.leaf)
        return file.getvalue()

    @classmethod
    def from_bytes(cls, saved: bytes) -> BoostedTrees:
        with np.load(io.BytesIO(saved)) as arrays:
            return cls(**arrays)

    @property
    def has_splits(self) -> bool:
        """Whether any tree splits; otherwise all rows get the same probabilities."""
        return bool(np.isfinite(self.above).any())

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """(rows, classes) probabilities.  A missing value goes left at every split."""
        score = np.repeat(self.base[None, :], len(rows), axis=0)
        depth, at = int(np.log2(self.leaf.shape[2])), np.arange(len(rows))
        with np.errstate(invalid="ignore"):
            for feature, above, leaf in zip(self.feature, self.above, self.leaf):
                for k in range(len(self.base)):
                    node = np.zeros(len(rows), np.int64)
                    for _ in range(depth):
                        node = 2 * node + 1 + (rows[at, feature[k, node]] > above[k, node])
                    score[:, k] += leaf[k, node - (2 ** depth - 1)]
        return _softmax(score)


def _softmax(score: np.ndarray) -> np.ndarray:
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def feature_cuts(rows: np.ndarray, bins: int) -> np.ndarray:
    """(features, bins - 1): values that part each feature into bins of about as many rows, filled up with infinity."""
    width = rows.shape[1]
    cuts = np.full((width, bins - 1), np.inf)
    for f in range(width):
        seen = np.unique(rows[~np.isnan(rows[:, f]), f])
        if len(seen) > 1:
            middle = (seen[1:] + seen[:-1]) / 2
            cut = middle if len(middle) < bins else np.unique(np.quantile(rows[~np.isnan(rows[:, f]), f], np.arange(1, bins) / bins))
            cuts[f, :len(cut)] = cut
    return cuts


def in_bins(rows: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The bin of every value; missing ones are in the lowest."""
    if not len(rows):
        return np.zeros(rows.shape, np.int64)
    return np.stack([np.searchsorted(cut, np.where(np.isnan(column), -np.inf, column), "left") for cut, column in zip(cuts, rows.T)], axis=1)


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, classes: int, weights: np.ndarray | None = None,
                      rounds: int = 100, depth: int = 5, rate: float = 0.1, share: float = 1.0, bins: int = 32,
                      l2: float = 1.0, least_weight: float = 1.0, seed: int = 0) -> BoostedTrees:
    """Fit softmax boosting to ``labels`` 0 to ``classes`` - 1.

    ``share`` of the rows, drawn anew each round, grow the round's trees.  A
    class without rows keeps a probability near 0; without any rows all
    classes are equally likely.  Missing values are the lowest.
    """
    n, width = rows.shape
    weights = np.ones(n) if weights is None else np.asarray(weights, float)
    weights = weights / weights.mean() if n else weights
    cuts = feature_cuts(rows, bins)
    binned = in_bins(rows, cuts)
    target = (labels[:, None] == np.arange(classes)) * 1.0
    prior = (target * weights[:, None]).sum(axis=0) + 0.5
    base = np.log(prior / prior.sum())
    score = np.repeat(base[None, :], n, axis=0)
    nodes = 2 ** depth - 1
    model = BoostedTrees(base, np.zeros((rounds, classes, nodes), np.int32), np.full((rounds, classes, nodes), np.inf),
                         np.zeros((rounds, classes, nodes + 1)))
    draw = np.random.default_rng(seed)
    for r in range(rounds if n else 0):
        chance = _softmax(score)
        used = np.flatnonzero(draw.random(n) < share) if share < 1 else np.arange(n)
        columns = np.ascontiguousarray(binned[used].T)
        for k in range(classes):
            slope = (target[:, k] - chance[:, k]) * weights
            bend = np.maximum(chance[:, k] * (1 - chance[:, k]), 1e-6) * weights
            node = _grow(model.feature[r, k], model.above[r, k], binned, columns, cuts, slope, bend, used, depth, bins, l2, least_weight)
            tops = np.bincount(node[used], slope[used], nodes + 1)
            model.leaf[r, k] = rate * tops / (np.bincount(node[used], bend[used], nodes + 1) + l2)
            score[:, k] += model.leaf[r, k][node]
    return model


def _grow(feature, above, binned, columns, cuts, slope, bend, used, depth, bins, l2, least_weight) -> np.ndarray:
    """Choose the splits of one tree level by level; returns the leaf of every row.

    ``columns`` are the bins of the ``used`` rows, feature by feature: sums over one feature at a time stay in the processor's cache.
    """
    n, width = binned.shape
    node = np.zeros(n, np.int64)
    used_slope, used_bend = slope[used], bend[used]
    for level in range(depth):
        count, first = 2 ** level, 2 ** level - 1
        start = node[used] * bins
        top, low = np.empty((width, count * bins)), np.empty((width, count * bins))
        for f, column in enumerate(columns):
            top[f] = np.bincount(start + column, used_slope, count * bins)
            low[f] = np.bincount(start + column, used_bend, count * bins)
        top, low = (sums.reshape(width, count, bins).transpose(1, 0, 2).cumsum(axis=2) for sums in (top, low))
        all_top, all_low = top[:, :, -1:], low[:, :, -1:]
        gain = top ** 2 / (low + l2) + (all_top - top) ** 2 / (all_low - low + l2) - all_top ** 2 / (all_low + l2)
        gain[(low < least_weight) | (all_low - low < least_weight)] = 0
        best = gain.reshape(count, -1).argmax(axis=1)
        split = gain.reshape(count, -1)[np.arange(count), best] > 1e-9
        chosen, cut = best // bins, np.minimum(best % bins, bins - 2)
        feature[first:first + count] = np.where(split, chosen, 0)
        above[first:first + count] = np.where(split, cuts[chosen, cut], np.inf)
        if not split.any():  # all rows go left from here on
            return node << (depth - level)
        node = 2 * node + (split[node] & (binned[np.arange(n), chosen[node]] > cut[node]))
    return node
