"""Trees with random splits, whose leaves hold plain counts of classes.

The splits of totally randomised trees (Geurts et al., 2006) don't depend on
labels.  Counts of different periods can therefore be added: one pass over the
rows serves every choice of training years.
"""

from __future__ import annotations

import numpy as np


class RandomTrees:
    """``trees`` complete trees of ``depth`` over ``width`` features that lie between 0 and 1; missing ones are -1 and go left."""

    def __init__(self, width: int, trees: int, depth: int, seed: int):
        draw = np.random.default_rng(seed)
        self.depth, self.inner = depth, 2 ** depth - 1
        self.feature = draw.integers(0, max(width, 1), (trees, self.inner))
        self.above = draw.random((trees, self.inner)) if width else np.ones((trees, self.inner))

    @property
    def leaves_in_all(self) -> int:
        return len(self.feature) * (self.inner + 1)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """(rows, trees): the leaf of each row in each tree, numbered over all trees."""
        tree, row = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
        rows = rows if rows.shape[1] else np.zeros((len(rows), 1))
        node = np.zeros((len(rows), len(tree)), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.above[tree, node])
        return node - self.inner + tree * (self.inner + 1)


def leaf_chances(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Class probabilities of each leaf from (leaves, classes) ``counts``, with balanced weights.

    ``rows`` are the training rows of each class.  Each class counts as much
    as the others in all; one more row spread over the classes keeps leaves
    with few rows near equal chances.
    """
    classes = len(rows)
    weighted = counts * np.where(rows > 0, rows.sum() / (classes * np.maximum(rows, 1)), 1.0) + 1 / classes
    return weighted / weighted.sum(axis=1, keepdims=True)
