"""Small classification trees in numpy, for samples that fit one machine."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """Rows with ``x[:, feature] <= threshold`` go left. A leaf has no sides."""

    share: float  # of label 1 among the rows that reached it in training
    feature: int = -1
    threshold: float = 0.0
    left: Node | None = None
    right: Node | None = None


def _impurity(ones: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return ones * (rows - ones) / np.maximum(rows, 1)


def grow(x: np.ndarray, y: np.ndarray, made: np.random.Generator, depth: int, leaf: int = 5,
         features: int | None = None, cuts: int = 32) -> Node:
    """Split by Gini impurity at quantiles; each node tries ``features`` columns chosen at random."""
    share = float(y.mean())
    if not depth or len(y) < 2 * leaf or share in (0.0, 1.0):
        return Node(share)
    best = (_impurity(y.sum(), np.array(len(y))) - 1e-9, -1, 0.0)
    for f in made.permutation(x.shape[1])[:features]:
        values = np.unique(np.quantile(x[:, f], np.linspace(0, 1, cuts + 2)[1:-1], method="lower"))
        low = x[:, f, None] <= values
        rows, ones = low.sum(0), (low & (y[:, None] == 1)).sum(0)
        cost = _impurity(ones, rows) + _impurity(y.sum() - ones, len(y) - rows)
        cost[(rows < leaf) | (len(y) - rows < leaf)] = np.inf
        i = int(cost.argmin())
        if cost[i] < best[0]:
            best = (cost[i], int(f), float(values[i]))
    _, f, threshold = best
    if f < 0:
        return Node(share)
    low = x[:, f] <= threshold
    return Node(share, f, threshold, grow(x[low], y[low], made, depth - 1, leaf, features, cuts),
                grow(x[~low], y[~low], made, depth - 1, leaf, features, cuts))


def forest(x: np.ndarray, y: np.ndarray, trees: int, depth: int, features: int, leaf: int = 5, seed: int = 0) -> list[Node]:
    """Trees on bootstrap samples of the rows."""
    made = np.random.default_rng(seed)
    return [grow(x[i], y[i], made, depth, leaf, features)
            for i in (made.integers(0, len(y), len(y)) for _ in range(trees))]


def predict(trees: list[Node], x: np.ndarray) -> np.ndarray:
    """Mean share of label 1 over the trees, for each row."""
    def fill(node: Node, rows: np.ndarray, out: np.ndarray) -> None:
        if node.left is None:
            out[rows] += node.share
            return
        low = x[rows, node.feature] <= node.threshold
        fill(node.left, rows[low], out)
        fill(node.right, rows[~low], out)

    total = np.zeros(len(x))
    for tree in trees:
        fill(tree, np.arange(len(x)), total)
    return total / len(trees)


def paths(node: Node, so_far: tuple = ()) -> list[tuple[tuple[int, bool, float], ...]]:
    """The conditions (feature, above, threshold) on the way to every node but the root."""
    found = [so_far] if so_far else []
    for side, above in ((node.left, False), (node.right, True)):
        if side is not None:
            found += paths(side, (*so_far, (node.feature, above, node.threshold)))
    return found
