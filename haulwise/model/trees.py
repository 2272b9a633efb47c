"""Growing and reading one decision tree on rows whose features are bin numbers."""

from __future__ import annotations

import numpy as np

BINS = 256
# One node: the row goes to ``left`` where its bin is at most ``bin``, else to ``left + 1``.
# A leaf has left -1; ``share`` is the weighted share of label 1.
NODE = np.dtype([("left", "<i4"), ("share", "<f4"), ("feature", "u1"), ("bin", "u1")])
_ONE = 2.0**26  # draws of both labels are added up in one number; one of label 1 counts this much


def impurity(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Gini impurity times weight, for the weights of both labels."""
    return 2 * zeros * ones / np.maximum(zeros + ones, np.finfo(float).tiny)


def bootstrap_counts(row_hash: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is drawn for a tree: Poisson with mean 1, the same in every run."""
    z = row_hash.astype(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    uniform = (z ^ (z >> np.uint64(31))) / 2.0**64
    below = np.exp(-1) * np.cumsum(1 / np.cumprod([1.0, *range(1, 12)]))
    return np.searchsorted(below, uniform, side="right").astype(np.uint8)


def split_of_counts(counts: np.ndarray, order: np.ndarray, subset: int) -> tuple[int, int, float]:
    """Feature, bin and impurity left by the best split, from weights per (feature, bin, label).

    Features are tried in the given order: ``subset`` of them, and more while none can split.
    The feature is -1 where no split is possible.
    """
    left = counts.cumsum(axis=1)[:, :-1]
    right = counts.sum(axis=1, keepdims=True) - left
    loss = impurity(left[..., 0], left[..., 1]) + impurity(right[..., 0], right[..., 1])
    filled = counts.sum(axis=2) > 0
    within = np.logical_or.accumulate(filled, axis=1)[:, :-1] & np.logical_or.accumulate(filled[:, ::-1], axis=1)[:, -2::-1]
    loss[~within] = np.inf
    for tried in (order[:subset], *order[subset:, None]):
        feature = tried[loss[tried].min(axis=1).argmin()]
        if np.isfinite(loss[feature].min()):
            return int(feature), int(loss[feature].argmin()), float(loss[feature].min())
    return -1, 0, 0.0


def _split_counts(draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draws of label 0 and of label 1, from sums in which each of the latter counts ``_ONE``."""
    ones = np.floor(draws / _ONE)
    return draws - ones * _ONE, ones


def _filled_cells(cell: np.ndarray, draws: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells that hold rows, in order, and the draws in each."""
    if n_cells <= 8 * len(cell):
        sums = np.bincount(cell, draws, n_cells)
        filled = np.flatnonzero(sums > 0)
        return filled, sums.take(filled)
    # few rows in many cells: memory follows the rows
    order = cell.argsort()
    cell = cell.take(order)
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    return cell.take(starts), np.add.reduceat(draws.take(order), starts)


def grow(
    rows: np.ndarray, weights: np.ndarray, max_depth: int, subset: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of a tree and the impurity that each feature removed.

    ``rows`` holds bytes: a bin per feature, the number of draws and the label; there may
    be up to 67 million draws.  All nodes of a level are split together: draws are summed
    in a cell per node and bin, and running sums over a node's cells give the weights on
    the left of every possible split.
    """
    # take() on flat positions is several times faster than indexing rows and columns
    n_features = rows.shape[1] - 2
    x, n_bins = rows[:, :-2].ravel(), rows[:, :-2].max(axis=0).astype(np.int64) + 1
    draws, at = rows[:, -2] * np.where(rows[:, -1], _ONE, 1.0), np.arange(len(rows)) * n_features
    node, size, n_nodes = np.zeros(len(rows), np.int64), 1, 1
    levels, removed = [], np.zeros(n_features)
    for depth in range(max_depth + 1):
        drawn = np.bincount(node, draws, size)
        zeros, ones = _split_counts(drawn)
        total = zeros * weights[0], ones * weights[1]
        level = np.zeros(size, NODE)
        level["left"], level["share"] = -1, total[1] / (total[0] + total[1])
        levels.append(level)
        loss = np.full(size, np.inf)
        mixed = (zeros > 0) & (ones > 0) & (depth < max_depth)
        inner = np.flatnonzero(mixed.take(node))
        node, at, draws = node.take(inner), at.take(inner), draws.take(inner)
        order = rng.random((size, n_features)).argsort(axis=1)
        for k in range(n_features):
            if k == 0:
                nodes, its = np.flatnonzero(mixed), (node, at, draws)
            elif k >= subset:
                tried = mixed & np.isinf(loss)
                inner = np.flatnonzero(tried.take(node))
                nodes, its = np.flatnonzero(tried), (node.take(inner), at.take(inner), draws.take(inner))
            if not len(nodes):
                break
            feature, first = order[:, k], np.zeros(size, np.int64)
            n_cells = n_bins[feature[nodes]]
            first[nodes] = n_cells.cumsum() - n_cells
            cell = first.take(its[0]) + x.take(its[1] + feature.take(its[0]))
            cell, here = _filled_cells(cell, its[2], int(n_cells.sum()))
            starts = np.searchsorted(cell, first[nodes])
            n = np.diff(starts, append=len(cell))
            before = drawn[nodes].cumsum() - drawn[nodes]
            left = [c * w for c, w in zip(_split_counts(here.cumsum() - before.repeat(n)), weights)]
            right = [(t[nodes].repeat(n) - c).clip(0) for t, c in zip(total, left)]
            found = impurity(*left) + impurity(*right)
            found[starts + n - 1] = np.inf  # nothing is on the right of a node's last bin
            least = np.minimum.reduceat(found, starts)
            equal = np.flatnonzero(found == least.repeat(n))
            best = cell[equal[np.searchsorted(equal, starts)]] - first[nodes]
            better = least < loss[nodes]
            chosen = nodes[better]
            loss[chosen] = least[better]
            level["feature"][chosen] = feature[chosen]
            level["bin"][chosen] = best[better]
        split = np.isfinite(loss)
        if not split.any():
            break
        removed += np.bincount(level["feature"][split], (impurity(*total) - loss)[split], n_features)
        first = 2 * (np.cumsum(split) - 1)
        level["left"][split] = n_nodes + first[split]
        if (mixed > split).any():
            inner = np.flatnonzero(split.take(node))
            node, at, draws = node.take(inner), at.take(inner), draws.take(inner)
        bins = x.take(at + level["feature"].astype(np.int64).take(node))
        node = first.take(node) + (bins > level["bin"].take(node))
        size = 2 * int(split.sum())
        n_nodes += size
    return np.concatenate(levels), removed


def leaf_shares(nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The share of label 1 in the leaf that each row of bins falls into."""
    x, n_features = np.ascontiguousarray(x), x.shape[1]
    at, inner = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(inner := inner[nodes["left"][at[inner]] >= 0]):
        node = nodes[at[inner]]
        at[inner] = node["left"] + (x.take(inner * n_features + node["feature"]) > node["bin"])
    return nodes["share"][at]
