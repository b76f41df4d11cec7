"""Executor-side NumPy routines for the isolation forest: tree building and batch leaf lookup.

This module is pickled by value with each task, so it must not import anything else from the package.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

EULER_GAMMA = 0.5772156649

_ROWS_IN_CACHE = 512


def average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return n_rows - 1.0
    length = 2 * (math.log(n_rows - 1) + EULER_GAMMA) - 2 * (n_rows - 1) / n_rows
    # Round to a multiple of 2**-32 so that sums are exact and identical rows get bit-identical scores.
    return round(length * 2**32) / 2**32


def draw_sample(
    weights: np.ndarray, rate: float, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``size`` point indices, conditional on each point having at least one candidate row.

    A row is a candidate if its exponential waiting time is below ``rate``. After a point's first
    arrival, each of its other rows is a candidate if it arrives within the remaining time.
    """
    first_arrivals = (
        -np.log1p(rng.random(len(weights)) * np.expm1(-rate * weights)) / weights
    )
    candidate_counts = 1 + rng.binomial(
        weights - 1, -np.expm1(np.minimum(first_arrivals - rate, 0))
    )
    return np.searchsorted(
        candidate_counts.cumsum(),
        rng.choice(candidate_counts.sum(), size, replace=False),
        side="right",
    )


def grow_tree(
    sample: np.ndarray, features: Sequence[str], rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield ``(node_no, depth, feature, threshold, n_rows)`` for each node. Node k has children 2k and 2k + 1."""
    max_depth = (len(sample) - 1).bit_length()
    stack = [(1, 0, sample)]
    while stack:
        node_no, depth, rows = stack.pop()
        mins, maxs = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or not len(splittable_features):
            yield node_no, depth, None, None, len(rows)
            continue
        feature_idx = splittable_features[rng.integers(len(splittable_features))]
        threshold = min(
            rng.uniform(mins[feature_idx], maxs[feature_idx]),
            math.nextafter(maxs[feature_idx], -math.inf),
        )
        yield node_no, depth, features[feature_idx], threshold, len(rows)
        left_mask = rows[:, feature_idx] <= threshold
        stack += [
            (2 * node_no, depth + 1, rows[left_mask]),
            (2 * node_no + 1, depth + 1, rows[~left_mask]),
        ]


class LeafIndex:
    """Bitmask index that finds a row's leaf in every tree at once, without tree traversal.

    Each leaf is a bounding box represented by one bit. For each feature and each interval between
    thresholds, a mask marks the leaves that span the interval. ANDing a row's masks yields one set
    bit per tree. Based on Lucchese et al., "QuickScorer", SIGIR 2015.
    """

    def __init__(
        self,
        tree_nos: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        path_lengths: np.ndarray,
    ) -> None:
        """Build the index from one entry per leaf, sorted by tree. Lower bounds are exclusive, upper bounds inclusive."""
        bit_indices = (
            np.arange(len(tree_nos)) - np.searchsorted(tree_nos, tree_nos)
        ) % 64
        word_indices = np.cumsum(bit_indices == 0) - 1
        flags = np.uint64(1) << bit_indices.astype(np.uint64)
        # A word with no set bit maps to position 64, which holds a path length of zero.
        self.lengths = np.zeros((word_indices[-1] + 1) * 65)
        self.lengths[word_indices * 65 + bit_indices] = path_lengths
        self.cuts, self.masks = [], []
        for lower, upper in zip(lower_bounds.T, upper_bounds.T):
            thresholds = np.unique(upper)
            toggles = np.zeros((len(thresholds) + 1, word_indices[-1] + 1), np.uint64)
            for bound in (lower, upper):
                np.bitwise_xor.at(
                    toggles,
                    (np.searchsorted(thresholds, bound, side="right"), word_indices),
                    flags,
                )
            self.cuts.append(thresholds)
            self.masks.append(np.bitwise_xor.accumulate(toggles))

    def total_path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return each point's path length summed over all trees."""
        intervals = [
            np.searchsorted(thresholds, values)
            for thresholds, values in zip(self.cuts, points.T)
        ]
        word_offsets = np.arange(0, len(self.lengths), 65)
        sums = np.empty(len(points))
        for start in range(0, len(points), _ROWS_IN_CACHE):
            chunk = slice(start, start + _ROWS_IN_CACHE)
            leaf_mask = self.masks[0][intervals[0][chunk]]
            for masks, interval in zip(self.masks[1:], intervals[1:]):
                leaf_mask &= masks[interval[chunk]]
            sums[chunk] = self.lengths.take(
                word_offsets + np.bitwise_count(leaf_mask - np.uint64(1))
            ).sum(axis=1)
        return sums
