"""Vantage-point trees over 64-bit fingerprints (Yianilos, SODA 1993).

Points within Hamming distance ``bound`` of a node's vantage point go to its inside subtree, and the rest
to its outside subtree. By the triangle inequality, a query at distance d from the vantage point can have
neighbours within radius r inside only if d - r <= bound, and outside only if d + r > bound.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Candidate vantage points and sample points per node. The candidate with the highest distance variance is chosen.
_CANDIDATES, _WITNESSES = 16, 256


@dataclass(frozen=True)
class VantageTree:
    """A subtree, or a leaf if it has no children. Leaves are numbered from 0, inside before outside."""

    n_leaves: int = 1
    vantage: np.uint64 | None = None
    bound: int = 0
    inside: "VantageTree | None" = None
    outside: "VantageTree | None" = None

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int) -> "VantageTree":
        """Recursively split distinct points as evenly as possible until each leaf has at most ``leaf_size``."""
        if len(points) <= leaf_size:
            return cls()
        candidates, sample = (
            points[:: len(points) // n + 1] for n in (_CANDIDATES, _WITNESSES)
        )
        vantage = candidates[
            np.bitwise_count(candidates[:, None] ^ sample).var(axis=1).argmax()
        ]
        distances = np.bitwise_count(points ^ vantage)
        cumulative_counts = np.bincount(distances).cumsum()[:-1]
        bound = int(np.abs(cumulative_counts - len(points) / 2).argmin())
        inside = cls.fit(points[distances <= bound], leaf_size)
        outside = cls.fit(points[distances > bound], leaf_size)
        return cls(inside.n_leaves + outside.n_leaves, vantage, bound, inside, outside)

    def route(
        self, points: np.ndarray, queries: np.ndarray, radius: int, leaf_offset: int = 0
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each reached leaf's id, the ``points`` assigned to it, and the queries that must search it.

        Any two points within ``radius`` either share a leaf, or the one inside their split boundary
        becomes a query on the other's leaf. ``queries`` are routed to every leaf that may hold a neighbour.
        """
        if not len(points) and not len(queries):
            return
        if self.vantage is None:
            yield leaf_offset, points, queries
            return
        point_dists = np.bitwise_count(points ^ self.vantage)
        query_dists = np.bitwise_count(queries ^ self.vantage)
        is_inside = point_dists <= self.bound
        boundary_points = points[is_inside & (point_dists + radius > self.bound)]
        outside_queries = np.concatenate(
            [queries[query_dists + radius > self.bound], boundary_points]
        )
        yield from self.inside.route(
            points[is_inside],
            queries[query_dists <= self.bound + radius],
            radius,
            leaf_offset,
        )
        yield from self.outside.route(
            points[~is_inside],
            outside_queries,
            radius,
            leaf_offset + self.inside.n_leaves,
        )
