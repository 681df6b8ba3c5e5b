"""Exact nearest-neighbour search in a vantage-point tree (Yianilos, 1993), using integer distances."""

from math import isqrt
from typing import NamedTuple

import numpy as np

# Vectors with squared norms below this limit have a squared distance below 2 ** 63, which fits in int64.
MAX_SQUARED_LENGTH = 2**61 - 2**40

_NONE = -1
_OFF_FRONTIER = np.iinfo(np.int64).max
_SEARCH_ROWS = 2048


class VantageTree(NamedTuple):
    """An array-backed vantage-point tree over indexed points, rooted at node 0.

    An internal node's only member is its vantage point, and its children split the remaining points
    at the median distance. ``shells`` holds the lower and upper bounds on the distance from a
    subtree's points to its parent's vantage point, rounded down and up respectively.
    """

    points: np.ndarray
    members: np.ndarray
    children: np.ndarray
    shells: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray) -> "VantageTree":
        """Build a tree from one or more integer points. Duplicates are allowed."""
        _check_lengths(points)
        # With on the order of sqrt(n) nodes, selecting the next node is cheaper than visiting it.
        leaf_size = max(1, isqrt(len(points)) // 2)
        members, children, shells = [], [], []

        def build_subtree(point_ids: np.ndarray, parent_distances: np.ndarray) -> int:
            if not len(point_ids):
                return _NONE
            node = len(members)
            is_leaf = len(point_ids) <= leaf_size
            member_ids = point_ids if is_leaf else point_ids[-1:]
            members.append(
                np.pad(
                    member_ids, (0, leaf_size - len(member_ids)), constant_values=_NONE
                )
            )
            shells.append(
                (_floor_sqrt(parent_distances)[0], _ceil_sqrt(parent_distances)[-1])
            )
            children.append((_NONE, _NONE))
            if not is_leaf:
                distances = _squared_distances(
                    points[point_ids[:-1]], points[member_ids]
                )
                halves = np.array_split(np.argsort(distances, kind="stable"), 2)
                children[node] = [
                    build_subtree(point_ids[half], distances[half]) for half in halves
                ]
            return node

        build_subtree(np.arange(len(points)), np.zeros(len(points), np.int64))
        return cls(points, np.array(members), np.array(children), np.array(shells))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest point index and squared distance, breaking ties by lowest index."""
        _check_lengths(vectors)
        batches = np.array_split(vectors, len(vectors) // _SEARCH_ROWS + 1)
        point_ids, distances = zip(*map(self._search, batches))
        return np.concatenate(point_ids), np.concatenate(distances)

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorised best-first branch-and-bound search, with one frontier per query vector."""
        nearest = np.full(len(vectors), _NONE)
        radius = np.full(len(vectors), _OFF_FRONTIER - 1)
        bounds = np.full((len(vectors), len(self.members)), _OFF_FRONTIER)
        bounds[:, 0] = 0
        rows = np.arange(len(vectors))
        while len(rows):
            nodes = bounds[rows].argmin(axis=1)
            # A node exactly at the search radius may hold an equidistant point with a lower index.
            within_radius = bounds[rows, nodes] <= radius[rows]
            rows = rows[within_radius]
            nodes = nodes[within_radius]
            for point_ids in self.members[nodes].T[::-1]:
                query_ids = rows[point_ids != _NONE]
                point_ids = point_ids[point_ids != _NONE]
                distances = _squared_distances(
                    vectors[query_ids], self.points[point_ids]
                )
                wins_tie = (distances == radius[query_ids]) & (
                    point_ids < nearest[query_ids]
                )
                is_better = (distances < radius[query_ids]) | wins_tie
                nearest[query_ids[is_better]], radius[query_ids[is_better]] = (
                    point_ids[is_better],
                    distances[is_better],
                )
            self._branch(bounds, rows, nodes, to_vantage=distances)
        return nearest, radius

    def _branch(
        self,
        bounds: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        to_vantage: np.ndarray,
    ) -> None:
        """Replace visited frontier nodes with their children, using triangle-inequality lower bounds."""
        distance_floor = _floor_sqrt(to_vantage)
        distance_ceil = _ceil_sqrt(to_vantage)
        for child in self.children[nodes].T:
            inner_radius, outer_radius = self.shells[child].T
            gap = np.maximum(
                inner_radius - distance_ceil, distance_floor - outer_radius
            ).clip(0)
            has_child = child != _NONE
            bounds[rows[has_child], child[has_child]] = np.maximum(
                gap * gap, bounds[rows, nodes]
            )[has_child]
        bounds[rows, nodes] = _OFF_FRONTIER


def _squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    differences = vectors - points
    return np.einsum("ij,ij->i", differences, differences)


def _floor_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = np.rint(np.sqrt(squares)).astype(np.int64)
    return roots - (roots * roots > squares)


def _ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = _floor_sqrt(squares)
    return roots + (roots * roots < squares)


def _check_lengths(vectors: np.ndarray) -> None:
    if (np.square(vectors, dtype=float).sum(axis=1) >= MAX_SQUARED_LENGTH).any():
        raise OverflowError(
            "A vector is too long for exact 64-bit distances; use a smaller scale."
        )
