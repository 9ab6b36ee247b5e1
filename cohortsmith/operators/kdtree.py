"""A balanced, array-backed k-d tree with vectorized batch queries.

The nearest-record search uses it twice: to partition space into regions that serve as shuffle keys,
and to search one region within a task. Point sets are arrays of shape ``(n_dims, n_points)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAF_POINTS = 16
_QUERY_BATCH = 2048
_PAIR_BATCH_SIZE = 2**14
_SHEAR = 1e-7


class SearchTolerance(NamedTuple):
    """Error bounds for approximate nearest-neighbour search.

    A result may exceed the true nearest distance ``d`` by ``min(share * d + constant, most)``.
    If ``d`` exceeds ``horizon``, any point may be returned.
    """

    share: float = 0.0
    constant: float = 0.0
    most: float = 0.0
    horizon: float = np.inf

    def reach(self, sq_distances: np.ndarray) -> np.ndarray:
        """Return the squared search radii, given the best squared distances found so far."""
        if self.most:
            distances = np.sqrt(sq_distances)
            radii = np.maximum(
                (distances - self.constant) / (1 + self.share), distances - self.most
            )
            sq_distances = radii * np.abs(radii)
        return np.minimum(sq_distances, np.square(self.horizon))


EXACT_SEARCH = SearchTolerance()
APPROX_SEARCH = SearchTolerance(0.1, 0.005, 0.1)


class Splits(NamedTuple):
    """The axis and threshold of each internal node. Node ``i`` has children ``2i``, ``2i + 1``."""

    axes: np.ndarray
    thresholds: np.ndarray

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        sheared = _shear_points(points)
        point_ids = np.arange(points.shape[1])
        num_leaves = len(self.axes)
        node_ids = np.ones_like(point_ids)
        for _ in range(num_leaves.bit_length() - 1):
            node_ids = 2 * node_ids + (
                sheared[self.axes[node_ids], point_ids] >= self.thresholds[node_ids]
            )
        return node_ids - num_leaves


class BoundingBoxes(NamedTuple):
    """The bounding box of each node, indexed like :class:`Splits`."""

    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def above(cls, lows: np.ndarray, highs: np.ndarray) -> BoundingBoxes:
        """Build all boxes bottom-up from the leaf boxes. Empty leaves have bounds (inf, -inf)."""
        level_size = lows.shape[1]
        lows, highs = np.tile(lows, 2), np.tile(highs, 2)
        while level_size := level_size // 2:
            left = slice(2 * level_size, 4 * level_size, 2)
            right = slice(2 * level_size + 1, 4 * level_size, 2)
            lows[:, level_size : 2 * level_size] = np.minimum(
                lows[:, left], lows[:, right]
            )
            highs[:, level_size : 2 * level_size] = np.maximum(
                highs[:, left], highs[:, right]
            )
        return cls(lows, highs)

    def within_reach(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, leaf) pairs within the squared radii, ordered by query.

        A leaf is a candidate if it may contain the query's nearest neighbour.
        """
        return tuple(
            map(np.concatenate, zip(*self.portions_within_reach(queries, sq_radii)))
        )

    def portions_within_reach(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs in bounded-size batches, as a distant query may match most leaves.

        The radii shrink during descent, since no point in a box is beyond its farthest corner.
        """
        num_leaves = self.lows.shape[1] // 2
        sq_radii = sq_radii.copy()
        query_ids = np.flatnonzero(sq_radii >= 0)
        stack = [(1, query_ids, np.ones_like(query_ids))]
        while stack:
            level_size, query_ids, node_ids = stack.pop()
            if len(query_ids) > _PAIR_BATCH_SIZE:
                mid = len(query_ids) // 2
                stack += [
                    (level_size, query_ids[mid:], node_ids[mid:]),
                    (level_size, query_ids[:mid], node_ids[:mid]),
                ]
            elif level_size == num_leaves:
                yield query_ids, node_ids - num_leaves
            else:
                query_ids = query_ids.repeat(2)
                node_ids = (2 * node_ids).repeat(2)
                node_ids[1::2] += 1
                points = queries.take(query_ids, 1)
                low_gaps = self.lows.take(node_ids, 1) - points
                high_gaps = points - self.highs.take(node_ids, 1)
                np.minimum.at(
                    sq_radii, query_ids, _squared_norms(np.minimum(low_gaps, high_gaps))
                )
                in_range = np.flatnonzero(
                    _squared_norms(np.maximum(low_gaps, high_gaps).clip(0))
                    <= sq_radii[query_ids]
                )
                stack.append((2 * level_size, query_ids[in_range], node_ids[in_range]))


def partition_points(points: np.ndarray, depth: int) -> tuple[Splits, np.ndarray]:
    """Split the points at the median of their widest axis, recursively to ``depth`` levels.

    Returns the splits and each leaf's point indexes. Points are repeated as needed so that all
    leaves have the same size.
    """
    num_leaves = 2**depth
    sheared = _shear_points(points)
    num_points = points.shape[1]
    members = np.resize(
        np.arange(num_points), -(-num_points // num_leaves) * num_leaves
    )
    splits = Splits(np.zeros(num_leaves, np.int64), np.zeros(num_leaves))
    for level_size in (2**level for level in range(depth)):
        members = members.reshape(level_size, -1)
        nodes = np.arange(level_size)
        coords = sheared.take(members, 1)
        axes = np.ptp(coords, axis=2).argmax(0)
        mid = members.shape[1] // 2
        members = np.take_along_axis(
            members, coords[axes, nodes].argpartition(mid, 1), 1
        )
        splits.axes[level_size : 2 * level_size] = axes
        splits.thresholds[level_size : 2 * level_size] = sheared[axes, members[:, mid]]
    return splits, members.reshape(num_leaves, -1)


class KdTree:
    """A nearest-neighbour index over a set of points."""

    def __init__(self, points: np.ndarray) -> None:
        depth = (points.shape[1] // _LEAF_POINTS).bit_length()
        self.splits, self.members = partition_points(points, depth)
        self.leaves = points.take(self.members, 1)
        self.boxes = BoundingBoxes.above(self.leaves.min(2), self.leaves.max(2))

    def nearest(
        self,
        queries: np.ndarray,
        tolerance: SearchTolerance = EXACT_SEARCH,
        known: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distance and index of each query's nearest neighbour, within ``tolerance``.

        ``known`` is an upper bound on each query's search radius; NaN means unbounded. If no point
        lies within that bound, an arbitrary point is returned.
        """
        query_leaves = self.splits.leaf_of(queries)
        sq_bounds = np.broadcast_to(np.square(known) * (1 + 1e-12), query_leaves.shape)
        distances = np.empty(len(query_leaves))
        indexes = np.empty_like(query_leaves)
        order = np.argsort(query_leaves)
        for start in range(0, len(query_leaves), _QUERY_BATCH):
            batch_ids = order[start : start + _QUERY_BATCH]
            batch = queries.take(batch_ids, 1)
            min_sq_distances, indexes[batch_ids] = self._scan(
                batch, query_leaves[batch_ids]
            )
            sq_radii = np.fmin(tolerance.reach(min_sq_distances), sq_bounds[batch_ids])
            for query_ids, leaf_ids in self.boxes.portions_within_reach(
                batch, sq_radii
            ):
                unvisited = leaf_ids != query_leaves[batch_ids][query_ids]
                query_ids, (sq_distances, point_ids) = query_ids[unvisited], self._scan(
                    batch[:, query_ids[unvisited]], leaf_ids[unvisited]
                )
                np.minimum.at(min_sq_distances, query_ids, sq_distances)
                is_nearest = sq_distances == min_sq_distances[query_ids]
                indexes[batch_ids[query_ids[is_nearest]]] = point_ids[is_nearest]
            distances[batch_ids] = np.sqrt(min_sq_distances)
        return distances, indexes

    def _scan(
        self, queries: np.ndarray, leaf_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sq_distances = _squared_norms(
            self.leaves.take(leaf_ids, 1) - queries[:, :, None]
        )
        nearest_positions = sq_distances.argmin(1)
        return (
            sq_distances[np.arange(len(leaf_ids)), nearest_positions],
            self.members[leaf_ids, nearest_positions],
        )


def _squared_norms(offsets: np.ndarray) -> np.ndarray:
    """Return squared norms, summed in a fixed order so bounds hold exactly in floating point."""
    return sum(np.square(offsets, out=offsets))


def _shear_points(points: np.ndarray) -> np.ndarray:
    """Apply a small shear to break ties, so points that share a coordinate can still be split."""
    return points + sum(
        _SHEAR * axis**0.5 * row for axis, row in enumerate(points, start=2)
    )
