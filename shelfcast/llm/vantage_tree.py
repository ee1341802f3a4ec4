"""Vantage-point trees (Yianilos, 1993) for similarity self-joins over 64-bit fingerprints.

Each node partitions its points by Hamming distance to a vantage point. By the triangle inequality,
two points within `reach` of each other differ by at most `reach` in that distance. Extending the
inner branch by `reach` past the boundary therefore puts both points of every close pair in a common
branch, so all cross-branch pairs can be pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEAF_POINTS = 192
_VANTAGE_TRIES = 4
# A split with more than this fraction of the points in one branch does not justify its overlap.
_MAX_BRANCH_SHARE = 0.7
_COMPARISON_BATCH_SIZE = 1 << 20


def _bit_counts(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


@dataclass(frozen=True)
class HammingMetric:
    """Hamming distance over the bits in `mask`, with search radius `reach`."""

    mask: int
    reach: int

    @classmethod
    def halves(cls, max_distance: int) -> list[HammingMetric]:
        """Return a metric per 32-bit half; every close pair is within `reach` under at least one.

        In one of the halves, a close pair differs by at most half of `max_distance` bits. With the
        smaller radius, overlap grows as n^0.25, versus n^0.5 for a single tree over all bits.
        """
        low_mask = (1 << 32) - 1
        return [cls(mask, max_distance // 2) for mask in (low_mask, ~low_mask)]

    def distances(self, points: np.ndarray, vantage: np.ndarray | int) -> np.ndarray:
        return _bit_counts((points ^ vantage) & self.mask)

    def sides(
        self, points: np.ndarray, vantage, boundary
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer branches. A point may be in both."""
        distances = self.distances(points, vantage)
        return distances <= boundary + self.reach, distances > boundary

    def split(
        self, points: np.ndarray, rng: np.random.Generator
    ) -> tuple[int, int] | None:
        """Return a sampled vantage point and its most balanced boundary; None for a tight cluster."""
        for vantage in points[rng.integers(len(points), size=_VANTAGE_TRIES)]:
            counts = np.bincount(
                self.distances(points, vantage), minlength=65 + self.reach
            )
            cumulative = counts.cumsum()
            max_branch_sizes = np.maximum(
                cumulative[self.reach :], len(points) - cumulative[:65]
            )
            if max_branch_sizes.min() <= _MAX_BRANCH_SHARE * len(points):
                return int(vantage), int(max_branch_sizes.argmin())
        return None


@dataclass(frozen=True)
class ShardTree:
    """The top levels of a vantage-point tree, with one shard per leaf.

    `inner` is the index of each node's inner child, or -1 at a leaf. The outer child is inner + 1.
    """

    metric: HammingMetric
    vantage: np.ndarray
    boundary: np.ndarray
    inner: np.ndarray

    @classmethod
    def fit(
        cls, metric: HammingMetric, sample: np.ndarray, leaf_points: int
    ) -> ShardTree:
        rng = np.random.default_rng(0)
        node_points = [sample]
        nodes = []
        for points in node_points:
            split = metric.split(points, rng) if len(points) > leaf_points else None
            nodes.append((*split, len(node_points)) if split else (0, 0, -1))
            if split:
                node_points.extend(
                    points[mask] for mask in metric.sides(points, *split)
                )
            node_points[len(nodes) - 1] = None
        return cls(metric, *np.array(nodes, np.int64).T)

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield leaf indices and the points routed to them, one tree level at a time."""
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            inner_child = self.inner[nodes]
            yield nodes[inner_child < 0], points[inner_child < 0]
            branch_masks = self.metric.sides(
                points, self.vantage[nodes], self.boundary[nodes]
            )
            inner_mask, outer_mask = (
                mask & (inner_child >= 0) for mask in branch_masks
            )
            nodes = np.concatenate(
                [inner_child[inner_mask], inner_child[outer_mask] + 1]
            )
            points = np.concatenate([points[inner_mask], points[outer_mask]])


def find_close_pairs(
    points: np.ndarray, metric: HammingMetric, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs i < j with a full Hamming distance <= `max_distance`.

    Every such pair that is also within the metric's `reach` is yielded at least once.
    """
    rng = np.random.default_rng(0)
    pending = [np.arange(len(points))]
    while pending:
        indices = pending.pop()
        node_points = points[indices]
        if len(node_points) > _LEAF_POINTS and (
            split := metric.split(node_points, rng)
        ):
            pending.extend(indices[mask] for mask in metric.sides(node_points, *split))
            continue
        batch_rows = max(1, _COMPARISON_BATCH_SIZE // max(1, len(node_points)))
        for start in range(0, len(node_points), batch_rows):
            is_close = (
                _bit_counts(
                    node_points[start : start + batch_rows, None] ^ node_points[start:]
                )
                <= max_distance
            )
            rows, columns = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            if (upper_triangle := rows < columns).any():
                yield indices[start + rows[upper_triangle]], indices[
                    start + columns[upper_triangle]
                ]


def spanning_pairs(
    n_points: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Use union-find to pair each connected component's lowest index with its other members."""
    parent = np.arange(n_points)

    def find_roots(indices: np.ndarray) -> np.ndarray:
        current = parent[indices]
        while ((ancestors := parent[current]) != current).any():
            parent[current] = parent[ancestors]
            parent[indices] = current = parent[current]
        return current

    for low, high in pairs:
        while len(low):
            low, high = np.sort([find_roots(low), find_roots(high)], axis=0)
            low, high = low[low != high], high[low != high]
            np.minimum.at(parent, high, low)
    indices = np.arange(n_points)
    roots = find_roots(indices)
    return roots[roots != indices], indices[roots != indices]
