"""Cover trees (Beygelzimer et al., 2006) and dual-tree maximum inner product search.

For a query node with centre q and covering radius r, and a data node with centre c and radius s,
q.c + r|c| + s|q| + rs is an upper bound on the score of any pair of their points (Curtin and Ram,
2014). The node pair is pruned when this bound is below the lowest k-th score in the query node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
# The target covering radius of a child is its parent's radius divided by this base.
_BASE = 1.3
_LEAF_POINTS = 32
# Cap fan-out and depth so tree overhead does not outweigh pruning on nearly equidistant points.
_MAX_CHILDREN = 32
_MAX_DEPTH = 32
_FIRST_BATCH_POINTS = 128
_MAX_BATCH_POINTS = 2_048
_SCORE_BATCH_SIZE = 1 << 19
_ROUNDING_SLACK = 1e-9


@dataclass(frozen=True)
class CoverTree:
    """Stores points in tree order, plus each node's point range, child range, centre and radius."""

    ids: np.ndarray
    points: np.ndarray
    members: np.ndarray
    children: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
        """Build a tree. Each node's centre is one of its points, shared with its first child."""
        points = vectors.astype(float)
        order = np.arange(len(ids))
        nodes = [(0, len(ids), 0, 0)]
        children = []
        radii = []
        for start, end, centre, depth in nodes:
            point_indices = order[start:end].copy()
            offsets = points[point_indices] - points[centre]
            sq_dists = np.einsum("ij,ij->i", offsets, offsets)
            radii.append(np.sqrt(sq_dists.max()))
            first_child = len(nodes)
            if (
                len(point_indices) > _LEAF_POINTS
                and radii[-1] > 0
                and depth < _MAX_DEPTH
            ):
                new_centres, assignments = _select_centres(offsets, sq_dists)
                order[start:end] = point_indices[np.argsort(assignments, kind="stable")]
                boundaries = start + np.cumsum([0, *np.bincount(assignments)])
                for i, child_centre in enumerate([centre, *point_indices[new_centres]]):
                    nodes.append(
                        (boundaries[i], boundaries[i + 1], child_centre, depth + 1)
                    )
            children.append((first_child, len(nodes)))
        node_table = np.array(nodes)
        fields = (
            node_table[:, :2],
            np.array(children),
            points[node_table[:, 2]],
            np.array(radii),
        )
        return cls(ids[order], vectors[order], *fields)

    def sizes(self, nodes: np.ndarray) -> np.ndarray:
        return self.members[nodes, 1] - self.members[nodes, 0]

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.children[nodes, 0] == self.children[nodes, 1]


class DualTreeSearch:
    """Computes the top-k `scores` and their `ids` for each query, in query tree order.

    Ties are broken by lowest id, self-matches are excluded, and empty slots hold `NO_SCORE`.
    Scores are computed in the points' dtype. `n_scored` counts the pairs that were not pruned.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        self.queries, self.data, self.k = queries, data, k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.n_scored = 0
        self._descend(np.array([0]), np.array([0]))

    def _descend(self, query_nodes: np.ndarray, frontier: np.ndarray) -> None:
        """Search sibling query nodes against the data nodes left in their parent's frontier."""
        is_leaf = self.queries.is_leaf(query_nodes)
        for node in query_nodes[~is_leaf, None]:
            remaining = self._advance(
                node, frontier, _FIRST_BATCH_POINTS, self.queries.radii[node]
            )
            self._descend(_expand_ranges(self.queries.children[node]), remaining)
        n_points = _FIRST_BATCH_POINTS
        while is_leaf.any() and len(frontier):
            frontier = self._advance(query_nodes[is_leaf], frontier, n_points, 0.0)
            n_points = min(2 * n_points, _MAX_BATCH_POINTS)

    def _advance(
        self,
        query_nodes: np.ndarray,
        frontier: np.ndarray,
        n_points: int,
        max_radius: float,
    ) -> np.ndarray:
        """Score the data nodes with the highest upper bounds and return the remaining frontier.

        The frontier is pruned first, and nodes with a radius above `max_radius` are expanded.
        """
        thresholds = [
            self.scores[start:end, -1].min()
            for start, end in self.queries.members[query_nodes]
        ]
        while True:
            bounds = self._bounds(query_nodes, frontier)
            is_candidate = bounds >= np.array(thresholds)[:, None]
            is_active = is_candidate.any(axis=0)
            should_expand = (
                is_active
                & ~self.data.is_leaf(frontier)
                & (self.data.radii[frontier] > max_radius)
            )
            if not should_expand.any():
                break
            child_nodes = _expand_ranges(self.data.children[frontier[should_expand]])
            frontier = np.concatenate(
                [frontier[is_active & ~should_expand], child_nodes]
            )
        ranked = np.flatnonzero(is_active)[
            np.argsort(-bounds[:, is_active].max(axis=0))
        ]
        n_within_limit = np.searchsorted(
            self.data.sizes(frontier[ranked]).cumsum(), n_points, "right"
        )
        # A leaf of duplicate points can exceed any batch size and cannot be expanded.
        n_selected = max(n_within_limit, self.data.is_leaf(frontier[ranked[:1]]).sum())
        query_idx = _expand_ranges(
            self.queries.members[
                query_nodes[is_candidate[:, ranked[:n_selected]].any(axis=1)]
            ]
        )
        data_idx = _expand_ranges(self.data.members[frontier[ranked[:n_selected]]])
        batch_size = max(1, _SCORE_BATCH_SIZE // max(1, len(data_idx)))
        for start in range(0, len(query_idx), batch_size):
            self._score(query_idx[start : start + batch_size], data_idx)
        return frontier[ranked[n_selected:]]

    def _bounds(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        query_centres = self.queries.centres[query_nodes]
        data_centres = self.data.centres[data_nodes]
        query_norms = np.linalg.norm(query_centres, axis=1)
        data_norms = np.linalg.norm(data_centres, axis=1)
        query_radii = self.queries.radii[query_nodes]
        data_radii = self.data.radii[data_nodes]
        norm_bounds = np.outer(query_norms + query_radii, data_norms + data_radii)
        return (
            query_centres @ data_centres.T
            + norm_bounds * (1 + _ROUNDING_SLACK)
            - np.outer(query_norms, data_norms)
        )

    def _score(self, query_idx: np.ndarray, data_idx: np.ndarray) -> None:
        self.n_scored += len(query_idx) * len(data_idx)
        new_scores = (
            self.queries.points[query_idx] @ self.data.points[data_idx].T
        ).astype(np.int64)
        new_ids = np.broadcast_to(self.data.ids[data_idx], new_scores.shape)
        new_scores[new_ids == self.queries.ids[query_idx, None]] = NO_SCORE
        scores = np.hstack([self.scores[query_idx], new_scores])
        ids = np.hstack([self.ids[query_idx], new_ids])
        is_candidate = scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        row_idx = np.nonzero(is_candidate)[0]
        scores = scores[is_candidate]
        ids = ids[is_candidate]
        positions = np.searchsorted(row_idx, np.arange(len(query_idx)))[
            :, None
        ] + np.arange(self.k)
        top_k_idx = np.lexsort((ids, ~scores, row_idx))[positions]
        self.scores[query_idx], self.ids[query_idx] = scores[top_k_idx], ids[top_k_idx]


def _select_centres(
    offsets: np.ndarray, sq_dists: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Select centres by farthest-first traversal until all points are covered at the next scale.

    Returns the new centres and each point's nearest-centre index, where 0 is the parent's centre.
    """
    new_centres = []
    assignments = np.zeros(len(offsets), np.int64)
    min_sq_dists = sq_dists.copy()
    sq_radius = sq_dists.max() / _BASE**2
    while (
        len(new_centres) + 1 < _MAX_CHILDREN
        and min_sq_dists[farthest := min_sq_dists.argmax()] > sq_radius
    ):
        new_centres.append(farthest)
        new_sq_dists = sq_dists - 2 * (offsets @ offsets[farthest]) + sq_dists[farthest]
        assignments[new_sq_dists < min_sq_dists] = len(new_centres)
        np.minimum(min_sq_dists, new_sq_dists, out=min_sq_dists)
    return new_centres, assignments


def _expand_ranges(ranges: np.ndarray) -> np.ndarray:
    """Expand half-open ranges into a flat array of indices."""
    sizes = ranges[:, 1] - ranges[:, 0]
    return np.repeat(ranges[:, 1] - sizes.cumsum(), sizes) + np.arange(sizes.sum())
