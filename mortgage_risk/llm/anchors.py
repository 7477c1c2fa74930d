"""Ball tree with middle-out construction, where each node caches the count and sum of its points.

Based on Moore, "The Anchors Hierarchy: Using the Triangle Inequality to Survive High Dimensional
Data" (2000). Construction and search are both vectorized over one tree level at a time.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np

from mortgage_risk.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

LEAF_SIZE = 16
# Centres and radii have rounding error, so centroids are pruned only beyond this relative margin.
_TOLERANCE = 1e-6


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norms along the last axis. Exact for integer input."""
    return np.einsum("...i,...i->...", vectors, vectors)


def _segment_argmin(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the flat index of the first minimum in each segment of a ragged array."""
    minima = np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))
    indices = np.flatnonzero(values == minima)
    return indices[indices.searchsorted(offsets[:-1])]


def _assign_anchors(
    points: np.ndarray, group_sizes: np.ndarray, num_anchors: int
) -> np.ndarray:
    """Split each group of distinct points among ``num_anchors`` anchors with globally unique ids.

    The point farthest from its anchor becomes the next anchor. By the triangle inequality, a point
    can only be reassigned if its distance to its anchor exceeds half the distance between the two
    anchors, so the distance computation is skipped for all other points.
    """
    group_ids = parent_indices(group_sizes)
    offsets = lengths_to_offsets(group_sizes)
    pivots = np.repeat(points[offsets[:-1], None], num_anchors, axis=1)
    anchor_ids = group_ids * num_anchors
    sq_dists = squared_norms(points - pivots[group_ids, 0])
    for new_anchor in range(1, num_anchors):
        pivots[:, new_anchor] = pivot = points[_segment_argmin(-sq_dists, offsets)]
        thresholds = squared_norms(pivots - pivot[:, None]).ravel() // 4
        candidates = np.flatnonzero(sq_dists > thresholds[anchor_ids])
        new_sq_dists = squared_norms(
            points.take(candidates, 0) - pivot.take(group_ids[candidates], 0)
        )
        is_closer = new_sq_dists < sq_dists[candidates]
        reassigned = candidates[is_closer]
        anchor_ids[reassigned], sq_dists[reassigned] = (
            group_ids[reassigned] * num_anchors + new_anchor,
            new_sq_dists[is_closer],
        )
    return anchor_ids


class CentroidAssignment(NamedTuple):
    """Centroid ids for nodes assigned as a whole (``balls``) and for the remaining ``points``."""

    balls: np.ndarray
    ball_entries: np.ndarray
    points: np.ndarray
    point_entries: np.ndarray


@dataclass
class BallTree:
    """Ball tree over distinct integer points, each with a weight and a leaf id.

    Node 0 is the root. Each node is a ball centred on the mean of its points and has two
    ``children``, which are both 0 for a leaf.
    """

    points: np.ndarray
    weights: np.ndarray
    leaves: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> tuple[BallTree, np.ndarray]:
        """Build a tree from at least one point.

        Returns the tree and the index of each input point among the deduplicated points.
        """
        order = np.lexsort(points.T)
        is_new = np.concatenate([[True], np.diff(points[order], axis=0).any(axis=1)])
        inverse_indices = np.empty_like(order)
        inverse_indices[order] = np.cumsum(is_new) - 1
        unique_points = points[order[is_new]]
        num_points, num_dims = unique_points.shape
        tree = cls(
            points=unique_points,
            weights=np.bincount(inverse_indices),
            leaves=np.zeros(num_points, np.int64),
            counts=np.zeros(2 * num_points, np.int64),
            sums=np.zeros((2 * num_points, num_dims), np.int64),
            radii=np.zeros(2 * num_points),
            children=np.zeros((2 * num_points, 2), np.int64),
        )
        num_nodes = tree._grow(leaf_size)
        for name in ("counts", "sums", "radii", "children"):
            setattr(tree, name, getattr(tree, name)[:num_nodes])
        return tree, inverse_indices

    def _centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.sums.take(nodes, 0) / self.counts[nodes][..., None]

    def _grow(self, leaf_size: int) -> int:
        """Split oversized leaves into about sqrt(size) anchors, then merge those bottom-up."""
        self._enclose(np.arange(len(self.points)))
        num_nodes = 1
        while (should_split := (sizes := np.bincount(self.leaves)) > leaf_size).any():
            num_anchors = max(isqrt(int(sizes[should_split].mean())), 2)
            should_split &= sizes >= num_anchors
            point_ids = self._points_of(should_split)
            self.leaves[point_ids] = num_nodes + _assign_anchors(
                self.points[point_ids], sizes[should_split], num_anchors
            )
            self._enclose(point_ids)
            num_nodes = self._join(np.flatnonzero(should_split), num_anchors, num_nodes)
        return num_nodes

    def _points_of(self, leaf_mask: np.ndarray) -> np.ndarray:
        """Return the indices of the points in the selected leaves, grouped by leaf."""
        point_ids = np.flatnonzero(leaf_mask[self.leaves])
        return point_ids[np.argsort(self.leaves[point_ids], kind="stable")]

    def _enclose(self, point_ids: np.ndarray) -> None:
        """Compute the count, sum and radius of the new leaves that contain the given points."""
        leaves = self.leaves[point_ids]
        weights = self.weights[point_ids]
        points = self.points[point_ids]
        np.add.at(self.counts, leaves, weights)
        for sums, components in zip(self.sums.T, points.T):
            np.add.at(sums, leaves, weights * components)
        np.maximum.at(
            self.radii, leaves, np.sqrt(squared_norms(points - self._centres(leaves)))
        )

    def _join(self, parents: np.ndarray, num_anchors: int, num_nodes: int) -> int:
        """Under each parent, merge the pair with the smallest bounding ball until two remain."""
        group_ids = np.arange(len(parents))
        nodes = num_nodes + np.arange(len(parents) * num_anchors).reshape(
            -1, num_anchors
        )
        num_nodes += nodes.size
        centres = self._centres(nodes)
        radii = self.radii[nodes]

        def compute_merge_costs(slot: np.ndarray | int) -> np.ndarray:
            centre_dists = np.sqrt(
                squared_norms(centres - centres[group_ids, slot][:, None])
            )
            centre_dists[group_ids, slot] = np.inf
            return centre_dists + radii + radii[group_ids, slot][:, None]

        costs = np.stack(
            [compute_merge_costs(slot) for slot in range(num_anchors)], axis=1
        )
        for remaining in range(num_anchors, 1, -1):
            left, right = np.divmod(
                costs.reshape(len(parents), -1).argmin(axis=1), num_anchors
            )
            pair = np.stack([nodes[group_ids, left], nodes[group_ids, right]], axis=1)
            if remaining == 2:
                self.children[parents] = pair
                break
            merged = num_nodes + group_ids
            num_nodes = num_nodes + len(parents)
            self.children[merged] = pair
            self.counts[merged] = self.counts[pair].sum(axis=1)
            self.sums[merged] = self.sums[pair].sum(axis=1)
            centre = self._centres(merged)
            radius_bounds = (
                np.sqrt(squared_norms(self._centres(pair) - centre[:, None]))
                + self.radii[pair]
            )
            self.radii[merged] = radii[group_ids, left] = radius_bounds.max(axis=1)
            (
                nodes[group_ids, left],
                centres[group_ids, left],
                radii[group_ids, right],
            ) = (merged, centre, np.inf)
            costs[group_ids, left] = costs[group_ids, :, left] = compute_merge_costs(
                left
            )
            costs[group_ids, right] = costs[group_ids, :, right] = np.inf
        return num_nodes

    def _contenders(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate centroids that may be nearest to a point in their node.

        Candidates must be grouped by node. A candidate is pruned if the node's ball lies entirely
        beyond the bisecting hyperplane between it and the candidate nearest to the ball's centre.
        """
        offsets = run_offsets(nodes)
        centres = self._centres(nodes[offsets[:-1]]).repeat(np.diff(offsets), 0)
        sq_dists = squared_norms(candidates - centres)
        best = np.repeat(_segment_argmin(sq_dists, offsets), np.diff(offsets))
        dists_to_best = np.sqrt(squared_norms(candidates - candidates.take(best, 0)))
        margins = 2 * self.radii[nodes] * dists_to_best
        return sq_dists <= (sq_dists[best] + margins) * (1 + _TOLERANCE) + _TOLERANCE

    def _settle(
        self, leaves: np.ndarray, candidate_ids: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each point in ``leaves`` by exact search over its leaf's remaining candidates."""
        candidate_ids = candidate_ids[np.argsort(leaves, kind="stable")]
        candidate_counts = np.bincount(leaves, minlength=len(self.counts))
        point_ids = self._points_of(candidate_counts > 0)
        leaf_ids = self.leaves[point_ids]
        centroid_ids = candidate_ids[
            concat_ranges(
                lengths_to_offsets(candidate_counts)[leaf_ids],
                candidate_counts[leaf_ids],
            )
        ]
        points = self.points.take(point_ids.repeat(candidate_counts[leaf_ids]), 0)
        sq_dists = squared_norms(points - centroids.take(centroid_ids, 0))
        return (
            point_ids,
            centroid_ids[
                _segment_argmin(
                    sq_dists, lengths_to_offsets(candidate_counts[leaf_ids])
                )
            ],
        )

    def ownership(self, centroids: np.ndarray) -> CentroidAssignment:
        """Assign every point to its nearest centroid, breaking ties by lowest index.

        Each node inherits its parent's candidates and prunes them. The search stops descending
        once a single candidate remains.
        """
        candidate_ids = np.sort(np.unique(centroids, axis=0, return_index=True)[1])
        nodes = np.zeros_like(candidate_ids)
        resolved = []
        unresolved = []
        while len(nodes):
            keep_mask = self._contenders(
                nodes, centroids.astype(float).take(candidate_ids, 0)
            )
            nodes = nodes[keep_mask]
            candidate_ids = candidate_ids[keep_mask]
            candidate_counts = np.diff(run_offsets(nodes))
            is_resolved = np.repeat(candidate_counts == 1, candidate_counts)
            is_leaf = self.children[nodes, 0] == 0
            pairs = np.stack([nodes, candidate_ids])
            resolved.append(pairs[:, is_resolved])
            unresolved.append(pairs[:, is_leaf & ~is_resolved])
            nodes, candidate_ids = pairs[:, ~is_leaf & ~is_resolved]
            nodes = self.children[nodes].T.ravel()
            candidate_ids = np.tile(candidate_ids, 2)
        return CentroidAssignment(
            *np.hstack(resolved), *self._settle(*np.hstack(unresolved), centroids)
        )

    def totals(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each centroid's point count and sum, using cached totals for whole nodes."""
        nodes, node_labels, point_ids, point_labels = self.ownership(centroids)
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros_like(centroids)
        np.add.at(counts, node_labels, self.counts[nodes])
        np.add.at(sums, node_labels, self.sums[nodes])
        np.add.at(counts, point_labels, self.weights[point_ids])
        np.add.at(
            sums, point_labels, self.weights[point_ids, None] * self.points[point_ids]
        )
        return counts, sums

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each distinct point."""
        nodes, node_labels, point_ids, point_labels = self.ownership(centroids)
        label_by_node = np.zeros(len(self.counts), np.int64)
        while len(nodes):
            label_by_node[nodes] = node_labels
            is_internal = self.children[nodes, 0] > 0
            nodes = self.children[nodes[is_internal]].ravel()
            node_labels = np.repeat(node_labels[is_internal], 2)
        labels = label_by_node[self.leaves]
        labels[point_ids] = point_labels
        return labels

    def to_bytes(self) -> bytes:
        """Serialize the tree, downcasting each integer array to the smallest dtype that fits."""
        buffer = io.BytesIO()
        for values in vars(self).values():
            if values.dtype == np.int64:
                values = values.astype(np.min_scalar_type(-1 - np.abs(values).max()))
            np.save(buffer, values)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        """Deserialize a tree written by ``to_bytes``."""
        buffer = io.BytesIO(data)
        arrays = (np.load(buffer) for _ in cls.__match_args__)
        return cls(
            *(
                values.astype(np.promote_types(values.dtype, np.int64))
                for values in arrays
            )
        )
