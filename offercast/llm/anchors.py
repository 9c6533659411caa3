"""Ball trees over integer points, built middle-out from an anchors hierarchy (Moore, 2000).

About sqrt(n) points are chosen as anchors by farthest-first traversal. The anchors' balls are
merged bottom-up, always taking the pair with the smallest enclosing ball, and each is recursively
subdivided in the same way. Every node caches the count and the sum of its points.

To assign points to codebook entries, each node inherits its parent's candidates and prunes those
that cannot be nearest anywhere inside its ball. Once one candidate remains, the whole node is
assigned to it, and the cached count and sum are used without visiting its points. All nodes at the
same depth are pruned together in one matrix product.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from offercast.llm.text import concat_ranges

LEAF_POINTS = 64
LEAF = -1
# Pruning compares floats. This margin far exceeds their rounding error, so ties are never pruned.
TOLERANCE = 1e-9

# During construction, a subtree is either an array of point indices or a pair of subtrees.
Subtree = np.ndarray | tuple


class CentroidAssignments(NamedTuple):
    """The nearest entry for ``balls`` assigned as a whole and for the remaining ``points``."""

    balls: np.ndarray
    ball_owners: np.ndarray
    points: np.ndarray
    point_owners: np.ndarray


@dataclass(frozen=True)
class BallTree:
    """A ball tree whose ``points`` are permuted by ``order`` so each node is a contiguous range.

    The other arrays have one item per node, starting with the root. ``first_child`` is ``LEAF`` for
    a leaf; otherwise it is the index of the first child, and the second is at the next index.
    """

    points: np.ndarray
    order: np.ndarray
    first_child: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> BallTree:
        """Build a tree from a non-empty array of points."""
        coords = points.astype(np.float64)
        nodes = [_build_subtree(coords, np.arange(len(points)))]
        first_child = []
        for node in nodes:
            first_child.append(len(nodes) if isinstance(node, tuple) else LEAF)
            nodes.extend(node if isinstance(node, tuple) else ())

        starts, counts = np.zeros((2, len(nodes)), np.int64)
        sums = np.zeros((len(nodes), points.shape[1]), np.int64)
        for node, child in reversed(list(enumerate(first_child))):
            if child == LEAF:
                counts[node], sums[node] = len(nodes[node]), points[nodes[node]].sum(
                    axis=0
                )
            else:
                counts[node] = counts[child] + counts[child + 1]
                sums[node] = sums[child] + sums[child + 1]

        order = np.empty(len(points), np.int32)
        for node, child in enumerate(first_child):
            if child == LEAF:
                order[starts[node] :][: counts[node]] = nodes[node]
            else:
                starts[child], starts[child + 1] = (
                    starts[node],
                    starts[node] + counts[child],
                )

        coords = coords[order]
        squared_radii = [
            _squared_norms(coords[start : start + count] - total / count).max()
            for start, count, total in zip(starts, counts, sums, strict=True)
        ]
        downcast_points = points[order].astype(
            np.min_scalar_type(-np.abs(points).max(initial=0) - 1)
        )
        return cls(
            downcast_points,
            order,
            np.array(first_child),
            starts,
            counts,
            sums,
            np.sqrt(squared_radii),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and the sum of the points assigned to each codebook entry."""
        assignments = self.owners(entries)
        counts = np.bincount(assignments.point_owners, minlength=len(entries))
        np.add.at(counts, assignments.ball_owners, self.counts[assignments.balls])
        labels = np.concatenate([assignments.ball_owners, assignments.point_owners])
        summands = np.concatenate(
            [self.sums[assignments.balls], self.points[assignments.points]]
        )
        sums = np.zeros(entries.shape, np.int64)
        for axis in range(entries.shape[1]):
            np.add.at(sums[:, axis], labels, summands[:, axis])
        return counts, sums

    def assign(self, entries: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest entry, in the original point order."""
        assignments = self.owners(entries)
        labels = np.empty(len(self.points), np.int64)
        member_indices = self.order[self._members(assignments.balls)]
        labels[member_indices] = np.repeat(
            assignments.ball_owners, self.counts[assignments.balls]
        )
        labels[self.order[assignments.points]] = assignments.point_owners
        return labels

    def owners(self, entries: np.ndarray) -> CentroidAssignments:
        """Assign nodes and points to entries by squared distance. Ties go to the first entry."""
        centroids = entries.astype(select_exact_dtype(entries, self.points))
        sq_norms = (centroids * centroids).sum(axis=1)
        nodes = []
        node_labels = []
        leaves = []
        point_labels = [np.empty(0, np.int64)]
        for level, is_candidate in self._descend(entries):
            is_resolved = is_candidate.sum(axis=1) == 1
            nodes.append(level[is_resolved])
            node_labels.append(is_candidate[is_resolved].argmax(axis=1))
            leaves.append(level[~is_resolved])
            for leaf, candidate_mask in zip(
                leaves[-1], is_candidate[~is_resolved], strict=True
            ):
                (candidates,) = candidate_mask.nonzero()
                leaf_points = self.points[self.starts[leaf] :][
                    : self.counts[leaf]
                ].astype(centroids.dtype)
                distances = (
                    sq_norms[candidates]
                    - (2 * leaf_points) @ centroids.take(candidates, axis=0).T
                )
                point_labels.append(candidates[distances.argmin(axis=1)])
        points = [self._members(np.concatenate(leaves))]
        return CentroidAssignments(
            *map(np.concatenate, (nodes, node_labels, points, point_labels))
        )

    def _descend(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the leaves and single-candidate nodes at each depth, with their candidate masks."""
        origin = self.points[0].astype(np.float64)
        centroids = entries - origin
        centres = self.sums / self.counts[:, None] - origin
        sq_norms = _squared_norms(centroids)
        # Round up, since overestimating these distances can only keep more candidates.
        pairwise_distances = np.sqrt(
            (1 + TOLERANCE) * (sq_norms[:, None] + sq_norms)
            - 2 * centroids @ centroids.T
        )

        level = np.zeros(1, np.int64)
        is_candidate = np.zeros((1, len(entries)), bool)
        is_candidate[0, np.unique(entries, axis=0, return_index=True)[1]] = True
        while len(level):
            # Squared distance from each ball's centre, omitting the term common to all entries.
            distances = np.where(
                is_candidate, sq_norms - 2 * centres[level] @ centroids.T, np.inf
            )
            nearest = distances.argmin(axis=1)
            min_distances = distances.min(axis=1) + TOLERANCE * (
                sq_norms[nearest] + _squared_norms(centres[level])
            )
            # Keep an entry if the ball intersects the bisector between it and the nearest entry.
            bounds = (
                min_distances[:, None]
                + 2 * self.radii[level, None] * pairwise_distances[nearest]
            )
            is_candidate = distances <= bounds + TOLERANCE * sq_norms
            children = self.first_child[level]
            is_terminal = (children == LEAF) | (is_candidate.sum(axis=1) == 1)
            yield level[is_terminal], is_candidate[is_terminal]
            level = np.concatenate([children[~is_terminal], children[~is_terminal] + 1])
            is_candidate = np.tile(is_candidate[~is_terminal], (2, 1))

    def _members(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.starts[nodes], self.counts[nodes])


def select_exact_dtype(*rows: np.ndarray) -> type:
    """Return float64 if all squared distances between rows fit exactly, else object (Python ints)."""
    max_abs = max(
        max(int(array.max(initial=0)), -int(array.min(initial=0))) for array in rows
    )
    return np.float64 if rows[0].shape[-1] * (2 * max_abs) ** 2 < 2**53 else object


def _build_subtree(coords: np.ndarray, indices: np.ndarray) -> Subtree:
    if len(indices) <= LEAF_POINTS:
        return indices
    max_anchors = min(math.isqrt(len(indices)), 2 * len(indices) // LEAF_POINTS)
    pivots, anchor_ids, sq_distances = _choose_anchors(coords[indices], max_anchors)
    if len(pivots) == 1:
        return indices
    radii = np.zeros(len(pivots))
    np.maximum.at(radii, anchor_ids, np.sqrt(sq_distances))
    groups = np.split(
        indices[np.argsort(anchor_ids)], np.cumsum(np.bincount(anchor_ids))[:-1]
    )
    return _agglomerate(
        [_build_subtree(coords, group) for group in groups], pivots, radii
    )


def _choose_anchors(
    coords: np.ndarray, max_anchors: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor pivots, each point's anchor id, and its squared distance to that pivot."""
    pivots = [0]
    anchor_ids = np.zeros(len(coords), np.int64)
    sq_distances = _squared_norms(coords - coords[0])
    while (
        len(pivots) < max_anchors
        and sq_distances[farthest := sq_distances.argmax()] > 0
    ):
        # Triangle inequality: a point within half the distance to the new pivot keeps its anchor.
        thresholds = _squared_norms(coords[pivots] - coords[farthest]) / 4
        candidates = np.flatnonzero(sq_distances > thresholds[anchor_ids])
        new_sq_distances = _squared_norms(
            coords.take(candidates, axis=0) - coords[farthest]
        )
        is_closer = new_sq_distances < sq_distances[candidates]
        reassigned = candidates[is_closer]
        anchor_ids[reassigned], sq_distances[reassigned] = (
            len(pivots),
            new_sq_distances[is_closer],
        )
        pivots.append(farthest)
    return coords[pivots], anchor_ids, sq_distances


def _agglomerate(
    subtrees: list[Subtree], pivots: np.ndarray, radii: np.ndarray
) -> Subtree:
    """Repeatedly merge the two subtrees with the smallest enclosing ball until one remains."""

    def compute_merged_diameters(node: int) -> np.ndarray:
        spans = np.sqrt(_squared_norms(pivots - pivots[node])) + radii + radii[node]
        spans[node] = np.inf
        return np.maximum(spans, 2 * np.maximum(radii, radii[node]))

    diameters = np.array(
        [compute_merged_diameters(node) for node in range(len(subtrees))]
    )
    for _ in range(len(subtrees) - 1):
        target, source = divmod(diameters.argmin(), len(subtrees))
        radius = diameters[target, source] / 2
        direction = pivots[source] - pivots[target]
        if (radius_delta := radius - radii[target]) > 0:
            pivots[target] += (
                direction * radius_delta / max(np.linalg.norm(direction), radius_delta)
            )
        subtrees[target], radii[target], radii[source] = (
            (subtrees[target], subtrees[source]),
            radius,
            np.inf,
        )
        diameters[source] = diameters[:, source] = np.inf
        diameters[target] = diameters[:, target] = compute_merged_diameters(target)
    return subtrees[target]


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
