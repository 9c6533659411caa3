"""A k-d tree with per-node bounding boxes, used as the spatial index for the neighbour join.

The join builds one tree on a sample to assign rows to cells, and another within each task to search
that task's points. All distances in this module are squared.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

LEAF = -1


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as arrays indexed by node. Children are at ``left`` and ``left + 1``."""

    axis: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int) -> KdTree:
        """Build a tree, splitting until each leaf is within ``leaf_size`` or cannot be split.

        Splits leave at least an eighth of ``leaf_size`` on each side, so a point's own leaf gives
        a good bound on its search radius.
        """
        queue, nodes = deque([points]), []
        while queue:
            subset = queue.popleft()
            box = subset.min(axis=0), subset.max(axis=0)
            if len(subset) > leaf_size and (
                split := _find_best_split(subset, max(1, leaf_size // 8))
            ):
                axis, threshold = split
                nodes.append((axis, threshold, len(nodes) + len(queue) + 1, *box))
                left_mask = subset[:, axis] <= threshold
                queue += [subset[left_mask], subset[~left_mask]]
            else:
                nodes.append((0, 0.0, LEAF, *box))
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def with_leaf_boxes(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> KdTree:
        """Return a copy with the same splits and bounding boxes rebuilt from the given leaves."""
        lows = np.full_like(self.low, np.inf)
        highs = np.full_like(self.high, -np.inf)
        lows[leaves], highs[leaves] = low, high
        for node in np.flatnonzero(self.left != LEAF)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            lows[node], highs[node] = lows[children].min(axis=0), highs[children].max(
                axis=0
            )
        return replace(self, low=lows, high=highs)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), dtype=np.int64)
        while (active := np.flatnonzero(self.left[nodes] != LEAF)).size:
            ids = nodes[active]
            nodes[active] = self.left[ids] + (
                points[active, self.axis[ids]] > self.threshold[ids]
            )
        return nodes

    def leaves_within(self, points: np.ndarray, limits: np.ndarray) -> Iterator[tuple]:
        """Yield (leaf, point indices, distances) for leaf boxes within those points' limits."""
        stack = [(0, np.arange(len(points)), points.T.copy())] if len(points) else []
        while stack:
            node, indices, coords = stack.pop()
            distances = np.maximum(coords, self.low[node, :, None])
            np.minimum(distances, self.high[node, :, None], out=distances)
            distances -= coords
            distances = np.einsum("ij,ij->j", distances, distances)
            if not (in_range := np.flatnonzero(distances <= limits.take(indices))).size:
                continue
            if self.left[node] == LEAF:
                yield node, indices.take(in_range), distances.take(in_range)
            else:
                subset = indices.take(in_range), coords.take(in_range, axis=1)
                stack += [(self.left[node], *subset), (self.left[node] + 1, *subset)]


def _find_best_split(
    points: np.ndarray, min_child_size: int
) -> tuple[int, float] | None:
    """Return the highest-spread axis and threshold leaving ``min_child_size`` points per side."""
    spread = np.abs(points - points.mean(axis=0)).mean(axis=0)
    for axis in np.argsort(-spread):
        values, counts = np.unique(points[:, axis], return_counts=True)
        smaller_child_sizes = np.minimum(counts.cumsum(), len(points) - counts.cumsum())
        if smaller_child_sizes.max() >= min_child_size:
            return axis, values[smaller_child_sizes.argmax()]
    return None
