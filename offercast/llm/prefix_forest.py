"""An LSH forest over one shard of vectors, following Bawa, Condie and Ganesan (2005).

Each tree hashes a vector to one sign bit per random hyperplane. A tree is stored as a sorted array
of hashes, so the vectors under a node are the contiguous range of hashes with that node's prefix.
"""

from collections.abc import Iterator

import numpy as np

from offercast.llm.text import concat_ranges

# A hash takes the low seven bytes of an integer and the tree index takes the high byte, so one
# sorted array holds all trees and a single search call looks up a query in all of them.
HASH_BITS = 56
MAX_TREES = 256
VECTOR_BATCH_SIZE = 512
MAX_MASK_CELLS = 2**20


class PrefixForest:
    """Generates candidates for maximum inner product search.

    Vectors are augmented with one coordinate that equalises their norms and is 0 for queries. The
    largest inner product is then the smallest angle, which random hyperplane hashing estimates.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        shape = (vectors.shape[1] + 1, trees * HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.square(scaled).sum(axis=1)
        augmented = np.column_stack(
            [scaled, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self._points = augmented.astype(np.float32)
        hashes = self._strings(self._points).T
        order = np.argsort(hashes, axis=1)
        self._size = len(vectors)
        self._rows = order.astype(np.int32).ravel()
        self._sorted = np.take_along_axis(hashes, order, axis=1).ravel()

    def candidate_masks(
        self, queries: np.ndarray, budget: int, min_candidates: int = 0
    ) -> Iterator[np.ndarray]:
        """Yield a boolean candidate mask for each batch of queries, with one row per query.

        A query descends to the longest prefix it shares with any vector. All trees then ascend
        in lockstep until their nodes contain ``budget`` entries in total, covering at least
        ``min_candidates`` distinct rows.
        """
        for batch in self._batches(len(queries)):
            hashes = self._query_strings(queries[batch])
            depths = self._ascend(hashes, budget)
            is_candidate = self._is_below(hashes, depths)
            while (
                needs_more := np.count_nonzero(is_candidate, axis=1)
                < min(min_candidates, self._size)
            ).any():
                depths[needs_more] -= 1
                is_candidate[needs_more] = self._is_below(
                    hashes[needs_more], depths[needs_more]
                )
            yield is_candidate

    def root_masks(self, num_queries: int) -> Iterator[np.ndarray]:
        """Yield batched masks that select every row for each of ``num_queries`` queries."""
        for batch in self._batches(num_queries):
            yield np.ones((batch.stop - batch.start, self._size), bool)

    def budgets_needed(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the minimum budget at which each of ``rows`` becomes a candidate for the query.

        A row first appears at the longest prefix it shares with the query in any tree, so the
        budget must exceed the total size of the nodes one level deeper.
        """
        hashes = self._query_strings(query[None, :])
        prefix_lengths = _common_prefix_length(
            (self._strings(self._points[rows]) ^ hashes).min(axis=1)
        )
        depths, depth_idx = np.unique(prefix_lengths, return_inverse=True)
        entry_counts = self._nodes(hashes, np.minimum(depths + 1, HASH_BITS))[1].sum(
            axis=1
        )
        return np.where(depths < HASH_BITS, entry_counts, 0)[depth_idx] + 1

    def _batches(self, num_queries: int) -> Iterator[slice]:
        batch_size = min(max(MAX_MASK_CELLS // self._size, 1), VECTOR_BATCH_SIZE)
        return (
            slice(start, min(start + batch_size, num_queries))
            for start in range(0, num_queries, batch_size)
        )

    def _ascend(self, hashes: np.ndarray, budget: int) -> np.ndarray:
        """Return the deepest level that meets each query's budget.

        Binary search works because node sizes grow monotonically towards the root.
        """
        low = np.zeros(len(hashes), np.int64)
        high = self._descend(hashes)
        while (active := np.flatnonzero(low < high)).size:
            mid = (low[active] + high[active] + 1) // 2
            meets_budget = self._nodes(hashes[active], mid)[1].sum(axis=1) >= budget
            low[active[meets_budget]], high[active[~meets_budget]] = (
                mid[meets_budget],
                mid[~meets_budget] - 1,
            )
        return low

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length of each query's longest prefix match in any tree.

        The longest match is always with an adjacent hash in sort order.
        """
        insert_idx = np.searchsorted(self._sorted[:-1], hashes)
        diff_bits = np.minimum(
            hashes ^ self._sorted[insert_idx], hashes ^ self._sorted[insert_idx - 1]
        )
        return _common_prefix_length(diff_bits.min(axis=1))

    def _nodes(
        self, hashes: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and size of the node at the given depth on each hash's path."""
        suffix_mask = (
            np.uint64(1) << (HASH_BITS - depths[:, None]).astype(np.uint64)
        ) - np.uint64(1)
        starts = np.searchsorted(self._sorted, (hashes & ~suffix_mask).T).T
        return (
            starts,
            np.searchsorted(self._sorted, (hashes | suffix_mask).T, side="right").T
            - starts,
        )

    def _is_below(self, hashes: np.ndarray, depths: np.ndarray) -> np.ndarray:
        in_subtree = np.zeros((len(hashes), self._size), bool)
        for row_mask, starts, counts in zip(
            in_subtree, *self._nodes(hashes, depths), strict=True
        ):
            row_mask[self._rows[concat_ranges(starts, counts)]] = True
        return in_subtree

    def _query_strings(self, queries: np.ndarray) -> np.ndarray:
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self._strings(np.column_stack([scaled, np.zeros(len(queries))]))

    def _strings(self, points: np.ndarray) -> np.ndarray:
        num_trees = self._planes.shape[1] // HASH_BITS
        packed = np.empty((len(points), num_trees, 8), np.uint8)
        packed[:, :, 0] = np.arange(num_trees)
        for start in range(0, len(points), VECTOR_BATCH_SIZE):
            batch = slice(start, start + VECTOR_BATCH_SIZE)
            sign_bits = points[batch].astype(np.float32) @ self._planes > 0
            packed[batch, :, 1:] = np.packbits(sign_bits).reshape(
                -1, num_trees, HASH_BITS // 8
            )
        return packed.view(">u8")[:, :, 0].astype(np.uint64)


def _common_prefix_length(diff_bits: np.ndarray) -> np.ndarray:
    """Return the common prefix length of two hashes, given their XOR."""
    powers = np.uint64(1) << np.arange(HASH_BITS, dtype=np.uint64)
    return HASH_BITS - np.searchsorted(powers, diff_bits, side="right")
