"""Route queries to the shards of a distributed LSH forest.

A separate routing tree covers all vectors. Its hashes are range-partitioned into equally sized
shards, so vectors with similar directions usually share a shard. Each hash is suffixed with salt
bits, which spread a hot prefix, or duplicates of one vector, over as many shards as needed.

A query starts in the shard of its own hash. Reaching another shard means flipping some hash bits,
and each flip costs the query's squared distance from the corresponding hyperplane, as in
multi-probe LSH (Lv et al., 2007). A query probes every shard within a maximum cost (the detour).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, percentile_approx, pmod, shiftleft

from offercast.llm.text import to_list_array, concat_ranges

# The combined key fits exactly in a double, which Spark uses for approximate quantiles.
BITS, SALT_BITS = 28, 24
QUERY_SHARD_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class ShardRouter:
    """Routes by key range. ``bounds`` holds the inclusive upper bound of all but the last shard."""

    seed: int
    bounds: np.ndarray

    @classmethod
    def fit(cls, keyed_df: DataFrame, num_shards: int, seed: int) -> ShardRouter:
        """Split the ``key`` column, built by ``sort_key``, into ranges of similar row count."""
        router = cls(seed, np.empty(0, np.int64))
        if num_shards == 1:
            return router
        quantiles = lit(np.arange(1, num_shards) / num_shards)
        bounds = keyed_df.agg(
            percentile_approx("key", quantiles, 1_000 + 16 * num_shards)
        ).first()[0]
        return replace(router, bounds=np.unique(np.array(bounds or [], np.int64)))

    @property
    def shards(self) -> int:
        return len(self.bounds) + 1

    def shard_of(self, key: Column | str) -> Column:
        @arrow_udf("long")
        def assign_shard(keys: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(self.bounds, keys.to_numpy()))

        return assign_shard(key)

    def shards_within(self, vector: Column | str, max_cost: float) -> Column:
        """Return the ids of the shards that a query can probe within ``max_cost``."""

        @arrow_udf("array<long>")
        def select_shards(vectors: pa.Array) -> pa.Array:
            distances = _hyperplane_distances(vectors, self.seed)
            batch_size = max(QUERY_SHARD_BATCH_SIZE // self.shards, 1)
            shard_lists = [pa.array([], pa.list_(pa.int64()))]
            for start in range(0, len(distances), batch_size):
                batch = distances[start : start + batch_size]
                query_idx, shard_ids, _ = self._walk(
                    batch, max_cost, range(self.shards)
                )
                query_idx, shard_ids = np.divmod(
                    np.unique(query_idx * self.shards + shard_ids), self.shards
                )
                shard_lists.append(
                    to_list_array(
                        shard_ids, np.bincount(query_idx, minlength=len(batch))
                    )
                )
            return pa.concat_arrays(shard_lists)

        return select_shards(vector)

    def detours_to(self, shard_id: int, vectors: pa.Array) -> np.ndarray:
        """Return each query's minimum cost to probe the given shard."""
        query_idx, _, costs = self._walk(
            _hyperplane_distances(vectors, self.seed),
            np.inf,
            range(shard_id, shard_id + 1),
        )
        min_costs = np.full(len(vectors), np.inf)
        np.minimum.at(min_costs, query_idx, costs)
        return min_costs

    def _walk(
        self, distances: np.ndarray, max_cost: float, shard_range: range
    ) -> list[np.ndarray]:
        """Return the query index, shard id and cost of each path to a shard.

        Only nodes that span multiple shards are expanded.
        """
        query_idx = np.arange(len(distances))
        costs = np.zeros(len(distances))
        prefixes = np.zeros(len(distances), np.int64)
        paths = []
        for depth in range(BITS + 1):
            suffix_bits = BITS + SALT_BITS - depth
            low, high = np.searchsorted(
                self.bounds,
                [prefixes << suffix_bits, (prefixes + 1 << suffix_bits) - 1],
            )
            first = np.maximum(low, shard_range[0])
            last = np.minimum(high, shard_range[-1])
            counts = np.where(costs <= max_cost, np.maximum(last - first + 1, 0), 0)
            to_expand = np.flatnonzero((counts > 0) & (low < high) & (depth < BITS))
            counts[to_expand] = 0
            paths.append(
                (
                    query_idx.repeat(counts),
                    concat_ranges(first, counts),
                    costs.repeat(counts),
                )
            )
            if not len(to_expand):
                break
            parents = to_expand.repeat(2)
            bits = np.tile([0, 1], len(to_expand))
            query_idx = query_idx[parents]
            prefixes = 2 * prefixes[parents] + bits
            distance = distances[query_idx, depth]
            costs = costs[parents] + np.where((distance > 0) == bits, 0, distance**2)
        return [np.concatenate(column) for column in zip(*paths, strict=True)]


def sort_key(vector: str, salt: Column, seed: int) -> Column:
    """Build a routing key from a vector's LSH hash, plus salt bits that separate duplicates."""

    @arrow_udf("long")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        return pa.array(
            (_hyperplane_distances(vectors, seed) > 0) @ (1 << np.arange(BITS)[::-1])
        )

    return shiftleft(hash_vectors(vector), SALT_BITS) + pmod(salt, lit(2**SALT_BITS))


def _hyperplane_distances(vectors: pa.Array, seed: int) -> np.ndarray:
    """Return the signed distances of the normalised vectors from the routing hyperplanes."""
    dims = vectors.value_lengths().to_numpy()
    distances = np.empty((len(vectors), BITS))
    for dim in np.unique(dims):
        dim_mask = dims == dim
        rows = (
            vectors.filter(dim_mask)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        planes = np.random.default_rng([seed, BITS]).standard_normal((BITS, dim))
        # Unlike a matrix product, einsum rounds each row identically regardless of its batch.
        distances[dim_mask] = np.einsum("ij,kj->ik", rows, planes)
    return distances
