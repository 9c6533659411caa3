"""A k-nearest-neighbour join that avoids a cross join.

1. Duplicate points are reduced to the ``k`` that could appear in a result.
2. Points are partitioned into spatial blocks of similar size, and each query first searches its own
   (home) block. Its ``k``-th distance there is an upper bound for its true neighbours.
3. The query then searches only the other blocks whose bounding box is within that bound. The task
   that computes the bound also lists the cells in range, which avoids a join between the searches.
4. The candidates from all searched blocks are merged and ranked.

Each task holds one block of points and one salt bucket (``lane``) of queries, both of bounded size.
The initial splits come from a sample and define cells; oversized cells are split further on the
executors. A block searched by many queries is replicated across salt buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offercast.operators.concurrency import run_concurrently
from offercast.operators.kd_tree import KdTree
from offercast.operators.scratch import materialize
from offercast.operators.small_tables import MAX_BROADCAST_BYTES, constant_table
from offercast.operators.spatial_blocks import BLOCK_KEYS, split_into_blocks

MIN_CELL_POINTS = 2_000
MAX_CELL_POINTS = 250_000
MAX_CELLS = 16_384
SAMPLES_PER_CELL = 64
MAX_BLOCK_POINTS = 1_000_000
MIN_LANE_QUERIES = 4_000
MAX_LANE_QUERIES = 250_000

# Round squared distances before ranking, so that floating-point error cannot break a tie.
DISTANCE_DECIMALS = 9

_TIE_TOLERANCE = 2 * 10.0**-DISTANCE_DECIMALS
_LEAF_POINTS = 384
_CHUNK_QUERIES = 16_384
# Query batch size for leaf scans, small enough to keep the distance matrix in the CPU cache.
_SCAN_QUERIES = 384
# Scan leaves within this fraction of a query's limit first, as they usually prune many others.
_INITIAL_RADIUS_FACTOR = 0.2
# Matches are ranked by sorting the structs, so field order matters.
_MATCH_SCHEMA = (
    "closeness double, neighbour_id long, neighbour_label int, distance double"
)
_RESULT_SCHEMA = f"id long, matches array<struct<{_MATCH_SCHEMA}>>"
_HOME_RESULT_SCHEMA = (
    f"{_RESULT_SCHEMA}, vector array<double>, group long, home_cell long, home_block long, "
    "limit double, cells array<long>"
)


def nearest_neighbours(
    queries: DataFrame, points: DataFrame, k: int, reach: float = 1.0
) -> DataFrame:
    """Find each query's ``k`` nearest points by Euclidean distance; ties go to the smaller id.

    Both inputs are scanned more than once, so they should be stored or materialized DataFrames.

    Args:
        queries: ``id`` (unique), ``vector`` (array of finite doubles) and ``group`` (integer).
        points: The same columns and an integer ``label``. A query never matches a point in its
            own group, so one join can serve all cross-validation folds.
        reach: Search radius as a fraction of the distance bound; 1 is exact. Below 1, every
            returned distance is at most ``1 / reach`` times the true distance at the same rank.

    Returns:
        ``id``, ``place`` (1-based rank), ``neighbour_id``, ``distance`` and ``neighbour_label``.
        A query has fewer than ``k`` rows only if fewer than ``k`` points are eligible.
    """
    spark, size = points.sparkSession, points.count()
    if size == 0:
        results = constant_table(spark, [], _RESULT_SCHEMA)
    else:
        tree = _build_tree_from_sample(points, size)
        queries = queries.select(
            "id", "vector", "group", _assign_cell(tree).alias("cell")
        )
        cells, assigned_queries = run_concurrently(
            spark,
            lambda: _CellPartitions.build(tree, points, k),
            lambda: materialize(queries),
        )
        home_df = materialize(cells.search_at_home(assigned_queries, k, reach))
        results = home_df.select("id", "matches").union(
            cells.search_further(home_df, k, reach)
        )

    top_k = F.slice(sort_array(flatten(collect_list("matches"))), 1, k)
    return (
        results.where(F.size("matches") > 0)
        .groupBy("id")
        .agg(top_k.alias("matches"))
        .select("id", posexplode("matches"))
        .withColumn("place", col("pos") + 1)
        .select(
            "id", "place", "col.neighbour_id", "col.distance", "col.neighbour_label"
        )
    )


def _build_tree_from_sample(points: DataFrame, size: int) -> KdTree:
    """Build the tree whose leaves are the cells. ``MAX_CELLS`` bounds the sample and tree sizes."""
    points_per_core = size / points.sparkSession.sparkContext.defaultParallelism
    cell_size = max(
        min(points_per_core, MAX_CELL_POINTS), MIN_CELL_POINTS, size / MAX_CELLS
    )
    vectors = points.select("vector")
    sample = vectors.sample(
        fraction=min(1.0, SAMPLES_PER_CELL / cell_size), seed=0
    ).toArrow()
    if not sample.num_rows:
        sample = vectors.limit(1).toArrow()
    return KdTree.grow(
        np.unique(_to_matrix(sample["vector"]), axis=0), SAMPLES_PER_CELL
    )


@dataclass(frozen=True)
class _CellPartitions:
    """Points partitioned into cells and blocks, with the block bounding ``boxes`` for each cell.

    ``boxes`` is None if every cell has a single block, as the tree already holds those bounds. Only
    one row per cell is collected to the driver.
    """

    tree: KdTree
    points: DataFrame
    boxes: DataFrame | None

    @classmethod
    def build(cls, tree: KdTree, points: DataFrame, k: int) -> _CellPartitions:
        # Spark also applies this limit before the shuffle, so duplicates do not skew one task.
        dedup_window = Window.partitionBy(
            xxhash64("vector"), "vector", "group"
        ).orderBy("id")
        assigned_points = materialize(
            points.withColumn("copy", row_number().over(dedup_window))
            .where(col("copy") <= k)
            .select("id", "vector", "group", "label", _assign_cell(tree).alias("cell"))
        )
        axes = range(tree.low.shape[1])
        assigned_points, blocks = split_into_blocks(
            assigned_points, len(axes), MAX_BLOCK_POINTS
        )
        cell_ids, block_counts, low, high = (
            blocks.groupBy("cell")
            .agg(
                F.count("*"),
                array(*(F.min(col("low")[axis]) for axis in axes)).alias("low"),
                array(*(F.max(col("high")[axis]) for axis in axes)).alias("high"),
            )
            .toArrow()
            .columns
        )
        tree = tree.with_leaf_boxes(
            cell_ids.to_numpy(), _to_matrix(low), _to_matrix(high)
        )
        if block_counts.to_numpy().max() == 1:
            return cls(tree, assigned_points, None)
        box = struct("block", "low", "high")
        boxes = blocks.groupBy("cell").agg(collect_list(box).alias("boxes"))
        value_count = block_counts.to_numpy().sum() * (2 * len(axes) + 2)
        return cls(tree, assigned_points, _broadcast_if_small(boxes, value_count))

    def search_at_home(self, queries: DataFrame, k: int, reach: float) -> DataFrame:
        """Search each query's home block, which is the nearest block in its ``cell``.

        Returns each query with its ``matches``, the resulting squared distance bound (``limit``),
        and the ``cells`` within that bound.
        """
        tree = self.tree

        def search_batch(block: _BlockIndex, batch: pa.Table) -> dict:
            matches = block.nearest(batch, k, reach)
            has_k = matches.value_lengths().to_numpy() == k
            ends = matches.offsets.to_numpy()[1:]
            limits = np.full(len(batch), math.inf)
            limits[has_k] = (
                matches.values.field("closeness").to_numpy()[ends[has_k] - 1]
                + _TIE_TOLERANCE
            )
            cells_in_range = tree.leaves_within(
                _to_matrix(batch["vector"]), limits * reach**2
            )
            pairs = (
                [indices, np.full_like(indices, cell)]
                for cell, indices, _ in cells_in_range
            )
            query_idx, cells = np.hstack([np.empty((2, 0), np.int64), *pairs])
            order = np.argsort(query_idx)
            return {
                **{name: batch[name] for name in ("id", "vector", "group")},
                **{f"home_{name}": batch[name] for name in BLOCK_KEYS},
                "matches": matches,
                "limit": limits,
                "cells": _to_list_array(cells[order], query_idx[order], len(batch)),
            }

        block = lit(0).cast("long")
        if self.boxes is not None:
            box_dists = transform(
                "boxes", lambda box: struct(self._gap(box), box.alias("box"))
            )
            queries, block = (
                queries.join(self.boxes, "cell"),
                array_min(box_dists).box.block,
            )
        visits = queries.withColumns({"block": block, "limit": lit(math.inf)})
        return self._search(visits, k, search_batch, _HOME_RESULT_SCHEMA)

    def search_further(self, at_home: DataFrame, k: int, reach: float) -> DataFrame:
        """Return each query's ``matches`` from the non-home blocks within its distance bound."""

        def search_batch(block: _BlockIndex, batch: pa.Table) -> dict:
            return {"id": batch["id"], "matches": block.nearest(batch, k, reach)}

        visits, block = at_home.withColumn("cell", explode("cells")), lit(0).cast(
            "long"
        )
        if self.boxes is not None:
            visits = visits.join(self.boxes, "cell").withColumn("box", explode("boxes"))
            in_range = self._gap(col("box")) <= col("limit") * (reach**2 + 1e-12)
            visits, block = visits.where(in_range), col("box.block")
        non_home = visits.withColumn("block", block).where(
            "cell != home_cell OR block != home_block"
        )
        return self._search(non_home, k, search_batch, _RESULT_SCHEMA)

    def _search(
        self,
        visits: DataFrame,
        k: int,
        search_fn: Callable[[_BlockIndex, pa.Table], dict],
        schema: str,
    ) -> DataFrame:
        """Cogroup queries with their blocks' points and apply ``search_fn`` in bounded batches."""
        visits = visits.select("id", "vector", "group", "limit", *BLOCK_KEYS)
        pa_schema = to_arrow_schema(StructType.fromDDL(schema))
        salt_counts, num_buckets = _plan_tasks(visits)

        def group_by_salted_key(df: DataFrame, salt: Column) -> GroupedData:
            df = df.join(salt_counts, BLOCK_KEYS).withColumn("lane", salt)
            # Alias the columns to get new expression IDs, since both sides share lineage.
            df = df.select(*(col(name).alias(name) for name in df.columns))
            # Use twice as many partitions as salt buckets, so that few buckets share a task.
            return df.repartition(2 * num_buckets, *BLOCK_KEYS, "lane").groupBy(
                *BLOCK_KEYS, "lane"
            )

        def search_block(queries: pa.Table, points: pa.Table) -> pa.Table:
            block = _BlockIndex(points, max(_LEAF_POINTS, 32 * k))
            queries = block.in_order_of_leaves(queries)
            starts = range(0, max(queries.num_rows, 1), _CHUNK_QUERIES)
            batches = (queries.slice(start, _CHUNK_QUERIES) for start in starts)
            return pa.concat_tables(
                pa.table(search_fn(block, b), schema=pa_schema) for b in batches
            )

        points = group_by_salted_key(self.points, _explode_salts("lanes"))
        queries = group_by_salted_key(visits, _hash_salt("lanes"))
        return queries.cogroup(points).applyInArrow(search_block, schema)

    def _gap(self, box: Column) -> Column:
        """Return the squared distance from a row's vector to a bounding box."""
        vec, zero = col("vector"), lit(0.0)
        axes = range(self.tree.low.shape[1])
        return sum(
            greatest(box.low[i] - vec[i], vec[i] - box.high[i], zero) ** 2 for i in axes
        )


def _plan_tasks(visits: DataFrame) -> tuple[DataFrame, int]:
    """Return each queried block's salt bucket count (``lanes``) and an upper bound on the total."""
    query_counts = materialize(
        visits.dropna(subset="block").groupBy(*BLOCK_KEYS).count()
    )
    num_blocks, total = query_counts.agg(
        F.count("*"), zeroifnull(F.sum("count"))
    ).first()
    queries_per_core = total / visits.sparkSession.sparkContext.defaultParallelism
    bucket_size = max(min(queries_per_core, MAX_LANE_QUERIES), MIN_LANE_QUERIES)
    salt_counts = query_counts.select(
        *BLOCK_KEYS, ceil(col("count") / bucket_size).alias("lanes")
    )
    return (
        _broadcast_if_small(salt_counts, 3 * num_blocks),
        num_blocks + int(total / bucket_size) + 1,
    )


def _broadcast_if_small(table: DataFrame, value_count: int) -> DataFrame:
    """Add a broadcast hint if ``value_count`` 8-byte values fit within the broadcast limit."""
    return broadcast(table) if 8 * value_count <= MAX_BROADCAST_BYTES else table


class _BlockIndex:
    """In-memory index of one block. Searches a query's home leaf, then other leaves in range."""

    def __init__(self, points: pa.Table, leaf_size: int) -> None:
        self.points = points
        self.vectors = _to_matrix(points["vector"])
        self.groups = points["group"].to_numpy()
        if points.num_rows:
            self.tree = KdTree.grow(self.vectors, leaf_size)
            indices_by_leaf = _indices_by_value(self.tree.leaf_of(self.vectors))
            self.leaves = {
                leaf: _Leaf(idx, self.vectors[idx]) for leaf, idx in indices_by_leaf
            }

    def in_order_of_leaves(self, queries: pa.Table) -> pa.Table:
        """Sort queries by home leaf, so that each batch scans few leaves."""
        if not (queries.num_rows and self.points.num_rows):
            return queries
        return queries.take(
            np.argsort(self.tree.leaf_of(_to_matrix(queries["vector"])))
        )

    def nearest(self, queries: pa.Table, k: int, reach: float) -> pa.ListArray:
        """Return each query's ``k`` nearest points within its ``limit``, sorted by distance."""
        query_idx = np.empty(0, int)
        point_idx = np.empty(0, int)
        sq_dists = np.empty(0)
        if queries.num_rows and self.points.num_rows:
            vectors = _to_matrix(queries["vector"])
            query_idx, point_idx = self._candidates(queries, vectors, k, reach)
            sq_dists = ((vectors[query_idx] - self.vectors[point_idx]) ** 2).sum(axis=1)

        rounded_sq_dists = sq_dists.round(DISTANCE_DECIMALS)
        order = np.lexsort(
            (self.points["id"].to_numpy()[point_idx], rounded_sq_dists, query_idx)
        )
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        matches = {
            "closeness": rounded_sq_dists[top_k],
            "neighbour_id": self.points["id"].take(point_idx[top_k]).combine_chunks(),
            "neighbour_label": self.points["label"]
            .take(point_idx[top_k])
            .combine_chunks(),
            "distance": np.sqrt(sq_dists[top_k]),
        }
        return _to_list_array(
            pa.record_batch(matches).to_struct_array(), query_idx[top_k], len(queries)
        )

    def _candidates(
        self, queries: pa.Table, vectors: np.ndarray, k: int, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, point) indices that include each query's nearest neighbours."""
        groups = queries["group"].to_numpy()
        limits = queries["limit"].to_numpy().copy()
        candidates = _NeighbourCandidates(limits, k)
        augmented = np.c_[vectors, np.ones(len(vectors))]

        def scan_leaf(
            leaf: _Leaf, query_idx: np.ndarray, at_home: bool = False
        ) -> None:
            point_idx = leaf.members
            for start in range(0, len(query_idx), _SCAN_QUERIES):
                batch = query_idx[start : start + _SCAN_QUERIES]
                sq_norms, pair_terms, error = leaf.estimate(
                    augmented.take(batch, axis=0)
                )
                if at_home and len(point_idx) >= k:
                    masked = np.where(
                        groups[batch, None] != self.groups[point_idx],
                        pair_terms,
                        np.inf,
                    )
                    masked.partition(k - 1, axis=1)
                    limits[batch] = np.minimum(
                        limits[batch],
                        sq_norms + masked[:, k - 1] + error + _TIE_TOLERANCE,
                    )
                hits = np.flatnonzero(
                    pair_terms <= (limits[batch] + error - sq_norms)[:, None]
                )
                rows, cols = np.divmod(hits, len(point_idx))
                pairs = (
                    batch[rows],
                    point_idx[cols],
                    sq_norms[rows] + pair_terms.take(hits),
                    error[rows],
                )
                eligible_idx = np.flatnonzero(groups[pairs[0]] != self.groups[pairs[1]])
                candidates.add(*(column[eligible_idx] for column in pairs))

        home_leaves = self.tree.leaf_of(vectors)
        for leaf, query_idx in _indices_by_value(home_leaves):
            scan_leaf(self.leaves[leaf], query_idx, at_home=True)
        deferred = []
        for leaf, query_idx, sq_dists in self.tree.leaves_within(
            vectors, limits * reach**2
        ):
            non_home = home_leaves[query_idx] != leaf
            is_near = sq_dists <= _INITIAL_RADIUS_FACTOR * limits[query_idx]
            scan_leaf(self.leaves[leaf], query_idx[non_home & is_near])
            deferred.append(
                (leaf, query_idx[non_home & ~is_near], sq_dists[non_home & ~is_near])
            )
        candidates.prune()
        for leaf, query_idx, sq_dists in deferred:
            scan_leaf(self.leaves[leaf], query_idx[sq_dists <= limits[query_idx]])
        return candidates.prune()


class _Leaf:
    """A leaf's points, stored as offsets from its first point to limit floating-point error."""

    def __init__(self, point_idx: np.ndarray, vectors: np.ndarray) -> None:
        offsets = vectors - vectors[0]
        sq_norms = (offsets**2).sum(axis=1)
        self.members = point_idx
        self.origin = np.append(vectors[0], 0)
        self.extent = sq_norms.max()
        self.terms = np.ascontiguousarray(np.vstack([-2 * offsets.T, sq_norms]))

    def estimate(self, augmented: np.ndarray) -> tuple[np.ndarray, ...]:
        """Estimate squared distances with one matrix product, given vectors with a 1 appended.

        Returns a per-vector term and a per-pair term that sum to them, and per-vector error bounds.
        """
        offsets = augmented - self.origin
        sq_norms = np.einsum("ij,ij->i", offsets[:, :-1], offsets[:, :-1])
        return sq_norms, offsets @ self.terms, 1e-14 * (sq_norms + self.extent)


class _NeighbourCandidates:
    """Candidate pairs for each query's ``k`` nearest. Pruning tightens ``limits`` in place."""

    def __init__(self, limits: np.ndarray, k: int) -> None:
        self.limits, self.k, self.added = limits, k, 0
        self.parts = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))
        ]

    def add(
        self,
        query_idx: np.ndarray,
        point_idx: np.ndarray,
        sq_dists: np.ndarray,
        error: np.ndarray,
    ) -> None:
        self.parts.append((query_idx, point_idx, sq_dists, error))
        self.added += len(query_idx)
        if self.added > 6 * self.k * len(self.limits):
            self.prune()

    def prune(self) -> tuple[np.ndarray, np.ndarray]:
        """Drop pairs that cannot be in a query's top ``k``, and return the remaining pairs."""
        columns = list(map(np.concatenate, zip(*self.parts, strict=True)))
        query_idx, _, sq_dists, error = columns
        # A double's upper 32 bits give a coarse ordering, so one packed sort covers all queries.
        rounded_up = (np.abs(sq_dists + error).view(np.int64) >> 32) + 1
        sorted_keys = np.sort(query_idx << 32 | rounded_up)
        counts = np.bincount(query_idx)
        full_idx = np.flatnonzero(counts >= self.k)
        bounds = (
            sorted_keys[(counts.cumsum() - counts)[full_idx] + self.k - 1] << 32
        ).view(float)
        self.limits[full_idx] = np.fmin(self.limits[full_idx], bounds + _TIE_TOLERANCE)
        in_range = np.flatnonzero(sq_dists <= self.limits[query_idx] + error)
        self.parts, self.added = [tuple(column[in_range] for column in columns)], 0
        return self.parts[0][:2]


def _indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct, np.split(order, starts)[1:], strict=True)


def _to_list_array(
    values: pa.Array | np.ndarray, row_idx: np.ndarray, count: int
) -> pa.ListArray:
    """Group ``values`` into ``count`` lists by ``row_idx``, which must already be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(count + 1)), values
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(vectors):
        return np.empty((0, 0))
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _assign_cell(tree: KdTree) -> Column:
    @arrow_udf("long")
    def find_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(_to_matrix(vectors)))

    return find_cell("vector")


def _hash_salt(count: str) -> Column:
    return pmod(xxhash64("id", lit(count)), col(count))


def _explode_salts(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))
