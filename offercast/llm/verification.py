"""Verify near-duplicate candidates by exact Jaccard similarity, in tiles of bounded size.

Candidates are grouped into buckets (the ``cell`` column), and any two shingle sets in a bucket may
match. Pairs are never materialized as rows: a task receives the sets of one tile, computes all
pairwise intersections as one matrix product, and emits at most one edge per set.

A bucket too large for one tile is hash-partitioned into blocks. After each block has been verified
on its own, a large cluster of near-duplicates is one component and needs no further comparison,
and texts that only share a passage are pruned by shingle counts. The remaining overlapping buckets
are merged and then compared block against block, so no match is missed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from offercast.llm.components import connected_components
from offercast.llm.frames import Store, join_lookup
from offercast.llm.text import concat_ranges, mix64
from offercast.operators.scratch import materialize
from offercast.operators.small_tables import broadcast_if_small

# Upper bounds on the average block size. A tile consists of one or two blocks.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000
COLUMNS_AT_ONCE = 2_048


def find_verified_components(
    candidates: DataFrame, sets: DataFrame, percent: int, store: Store = materialize
) -> DataFrame:
    """Return the connected components of verified matches as ``node`` and ``root``.

    Two sets match if they share a bucket and their Jaccard similarity is at least ``percent``.
    ``candidates`` has ``cell``, ``node`` and ``n_shingles``; ``sets`` has ``node`` and
    ``shingles``.
    """
    buckets = store(candidates.groupBy("cell").agg(_blocks_needed().alias("blocks")))
    blocked = join_lookup(candidates, buckets, "cell").withColumn(
        "block", _block(ceil("blocks"))
    )
    roots = connected_components(
        _link_tiles(blocked, ["cell", "block"], sets, percent), store
    )
    if buckets.where(col("blocks") > 1).isEmpty():
        return roots

    in_large_buckets = blocked.where(col("blocks") > 1).join(roots, "node", "left")
    with_roots = in_large_buckets.select(
        *candidates.columns, coalesce("root", "node").alias("root")
    )
    unresolved = store(
        _filter_multi_component_buckets(store(with_roots), store).select(
            *with_roots.columns
        )
    )
    if not unresolved.isEmpty():
        unresolved = store(_prune_candidates(unresolved, sets, percent, store))
    if unresolved.isEmpty():
        return roots
    block_pairs = _split_into_block_pairs(
        store(_merge_overlapping_buckets(unresolved, store)), store
    )
    edges = _link_tiles(block_pairs, ["cell", "block", "other_block"], sets, percent)
    return connected_components(roots.union(edges), store)


def intersection_sizes(sets: pa.Array) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid.

    Items that occur in the same sets collapse into one weighted column, and items that occur in
    only one set are dropped.
    """
    items = sets.flatten().to_numpy()
    order = np.argsort(items)
    items = items[order]
    set_indices = sets.value_parent_indices().to_numpy()[order]
    starts = np.flatnonzero(np.append(True, items[1:] != items[:-1]))
    counts = np.diff(starts, append=len(items))
    signatures = np.add.reduceat(mix64(set_indices.astype(np.uint64) + 1), starts)[
        counts > 1
    ]
    _, columns, weights = np.unique(signatures, return_index=True, return_counts=True)
    starts = starts[counts > 1][columns]
    counts = counts[counts > 1][columns]

    intersections = np.zeros((len(sets), len(sets)))
    for offset in range(0, len(weights), COLUMNS_AT_ONCE):
        chunk = slice(offset, offset + COLUMNS_AT_ONCE)
        incidence = np.zeros((len(sets), len(weights[chunk])))
        column_indices = np.repeat(np.arange(incidence.shape[1]), counts[chunk])
        incidence[
            set_indices[concat_ranges(starts[chunk], counts[chunk])], column_indices
        ] = 1
        intersections += (incidence * weights[chunk]) @ incidence.T
    return intersections


def _link_tiles(
    placed: DataFrame, tile: Sequence[str], sets: DataFrame, percent: int
) -> DataFrame:
    """Link each set to the smallest node id of its connected component within a tile."""

    def link_tile(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        shingles = table["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(float)
        intersections = intersection_sizes(shingles)
        is_match = 100 * intersections >= percent * (
            sizes[:, None] + sizes - intersections
        )
        roots, order = nodes, np.argsort(nodes)
        while True:
            new_roots = np.minimum(
                roots, np.where(is_match, roots, nodes.max()).min(axis=1)
            )
            if (new_roots == roots).all():
                return pa.table(
                    {"node": nodes[roots < nodes], "root": roots[roots < nodes]}
                )
            roots = new_roots[order[np.searchsorted(nodes, new_roots, sorter=order)]]

    tiles = sets.join(placed.select("node", *tile), "node").groupBy(*tile)
    return tiles.applyInArrow(link_tile, "node long, root long")


def _filter_multi_component_buckets(candidates: DataFrame, store: Store) -> DataFrame:
    """Keep rows of buckets with multiple components, adding the bucket's ``smallest`` set size."""
    is_multi_component = (F.min("root") != F.max("root")).alias("is_divided")
    buckets = candidates.groupBy("cell").agg(
        is_multi_component, F.min("n_shingles").alias("smallest")
    )
    return join_lookup(candidates, store(buckets.where("is_divided")), "cell")


def _prune_candidates(
    candidates: DataFrame, sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Drop sets that share too few shingles with other components to reach the threshold.

    Matching sets overlap by at least ``percent`` of either size, and ``percent / (100 + percent)``
    of their combined size. The second bound is tighter once the first has removed the small sets.
    """
    nodes = store(candidates.select("node", "root").distinct())
    node_shingles = sets.join(broadcast_if_small(nodes), "node")
    node_shingles = node_shingles.select(
        "node", "root", explode("shingles").alias("shingle")
    )
    is_shared = F.min("root") != F.max("root")
    shared = (
        node_shingles.groupBy("shingle")
        .agg(is_shared.alias("is_shared"))
        .where("is_shared")
    )
    shared_per_set = (
        join_lookup(node_shingles, materialize(shared), "shingle")
        .groupBy("node")
        .count()
    )
    overlap = col("count")
    size = col("n_shingles")
    eligible = materialize(
        candidates.join(shared_per_set, "node").where(100 * overlap >= percent * size)
    )
    meets_min_overlap = (100 + percent) * overlap >= percent * (size + col("smallest"))
    return (
        _filter_multi_component_buckets(eligible, store)
        .where(meets_min_overlap)
        .select(*candidates.columns)
    )


def _merge_overlapping_buckets(candidates: DataFrame, store: Store) -> DataFrame:
    """Merge buckets that contain mostly the same sets, so that their pairs are compared only once.

    Buckets are merged only if their union fits in one block or does not increase the average number
    of comparisons per set.
    """
    with_min_bucket = candidates.withColumn(
        "home", F.min("cell").over(Window.partitionBy("node"))
    )
    merge_key = F.min("home").alias("union")
    blocks = _blocks_needed().alias("blocks")
    keyed = join_lookup(
        candidates,
        store(with_min_bucket.groupBy("cell").agg(merge_key, blocks)),
        "cell",
    )
    node_costs = keyed.groupBy("union", "node", "n_shingles").agg(
        F.sum("blocks").alias("met")
    )
    should_merge = _blocks_needed() <= greatest(avg("met"), lit(1.0))
    merge_decisions = store(node_costs.groupBy("union").agg(should_merge.alias("pays")))
    bucket_id = when(col("pays"), -1 - col("union")).otherwise(col("cell"))
    merged = join_lookup(keyed, merge_decisions, "union").withColumn("cell", bucket_id)
    return merged.select(*candidates.columns).distinct()


def _split_into_block_pairs(candidates: DataFrame, store: Store) -> DataFrame:
    """Split each bucket into block pairs covering all set pairs not within its largest component.

    That component takes the last blocks, which are paired only with the first ``outer_blocks``.
    """
    components = candidates.groupBy("cell", "root").agg(
        _blocks_needed().alias("blocks")
    )
    buckets = components.groupBy("cell").agg(
        max_by("root", "blocks").alias("largest"),
        ceil(F.max("blocks")).alias("inner_blocks"),
        ceil(F.sum("blocks") - F.max("blocks")).alias("outer_blocks"),
    )
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    in_largest = col("root") == col("largest")
    own_block = when(in_largest, n_outer + _block(n_inner)).otherwise(_block(n_outer))
    paired_blocks = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        join_lookup(candidates, store(buckets.where(n_outer > 0)), "cell")
        .select(
            "cell",
            "node",
            own_block.alias("own"),
            explode(paired_blocks).alias("partner"),
        )
        .withColumn("block", least("own", "partner"))
        .withColumn("other_block", greatest("own", "partner"))
    )


def _blocks_needed() -> Column:
    return F.sum(greatest(lit(1 / BLOCK_SETS), col("n_shingles") / BLOCK_SHINGLES))


def _block(n_blocks: Column) -> Column:
    """Hash a node to a block, salted by bucket so that sets are grouped differently in each."""
    return pmod(xxhash64("cell", "node"), n_blocks)
