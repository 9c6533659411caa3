"""Approximate maximum inner product search using LSH forests.

Vectors are sharded by hash prefix, and each query is routed only to the shards close to its own
hash (see ``prefix_routing``). Each task builds the forest for one shard, searches it for one lane
(salt bucket) of that shard's queries and scores the candidates exactly. Only the top results per
query and shard are shuffled. The search parameters, both across and within shards, are calibrated
against a brute-force search of all vectors for a sample of the queries. As a result, queries probe
few shards on clustered data and most shards on unstructured data.

Rows are dropped if the id is null or the vector is null, zero, or has a null or non-finite
component. Only vectors of the same dimension are compared. Rows are deduplicated by id and vector.
If an id has several vectors, each is a candidate, and as a query it gets the top results across all
of them. Empty input returns no rows; columns other than ``vec_id`` and ``embedding`` are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from offercast.llm.prefix_forest import MAX_TREES, PrefixForest
from offercast.llm.prefix_routing import ShardRouter, sort_key
from offercast.operators.scratch import materialize
from offercast.operators.small_tables import broadcast_if_small

# Per-task memory targets for a shard plus its forest, and for a lane of queries plus its results.
SHARD_BYTES = 128 * 2**20
BLOCK_BYTES = 64 * 2**20
BYTES_PER_TREE_ENTRY = 12
BYTES_PER_RESULT = 32

_RESULT_SCHEMA = "vec_id long, score double"

# Takes a shard and a table of queries, and yields the result columns for each query.
SearchFn = Callable[["_Shard", pa.Table], Iterator[dict[str, np.ndarray]]]


class SearchParams(NamedTuple):
    """The maximum shard probe cost (``detour``) and tree entries to scan per shard (``budget``)."""

    detour: float
    budget: int


@dataclass(frozen=True)
class ForestIndex:
    """Valid vectors and their shard ids. Forests are rebuilt from these and the router's seed."""

    vectors: DataFrame
    router: ShardRouter
    trees: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, trees: int = 128, seed: int = 0
    ) -> ForestIndex:
        if not 0 < trees <= MAX_TREES:
            raise ValueError(f"trees must be between 1 and {MAX_TREES}")
        keyed_df = materialize(
            _filter_valid_embeddings(embeddings).withColumn("key", _routing_key(seed))
        )
        total_bytes = (
            keyed_df.agg(F.sum(_bytes(BYTES_PER_TREE_ENTRY * trees))).first()[0] or 0
        )
        parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
        router = ShardRouter.fit(
            keyed_df, max(math.ceil(total_bytes / SHARD_BYTES), parallelism), seed
        )
        return cls(
            keyed_df.withColumn("shard", router.shard_of("key")).drop("key"),
            router,
            trees,
        )

    def effort_for(
        self, queries: DataFrame, k: int, recall: float, max_queries: int = 256
    ) -> SearchParams:
        """Calibrate search parameters to just reach ``recall`` at ``k`` on a query sample.

        Samples up to ``max_queries`` queries. Half of the allowed misses are allocated to shard
        routing, and the rest to the forest search.
        """
        router = self.router

        def search_brute_force(shard: _Shard, query_table: pa.Table) -> Iterator[dict]:
            probe_costs = router.detours_to(
                shard.number, query_table["embedding"].combine_chunks()
            )
            ids = query_table["vec_id"].to_numpy()
            vectors = _to_matrix(query_table)
            top_k = shard.best(ids, vectors, shard.forest.root_masks(len(ids)), k)
            for vector, probe_cost, (rows, scores) in zip(
                vectors, probe_costs, top_k, strict=True
            ):
                required_params = {"detour": probe_cost.repeat(len(rows))}
                required_params["budget"] = shard.forest.budgets_needed(vector, rows)
                yield {"vec_id": shard.ids[rows], "score": scores} | required_params

        sample_df = (
            _filter_valid_embeddings(queries).orderBy(_row_hash()).limit(max_queries)
        )
        columns = f"{_RESULT_SCHEMA}, detour double, budget long"
        exact_df = self._visit(
            self._everywhere(sample_df), k, search_brute_force, columns
        )
        probe_costs, budgets = map(
            np.asarray,
            _select_top_k(exact_df, k).select(*SearchParams._fields).toArrow().columns,
        )
        if not len(probe_costs):
            return SearchParams(0.0, 0)
        max_cost = np.sort(probe_costs)[
            math.ceil((1 + recall) / 2 * len(probe_costs)) - 1
        ]
        budget = np.sort(budgets[probe_costs <= max_cost])[
            math.ceil(recall * len(probe_costs)) - 1
        ]
        return SearchParams(float(max_cost), int(budget))

    def visits(self, queries: DataFrame, detour: float) -> DataFrame:
        """Return one row for each valid query and ``shard`` it is routed to."""
        shard_ids = self.router.shards_within("embedding", detour)
        return _filter_valid_embeddings(queries).withColumn("shard", explode(shard_ids))

    def search(self, queries: DataFrame, k: int, params: SearchParams) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

        Self-matches are excluded, and ties are broken by id. Queries with fewer than ``k`` results
        widen the search up to the root and across all shards, so they return fewer only if no
        more candidates exist.
        """

        def search_candidates(shard: _Shard, query_table: pa.Table) -> Iterator[dict]:
            vectors = _to_matrix(query_table)
            masks = shard.forest.candidate_masks(
                vectors, params.budget, k + shard.most_rows_per_id
            )
            for rows, scores in shard.best(
                query_table["vec_id"].to_numpy(), vectors, masks, k
            ):
                yield {"vec_id": shard.ids[rows], "score": scores}

        def search_and_rank(probes_df: DataFrame) -> DataFrame:
            ranked_df = _select_top_k(
                self._visit(probes_df, k, search_candidates, _RESULT_SCHEMA), k
            )
            return ranked_df.select("query_id", "rank", "vec_id", "score")

        results_df = materialize(search_and_rank(self.visits(queries, params.detour)))
        complete_df = results_df.where(col("rank") == k).select("query_id")
        incomplete_df = _filter_valid_embeddings(queries).join(
            complete_df, col("vec_id") == col("query_id"), "anti"
        )
        if incomplete_df.isEmpty():
            return results_df
        return results_df.join(complete_df, "query_id", "semi").union(
            search_and_rank(self._everywhere(incomplete_df))
        )

    def _everywhere(self, queries: DataFrame) -> DataFrame:
        all_shards = sequence(lit(0), lit(self.router.shards - 1)).cast("array<long>")
        return queries.withColumn("shard", explode(all_shards))

    def _visit(
        self, probes_df: DataFrame, k: int, search_fn: SearchFn, columns: str
    ) -> DataFrame:
        """Search each probed shard, replicating it across lanes if its queries exceed one task."""
        trees, seed = self.trees, self.router.seed

        def search_shard(query_table: pa.Table, rows: pa.Table) -> pa.Table:
            if not query_table.num_rows or not rows.num_rows:
                return pa.table({})
            results = list(search_fn(_Shard(rows, trees, seed), query_table))
            ids = np.repeat(
                query_table["vec_id"].to_numpy(),
                [len(result["vec_id"]) for result in results],
            )
            result_columns = {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
            return pa.table({"query_id": ids} | result_columns)

        probes_df = materialize(probes_df)
        num_lanes = ceil(F.sum(_bytes(BYTES_PER_RESULT * k)) / BLOCK_BYTES).alias(
            "lanes"
        )
        lanes_df = materialize(probes_df.groupBy("shard").agg(num_lanes))
        num_tasks = lanes_df.agg(F.sum("lanes")).first()[0] or 1
        lanes_df, group_keys = broadcast_if_small(lanes_df), ["length", "shard", "lane"]

        def group_by_lane(rows: DataFrame, lane: Column) -> GroupedData:
            rows = rows.join(lanes_df, "shard").withColumn("lane", lane)
            # Re-alias to get fresh column ids, since both sides of the cogroup share lineage.
            rows = rows.select(*(col(name).alias(name) for name in rows.columns))
            # Groups are compute-heavy for their size, so Spark must not coalesce small partitions.
            return rows.repartition(2 * num_tasks, *group_keys).groupBy(*group_keys)

        query_groups = group_by_lane(probes_df, pmod(_row_hash(), "lanes"))
        vector_groups = group_by_lane(
            self.vectors, explode(sequence(lit(0), col("lanes") - 1))
        )
        return query_groups.cogroup(vector_groups).applyInArrow(
            search_shard, f"query_id long, {columns}"
        )


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Index the embeddings and search them with parameters calibrated to the target ``recall``."""
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    index = ForestIndex.build(embeddings)
    return index.search(queries, k, index.effort_for(queries, k, recall))


class _Shard:
    def __init__(self, rows: pa.Table, trees: int, seed: int) -> None:
        rows = rows.sort_by("vec_id")
        self.number = rows["shard"][0].as_py()
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_matrix(rows)
        self.most_rows_per_id = np.unique(self.ids, return_counts=True)[1].max()
        self.forest = PrefixForest(self.vectors, trees, seed)

    def best(
        self, ids: np.ndarray, queries: np.ndarray, masks: Iterator[np.ndarray], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's top ``k`` row indices and scores. Each mask covers one query batch.

        One matrix product per mask produces a shortlist, which is then rescored row by row so
        that identical vectors get exactly the same score.
        """
        max_abs, offset = np.abs(self.vectors).max(), 0
        for is_candidate in masks:
            batch = slice(offset, offset := offset + len(is_candidate))
            rows = np.flatnonzero(is_candidate.any(axis=0))
            is_shortlisted = is_candidate.take(rows, axis=1) & (
                self.ids[rows] != ids[batch, None]
            )
            if len(rows) > k:
                scaled = queries[batch] / np.abs(queries[batch]).max(
                    axis=1, keepdims=True
                )
                # Shift the approximate scores to at least 1 so that 0 can mark excluded rows.
                approx_scores = (
                    scaled @ (self.vectors[rows] / max_abs).T + (scaled.shape[1] + 1)
                ) * is_shortlisted
                tolerance = 1e-15 * scaled.shape[1] ** 2
                is_shortlisted &= (
                    approx_scores
                    >= np.partition(approx_scores, -k, axis=1)[:, -k, None] - tolerance
                )
            for query, row_mask in zip(queries[batch], is_shortlisted, strict=True):
                scores = np.einsum(
                    "ij,j->i", self.vectors[shortlist := rows[row_mask]], query
                )
                order = np.argsort(-scores, kind="stable")[:k]
                yield shortlist[order], scores[order]


def _select_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return scored_df.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return (
        embeddings.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .select(
            col("vec_id").cast("long"), "embedding", size("embedding").alias("length")
        )
        .distinct()
    )


def _bytes(overhead_bytes: int) -> Column:
    return 8 * col("length") + overhead_bytes


def _row_hash() -> Column:
    return xxhash64("vec_id", "embedding")


def _routing_key(seed: int) -> Column:
    return sort_key("embedding", _row_hash(), seed)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(rows.num_rows, -1)
