"""Tests for LSH forest nearest-neighbour search, using brute force as the reference."""

import math

import numpy as np

from offercast.llm import nearest, queries
from offercast.llm.prefix_forest import PrefixForest
from offercast.operators.small_tables import constant_table
from tests.llm.support import with_conflicting_columns
from tests.support import to_sorted_rows


def make_embeddings_df(spark, rows):
    df = constant_table(spark, rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df, "query_id rank score shard block length")


def compute_recall(
    result_df, ids: np.ndarray, vectors: np.ndarray, k: int = 20
) -> float:
    """Return mean recall@k, asserting that each query has k ranked results with exact scores."""
    results_by_query = dict(
        iter(result_df.toPandas().sort_values("rank").groupby("query_id"))
    )
    recalls = []
    assert sorted(results_by_query) == sorted(ids[ids % 20 == 0])
    for query_id, neighbours in results_by_query.items():
        scores = dict(zip(ids, vectors @ vectors[ids == query_id][0], strict=True))
        del scores[query_id]
        assert neighbours["rank"].tolist() == list(range(1, k + 1))
        assert neighbours["score"].is_monotonic_decreasing
        assert np.allclose(
            neighbours["score"], neighbours["vec_id"].map(scores), rtol=1e-12, atol=0
        )
        recalls.append(
            neighbours["vec_id"].isin(sorted(scores, key=scores.get)[-k:]).mean()
        )
    return np.mean(recalls)


def test_similar_embeddings_recall_is_at_least_90_percent(spark, sample_dir):
    embeddings_pdf = queries.table(spark, sample_dir, "embeddings").toPandas()
    vectors = np.stack(embeddings_pdf["embedding"]).astype(float)
    result_df = queries.similar_embeddings(spark, sample_dir)
    assert (
        compute_recall(result_df, embeddings_pdf["vec_id"].to_numpy(), vectors) >= 0.9
    )


def test_recall_holds_with_varying_norms_and_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_BYTES", 100_000)
    rng = np.random.default_rng(0)
    ids = np.arange(6_000)
    vectors = rng.normal(size=(6_000, 24)) * rng.lognormal(0, 0.4, (6_000, 1))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = nearest.find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 20 = 0"), k=20
    )
    assert compute_recall(result_df, ids, vectors) >= 0.9


def test_forest_finds_neighbours_within_candidate_budget_on_clustered_data():
    rng = np.random.default_rng(1)
    vectors = (
        np.repeat(rng.normal(size=(200, 32)), 25, axis=0)
        + rng.normal(size=(5_000, 32)) / 5
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = PrefixForest(vectors, trees=32, seed=0)
    query_vectors = vectors[::100]
    masks = np.vstack(list(forest.candidate_masks(query_vectors, budget=400)))
    for query, candidates in zip(
        query_vectors, map(np.flatnonzero, masks), strict=True
    ):
        assert (
            set(np.argsort(vectors @ query)[-20:]) <= set(candidates)
            and len(candidates) < 400
        )
        required_budgets = forest.budgets_needed(query, np.arange(5_000))
        assert np.flatnonzero(required_budgets <= 400).tolist() == candidates.tolist()


def test_shard_probes_grow_sublinearly_with_shard_count_on_clustered_data(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    ids = np.arange(10_000)
    probe_stats = []
    vectors = rng.normal(size=(251, 32))[ids % 251] + rng.normal(size=(10_000, 32)) / 8
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    for shard_bytes in (640_000, 40_000):
        monkeypatch.setattr(nearest, "SHARD_BYTES", shard_bytes)
        index = nearest.ForestIndex.build(embeddings_df, trees=32)
        search_params = index.effort_for(queries_df, k=20, recall=0.96, max_queries=64)
        assert (
            compute_recall(index.search(queries_df, 20, search_params), ids, vectors)
            >= 0.9
        )
        probe_stats.append(
            (
                index.router.shards,
                index.visits(queries_df, search_params.detour).count() / 500,
            )
        )
    (_, baseline_avg_probes), (num_shards, avg_probes) = probe_stats
    assert num_shards == 160 and avg_probes < 8 and avg_probes < 4 * baseline_avg_probes


def test_heavily_duplicated_vector_does_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_BYTES", 150_000)
    vectors = np.random.default_rng(3).normal(size=(3_000, 4))
    vectors[::3] = 1
    index = nearest.ForestIndex.build(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    shard_sizes = [size for _, size in index.vectors.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 3_000 and max(shard_sizes) < 150


def test_vectors_sharing_an_id_are_all_used_as_queries_and_candidates(spark):
    embeddings_df = make_embeddings_df(
        spark, [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [5.0, 1.0]), (2, [2.0, 3.0])]
    )
    result_df = nearest.find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id < 2"), k=3
    )
    assert to_sorted_rows(result_df) == [
        *[(0, 1, 1, 5.0), (0, 2, 2, 3.0), (0, 3, 2, 2.0)],
        *[(1, 1, 2, 13.0), (1, 2, 0, 5.0), (1, 3, 0, 1.0)],
    ]


def test_search_falls_back_to_all_shards_with_too_few_candidates(spark):
    embeddings_df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(4).normal(size=(40, 6)).tolist())
    )
    result_df = nearest.ForestIndex.build(embeddings_df).search(
        embeddings_df, 30, nearest.SearchParams(detour=0, budget=1)
    )
    assert set(to_sorted_rows(result_df.groupBy("query_id").count())) == {
        (query_id, 30) for query_id in range(40)
    }


def test_ties_between_duplicates_are_broken_by_lowest_id(spark):
    embeddings_df = make_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(300)]
    )
    result_df = nearest.find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id IN (1, 200)"), k=3
    )
    assert [row[2] for row in to_sorted_rows(result_df)] == [0, 2, 3, 0, 1, 2]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [1e200, 1.0]),
        (2, [1e200, 1.0]),
        (3, [1.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = nearest.find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id NOT IN (1, 2)"), k=20
    )
    assert to_sorted_rows(result_df) == [(0, 1, 2, 1e200), (0, 2, 1, -2.0)]


def test_empty_input_returns_no_rows(spark):
    assert (
        nearest.find_nearest_neighbours(
            make_embeddings_df(spark, []), make_embeddings_df(spark, []), 5
        ).count()
        == 0
    )
