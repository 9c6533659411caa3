"""Test the k-nearest-neighbour join against a brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from offercast.operators import neighbours, spatial_blocks
from offercast.operators.small_tables import constant_table
from tests.support import (
    STATIC_PLAN_CONF,
    brute_force_nearest,
    configured,
    physical_plan,
    stored_plans,
)

SCHEMA = "id long, vector array<double>, group int, label int"


def generate_points(size: int, seed: int) -> np.ndarray:
    """Generate points with continuous and binary features, distance ties, duplicates and outliers."""
    rng = np.random.default_rng(seed)
    vectors = np.column_stack(
        [rng.normal(size=(size, 3)), rng.integers(0, 2, (size, 2))]
    )
    vectors[1::3] = vectors[1::3].round()
    vectors[::3] = 0.5
    vectors[2::300, 0] *= 1e5
    return vectors


def make_vectors_df(spark, ids, vectors, groups):
    columns = (column.tolist() for column in (ids, vectors, groups, ids % 2))
    return constant_table(spark, zip(*columns), SCHEMA)


def group_neighbours_by_query(neighbours_df) -> dict:
    rows = neighbours_df.toArrow().to_pandas().sort_values("place")
    return dict(iter(rows.groupby("id")))


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"MIN_CELL_POINTS": 60, "MAX_CELL_POINTS": 60},
        {"MAX_BLOCK_POINTS": 500, "MIN_LANE_QUERIES": 200, "MAX_LANE_QUERIES": 200},
    ],
    ids=["default", "many cells", "blocks and lanes"],
)
def test_exact_search_matches_brute_force_excluding_own_group(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = generate_points(3_000, seed=1)
    ids = np.random.default_rng(2).permutation(3_000) * 10**12 - 5
    groups = np.arange(3_000) % 4
    points_df = make_vectors_df(spark, ids, vectors, groups)

    actual = group_neighbours_by_query(
        neighbours.nearest_neighbours(points_df, points_df, k=7)
    )

    for query_id, vector, group in zip(ids, vectors, groups, strict=True):
        is_candidate = groups != group
        nearest, distances = brute_force_nearest(
            vector, vectors[is_candidate], ids[is_candidate], 7
        )
        assert (
            actual[query_id]["neighbour_id"].tolist()
            == ids[is_candidate][nearest].tolist()
        )
        assert actual[query_id]["distance"].tolist() == pytest.approx(
            distances.tolist()
        )


def make_arrow_table(vectors: np.ndarray) -> pa.Table:
    ids = np.arange(len(vectors))
    columns = ids, vectors.tolist(), ids % 5, ids % 2, np.full(len(ids), np.inf)
    return pa.table(list(columns), ["id", "vector", "group", "label", "limit"])


def test_block_index_prunes_to_about_k_candidates_per_query():
    vectors = np.random.default_rng(8).normal(size=(6_000, 6))
    block_index = neighbours._BlockIndex(make_arrow_table(vectors), 100)
    query_indices, _ = block_index._candidates(
        block_index.points, vectors, k=10, reach=1
    )
    assert 10 * len(vectors) <= len(query_indices) < 11 * len(vectors)


@pytest.mark.parametrize("scale", [1e-6, 1, 1e6])
@pytest.mark.parametrize("leaf_size", [4, 200])
def test_block_index_finds_nearest_points_at_any_scale(scale, leaf_size):
    vectors = generate_points(900, seed=9) * scale
    ids = np.arange(900)
    block_index = neighbours._BlockIndex(make_arrow_table(vectors), leaf_size)
    actual = (
        block_index.nearest(block_index.points, k=7, reach=1)
        .values.field("neighbour_id")
        .to_numpy()
    )
    sq_distances = (
        ((vectors[:, None] - vectors) ** 2)
        .sum(axis=2)
        .round(neighbours.DISTANCE_DECIMALS)
    )
    sq_distances[ids[:, None] % 5 == ids % 5] = np.inf
    assert (
        actual.reshape(900, 7).tolist()
        == sq_distances.argsort(kind="stable")[:, :7].tolist()
    )


def test_approximate_search_stays_within_distance_bound(spark):
    points = generate_points(6_000, seed=3)
    queries = generate_points(500, seed=4)
    point_ids = np.arange(6_000)
    query_ids = np.arange(500)
    actual = group_neighbours_by_query(
        neighbours.nearest_neighbours(
            make_vectors_df(spark, query_ids, queries, np.zeros(500, int)),
            make_vectors_df(spark, point_ids, points, np.ones(6_000, int)),
            k=5,
            reach=0.5,
        )
    )
    for query_id, vector in enumerate(queries):
        _, true_distances = brute_force_nearest(vector, points, point_ids, 5)
        assert actual[query_id]["neighbour_id"].nunique() == 5
        assert (actual[query_id]["distance"] <= 2 * true_distances + 1e-6).all()


@pytest.mark.parametrize(("points", "queries"), [(0, 3), (1, 3), (3, 3), (3, 0)])
def test_returns_all_pairs_with_fewer_than_k_points(spark, points, queries):
    def make_1d_points(size, group):
        ids = np.arange(size)
        return make_vectors_df(spark, ids, ids[:, None] * 1.0, np.full(size, group))

    result_df = neighbours.nearest_neighbours(
        make_1d_points(queries, 0), make_1d_points(points, 1), k=5
    )
    assert result_df.count() == points * queries


def test_queries_are_shuffled_by_id_only_for_ranking(spark):
    ids = np.arange(5_000)
    points_df = make_vectors_df(
        spark, ids, np.random.default_rng(7).normal(size=(5_000, 3)), ids
    )
    with configured(spark, STATIC_PLAN_CONF), stored_plans() as plans:
        plans.append(
            physical_plan(neighbours.nearest_neighbours(points_df, points_df, k=3))
        )
    assert "".join(plans).count("hashpartitioning(id#") == 1
    assert not any("SortMergeJoin" in plan for plan in plans)


def test_oversized_cell_is_split_so_queries_probe_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_CELLS", 1)
    monkeypatch.setattr(neighbours, "MAX_BLOCK_POINTS", 200)
    probe_dfs, plan_tasks = [], neighbours._plan_tasks
    monkeypatch.setattr(
        neighbours, "_plan_tasks", lambda df: probe_dfs.append(df) or plan_tasks(df)
    )
    ids = np.arange(3_000)
    vectors = np.random.default_rng(5).normal(size=(3_000, 3))
    points_df = make_vectors_df(spark, ids, vectors, ids)

    actual = group_neighbours_by_query(
        neighbours.nearest_neighbours(points_df.where("id < 400"), points_df, k=5)
    )

    for query_id, vector in enumerate(vectors[:400]):
        nearest, _ = brute_force_nearest(vector, vectors, ids, 6)
        assert actual[query_id]["neighbour_id"].tolist() == nearest[1:].tolist()
    num_blocks = probe_dfs[0].select("cell", "block").distinct().count()
    assert (
        num_blocks >= 15 and sum(df.count() for df in probe_dfs) < 400 * num_blocks / 5
    )


@pytest.mark.parametrize("halvings", [8, 1], ids=["at once", "in rounds"])
def test_split_rewrites_only_oversized_blocks(spark, monkeypatch, halvings):
    materialized_dfs = []
    materialize = spatial_blocks.materialize
    monkeypatch.setattr(spatial_blocks, "HALVINGS", halvings)
    monkeypatch.setattr(
        spatial_blocks,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    rng = np.random.default_rng(6)
    ids = np.arange(3_100)
    vectors = np.column_stack(
        [rng.normal(size=(3_100, 2)), rng.integers(0, 2, 3_100) * 3]
    )
    cells = np.repeat(np.arange(12), [1_000, 300, *[180] * 10])
    vectors[cells == 1] = 0.5
    points_df = make_vectors_df(spark, ids, vectors, cells).withColumnRenamed(
        "group", "cell"
    )

    assigned_df, blocks_df = spatial_blocks.split_into_blocks(
        points_df, axes=3, max_points=200
    )

    rewritten = [df.toPandas() for df in materialized_dfs if "vector" in df.columns]
    assert len(rewritten) == (1 if halvings == 8 else 3)
    assert all(set(pdf["cell"]) == {0} for pdf in rewritten)
    block_stats = {
        (row.cell, row.block): (row.size, row.low, row.high)
        for row in blocks_df.collect()
    }
    ids_by_block = dict(iter(assigned_df.toPandas().groupby(["cell", "block"])["id"]))
    assert ids_by_block.keys() == block_stats.keys() and len(block_stats) == 8 + 11
    assert sorted(np.concatenate(list(ids_by_block.values()))) == ids.tolist()
    for (cell, block), point_ids in ids_by_block.items():
        bounds = (
            vectors[point_ids].min(axis=0).tolist(),
            vectors[point_ids].max(axis=0).tolist(),
        )
        assert block_stats[cell, block] == (len(point_ids), *bounds) and (
            len(point_ids) <= 200 or cell == 1
        )
