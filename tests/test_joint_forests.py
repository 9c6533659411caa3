"""Tests for jointly trained forests against separate fits, a recursive reference tree and MLlib."""

from dataclasses import astuple, replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Estimator

from offercast import ResponseModel
from offercast.jobs import training
from offercast.models import experiments, forest, joint_forests
from offercast.models.dataset import Examples
from offercast.models.joint_forests import NUM_BINS, ForestParams
from offercast.models.scaled import FAMILIES
from offercast.models.tuning import measure
from offercast.queries import modelling, predictions
from offercast.queries.folder import SETTINGS, campaign_paths, table

SMALL_GRID = (forest.ForestCandidate(2, 1), forest.ForestCandidate(3, 2))


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    """Build a dataset where two of four features determine the label, with 10% label noise."""
    feature_names = ["a", "b", "c", "d"]
    exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}" for name in feature_names
    ]
    df = spark.range(forest.JOINT_TUNING_ROWS).selectExpr(
        "id * 7919 - 5 AS seq", *exprs
    )
    labelled = df.selectExpr(
        "*", "int((a + b > 1.1) != (pmod(seq, 10) = 0)) AS responded"
    )
    return Examples.of(labelled, feature_names, SETTINGS)


def test_large_dataset_tuning_matches_mllib_without_per_candidate_fits(
    examples, monkeypatch
):
    shallow, deep = grid = [
        forest.ForestCandidate(20, 1),
        forest.ForestCandidate(20, 6, "entropy"),
    ]
    holdout_filter = "pmod(xxhash64(seq), 5) = 0"
    model = deep.fit(examples, examples.rows.where(f"NOT {holdout_filter}"))
    expected = measure(model, examples.rows.where(holdout_filter)).accuracy
    monkeypatch.setattr(Estimator, "fit", lambda *_: pytest.fail("fitted on its own"))
    tuning = forest.tune(examples, grid)
    assert float(tuning.accuracies[deep]) == pytest.approx(expected, abs=0.02)
    assert tuning.accuracies[shallow] < tuning.accuracies[deep]


def test_candidate_score_is_independent_of_grid_and_partitioning(examples, monkeypatch):
    params = ForestParams(3, 2, "gini")
    grid_results = joint_forests.cross_validate(
        examples, [params, ForestParams(5, 3, "entropy")]
    )
    monkeypatch.setattr(joint_forests, "BLOCK_ROWS", 1_000)
    monkeypatch.setattr(joint_forests, "MIN_PARTITION_ROWS", 7_000)
    repartitioned = replace(examples, rows=examples.rows.repartition(7))
    single_results = joint_forests.cross_validate(repartitioned, [params])
    assert sorted(single_results) == sorted(
        result for result in grid_results if result[0] == 0
    )
    assert (len(single_results), sum(size for *_, size in single_results)) == (
        5,
        examples.size,
    )


def reference_tree_probability(
    tree, bins, labels, weights, criterion, depth, level=0, node=0
) -> np.ndarray:
    """Return each row's response probability using a recursive, exhaustive split search."""

    def impurity(mask: np.ndarray) -> float:
        counts = np.bincount(labels[mask], weights[mask])
        probs = counts[counts > 0] / counts.sum()
        return (
            counts.sum()
            * probs
            @ (1 - probs if criterion == "gini" else -np.log2(probs))
        )

    node_probs = np.full(len(labels), np.average(labels, weights=weights))
    if level == depth:
        return node_probs
    feature_subset = replace(tree, levels=tree.levels[:level]).tried_features()[:, node]
    splits = [
        bins[:, feature] > threshold
        for feature in feature_subset
        for threshold in range(NUM_BINS)
    ]
    right = min(splits, key=lambda mask: impurity(mask) + impurity(~mask))
    if impurity(right) + impurity(~right) > impurity(right | ~right) - 1e-9:
        return node_probs
    probs = node_probs.copy()
    for child, mask in enumerate((~right, right), 2 * node):
        child_data = bins[mask], labels[mask], weights[mask]
        probs[mask] = reference_tree_probability(
            tree, *child_data, criterion, depth, level + 1, child
        )
    return probs if len(set(probs > 0.5)) > 1 else node_probs


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_tree_matches_reference_on_bootstrap_sample_of_training_folds(criterion):
    rng, size = np.random.default_rng(1), 6_000
    keys = rng.integers(2**64, size=size, dtype=np.uint64)
    folds = np.arange(size, dtype=np.int32) % 5
    bins = rng.integers(0, NUM_BINS, (size, 9), np.uint8)
    labels = (bins[:, :5].sum(axis=1) + rng.normal(0, 10, size) > 78).astype(np.uint8)
    columns = [[array.tobytes()] for array in (keys, folds, labels, bins)]
    batch = pa.record_batch(columns, ["keys", "folds", "labels", "bins"])
    tree = joint_forests._Tree(seed=-3, number=0, width=9)
    for _ in range(4):
        fold_forest = joint_forests._Forest(2, criterion, (tree,))
        counts = pa.Table.from_batches(fold_forest.count(0, [batch]))
        tree = tree.grown(
            tree.best_splits(joint_forests._sum_counts(counts), criterion)
        )

    weights = joint_forests._poisson_quantiles(2**16)[tree.draws(keys)]
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.06)
    for depth, nodes in enumerate(tree.descend(bins, 9 * np.arange(size))):
        expected = reference_tree_probability(
            tree, bins, labels, 1.0 * weights * (folds != 2), criterion, depth
        )
        assert tree.leaf_shares(depth)[nodes] == pytest.approx(expected)


@pytest.fixture(scope="module")
def arrays() -> tuple[np.ndarray, ...]:
    """Return the keys, folds, labels and binned features of a random dataset."""
    rng, size = np.random.default_rng(2), 3_001
    keys = rng.integers(2**64, size=size, dtype=np.uint64)
    folds = np.arange(size, dtype=np.int32)
    bins = rng.integers(0, NUM_BINS, (size, 9), np.uint8)
    return keys, folds % 5, rng.integers(0, 2, size, np.uint8), bins


def make_record_batches(arrays, block_rows: int = 100) -> list[pa.RecordBatch]:
    columns = [
        [a[n : n + block_rows].tobytes() for n in range(0, len(a), block_rows)]
        for a in arrays
    ]
    return [pa.record_batch(columns, ["keys", "folds", "labels", "bins"])]


def make_random_tree(tree_id: int, depth: int, variant: int = 0):
    rng = np.random.default_rng([tree_id, variant])
    tree = joint_forests._Tree(1, tree_id, 9)
    for num_nodes in 2 ** np.arange(depth):
        splits = rng.integers(0, 9, num_nodes), rng.integers(0, NUM_BINS + 1, num_nodes)
        tree = tree.grown(joint_forests._TreeLevel(*splits, rng.random(3 * num_nodes)))
    return tree


@pytest.mark.parametrize(("depth", "max_trees"), [(0, 100), (3, 4), (7, 25), (9, 100)])
def test_batched_histograms_match_per_tree_histograms(
    arrays, monkeypatch, depth, max_trees
):
    monkeypatch.setattr(joint_forests, "MAX_LEAVES", max_trees * 2 ** (depth + 1))
    keys, folds, labels, bins = arrays
    forest_trees = [
        tuple(make_random_tree(n, depth, i % 3) for n in range(3)) for i in range(10)
    ]
    forests = [
        joint_forests._Forest(n // 2, "gini", trees)
        for n, trees in enumerate(forest_trees)
    ]
    tasks = [
        list(run(make_record_batches(arrays)))
        for run in joint_forests._plan_workloads(forests, depth + 1)
    ]
    histograms = {
        (c["forest"][0].as_py(), c["tree"][0].as_py()): c
        for task in tasks
        for c in task
    }
    assert (
        len(histograms) == sum(map(len, tasks)) == 30
        and max(map(len, tasks)) <= max_trees
    )

    for (forest_id, tree_id), counts in histograms.items():
        tree = forest_trees[forest_id][tree_id]
        rows = np.arange(len(keys))
        weights = joint_forests._poisson_quantiles(2**16)[tree.draws(keys)] * (
            folds != forest_id // 2
        )
        *_, nodes = tree.descend(bins, 9 * rows)
        expected = np.zeros((3, 2**depth, 2, NUM_BINS), int)
        for slot, features in enumerate(tree.tried_features()):
            np.add.at(
                expected[slot], (nodes, labels, bins[rows, features[nodes]]), weights
            )
        assert np.array_equal(joint_forests._sum_counts(counts), expected.ravel())


def test_trees_with_identical_splits_route_each_row_once(arrays, monkeypatch):
    routed_keys = []
    original_lowest_nodes = joint_forests._Tree.lowest_nodes

    def spy_lowest_nodes(tree, rows, selected, offsets):
        routed_keys.extend(rows.keys[selected])
        return original_lowest_nodes(tree, rows, selected, offsets)

    monkeypatch.setattr(joint_forests._Tree, "lowest_nodes", spy_lowest_nodes)
    forests = [
        joint_forests._Forest(n // 2, "gini", (make_random_tree(0, 3),))
        for n in range(10)
    ]
    (run,) = joint_forests._plan_workloads(forests, 4)
    assert len(list(run(make_record_batches(arrays)))) == 10
    assert len(routed_keys) == len(set(routed_keys)) > 1_500


def test_all_candidates_are_scored_without_traversing_each_upper_level(
    arrays, monkeypatch
):
    _, folds, labels, bins = arrays
    trees = tuple(make_random_tree(tree_id, 10) for tree_id in range(4))
    grid = [
        ForestParams(size, depth, "gini") for size in (2, 4) for depth in (0, 6, 8, 10)
    ]
    paths = [
        [n.copy() for n in t.descend(bins, 9 * np.arange(len(bins)))] for t in trees
    ]
    expected = []
    for size, depth, _ in grid:
        probs = [
            tree.leaf_shares(depth)[path[depth]]
            for tree, path in zip(trees[:size], paths)
        ]
        expected.append(((np.mean(probs, axis=0) > 0.5) == labels)[folds == 2].sum())
    steps = []
    original_descend = joint_forests._Tree.descend
    monkeypatch.setattr(
        joint_forests._Tree,
        "descend",
        lambda *a: (steps.append(1) or n for n in original_descend(*a)),
    )
    scores = joint_forests._Forest(2, "gini", trees).score(
        grid, make_record_batches(arrays, 1_000)
    )
    assert pa.Table.from_batches(scores)["right"].to_pylist() == expected
    assert len(steps) <= 4 * len(trees)


@pytest.fixture
def single_fits(monkeypatch) -> list[tuple]:
    """Force joint tuning at any row count and record the parameters of remaining MLlib fits."""
    fit_calls, original_fit = [], Estimator.fit

    def spy_fit(estimator, df):
        fit_calls.append(
            (estimator.getNumTrees(), estimator.getMaxDepth(), estimator.getImpurity())
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(forest, "JOINT_TUNING_ROWS", 0)
    monkeypatch.setattr(Estimator, "fit", spy_fit)
    return fit_calls


def test_training_fits_and_saves_only_best_candidate(
    spark, small_dir, tmp_path, single_fits
):
    paths = (*campaign_paths(small_dir), str(tmp_path))
    report = training.fit_response_model(spark, *paths, SETTINGS, SMALL_GRID).first()
    saved = ResponseModel.load(spark, str(tmp_path)).main
    assert single_fits == [report[3:6]] == [astuple(saved.candidate)]
    assert saved.train_rows == report.train_rows and report.cv_accuracy > 0.5


def test_tuning_reports_full_grid_and_refits_best_candidate(
    spark, small_dir, single_fits
):
    report = modelling.tune_random_forest(spark, small_dir).collect()
    assert [row[:3] for row in report] == list(map(astuple, forest.PARAM_GRID))
    assert single_fits == [row[:3] for row in report if row.best]
    assert all(row.cv_accuracy > 0.5 for row in report)


def test_requests_are_scored_after_one_fit_per_cohort(
    spark, small_dir, monkeypatch, single_fits
):
    family = FAMILIES["rfc"]._replace(tune=lambda data: forest.tune(data, SMALL_GRID))
    monkeypatch.setattr(experiments, "FAMILIES", {"rfc": family})
    scored = predictions.score_with_best_model(spark, small_dir).collect()
    assert len(scored) == table(spark, small_dir, "score_requests").count()
    assert (
        len(single_fits)
        == len({row.cohort for row in scored if row.model == "rfc"})
        > 0
    )
