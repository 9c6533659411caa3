"""Test the three classifier families and their tuning against exact or brute-force references."""

import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from offercast import ResponseModel
from offercast.jobs import scoring, training
from offercast.models import experiments, forest, knn, logistic
from offercast.models.dataset import Examples, ModelData
from offercast.models.scaled import FAMILIES, ScaledClassifier
from offercast.operators import neighbours
from offercast.plans import features
from offercast.plans.features import FEATURES
from offercast.plans.lookups import Lookups
from offercast.queries import modelling, predictions, preparation
from offercast.queries.folder import SETTINGS, load_campaign, table_path
from tests import messy
from tests.support import (
    assert_same_rows,
    brute_force_nearest,
    reference_accuracy,
    reference_probability,
    forest_probability,
    to_matrix,
    fit_newton_logistic,
    to_sorted_rows,
    run_statement_as_pandas,
    standardise,
    split_train_validation,
    write_data_dir,
)


def find_nearest_rows(
    train: pd.DataFrame, test: pd.DataFrame, k: int, columns=FEATURES
) -> tuple:
    points = to_matrix(train, columns)
    ids = train["seq"].to_numpy()
    results = [
        brute_force_nearest(query, points, ids, k) for query in to_matrix(test, columns)
    ]
    return tuple(map(np.array, zip(*results, strict=True)))


@pytest.fixture(scope="module")
def table(spark, sample_dir):
    return features.build_training_table(
        features.build_receipt_features(load_campaign(spark, sample_dir)), SETTINGS
    )


@pytest.fixture(scope="module")
def data(table):
    return ModelData.of(table, SETTINGS)


@pytest.fixture(scope="module")
def train(data):
    return data.train.with_folds().toArrow().to_pandas()


@pytest.fixture(scope="module")
def validation(data):
    return data.validation.orderBy("seq").toArrow().to_pandas()


@pytest.fixture(scope="module")
def folds(train):
    return [
        (train[train["fold"] != fold], train[train["fold"] == fold])
        for fold in range(5)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_folds_are_balanced_and_independent_of_partitioning(
    spark, sample_dir, data, train
):
    sizes = train.groupby(["responded", "fold"]).size().unstack()
    assert sizes.shape == (2, 5) and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    repartitioned_df = replace(
        data.train, rows=data.train.rows.repartition(7)
    ).with_folds()
    for folds_df in (repartitioned_df, preparation.stratified_folds(spark, sample_dir)):
        assert dict(folds_df.select("seq", "fold").collect()) == dict(
            zip(train["seq"], train["fold"])
        )


def test_scaler_can_be_fitted_on_training_rows_only(table, data):
    scaled_on_train = ModelData.of(table, replace(SETTINGS, scale_on_train=True))
    assert scaled_on_train.scaler.row_count == data.train.size < data.scaler.row_count


def test_logistic_regression_converges_to_exact_solution(data, train):
    expected = fit_newton_logistic(to_matrix(train), train["responded"].to_numpy(), c=2)
    fitted = {
        row.term: row for row in experiments.logistic_coefficients(data).collect()
    }
    terms = [fitted[name] for name in (*FEATURES, "intercept")]
    assert [term.coefficient for term in terms] == pytest.approx(expected, abs=1e-3)
    assert [term.odds_ratio for term in terms] == pytest.approx(
        np.exp(expected), rel=1e-3
    )


def test_logistic_regression_handles_separable_labels_and_constant_feature(data):
    df = data.rows.limit(400).selectExpr(
        "seq", "int(income > 0) responded", "income", "1 mobile"
    )
    examples = replace(data.train, rows=df, features=("income", "mobile"), size=400)
    pdf = df.toPandas()
    expected = fit_newton_logistic(
        to_matrix(pdf, examples.features), pdf["responded"].to_numpy(), c=10
    )
    model = logistic.LogisticCandidate(10).fit(examples)
    assert [*model.coefficients.values(), model.intercept] == pytest.approx(
        expected, abs=1e-3
    )


def test_logistic_tuning_matches_exact_fits_on_same_folds(spark, sample_dir, folds):
    report = modelling.tune_logistic_regression(spark, sample_dir).collect()
    assert [row.c for row in report] == [2, 5, 10]
    for row in report:
        expected = np.mean([reference_accuracy(*fold, row.c) for fold in folds])
        assert row.cv_accuracy == pytest.approx(expected, abs=1e-3)


def test_threshold_sweep_counts_rows_above_each_threshold(data, train, validation):
    probability = reference_probability(train, validation)
    sweep = experiments.threshold_sweep(data).collect()
    assert [row.threshold_pct for row in sweep] == list(range(5, 100, 5))
    for row in sweep:
        sent_labels = validation["responded"][probability > row.threshold_pct / 100]
        assert (row.sent, row.tp) == pytest.approx(
            (len(sent_labels), sent_labels.sum()), abs=1
        )
        assert row.f1 == pytest.approx(
            2 * row.tp / (row.sent + validation["responded"].sum())
        )


def test_knn_votes_match_brute_force(spark, sample_dir, train, validation):
    nearest, _ = find_nearest_rows(train, validation, 5)
    votes = train["responded"].to_numpy()[nearest].sum(axis=1)
    actual = modelling.classify_with_knn(spark, sample_dir).orderBy("seq").toPandas()
    assert (
        actual["nearest_seq"].tolist()
        == train["seq"].to_numpy()[nearest[:, 0]].tolist()
    )
    assert actual["positive_votes"].tolist() == votes.tolist()
    assert actual["prediction"].tolist() == (votes > 2).tolist()


def test_approximate_knn_has_high_recall(spark, sample_dir, train, validation):
    _, true_distances = find_nearest_rows(train, validation, 5)
    actual = (
        modelling.find_approx_nearest_receipts(spark, sample_dir)
        .orderBy("seq", "place")
        .toPandas()
    )
    distances = actual["distance"].to_numpy().reshape(len(validation), 5)
    assert (distances <= true_distances[:, -1:] + 1e-6).mean() > 0.95
    majority = actual.groupby("seq")["neighbour_label"].transform("sum") > 2
    assert (actual["prediction"] == majority).all()


def test_approximate_knn_visits_fewer_blocks_than_exact_search(data, monkeypatch):
    searches, plan_tasks = [], neighbours._plan_tasks
    monkeypatch.setattr(
        neighbours, "_plan_tasks", lambda v: searches.append(v) or plan_tasks(v)
    )
    monkeypatch.setattr(neighbours, "MIN_CELL_POINTS", 300)
    monkeypatch.setattr(neighbours, "MAX_CELL_POINTS", 300)
    for radius_factor in (1, knn.APPROXIMATE_RADIUS_FACTOR):
        knn.KnnCandidate().fit(data.train).neighbours(data.validation, radius_factor)
    _, exact_visits, _, approx_visits = (visits.count() for visits in searches)
    assert approx_visits < exact_visits / 2


def test_knn_tuning_matches_brute_force(spark, sample_dir, folds):
    accuracies = {5: [], 10: []}
    for fold_train, held_out in folds:
        labels = fold_train["responded"].to_numpy()[
            find_nearest_rows(fold_train, held_out, 10)[0]
        ]
        for k, fold_scores in accuracies.items():
            fold_scores.append(
                ((labels[:, :k].mean(axis=1) > 0.5) == held_out["responded"]).mean()
            )
    report = modelling.tune_knn(spark, sample_dir).collect()
    expected = {k: np.mean(fold_scores) for k, fold_scores in accuracies.items()}
    assert {row.k: row.cv_accuracy for row in report} == pytest.approx(expected)
    assert [row.k for row in report if row.best] == [max(expected, key=expected.get)]


def test_forest_tuning_accuracy_matches_standalone_fits(data):
    small_forest, _ = grid = [
        forest.ForestCandidate(3, 3),
        forest.ForestCandidate(8, 6),
    ]
    cv_df = data.train.for_cross_validation(data.train.fits_at_once())
    accuracies = []
    for fold in range(5):
        model = small_forest.fit(data.train, cv_df.where(cv_df.fold != fold))
        held_out = model.predict(cv_df.where(cv_df.fold == fold)).toPandas()
        accuracies.append((held_out["prediction"] == held_out["responded"]).mean())
    cv_accuracy = forest.tune(data.train, grid).accuracies[small_forest]
    assert float(cv_accuracy) == pytest.approx(np.mean(accuracies), abs=1e-12)


def test_fit_parallelism_decreases_with_row_count(data):
    assert (
        data.train.fits_at_once() > replace(data.train, size=10**10).fits_at_once() == 1
    )


def test_logistic_regression_raises_when_not_converged(data, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 2)
    with pytest.raises(logistic.ConvergenceError):
        logistic.LogisticCandidate().fit(data.train)


@pytest.mark.parametrize("family", FAMILIES)
@pytest.mark.parametrize(("responses", "tuned"), [(4, False), (5, True)])
def test_tuning_requires_one_row_of_each_label_per_fold(
    spark, family, responses, tuned
):
    df = spark.range(10).selectExpr(
        "id AS seq", f"int(id < {responses}) AS responded", "0D AS x"
    )
    tuning = FAMILIES[family].tune(Examples.of(df, ["x"], SETTINGS))
    assert (tuning.best is not None) == tuned
    assert all(accuracy == 0.5 for accuracy in tuning.accuracies.values())


def test_forest_is_independent_of_partitioning(data):
    repartitioned = replace(data.train, rows=data.train.rows.repartition(7))
    small_forest = forest.ForestCandidate(trees=4, max_depth=4)
    assert (
        small_forest.fit(repartitioned).importances()
        == small_forest.fit(data.train).importances()
    )


def test_all_forest_candidates_are_competitive_with_logistic_baseline(
    spark, sample_dir, tmp_path, folds
):
    report = modelling.tune_random_forest(spark, sample_dir, str(tmp_path)).collect()
    (best,) = [row for row in report if row.best]
    baseline_accuracy = np.mean([reference_accuracy(*fold) for fold in folds])
    assert len({row[:3] for row in report}) == 12
    assert all(
        baseline_accuracy - 0.03 < row.cv_accuracy <= best.cv_accuracy for row in report
    )
    refitted = ResponseModel.load(spark, str(tmp_path)).main.classifier.model
    assert (
        refitted.getNumTrees,
        refitted.getMaxDepth(),
        refitted.getImpurity(),
    ) == best[:3]


def test_default_forest_agrees_with_reference_and_variants(
    spark, sample_dir, data, train, validation
):
    actual = modelling.batch_predict(spark, sample_dir).orderBy("seq").toPandas()
    reference = forest_probability(
        to_matrix(train), train["responded"].to_numpy(), to_matrix(validation), 8
    )
    assert (actual["prediction"] == (reference > 0.5)).mean() > 0.85
    accuracy = (actual["prediction"] == validation["responded"]).mean()
    assert accuracy > reference_accuracy(train, validation) - 0.03
    reseeded = replace(data.train, settings=replace(SETTINGS, seed=1))
    for variant in (
        forest.ForestCandidate(20, 6, "entropy"),
        forest.ForestCandidate(20, 10, "gini"),
    ):
        variant_result = (
            variant.fit(reseeded).predict(data.validation).orderBy("seq").toPandas()
        )
        assert (actual["prediction"] == variant_result["prediction"]).mean() > 0.87


def test_feature_importance_ranks_predictive_feature_first(data):
    synthetic = replace(
        data, rows=data.rows.withColumn("responded", (data.rows.age > 0).cast("int"))
    )
    ranked = experiments.feature_importance(synthetic).orderBy("place").collect()
    assert (len(ranked), ranked[0].feature) == (10, "age") and ranked[
        0
    ].importance > 0.8
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_feature_ranking_matches_default_forest(spark, sample_dir, data):
    expected = forest.ForestCandidate().fit(data.train).importances()
    ranked = (
        modelling.forest_feature_importance(spark, sample_dir)
        .orderBy("place")
        .collect()
    )
    assert {row.feature: row.importance for row in ranked} == pytest.approx(
        expected, abs=0.02
    )
    assert [row.importance for row in ranked] == sorted(
        row.importance for row in ranked
    )[::-1]


def test_ablation_accuracy_is_competitive_with_logistic_baseline(
    data, train, validation
):
    trials = {row.dropped: row for row in experiments.feature_ablation(data).collect()}
    assert len(trials) == 6
    for dropped, trial in trials.items():
        remaining_features = [name for name in FEATURES if name != dropped]
        assert trial.feature_count == len(remaining_features)
        assert (
            trial.accuracy
            > reference_accuracy(train, validation, columns=remaining_features) - 0.03
        )
        assert trial.f1_change == trial.f1 - trials["none"].f1


def test_walk_forward_trains_only_on_rows_before_cutoff(spark, sample_dir):
    history = run_statement_as_pandas("point_in_time_features", sample_dir).set_index(
        "seq"
    )
    rows = run_statement_as_pandas("complete_training_rows", sample_dir).set_index(
        "seq"
    )
    for name in ("trans_cnt", "avg_spent", "prev_resp"):
        rows[name] = history[name]
    rows[list(FEATURES)] = (to_matrix(rows) - to_matrix(rows).mean(axis=0)) / to_matrix(
        rows
    ).std(axis=0)

    weeks = modelling.walk_forward_backtest(spark, sample_dir).collect()
    assert [week.cutoff for week in weeks] == [168, 336, 504]
    for week in weeks:
        train_rows = rows[rows["time"] < week.cutoff]
        test_rows = rows[rows["time"].between(week.cutoff, week.cutoff + 167)]
        assert week[1:4] == (
            len(train_rows),
            len(test_rows),
            test_rows["responded"].sum(),
        )
        assert week.accuracy > reference_accuracy(train_rows, test_rows) - 0.05


@pytest.mark.parametrize(
    "candidate",
    [forest.ForestCandidate(3, 3), logistic.LogisticCandidate(), knn.KnnCandidate()],
    ids=lambda candidate: type(candidate).__name__,
)
def test_scores_are_unchanged_after_save_and_load(
    spark, sample_dir, data, tmp_path, candidate
):
    lookups = Lookups.of(load_campaign(spark, sample_dir))
    model = ResponseModel(ScaledClassifier.fit(candidate, data), lookups, SETTINGS)
    model.save(f"{tmp_path}/model")
    pairs_path = table_path(sample_dir, "score_requests")
    scored_df = scoring.score_pairs(
        spark, f"{tmp_path}/model", pairs_path, f"{tmp_path}/result"
    )
    assert_same_rows(scored_df, model.score(spark.read.parquet(pairs_path)))
    outcomes = {
        tuple(row)
        for row in scored_df.select("route", "responded").distinct().collect()
    }
    assert outcomes == {
        ("fallback", 0),
        ("unscorable", None),
        ("model", 0),
        ("model", 1),
    }


def reference_predictions(
    entry, train: pd.DataFrame, test: pd.DataFrame, columns
) -> np.ndarray:
    """Return NumPy reference predictions for the model and hyperparameters in a report row."""
    if entry.model == "rfc":
        x = to_matrix(train, columns)
        y = train["responded"].to_numpy()
        depth = int(re.search(r"depth=(\d+)", entry.params)[1])
        return forest_probability(x, y, to_matrix(test, columns), depth) > 0.5
    hyperparameter = int(entry.params.partition("=")[2])
    if entry.model == "log_reg":
        return reference_probability(train, test, hyperparameter, columns) > 0.5
    nearest, _ = find_nearest_rows(train, test, hyperparameter, columns)
    return train["responded"].to_numpy()[nearest].mean(axis=1) > 0.5


def test_comparison_metrics_and_best_model_predictions_match_reference(
    spark, sample_dir, monkeypatch
):
    report = []
    original_compare = training.compare_models
    monkeypatch.setattr(
        training,
        "compare_models",
        lambda *a: report.extend(original_compare(*a).collect()),
    )
    scored = predictions.score_with_best_model(spark, sample_dir).toPandas()
    requests = run_statement_as_pandas("scoring_features", sample_dir).merge(
        scored, on="row_id"
    )
    cohorts = run_statement_as_pandas("analysis_datasets", sample_dir)

    for cohort, columns in features.COHORT_FEATURES.items():
        rows = cohorts[cohorts["cohort"] == cohort].dropna(subset=list(columns))
        train, validation = split_train_validation(standardise(rows, rows, columns))
        entries, y_true = {
            e.model: e for e in report if e.cohort == cohort
        }, validation["responded"]
        for entry in (entries["log_reg"], entries["knn"]):
            y_pred = reference_predictions(entry, train, validation, columns)
            assert (entry.train_rows, entry.validation_rows) == (
                len(train),
                len(validation),
            )
            assert entry.accuracy == pytest.approx((y_pred == y_true).mean(), abs=2e-3)
            f1 = 2 * y_true[y_pred].sum() / (y_pred.sum() + y_true.sum())
            assert entry.f1 == pytest.approx(f1, abs=5e-3)
        assert entries["rfc"].accuracy >= entries["log_reg"].accuracy - 0.05
        best = min(entries.values(), key=lambda entry: (-entry.f1, entry.model))
        assert [entry for entry in entries.values() if entry.best] == [best]

        cohort_requests = requests[requests["cohort"] == cohort]
        assert set(cohort_requests["model"]) == {best.model}
        assert (
            cohort_requests["responded"]
            .isna()
            .equals(cohort_requests[list(columns)].isna().any(axis=1))
        )
        cohort_requests = standardise(
            cohort_requests.dropna(subset="responded"), rows, columns
        )
        y_pred = reference_predictions(best, train, cohort_requests, columns)
        assert (y_pred == cohort_requests["responded"]).mean() > (
            0.85 if best.model == "rfc" else 0.98
        )


def test_comparison_saves_reported_best_model(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(experiments, "FAMILIES", {"knn": FAMILIES["knn"]})
    report = (
        modelling.compare_models(spark, small_dir, str(tmp_path))
        .where("best")
        .collect()
    )
    saved = ResponseModel.load(spark, str(tmp_path)).main
    (main_entry,) = [entry for entry in report if entry.cohort == "demographics"]
    assert (main_entry.params, main_entry.train_rows) == (
        f"k={saved.candidate.k}",
        saved.train_rows,
    )


def test_predictions_are_null_when_no_model_is_selected(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, **{**messy.tables(), "transcript": []})
    scored_df = predictions.score_with_best_model(spark, data_dir).drop(
        "row_id", "person", "offer_id"
    )
    assert set(to_sorted_rows(scored_df)) == {
        ("demographics", None, None),
        ("no_demographics", None, None),
    }
