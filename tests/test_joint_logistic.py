"""Tests for logistic regressions trained in shared data passes against separate exact fits."""

import numpy as np
import pytest
from pyspark.ml import Estimator

from offercast.models import dataset, joint_logistic, knn, logistic
from offercast.models.dataset import Examples
from offercast.queries.folder import SETTINGS
from tests.support import reference_accuracy, to_matrix, fit_newton_logistic

FEATURE_NAMES = ["a", "b", "flat"]


def make_examples(
    spark, size: int, label_expr: str = "(a + b > 1.1) != (pmod(seq, 10) = 0)"
) -> Examples:
    exprs = [f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}" for name in "ab"]
    df = spark.range(size, numPartitions=2).selectExpr(
        "id * 7919 AS seq", *exprs, "1 AS flat"
    )
    return Examples.of(
        df.selectExpr("*", f"int({label_expr}) AS responded"), FEATURE_NAMES, SETTINGS
    )


def test_large_dataset_tuning_matches_exact_fits_in_few_passes(spark, monkeypatch):
    examples = make_examples(spark, 20_000)
    monkeypatch.setattr(Estimator, "fit", lambda *_: pytest.fail("fitted on its own"))
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 10)
    accuracies = logistic.tune(examples).accuracies
    pdf = examples.with_folds().toArrow().to_pandas()
    folds = [(pdf[pdf["fold"] != fold], pdf[pdf["fold"] == fold]) for fold in range(5)]
    for candidate in logistic.GRID:
        expected = np.mean(
            [
                reference_accuracy(*fold, candidate.c, columns=FEATURE_NAMES)
                for fold in folds
            ]
        )
        assert float(accuracies[candidate]) == pytest.approx(expected, abs=1e-12)


def test_converges_to_optimum_on_separable_data(spark):
    examples = make_examples(spark, 400, "a > 0.5").dealt()
    pdf = examples.rows.toArrow().to_pandas()
    for fit in joint_logistic.cross_validate(examples, [2, 10], max_passes=30):
        train = pdf[pdf["fold"] != fit.fold]
        expected = fit_newton_logistic(
            to_matrix(train, FEATURE_NAMES), train["responded"].to_numpy(), c=fit.c
        )
        assert fit.converged and fit.weights == pytest.approx(expected, abs=1e-4)


def test_step_size_is_reduced_after_overshoot():
    values = np.linspace(-3, 3, 200)
    labels = ((values > 0) != (np.arange(200) % 4 == 0)).astype(float)
    fit = joint_logistic.FoldFit(0, c=2, fold=0, weights=np.array([9.0, 0.0]))
    for _ in range(30):
        fit.advance(fit.sums(1, np.stack([values, np.ones(200)]), labels))
    expected = fit_newton_logistic(values[:, None], labels, c=2)
    assert fit.converged and fit.weights == pytest.approx(expected, abs=1e-4)


def test_tuning_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(logistic, "JOINT_TUNING_ROWS", 0)
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 1)
    with pytest.raises(logistic.ConvergenceError):
        logistic.tune(make_examples(spark, 200))


def test_materialized_fold_assignments_are_reused(spark, monkeypatch):
    examples = make_examples(spark, 200)
    expected = sorted(examples.with_folds().collect())
    materialized = examples.dealt()
    monkeypatch.setattr(
        dataset.SlicedFrame, "of", lambda *_: pytest.fail("dealt again")
    )
    assert sorted(materialized.for_cross_validation().collect()) == expected
    assert knn.tune(materialized).best in knn.PARAM_GRID
