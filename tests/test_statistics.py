"""Tests for summary statistics, estimates and metrics that have no SQL reference result."""

import math
from fractions import Fraction
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from offercast.models.scaling import Scaler
from offercast.operators import distributions
from offercast.operators.correlation import masked_moments, pairwise_correlations
from offercast.operators.small_tables import constant_table
from offercast.plans import evaluation, events, profiling, screening
from offercast.queries import exploration, predictions, preparation, reports
from tests.support import (
    configured,
    to_sorted_rows,
    run_statement_as_pandas,
    write_data_dir,
)


def values(spark, numbers):
    return constant_table(
        spark, [("g", number) for number in numbers], "group string, value long"
    )


def test_quartiles_interpolate_linearly(spark):
    counts = distributions.value_counts(values(spark, [4, None, 1, 3, 2]), ["group"])
    summary = distributions.summarize(counts, ["group"]).first()
    assert (summary.value_count, summary.p25, summary.p50, summary.p75) == (
        4,
        1.75,
        2.5,
        3.25,
    )


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([7, 7], [(0, 6.5, 7.5, 2, 1.0)]),
        (
            [0] + [3] * 7 + [9],
            [(0, 0, 3, 1, 1 / 27), (1, 3, 6, 7, 7 / 27), (2, 6, 9, 1, 1 / 27)],
        ),
    ],
    ids=["all equal", "no spread between the quartiles, values on an edge"],
)
def test_histogram_edge_cases(spark, numbers, expected):
    assert to_sorted_rows(distributions.histogram(values(spark, numbers))) == expected


def test_histogram_handles_full_int64_range(spark):
    bins = distributions.histogram(values(spark, [-(2**63), 1, 2, 3, 2**63 - 1]))
    assert dict(bins.where("weight > 0").select("bin", "weight").collect()) == {
        0: 1,
        25: 3,
        49: 1,
    }


def test_kernel_density_is_empty_for_constant_values(spark):
    assert distributions.kernel_density(values(spark, [7, 7, 7])).count() == 0


def test_pairwise_correlations_handle_nulls_constants_and_large_values(spark):
    rows = [(1.0, 0.1, 1e300), (2.0, 0.1, 2e300), (3.0, 0.1, None), (None, 9.0, 0.0)]
    df = constant_table(spark, rows, "x double, flat double, huge double")
    matrix = pairwise_correlations(df, {"all": (lit(True), df.columns)})
    cells = matrix.where("column_a = 'x'").collect()
    actual = {cell.column_b: (cell.pair_count, cell.r) for cell in cells}
    approx_one = pytest.approx(1)
    assert actual == {"x": (3, approx_one), "flat": (3, None), "huge": (2, approx_one)}


def exact_correlation(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    """Return the complete-pair count and Pearson correlation, using rational arithmetic."""
    mask = ~np.isnan(x) & ~np.isnan(y)
    x, y = (np.array(list(map(Fraction, column[mask])), object) for column in (x, y))
    xx, yy, xy = (
        len(x) * (a * b).sum() - a.sum() * b.sum() for a, b in ((x, x), (y, y), (x, y))
    )
    return len(x), (
        math.sqrt(xy * xy / xx / yy) * (1 if xy > 0 else -1) if xx and yy else None
    )


def test_pairwise_correlations_match_exact_arithmetic(spark):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(400, 8)) + rng.normal(size=(400, 1))
    data[rng.random(data.shape) < 0.2] = np.nan
    first_col_missing = np.isnan(data[:, 0])
    # Columns 1-3 have much lower variance in rows where column 0 is present than overall.
    data[first_col_missing, 1] *= 1e250
    data[:, 2] += 1e7 * first_col_missing
    data[~first_col_missing, 3] = 0.1
    data[:, 4] += 1e5
    data[1:, 6], data[:, 7] = np.nan, np.nan
    df = spark.createDataFrame(pd.DataFrame(data)).repartition(3)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        cells = pairwise_correlations(df, {"all": (lit(True), df.columns)}).collect()
    assert len(cells) == 64
    for _, col_a, col_b, *actual in cells:
        expected = exact_correlation(data[:, int(col_a)], data[:, int(col_b)])
        assert actual == pytest.approx(expected, abs=1e-9)


def test_masked_moments_uses_single_pass_for_randomly_missing_values():
    data = np.random.default_rng(1).normal(size=(2_000, 12))
    data[np.random.default_rng(2).random(data.shape) < 0.3] = np.nan
    assert len(list(masked_moments(data))) == 1


def test_pruning_checks_redundancy_only_against_kept_features(spark):
    label_corr = {"a": 0.3, "b": -0.3, "c": 0.2, "d": 0.05, "e": 0.04, "f": None}
    feature_corr = {"ab": -0.5, "bc": 0.9, "ad": 0.5, "cd": 0.9, "ae": 0.9, "ac": None}
    cells = [("x", name, "responded", r) for name, r in label_corr.items()]
    for a, b in permutations(label_corr, 2):
        cells.append(("x", a, b, feature_corr.get(min(a + b, b + a), 0.0)))
    matrix = constant_table(
        spark,
        cells,
        "dataset string, column_a string, column_b string, r_rounded double",
    )
    assert to_sorted_rows(screening.prune_features(matrix).drop("dataset")) == [
        ("a", 1, 0.3, "kept", None),
        ("b", 2, -0.3, "redundant", "a"),
        ("c", 3, 0.2, "kept", None),
        ("d", 4, 0.05, "redundant", "a"),
        ("e", 5, 0.04, "weak", None),
        ("f", 6, None, "weak", None),
    ]


def test_pruning_decisions_match_reference_correlations(spark, sample_dir):
    corr = run_statement_as_pandas("correlation_matrix", sample_dir).set_index(
        ["dataset", "column_a", "column_b"]
    )
    steps = (
        preparation.prune_correlated_features(spark, sample_dir)
        .orderBy("step")
        .collect()
    )
    assert len(steps) == 21
    for step in steps:
        prior = [s for s in steps if s.dataset == step.dataset and s.step < step.step]
        r = corr["r_rounded"].sort_index()[step.dataset, step.feature]
        collinear = [
            s.feature
            for s in prior
            if s.decision == "kept" and abs(r[s.feature]) >= 0.5
        ]
        decision = ("redundant", collinear[0]) if collinear else ("kept", None)
        assert step.label_r == pytest.approx(r["responded"])
        assert all(abs(s.label_r) >= abs(step.label_r) for s in prior)
        assert step[-2:] == (("weak", None) if abs(step.label_r) < 0.05 else decision)


def test_describe_handles_arbitrary_schemas_and_avoids_overflow(spark):
    rows = [
        ("a", 1, 1e300, 1.5e308, None),
        ("b", 2, 0.0, 1.5e308, math.nan),
        ("c", 6, 0.0, -1.5e308, math.inf),
    ]
    df = constant_table(spark, rows, "a string, b int, c double, d double, e double")
    summary = profiling.describe(
        df.toDF("text", "value", "one.huge", "all huge", "none")
    )
    assert {name: stats for name, *stats in summary.collect()} == {
        "value": pytest.approx([3, 3, 7**0.5, 1, 1.5, 2, 4, 6]),
        "one.huge": pytest.approx(
            [3, 1e300 / 3, 1e300 / 3**0.5, 0, 0, 0, 5e299, 1e300]
        ),
        "all huge": pytest.approx(
            [3, 5e307, 3**0.5 * 1e308, -1.5e308, 0, *[1.5e308] * 3]
        ),
        "none": [0, *[None] * 7],
    }
    assert profiling.describe(df.select("a")).count() == 0


def test_window_spend_keeps_precision_after_large_earlier_purchase(spark, tmp_path):
    rows = [
        (1, "p", "transaction", 0, {"amount": "1e40"}),
        (2, "p", "offer received", 5, {"offer id": "a"}),
        (3, "p", "transaction", 29, {"amount": "2e18"}),
        (4, "p", "transaction", 30, {"amount": "3e30"}),
    ]
    data_dir = write_data_dir(
        tmp_path, transcript=rows, portfolio=[("a", "bogo", 1, 1, 1.0, [])]
    )
    assert to_sorted_rows(reports.offer_window_spend(spark, data_dir)) == [
        (2, "p", "a", 5, 1, 2e18)
    ]


def test_pruning_marks_all_features_weak_without_receipts(spark, empty_dir):
    decisions = preparation.prune_correlated_features(spark, empty_dir).collect()
    assert [row.decision for row in decisions] == ["weak"] * 21


def test_scaler_uses_population_stddev_and_scales_constants_to_zero(spark, tmp_path):
    df = constant_table(spark, [(x, 0.1) for x in (1, 2, 3, 4)], "x long, flat double")
    scaler = Scaler.fit(df, ["x", "flat"])
    assert scaler.statistics == {
        "x": (2.5, pytest.approx(1.25**0.5)),
        "flat": (0.1, 1.0),
    }
    assert {row.flat for row in scaler.transform(df).collect()} == {0.0}
    scaler.save(spark, str(tmp_path))
    assert Scaler.load(spark, str(tmp_path)) == scaler


def test_f1_is_computed_for_positive_class_only(spark):
    matches = [(1, 1)] * 2 + [(1, 0)] * 2 + [(0, 1)] + [(0, 0)] * 5
    counts = evaluation.confusion(
        constant_table(spark, matches, "actual int, predicted int")
    )
    assert to_sorted_rows(evaluation.with_scores(counts)) == [(2, 1, 2, 5, 0.7, 4 / 7)]


def test_confidence_intervals_match_reference_bootstrap(spark, sample_dir):
    matches = run_statement_as_pandas("valid_matches", sample_dir)
    indices = np.random.default_rng(0).integers(
        len(matches), size=(4_000, len(matches))
    )
    actual, predicted = (
        matches[name].to_numpy()[indices] for name in ("actual", "predicted")
    )
    bootstrap_metrics = {
        "accuracy": (actual == predicted).mean(axis=1),
        "f1": 2 * (actual & predicted).sum(axis=1) / (actual + predicted).sum(axis=1),
    }
    intervals = predictions.metric_confidence_intervals(spark, sample_dir).collect()
    expected = run_statement_as_pandas("evaluate_predictions", sample_dir).iloc[0]
    assert {row.metric for row in intervals} == set(bootstrap_metrics)
    for row in intervals:
        low, high = np.quantile(bootstrap_metrics[row.metric], [0.025, 0.975])
        assert (row.evaluated, row.estimate) == (
            len(matches),
            pytest.approx(expected[row.metric]),
        )
        expected_bounds = pytest.approx([low, high], abs=(high - low) / 20)
        assert [row.lower_bound, row.upper_bound] == expected_bounds
    assert (
        intervals
        == predictions.metric_confidence_intervals(spark, sample_dir).collect()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    measures = {
        **run_statement_as_pandas("customer_spend", data_dir),
        **run_statement_as_pandas("purchases", data_dir),
    }
    estimates = exploration.approx_spend_quantiles(spark, data_dir).collect()
    assert len(estimates) == 12
    for row in estimates:
        non_null = measures[row.measure].dropna()
        rank = row.pct / 100 * len(non_null)
        tolerance = 0.001 * len(non_null) + 1
        is_equal = np.isclose(non_null, row.estimate, rtol=1e-12)
        num_below = ((non_null < row.estimate) & ~is_equal).sum()
        assert row.value_count == len(non_null) and is_equal.any()
        assert num_below - tolerance <= rank <= num_below + is_equal.sum() + tolerance


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_approx_reach_is_close_to_exact_distinct_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    funnel = run_statement_as_pandas("offer_events", data_dir)
    funnel = funnel[funnel["event"].isin(events.FUNNEL)]
    groups = {
        ("offer", *key): group for key, group in funnel.groupby(["offer_id", "event"])
    }
    groups |= {("all", "", event): group for event, group in funnel.groupby("event")}
    estimates = exploration.approx_offer_reach(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(groups)
    for row in estimates:
        assert row.event_count == len(groups[row[:3]])
        assert row.customers == pytest.approx(
            groups[row[:3]]["person"].nunique(), rel=0.05, abs=2
        )
