"""Screen candidate features for label correlation, collinearity and drift in scoring requests."""

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from offercast.functions.columns import all_not_null, safe_stddev_pop
from offercast.operators.correlation import pairwise_correlations
from offercast.plans import features, holdout, prepare
from offercast.plans.features import COHORT_FEATURES, FEATURES
from offercast.settings import Settings

LABEL = "responded"

# Candidate features evaluated on all customers, and on those who provided demographics.
CANDIDATE_FEATURES = {
    "all": (
        *COHORT_FEATURES[prepare.NO_DEMOGRAPHICS],
        "difficulty",
        "duration",
        "bogo",
    ),
    prepare.DEMOGRAPHICS: (*FEATURES, "gender_o"),
}

# Correlation thresholds: weak if |r| < WEAK, moderate if |r| >= MODERATE, high if |r| >= HIGH.
WEAK, MODERATE, HIGH = 0.05, 0.4, 0.5


def correlation_matrix(receipts: DataFrame, settings: Settings) -> DataFrame:
    """Correlate the label and all candidate features per ``dataset``, before the holdout wave."""
    filters = {
        "all": lit(True),
        prepare.DEMOGRAPHICS: ~prepare.has_placeholder_age(settings),
    }
    datasets = {
        name: (filters[name], [LABEL, *columns])
        for name, columns in CANDIDATE_FEATURES.items()
    }
    matrix = pairwise_correlations(
        holdout.filter_before_holdout(receipts, settings), datasets
    )
    return matrix.withColumn("r_rounded", bround("r", 2))


def correlated_pairs(matrix: DataFrame) -> DataFrame:
    """Find correlated feature pairs; ``preferred`` is the one more correlated with the label."""

    def get_label_corr(feature_col: str, other_col: str) -> Column:
        label_corr = when(col(other_col) == LABEL, col("r_rounded"))
        return F.max(label_corr).over(Window.partitionBy("dataset", feature_col))

    def abs_or_zero(name: str) -> Column:
        return F.abs(coalesce(name, lit(0.0)))

    a = col("feature_a")
    b = col("feature_b")
    abs_corr = F.abs("r_rounded")
    correlations = matrix.select(
        "dataset",
        col("column_a").alias("feature_a"),
        col("column_b").alias("feature_b"),
        col("r_rounded").alias("r"),
        when(abs_corr >= HIGH, "high")
        .when(abs_corr >= MODERATE, "moderate")
        .alias("strength"),
        get_label_corr("column_a", "column_b").alias("label_r_a"),
        get_label_corr("column_b", "column_a").alias("label_r_b"),
    )
    pairs = correlations.where(
        (a < b) & (a != LABEL) & (b != LABEL) & col("strength").isNotNull()
    )
    preferred = when(abs_or_zero("label_r_b") > abs_or_zero("label_r_a"), b).otherwise(
        a
    )
    return pairs.withColumn("preferred", preferred)


def prune_features(matrix: DataFrame) -> DataFrame:
    """Select features greedily, in descending order of absolute correlation with the label.

    A feature is 'weak' if it is barely correlated with the label, and 'redundant' if it is highly
    correlated with one already selected. A dataset's matrix has one row per pair of features.
    """

    def prune_dataset(pdf: pd.DataFrame) -> pd.DataFrame:
        corr = pdf.set_index(["column_a", "column_b"])["r_rounded"].to_dict()
        return pd.DataFrame(
            [
                (pdf["dataset"].iloc[0], *decision)
                for decision in _iter_pruning_decisions(corr)
            ]
        )

    return matrix.groupBy("dataset").applyInPandas(
        prune_dataset,
        "dataset string, feature string, step int, label_r double, decision string, "
        "displaced_by string",
    )


def feature_drift(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare each feature's mean and standard deviation between training and scoring.

    ``shift`` is the mean difference in training standard deviations, on rows the model sees only.
    """

    def compute_moments(df: DataFrame, prefix: str) -> DataFrame:
        per_feature = [
            struct(lit(name), avg(name), safe_stddev_pop(col(name)))
            for name in FEATURES
        ]
        summary = df.agg(array(*per_feature).alias("moments"))
        return summary.select(
            inline("moments").alias("feature", f"{prefix}_mean", f"{prefix}_std")
        )

    train_stats = compute_moments(training.where(all_not_null(FEATURES)), "train")
    request_stats = compute_moments(
        requests.where(col("route") == features.MODEL), "request"
    )
    shift = try_divide(col("request_mean") - col("train_mean"), "train_std")
    return train_stats.join(request_stats, "feature").withColumn("shift", shift)


def _iter_pruning_decisions(corr: Mapping[tuple[str, str], float]) -> Iterator[tuple]:
    """Yield (feature, step, label_r, decision, displaced_by). Undefined correlations are NaN."""
    relevance = {
        a: -1 if pd.isna(corr[a, b]) else abs(corr[a, b])
        for a, b in corr
        if b == LABEL != a
    }
    selected = []
    for step, name in enumerate(
        sorted(relevance, key=lambda name: (-relevance[name], name)), 1
    ):
        correlated_feature = next(
            (other for other in selected if abs(corr[name, other]) >= HIGH), None
        )
        if relevance[name] < WEAK:
            yield name, step, corr[name, LABEL], "weak", None
        elif correlated_feature:
            yield name, step, corr[name, LABEL], "redundant", correlated_feature
        else:
            selected.append(name)
            yield name, step, corr[name, LABEL], "kept", None
