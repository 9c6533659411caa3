"""Evaluate predictions against observed customer outcomes."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from offercast.functions import metrics
from offercast.operators.small_tables import broadcast_if_small
from offercast.plans import prepare
from offercast.settings import Settings


def join_outcomes(
    predictions: DataFrame, outcomes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``row_id``, renaming the ``responded`` columns to ``predicted`` and ``actual``."""
    actual = outcomes.withColumnRenamed("responded", "actual")
    return predictions.withColumnRenamed("responded", "predicted").join(
        actual, "row_id", how
    )


def valid_matches(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join predictions to outcomes, keeping rows where both labels are 0 or 1."""
    is_valid_label = col("responded").isin(0, 1)
    return join_outcomes(
        predictions.where(is_valid_label), outcomes.where(is_valid_label)
    )


def confusion(
    df: DataFrame, actual_col: str = "actual", predicted_col: str = "predicted"
) -> DataFrame:
    """Return a single row with the four confusion matrix counts."""
    return df.agg(*metrics.confusion_counts(actual_col, predicted_col))


def with_scores(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and ``f1`` to rows of confusion matrix counts."""
    return counts.withColumns({"accuracy": metrics.accuracy(), "f1": metrics.f1()})


def confusion_matrix(matches: DataFrame) -> DataFrame:
    """Count the ``cases`` for each of the four combinations of ``actual`` and ``predicted``."""
    cells = ", ".join(
        f"{a}, {p}, {name}" for name, (a, p) in metrics.CONFUSION_MATRIX_CELLS.items()
    )
    return confusion(matches).selectExpr(
        f"stack(4, {cells}) AS (actual, predicted, cases)"
    )


def evaluate(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row of evaluated, invalid and unmatched counts, confusion counts and scores."""
    has_prediction = col("guessed").isNotNull()
    has_outcome = col("observed").isNotNull()
    is_valid = (col("predicted").isin(0, 1) & col("actual").isin(0, 1)).eqNullSafe(True)
    joined = join_outcomes(
        predictions.withColumn("guessed", lit(True)),
        outcomes.withColumn("observed", lit(True)),
        "full",
    )
    return with_scores(
        joined.agg(
            count_if(is_valid).alias("evaluated"),
            count_if(has_prediction & has_outcome & ~is_valid).alias("invalid"),
            count_if(~has_outcome).alias("no_outcome"),
            count_if(~has_prediction).alias("no_prediction"),
            *metrics.confusion_counts("actual", "predicted"),
        )
    )


def evaluate_by_offer(
    matches: DataFrame, portfolio: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Return scores per offer and cohort, with the ``lift`` from targeting predicted responders."""
    catalogue = portfolio.select(col("id").alias("offer_id"), col("id").alias("offer"))
    offer = coalesce("offer", lit("unknown")).alias("offer")
    cohort = when(col("id").isNull(), "unknown").otherwise(prepare.cohort(settings))
    counts = (
        matches.join(broadcast_if_small(catalogue), "offer_id", "left")
        # Pre-aggregate per customer so a hot key has only one row per offer in the profile join.
        .groupBy("person", offer)
        .agg(*metrics.confusion_counts("actual", "predicted"))
        .join(profiles, col("person") == col("id"), "left")
        .groupBy("offer", cohort.alias("cohort"))
        .agg(*(F.sum(cell).alias(cell) for cell in metrics.CONFUSION_MATRIX_CELLS))
    )
    base_rate = expr("tp + fn") / metrics.evaluated()
    return with_scores(counts).withColumns(
        {
            "base_rate": base_rate,
            "targeted_rate": metrics.precision(),
            "lift": try_divide(metrics.precision(), base_rate),
        }
    )


def constant_baseline(cohorts: DataFrame) -> DataFrame:
    """Return baseline scores per cohort for always predicting 0 and always predicting 1."""
    predictions = cohorts.withColumn("prediction", explode(lit([0, 1])))
    counts = predictions.groupBy("cohort", "prediction").agg(
        count("*").alias("receipts"),
        F.sum("responded").alias("responses"),
        *metrics.confusion_counts("responded", "prediction"),
    )
    return with_scores(counts).drop(*metrics.CONFUSION_MATRIX_CELLS)


def threshold_sweep(
    scored: DataFrame, threshold_pcts: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute precision and recall when targeting rows with ``probability`` above each threshold.

    ``scored`` must have ``responded`` and ``probability``. All thresholds are evaluated in one pass.
    """
    responded = col("responded") == 1

    def count_at_threshold(threshold_pct: int) -> Column:
        is_targeted = col("probability") > threshold_pct / 100
        return struct(
            lit(threshold_pct).alias("threshold_pct"),
            count("*").alias("validation_rows"),
            count_if(responded).alias("responses"),
            count_if(is_targeted).alias("sent"),
            count_if(is_targeted & responded).alias("tp"),
        )

    return (
        scored.agg(array(*map(count_at_threshold, threshold_pcts)).alias("thresholds"))
        .select(inline("thresholds"))
        .withColumns({"fp": expr("sent - tp"), "fn": expr("responses - tp")})
        .withColumns(
            {
                "precision": metrics.precision(),
                "recall": metrics.recall(),
                "f1": metrics.f1(),
            }
        )
        .drop("fp", "fn")
    )


def confidence_intervals(
    matches: DataFrame, level: float = 0.95, resamples: int = 200_000, seed: int = 42
) -> DataFrame:
    """Return bootstrap confidence intervals for accuracy and F1, or no rows for empty input.

    Both metrics depend only on the four confusion matrix counts, and resampling the rows is
    equivalent to drawing those counts from a multinomial distribution. ``matches`` is therefore
    scanned once, regardless of ``resamples``.
    """

    def compute_scores(counts: np.ndarray) -> dict[str, np.ndarray]:
        tp, fp, fn, tn = counts.T
        return {
            "accuracy": (tp + tn) / (tp + fp + fn + tn),
            "f1": 2 * tp / np.maximum(2 * tp + fp + fn, 1),
        }

    def bootstrap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for counts in (row for batch in batches for row in batch.to_numpy()):
            size = counts.sum()
            samples = compute_scores(
                np.random.default_rng(seed).multinomial(size, counts / size, resamples)
            )
            yield pd.DataFrame(
                (
                    name,
                    size,
                    estimate,
                    *np.quantile(samples[name], [(1 - level) / 2, (1 + level) / 2]),
                )
                for name, estimate in compute_scores(counts).items()
            )

    counts = confusion(matches).where(metrics.evaluated() > 0)
    return counts.mapInPandas(
        bootstrap,
        "metric string, evaluated long, estimate double, lower_bound double, upper_bound double",
    )
