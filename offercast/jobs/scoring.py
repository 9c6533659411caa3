"""Run batch scoring with a saved model and evaluate its predictions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from offercast.campaign import Campaign
from offercast.functions import metrics
from offercast.jobs import datasets
from offercast.models import response, targeting
from offercast.models.dataset import ModelData
from offercast.models.logistic import LogisticCandidate
from offercast.models.response import ResponseModel
from offercast.models.scaled import ScaledClassifier
from offercast.operators.concurrency import map_concurrently, run_concurrently
from offercast.operators.scratch import materialize
from offercast.plans import evaluation, features, holdout
from offercast.plans.features import FALLBACK, UNSCORABLE
from offercast.sources import schemas
from offercast.sources.csv_records import MAX_RECORD_LINES
from offercast.sources.readers import read_input
from offercast.sources.sinks import write_csv, write_table


def score_pairs(
    spark: SparkSession,
    model_dir: str,
    pairs_path: str,
    result_path: str,
    multiline: bool = False,
    details: Sequence[str] = ("route",),
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Score each customer-offer pair in a CSV file or table, and write the predictions as CSV.

    Args:
        multiline: Whether quoted CSV fields may contain line breaks.
        details: The columns of ``ResponseModel.score_in_detail`` to return with the predictions.
        max_record_lines: The maximum number of lines a CSV record may span.
    """
    requests = read_input(
        spark, pairs_path, schemas.REQUESTS, multiline, max_record_lines
    )
    return _score_to_file(
        ResponseModel.load(spark, model_dir), requests, result_path, details
    )


def write_send_list(spark: SparkSession, model_dir: str, result_path: str) -> DataFrame:
    """Write the top-ranked offer for each scorable customer."""
    return write_table(
        targeting.select_best_offers(ResponseModel.load(spark, model_dir)), result_path
    )


def write_wave_plan(
    model: ResponseModel, quotas: DataFrame, result_path: str
) -> DataFrame:
    """Allocate offers to customers subject to quotas, and write the assignments as a send list.

    Returns all scorable customers, with nulls for those who are not assigned an offer.
    """
    plan = materialize(targeting.plan_wave(model, quotas))
    write_table(plan.where(col("offer_id").isNotNull()), result_path)
    return plan


def plan_next_wave(campaign: Campaign, result_path: str) -> DataFrame:
    """Plan the next wave, using each offer's send count in the holdout wave as its quota.

    The plan sums probabilities, so it uses logistic regression, which is better calibrated than a
    random forest. No offers are assigned unless the training set contains both classes.
    """
    settings = campaign.settings
    receipts, lookups = features.receipts_and_lookups(campaign)
    data = ModelData.of(features.build_training_table(receipts, settings), settings)
    classifier = ScaledClassifier.fit(
        LogisticCandidate() if data.train.has_both_labels else None, data
    )
    last_wave = holdout.split_by_time(receipts, settings).where("held_out")
    quotas = last_wave.groupBy("offer_id").agg(count("*").alias("quota"))
    return write_wave_plan(
        ResponseModel(classifier, lookups, settings), quotas, result_path
    )


def evaluate_predictions(
    spark: SparkSession,
    predictions_path: str,
    outcomes_path: str,
    multiline: bool = False,
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Report confusion counts, accuracy and F1 for predictions stored as CSV files or tables."""

    def read(path: str) -> DataFrame:
        return read_input(spark, path, schemas.OUTCOMES, multiline, max_record_lines)

    return evaluation.evaluate(
        *map_concurrently(spark, read, [predictions_path, outcomes_path])
    )


def holdout_backtest(campaign: Campaign, out_dir: str) -> DataFrame:
    """Train with the last wave held out, score its exported files and evaluate the predictions.

    Unscorable cases are counted but not evaluated. Metrics are null if no forest was fitted.
    """
    spark = campaign.spark
    subdirs = (datasets.HOLDOUT_PAIRS, datasets.HOLDOUT_LABELS, "predictions")
    pairs_path, labels_path, result_path = (f"{out_dir}/{name}" for name in subdirs)

    def export_and_read() -> list[DataFrame]:
        datasets.export_holdout(campaign, out_dir)
        return run_concurrently(
            spark,
            lambda: read_input(spark, pairs_path, schemas.REQUESTS, multiline=True),
            lambda: read_input(spark, labels_path, schemas.OUTCOMES),
        )

    train = partial(
        response.train, holdout.drop_holdout_receipts(campaign), response.DEFAULT_GRID
    )
    (pairs, labels), training_result = run_concurrently(spark, export_and_read, train)
    scored = _score_to_file(training_result.model, pairs, result_path, ["route"])
    predictions = read_input(spark, result_path, schemas.OUTCOMES, multiline=True)

    route = col("route")
    cases = evaluation.join_outcomes(predictions, labels).join(
        scored.select("row_id", "route"), "row_id"
    )
    report = evaluation.with_scores(
        cases.agg(
            count("*").alias("cases"),
            count_if(route == FALLBACK).alias("fallback"),
            count_if(route == UNSCORABLE).alias("unscorable"),
            count_if((route != UNSCORABLE) & (col("actual") == 1)).alias("positives"),
            *metrics.confusion_counts("actual", "predicted"),
        )
    )
    is_fitted = lit(training_result.winner is not None)
    metric_cols = (*metrics.CONFUSION_MATRIX_CELLS, "accuracy", "f1")
    return report.withColumns(
        {name: when(is_fitted, col(name)) for name in metric_cols}
    )


def _score_to_file(
    model: ResponseModel, requests: DataFrame, result_path: str, details: Sequence[str]
) -> DataFrame:
    scored = model.score_in_detail(requests).select(
        *schemas.REQUESTS.names, *details, "responded"
    )
    scored = materialize(scored)
    write_csv(scored.select(*schemas.PREDICTIONS.names), result_path)
    return scored
