"""Queries that backfill a store through the streaming jobs and return the output table.

The store is located at ``out_dir``. Rerunning a query with the same directory resumes from where
it stopped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offercast.models.response import ResponseModel
from offercast.plans import events, spend
from offercast.queries.folder import (
    resolve_output_dir,
    get_or_train_model,
    table,
    tables,
)
from offercast.store import Store
from offercast.streaming import jobs
from offercast.streaming.files import backfill


def stream_ingest_transcript(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the event log from a JSON Lines stream with at-least-once delivery."""
    store = _backfill(spark, data_dir, out_dir, jobs.ingest_events, "transcript_lines")
    return events.decode(store.events.read())


def stream_label_receipts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update receipt labels as views, completions and late events arrive."""
    return _backfill(
        spark, data_dir, out_dir, jobs.label_receipts, "transcript"
    ).labels.read()


def stream_customer_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each customer's transaction count and average spend from the event stream."""
    store = _backfill(spark, data_dir, out_dir, jobs.customer_spend, "transcript")
    return spend.with_avg_spent(store.streamed_spend.read())


def stream_daily_funnel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count receipts, views and completions per offer and day from the event stream."""
    job = partial(jobs.daily_funnel, portfolio=table(spark, data_dir, "portfolio"))
    return _backfill(spark, data_dir, out_dir, job, "transcript").funnel.read()


def stream_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score a stream of requests with a previously saved model."""
    out_dir = resolve_output_dir(spark, out_dir)
    model = ResponseModel.load(spark, get_or_train_model(spark, data_dir, out_dir))
    job = partial(jobs.score_requests, model=model)
    return _backfill(spark, data_dir, out_dir, job, "score_requests").predictions.read()


def stream_prediction_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a running confusion matrix from the prediction and outcome streams."""
    source_names = ("past_predictions", "past_outcomes")
    return _backfill(
        spark, data_dir, out_dir, jobs.prediction_quality, *source_names
    ).confusion.read()


def _backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None, job: Callable, *names: str
) -> Store:
    store = Store(spark, resolve_output_dir(spark, out_dir))
    landing_dir = f"{store.root}/landing/{names[0]}"
    backfill(partial(job, store=store), landing_dir, *tables(spark, data_dir, *names))
    return store
