"""Structured Streaming jobs. Each returns a writer, for which the caller chooses a trigger.

No job sets a watermark, because late events must never be dropped. Each checkpoints to the store
and writes idempotently, so a micro-batch replayed after a restart changes nothing. Intermediate
results are cleaned up at the end of each micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from offercast.functions.columns import all_not_null, campaign_day
from offercast.jobs import refresh
from offercast.models.response import ResponseModel
from offercast.operators.scratch import materialize, temporary_scratch
from offercast.plans import evaluation, events, spend
from offercast.store import Store
from offercast.streaming.matching import match_streams


def ingest_events(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Parse a stream of log lines into ``store.events`` and ``store.rejected_events``.

    Redeliveries are deduplicated against the stored log, so no streaming state accumulates.
    """
    return _make_stream_writer(
        lines,
        store,
        "ingest",
        lambda batch_df, _: refresh.merge_events(store, batch_df),
    )


def label_receipts(transcript: DataFrame, store: Store) -> DataStreamWriter:
    """Update ``store.labels`` as receipts, views and completions arrive in any order.

    A late event can fall anywhere in a customer-offer pair's history, which can be very long. The
    history is therefore kept in the store rather than in per-key state, and each micro-batch
    relabels only the receipts around its own events.
    """

    def update_labels(batch_df: DataFrame, _: int) -> None:
        store.events.append_new(batch_df)
        refresh.refresh_labels(store)

    return _make_stream_writer(transcript, store, "labels", update_labels)


def customer_spend(transcript: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert totals into ``store.streamed_spend``. The state is three numbers per customer."""

    def upsert_spend(batch_df: DataFrame, _: int) -> None:
        store.streamed_spend.upsert(batch_df)

    return _make_stream_writer(
        spend.spend_totals(transcript), store, "spend", upsert_spend, "update"
    )


def daily_funnel(
    transcript: DataFrame, portfolio: DataFrame, store: Store
) -> DataStreamWriter:
    """Upsert receipt, view and completion counts per day and offer into ``store.funnel``."""
    stages = zip(("received", "viewed", "completed"), events.FUNNEL, strict=True)
    counts = (
        events.decode(transcript.where(col("event").isin(*events.FUNNEL)))
        .where(all_not_null(["time", "offer_id"]))
        .groupBy(campaign_day(col("time")).alias("day"), "offer_id")
        .agg(
            *(
                count_if(events.is_event(event_type)).alias(name)
                for name, event_type in stages
            )
        )
    )
    offer_types = portfolio.select(col("id").alias("offer_id"), "offer_type")

    def upsert_funnel(batch_df: DataFrame, _: int) -> None:
        store.funnel.upsert(batch_df.join(offer_types, "offer_id", "left"))

    return _make_stream_writer(counts, store, "funnel", upsert_funnel, "update")


def score_requests(
    requests: DataFrame, model: ResponseModel, store: Store
) -> DataStreamWriter:
    """Score requests as they arrive, and append the results to ``store.predictions``.

    Pass a model loaded from storage, so each micro-batch reads only the customers it needs.
    """

    def score_batch(batch_df: DataFrame, _: int) -> None:
        store.predictions.append_new(materialize(model.score(batch_df)))

    return _make_stream_writer(requests, store, "scores", score_batch)


def prediction_quality(
    predictions: DataFrame, outcomes: DataFrame, store: Store
) -> DataStreamWriter:
    """Join the two streams on ``row_id``, and add the matches to ``store.confusion``.

    Either side may arrive first, with unbounded delay. The state holds only unmatched rows.
    """

    def update_confusion_matrix(matches: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be evaluated, because evaluation is what updates the state.
        counts = materialize(evaluation.confusion_matrix(matches))
        if store.confusion.version != batch_id + 1:
            counts = counts.union(store.confusion.read(upto=batch_id))
            totals = counts.groupBy("actual", "predicted").agg(
                F.sum("cases").alias("cases")
            )
            store.confusion.upsert(totals, version=batch_id + 1)

    return _make_stream_writer(
        match_streams(predictions, outcomes), store, "quality", update_confusion_matrix
    )


def _make_stream_writer(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(store.spark):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        write_and_clean_up
    )
    return writer.option(
        "checkpointLocation", f"{store.root}/progress/{checkpoint_name}"
    )
