"""Label each received offer with whether the customer responded.

A response is a receipt that is directly followed, among that customer's events for that offer,
by a view and then a completion. Completing an offer without having viewed it is not a response:
the customer would have bought anyway.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, row_number, when

from offercast.functions.columns import HOURS_PER_DAY, flag
from offercast.operators.scratch import materialize
from offercast.operators.sliced import SlicedFrame
from offercast.operators.small_tables import (
    can_broadcast_keys,
    broadcast_if_small,
    approx_prefilter,
    build_pushdown_filter,
)
from offercast.plans import events
from offercast.plans.events import COMPLETED, RECEIVED, VIEWED, is_event
from offercast.plans.prepare import prepare_offers

RECEIPT_COLUMNS = ("seq", "person", "offer_id", "time")
LABELLED_RECEIPT_COLUMNS = (*RECEIPT_COLUMNS, "responded")

_PAIR_KEYS = ["person", "offer_id"]


def event_sequences(transcript: DataFrame) -> DataFrame:
    """Return each offer event with its sequence position (``step``) and the next two events."""
    return _with_next_events(events.offer_sequences(transcript).row_number("step")).rows


def with_response(sequences: SlicedFrame, output_col: str = "responded") -> SlicedFrame:
    """Flag events followed by a view and then a completion; also adds ``next_event``."""
    return _with_next_events(sequences).with_columns(
        **{output_col: flag(_is_response())}
    )


def extract_receipts(sequences: SlicedFrame) -> SlicedFrame:
    """Extract labelled receipts from ``events.offer_sequences`` for further windows and lookups."""
    return with_response(sequences).where(is_event(RECEIVED))


def label_receipts(transcript: DataFrame) -> DataFrame:
    """Return one row per received offer, with the ``responded`` label."""
    return extract_receipts(events.offer_sequences(transcript)).rows.select(
        *LABELLED_RECEIPT_COLUMNS
    )


def label_incrementally(new_events: DataFrame, history: DataFrame | None) -> DataFrame:
    """Compute the labels that ``new_events`` can add or change, given the offer event ``history``.

    This covers new receipts and receipts at most two events before a new event. If the new events
    are small enough to broadcast, only the tail of each affected pair's history is reprocessed.
    Otherwise, finding that tail would take several shuffles, so the full history is shuffled once.
    """
    if history is None:
        return extract_receipts(events.as_sequences(new_events)).rows.select(
            *LABELLED_RECEIPT_COLUMNS
        )
    flagged_events = new_events.withColumn("is_new", lit(True))
    if can_broadcast_keys(
        new_events.select(*_PAIR_KEYS, col("time").alias("first_new"))
    ):
        prior_events = _recent_events(history, new_events)
        combined = materialize(
            flagged_events.union(prior_events.select(*new_events.columns, lit(False)))
        )
    else:
        prior_events = approx_prefilter(new_events.select(*_PAIR_KEYS))(history)
        combined = flagged_events.union(
            prior_events.select(*new_events.columns, lit(False))
        )

    with_leads = events.as_sequences(combined).lead(
        next_event=("event", 1),
        next_is_new=("is_new", 1),
        second_event=("event", 2),
        second_is_new=("is_new", 2),
    )
    affected = with_leads.rows.where(is_event(RECEIVED)).where(
        "is_new OR next_is_new OR second_is_new"
    )
    return affected.select(*RECEIPT_COLUMNS, flag(_is_response()).alias("responded"))


def label_receipts_with_times(transcript: DataFrame) -> DataFrame:
    """Return ``label_receipts`` with the ``view_time`` and ``completion_time`` of each response."""
    with_leads = events.offer_sequences(transcript).lead(
        next_event=("event", 1),
        next_time=("time", 1),
        second_event=("event", 2),
        second_time=("time", 2),
    )
    return with_leads.rows.where(is_event(RECEIVED)).select(
        *RECEIPT_COLUMNS,
        flag(_is_response()).alias("responded"),
        when(_is_response(), col("next_time")).alias("view_time"),
        when(_is_response(), col("second_time")).alias("completion_time"),
    )


def response_history(transcript: DataFrame) -> SlicedFrame:
    """Return labelled receipts with the customer's response history for the same offer.

    ``exposure`` numbers the receipts of a pair, and ``responses_so_far`` includes the current
    receipt. ``prev_resp`` is set when this count exceeds one, so it partly leaks the label;
    ``prev_resp_strict`` uses earlier receipts only.
    """
    responded = col("responded")
    cumulative_responses = col("responses_so_far")
    return (
        extract_receipts(events.offer_sequences(transcript))
        .running_sum(exposure=lit(1), responses_so_far=responded)
        .with_columns(
            prev_resp=flag(cumulative_responses > 1),
            prev_resp_strict=flag(cumulative_responses > responded),
        )
    )


def responders(receipts: DataFrame) -> DataFrame:
    """Return the customer-offer pairs with at least one response in the labelled receipts."""
    responses = receipts.where(col("responded") == 1)
    return responses.groupBy("person", "offer_id").agg(count("*").alias("responses"))


def label_within_duration(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Label receipts of actionable offers, with a second label excluding completions after expiry."""
    offers = broadcast_if_small(
        prepare_offers(portfolio).select("offer_id", "duration")
    )
    expires = col("time") + HOURS_PER_DAY * col("duration")
    in_time = expires.isNull() | (col("completion_time") <= expires)
    return (
        label_receipts_with_times(transcript)
        .join(offers, "offer_id")
        .select(
            *LABELLED_RECEIPT_COLUMNS,
            expires.alias("expires"),
            "completion_time",
            flag((col("responded") == 1) & in_time).alias("responded_in_time"),
        )
    )


def mask_effect(transcript: DataFrame, hour: int) -> DataFrame:
    """Compare labels with and without the receipts at ``hour``, for pairs that have such a receipt.

    Removing a wave from the log orphans its views and completions, which can then be attributed to
    an earlier receipt of the same offer. In that case ``responded_masked`` exceeds ``responded``.
    """
    is_masked = events.is_receipt_at(hour)
    wave_receipts = events.offer_events(transcript.where(is_masked))
    pairs = materialize(wave_receipts.select("person", "offer_id").distinct())
    sequences = events.offer_sequences(transcript).lookup(
        pairs, "left_semi", also_on=["offer_id"]
    )
    labelled = with_response(
        with_response(sequences).where(~is_masked), "responded_masked"
    )
    return labelled.rows.where(is_event(RECEIVED)).select(
        *LABELLED_RECEIPT_COLUMNS, "responded_masked"
    )


def _recent_events(history: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return each affected pair's history from its first new hour on, plus the two prior events."""
    start_times = materialize(
        new_events.groupBy(*_PAIR_KEYS).agg(F.min("time").alias("first_new"))
    )
    pair_history = history.where(build_pushdown_filter(start_times, "person")).join(
        broadcast(start_times), _PAIR_KEYS
    )
    is_before_start = col("time") < col("first_new")
    recency_rank = row_number().over(
        Window.partitionBy(*_PAIR_KEYS).orderBy(*map(desc, events.EVENT_ORDER))
    )
    last_two = (
        pair_history.where(is_before_start)
        .withColumn("back", recency_rank)
        .where("back <= 2")
        .drop("back")
    )
    return pair_history.where(~is_before_start).union(last_two)


def _with_next_events(sequences: SlicedFrame) -> SlicedFrame:
    return sequences.lead(next_event=("event", 1), second_event=("event", 2))


def _is_response() -> Column:
    return (col("next_event") == VIEWED) & (col("second_event") == COMPLETED)
