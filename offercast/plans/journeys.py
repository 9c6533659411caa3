"""Offer journey analysis: funnel paths, reward costs and purchase attribution.

Each analysis makes a single ordered pass over a customer's events instead of self-joining the
event log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from offercast.functions.columns import (
    HOURS_PER_DAY,
    all_not_null,
    finite_or_null,
    flag,
)
from offercast.operators.scratch import materialize
from offercast.operators.sliced import SlicedFrame
from offercast.operators.small_tables import broadcast_if_small
from offercast.plans import events, labels
from offercast.plans.events import COMPLETED, RECEIVED, TRANSACTION, VIEWED, is_event


def receipt_paths(transcript: DataFrame) -> DataFrame:
    """Classify each receipt's funnel path from events until the customer next receives the offer."""
    is_receipt = is_event(RECEIVED)
    sequences = labels.with_response(events.offer_sequences(transcript)).carry_forward(
        receipt=when(is_receipt, col("seq")), seen=_offer_viewed_flag()
    )
    per_receipt = (
        sequences.rows.where(col("receipt").isNotNull())
        .groupBy(col("receipt").alias("seq"), "person", "offer_id")
        .agg(
            F.min("time").alias("time"),
            count_if(is_event(VIEWED)).alias("views"),
            count_if(is_event(COMPLETED)).alias("completions"),
            bool_or(is_receipt & (col("responded") == 1)).alias("responded"),
            bool_or(_is_unviewed_completion()).alias("unviewed"),
        )
    )
    path = (
        when(col("responded"), "responded")
        .when(col("unviewed"), "completed_unviewed")
        .when(col("completions") > 0, "completed_interrupted")
        .when(col("views") > 0, "viewed_only")
        .otherwise("ignored")
    )
    return per_receipt.select(
        *labels.RECEIPT_COLUMNS, "views", "completions", path.alias("path")
    )


def unviewed_reward_cost(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return the reward cost per offer and the portion paid for completions with no prior view."""
    counts = (
        events.offer_sequences(transcript)
        .carry_forward(seen=_offer_viewed_flag())
        .rows.where(is_event(COMPLETED))
        .groupBy("offer_id")
        .agg(
            count("*").alias("paid"),
            count_if(_is_unviewed_completion()).alias("unviewed"),
        )
    )
    offers = portfolio.select(col("id").alias("offer_id"), col("reward").cast("double"))
    return (
        offers.join(counts, "offer_id", "left")
        .fillna(0, ["paid", "unviewed"])
        .select(
            "offer_id",
            col("paid").alias("completions"),
            col("unviewed").alias("unviewed_completions"),
            (col("paid") * col("reward")).alias("reward_paid"),
            (col("unviewed") * col("reward")).alias("reward_unviewed"),
            try_divide("unviewed", "paid").alias("unviewed_share"),
        )
    )


def transaction_attribution(transcript: DataFrame) -> DataFrame:
    """Attribute each purchase to the last offer the customer viewed before it, if any.

    Events with a null ``person`` or ``time`` are excluded.
    """
    is_view = is_event(VIEWED) & col("offer_id").isNotNull()
    valid_events = transcript.where(all_not_null(["person", "time"]))
    relevant = events.decode(valid_events).where(is_event(TRANSACTION) | is_view)
    timeline = SlicedFrame.of(
        relevant, ["person"], events.EVENT_ORDER, measured_on=transcript
    )
    return (
        timeline.carry_forward(view=when(is_view, struct("seq", "offer_id", "time")))
        .rows.where(is_event(TRANSACTION))
        .select(
            "seq",
            "person",
            "time",
            "amount",
            col("view.seq").alias("view_seq"),
            "view.offer_id",
            (col("time") - col("view.time")).alias("hours_since_view"),
        )
    )


def offer_window_spend(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return the customer's purchase count and spend within each received offer's validity window.

    Each receipt adds a start and an end marker to the customer's purchase timeline. The window
    totals are the difference between the running totals at those markers.
    """
    timeline_events = _purchases_and_window_markers(transcript, portfolio)
    timeline = SlicedFrame.of(timeline_events, ["person"], ["hour", "side", "seq"])

    # Sum as decimals: in floating point, one very large purchase would reduce the precision of all
    # later differences. The few amounts that overflow the decimal are added to each window directly.
    decimal_amount = col("amount").try_cast("decimal(28, 10)")
    totals = timeline.running_sum(
        purchases=flag(col("side") == 0), exact_sum=decimal_amount
    )

    def window_delta(total_col: str) -> Column:
        end_total = F.max(when(col("closes"), col(total_col)))
        return end_total - F.max(when(~col("closes"), col(total_col)))

    windows = (
        totals.rows.where(col("side") != 0)
        .groupBy(*labels.RECEIPT_COLUMNS)
        .agg(
            window_delta("purchases").alias("window_transactions"),
            window_delta("exact_sum").cast("double").alias("exact_spend"),
            F.max(when(col("side") == 1, col("hour"))).alias("last_hour"),
        )
    )
    overflow_spend = materialize(
        events.transactions(transcript)
        .where(col("amount").isNotNull() & decimal_amount.isNull())
        .groupBy(col("person").alias("buyer"), col("time").alias("hour"))
        .agg(F.sum("amount").alias("outsized"))
    )
    is_in_window = expr("buyer = person AND hour BETWEEN time AND last_hour")
    return (
        windows.join(broadcast_if_small(overflow_spend), is_in_window, "left")
        .groupBy(*labels.RECEIPT_COLUMNS, "window_transactions")
        .agg(
            (F.max("exact_spend") + zeroifnull(F.sum("outsized"))).alias("window_spend")
        )
    )


def _purchases_and_window_markers(
    transcript: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Return one row per purchase and two window markers per receipt, each with an ``hour``.

    ``side`` sorts a marker before (-1) or after (1) the purchases (0) in the same hour.
    """
    durations = portfolio.select(
        col("id").alias("offer_id"), finite_or_null(col("duration")).alias("duration")
    )

    def make_entry(hour: Column, side: int, is_end: bool = False) -> Column:
        return struct(hour, lit(side), lit(is_end)).cast(
            "struct<hour: long, side: int, closes: boolean>"
        )

    time, duration = col("time"), col("duration")
    last_hour = floor(time + HOURS_PER_DAY * duration)
    end_marker = when(duration >= 0, make_entry(last_hour, 1, True)).otherwise(
        make_entry(time, -1, True)
    )
    entries = when(is_event(TRANSACTION), array(make_entry(time, 0))).when(
        duration.isNotNull(), array(make_entry(time, -1), end_marker)
    )
    is_relevant = col("event").isin(RECEIVED, TRANSACTION) & all_not_null(
        ["person", "time"]
    )
    return (
        events.decode(transcript.where(is_relevant))
        .join(broadcast_if_small(durations), "offer_id", "left")
        .select(*labels.RECEIPT_COLUMNS, "amount", inline(entries))
    )


def _offer_viewed_flag() -> Column:
    """Return true for a view, false for a receipt and null otherwise.

    When forward-filled, this indicates whether the offer has been viewed since its latest receipt.
    """
    return when(is_event(VIEWED), True).when(is_event(RECEIVED), False)


def _is_unviewed_completion() -> Column:
    return is_event(COMPLETED) & ~col("seen").eqNullSafe(True)
