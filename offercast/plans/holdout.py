"""Time-based holdout split: offers sent at the holdout hour are reserved as the test set."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from offercast.campaign import Campaign
from offercast.operators.scratch import materialize
from offercast.operators.sliced import number_rows
from offercast.operators.small_tables import broadcast_if_small
from offercast.plans import events, labels, prepare
from offercast.settings import Settings


def drop_holdout_receipts(campaign: Campaign) -> Campaign:
    """Drop holdout receipts from the event log, keeping their views and completions."""
    is_holdout = events.is_receipt_at(campaign.settings.holdout_hour)
    return replace(campaign, transcript=campaign.transcript.where(~is_holdout))


def listed_receipts(campaign: Campaign) -> DataFrame:
    """Return labelled receipts for known customers and actionable offers, without features."""
    customers = campaign.profiles.select(col("id").alias("person"))
    offers = broadcast_if_small(
        prepare.actionable_offers(campaign.portfolio).select("offer_id")
    )
    return (
        labels.extract_receipts(events.offer_sequences(campaign.transcript))
        .lookup(customers, "left_semi")
        .rows.join(offers, "offer_id", "left_semi")
        .select(*labels.LABELLED_RECEIPT_COLUMNS, lit(True).alias("listed"))
    )


def split_by_time(receipts: DataFrame, settings: Settings) -> DataFrame:
    """Return ``listed`` receipts up to the holdout hour, flagging that hour's as ``held_out``.

    Later receipts are excluded from both splits.
    """
    time = col("time")
    cutoff = settings.holdout_hour
    return receipts.where(col("listed") & (time <= cutoff)).withColumn(
        "held_out", time == cutoff
    )


def filter_before_holdout(receipts: DataFrame, settings: Settings) -> DataFrame:
    return split_by_time(receipts, settings).where(~col("held_out"))


def holdout_cases(receipts: DataFrame, settings: Settings) -> DataFrame:
    """Return ``listed`` holdout receipts with a zero-based ``row_id`` in event log order."""
    holdout_df = split_by_time(receipts, settings).where("held_out")
    cases = materialize(holdout_df.select("seq", "person", "offer_id", "responded"))
    numbered = number_rows(cases, "row_id", ["seq"])
    return numbered.select("seq", "row_id", "person", "offer_id", "responded")


def holdout_profile(campaign: Campaign) -> DataFrame:
    """Return a single row comparing the holdout set with all receipts.

    The holdout is representative if it is large enough and has roughly the overall proportion of
    customers without demographics. The ``sentinel`` columns refer to these customers, who are
    identified by their placeholder age.
    """
    offers = broadcast_if_small(
        prepare.actionable_offers(campaign.portfolio).select("offer_id")
    )
    is_holdout = col("time") == campaign.settings.holdout_hour
    per_customer = (
        events.offer_events(campaign.transcript.where(events.is_event(events.RECEIVED)))
        .join(offers, "offer_id", "left_semi")
        .groupBy("person")
        .agg(count("*").alias("sent"), count_if(is_holdout).alias("held_out"))
        .join(campaign.profiles, col("person") == col("id"))
    )
    has_sentinel_age = prepare.has_placeholder_age(campaign.settings)
    measures = {
        "receipts": col("sent"),
        "sentinel_receipts": when(has_sentinel_age, col("sent")),
        "holdout_receipts": col("held_out"),
        "holdout_sentinel_receipts": when(has_sentinel_age, col("held_out")),
    }
    totals = [
        coalesce(F.sum(value), lit(0)).alias(name) for name, value in measures.items()
    ]
    return per_customer.agg(*totals).withColumns(
        {
            "holdout_share": try_divide("holdout_receipts", "receipts"),
            "sentinel_share": try_divide("sentinel_receipts", "receipts"),
            "holdout_sentinel_share": try_divide(
                "holdout_sentinel_receipts", "holdout_receipts"
            ),
        }
    )
