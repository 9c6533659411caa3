"""Estimate spend uplift by comparing offer recipients with customers sent no offer in that wave.

Conversion counts customers who complete an offer, including those who would have bought anyway,
and does not cover informational offers. Comparing spend addresses both limitations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from offercast.campaign import Campaign
from offercast.functions.columns import all_not_null
from offercast.operators.scratch import materialize
from offercast.operators.sliced import SlicedFrame
from offercast.operators.small_tables import broadcast_if_small
from offercast.plans import events, prepare

# An hour is a wave if at least this percentage of all customers receive an offer in it.
WAVE_PERCENT = 10


def offer_spend_uplift(
    campaign: Campaign, wave_percent: int = WAVE_PERCENT
) -> DataFrame:
    """Compare mean spend of recipients and controls per ``wave``, ``cohort`` and catalogue offer.

    Spend is the sum of a customer's non-null amounts from the wave's hour until the next wave
    (exclusive), or 0 if there are none. ``recipients`` received only this offer in that hour;
    ``controls`` are the cohort's customers who received none. ``uplift`` is the difference in means,
    and ``std_error`` is its standard error, which requires at least two customers in each group.

    Events are pre-aggregated per customer and hour, so high-volume customers do not skew the joins.
    """
    members = campaign.profiles.select(
        col("id").alias("person"), prepare.cohort(campaign.settings).alias("cohort")
    )
    cohort_sizes = dict(members.groupBy("cohort").count().collect())
    receipts = materialize(_offers_by_hour(campaign.transcript).join(members, "person"))
    reach = receipts.groupBy(col("time").alias("wave")).count()
    waves = materialize(
        reach.where(100 * col("count") >= wave_percent * sum(cohort_sizes.values()))
    )

    receipts = receipts.withColumnRenamed("time", "wave").join(
        broadcast_if_small(waves), "wave", "semi"
    )
    wave_spend = _spend_by_wave(campaign.transcript, waves).join(members, "person")
    spend = coalesce("spend", lit(0.0))
    group_stats = materialize(
        receipts.join(wave_spend, ["person", "cohort", "wave"], "full")
        .groupBy("wave", "cohort", "was_sent", "offer_id")
        .agg(
            count("*").alias("size"),
            avg(spend).alias("mean"),
            var_pop(spend).alias("var"),
        )
    )

    catalogue = broadcast_if_small(
        campaign.portfolio.select(col("id").alias("offer_id"))
    )
    control_stats = broadcast_if_small(_control_group_stats(group_stats, cohort_sizes))
    std_error = sqrt(
        _variance_of_mean("var", "size") + _variance_of_mean("control_var", "controls")
    )
    return (
        group_stats.join(catalogue, "offer_id", "semi")
        .join(control_stats, ["wave", "cohort"])
        .select(
            "wave",
            "cohort",
            "offer_id",
            col("size").alias("recipients"),
            "controls",
            col("mean").alias("recipient_spend"),
            "control_spend",
            (col("mean") - col("control_spend")).alias("uplift"),
            std_error.alias("std_error"),
        )
    )


def _offers_by_hour(transcript: DataFrame) -> DataFrame:
    """Return the ``offer_id`` received per person and hour; null if there were different offers."""
    receipts = events.offer_events(transcript.where(events.is_event(events.RECEIVED)))
    unique_offer_id = when(F.min("offer_id") == F.max("offer_id"), F.min("offer_id"))
    by_hour = receipts.groupBy("person", "time")
    return by_hour.agg(unique_offer_id.alias("offer_id"), lit(True).alias("was_sent"))


def _spend_by_wave(transcript: DataFrame, waves: DataFrame) -> DataFrame:
    """Sum ``spend`` per person and wave. Waves are assigned per hour rather than per purchase."""
    purchases = events.transactions(transcript.where(all_not_null(["person", "time"])))
    wave_starts = waves.select(col("wave").alias("time"), "wave")
    hours = purchases.select("time").unionByName(wave_starts, allowMissingColumns=True)
    hours = hours.groupBy("time").agg(F.max("wave").alias("start"))
    hours = materialize(hours).withColumn("log", lit(0))
    hour_to_wave = (
        SlicedFrame.of(hours, ["log"], ["time"]).carry_forward(wave=col("start")).rows
    )
    hour_to_wave = broadcast_if_small(
        materialize(hour_to_wave.select("time", "wave").dropna())
    )
    hourly_spend = purchases.groupBy("person", "time").agg(
        F.sum("amount").alias("amount")
    )
    by_wave = hourly_spend.join(hour_to_wave, "time").groupBy("person", "wave")
    return by_wave.agg(F.sum("amount").alias("spend"))


def _control_group_stats(
    group_stats: DataFrame, cohort_sizes: dict[str, int]
) -> DataFrame:
    """Compute each control group's size, mean and variance, counting non-buyers as zero spend."""
    is_control = col("was_sent").isNull()
    buyer_aggs = {
        name: F.max(when(is_control, col(name))) for name in ("size", "mean", "var")
    }
    cohort_stats = group_stats.groupBy("wave", "cohort").agg(
        F.sum(when(~is_control, col("size"))).alias("sent"),
        *(zeroifnull(expr).alias(name) for name, expr in buyer_aggs.items()),
    )
    size_exprs = (
        when(col("cohort") == name, size) for name, size in cohort_sizes.items()
    )
    control_count = coalesce(*size_exprs, lit(0)) - col("sent")
    buyer_share = try_divide("size", control_count)
    mean = col("mean")
    return cohort_stats.select(
        "wave",
        "cohort",
        control_count.alias("controls"),
        (buyer_share * mean).alias("control_spend"),
        (buyer_share * (col("var") + (1 - buyer_share) * mean * mean)).alias(
            "control_var"
        ),
    )


def _variance_of_mean(var_pop_col: str, size_col: str) -> Column:
    return when(col(size_col) > 1, col(var_pop_col) / (col(size_col) - 1))
