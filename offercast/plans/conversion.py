"""Conversion rates of received offers by offer, day, channel, segment and exposure count.

Where possible, receipts are aggregated before joining the offer catalogue, so a high-volume offer
is reduced to one row and cannot skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from offercast.campaign import Campaign
from offercast.functions.columns import campaign_day, floor_divide
from offercast.operators import distributions
from offercast.operators.small_tables import broadcast_if_small
from offercast.plans import events, labels, prepare

# Inclusive lower bounds of the 'middle' and 'high' income bands.
MIDDLE_INCOME, HIGH_INCOME = 50_000, 80_000


def label_balance(transcript: DataFrame) -> DataFrame:
    """Return the count and proportion of receipts for each label."""
    per_label = [
        struct(lit(label), count_if(col("responded") == label)) for label in (0, 1)
    ]
    return (
        labels.label_receipts(transcript)
        .agg(count("*").alias("total"), array(*per_label).alias("labels"))
        .select("total", inline("labels").alias("responded", "receipts"))
        .where(col("receipts") > 0)
        .select(
            "responded", "receipts", (col("receipts") / col("total")).alias("share")
        )
    )


def offer_conversion(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return receipt count, response count and conversion rate for each actionable offer sent."""
    per_offer = labels.label_receipts(transcript).groupBy("offer_id").agg(*_counts())
    return _with_conversion_rate(
        per_offer.join(prepare.actionable_offers(portfolio), "offer_id", "left_semi")
    )


def conversion_by_day(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return each offer's daily and cumulative conversion rates by send day."""
    running_window = Window.partitionBy("offer_id").orderBy("day")
    per_day = (
        labels.label_receipts(transcript)
        .groupBy("offer_id", campaign_day(col("time")).alias("day"))
        .agg(*_counts())
        .join(prepare.actionable_offers(portfolio), "offer_id", "left_semi")
    )
    running_rate = F.sum("responses").over(running_window) / F.sum("receipts").over(
        running_window
    )
    return _with_conversion_rate(per_day).withColumn("running_rate", running_rate)


def channel_conversion(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return view and response rates per channel. Receipts count in all their offer's channels."""
    view_count = count_if(col("next_event") == events.VIEWED).alias("viewed")
    receipts = labels.extract_receipts(events.offer_sequences(transcript)).rows
    channels = prepare.actionable_offers(portfolio).select(
        "offer_id", explode(array_distinct(array_compact("channels"))).alias("channel")
    )
    per_channel = (
        receipts.groupBy("offer_id")
        .agg(*_counts(), view_count)
        .join(channels, "offer_id")
        .groupBy("channel")
        .agg(
            count("*").alias("offers"), *_sum_columns("receipts", "viewed", "responses")
        )
    )
    return _with_conversion_rate(
        per_channel.withColumn("view_rate", col("viewed") / col("receipts"))
    )


def segment_conversion(campaign: Campaign) -> DataFrame:
    """Return conversion by gender, age band and income band. Rolled-up dimensions show 'all'."""
    income = col("income")
    decade = (floor_divide(col("age"), 10).cast("decimal(20)") * 10).cast("string")
    dimensions = {
        "gender": when(col("gender").isin(*prepare.GENDERS), col("gender")),
        "age_band": when(~prepare.has_placeholder_age(campaign.settings), decade),
        "income_band": when(income < MIDDLE_INCOME, "low")
        .when(income < HIGH_INCOME, "middle")
        .when(income >= HIGH_INCOME, "high"),
    }
    per_customer = (
        _filter_actionable_offers(
            labels.label_receipts(campaign.transcript), campaign.portfolio
        )
        .groupBy("person")
        .agg(*_counts())
        .join(
            prepare.prepare_customers(campaign.profiles, campaign.settings.as_of),
            "person",
        )
    )
    # Each customer belongs to exactly one segment, so customer counts are also additive.
    return _with_conversion_rate(
        per_customer.groupBy(
            *(coalesce(v, lit("unknown")).alias(n) for n, v in dimensions.items())
        )
        .agg(count("*").alias("customers"), *_sum_columns("receipts", "responses"))
        .cube(*dimensions)
        .agg(*_sum_columns("receipts", "customers", "responses"))
        .fillna("all", list(dimensions))
    )


def repeat_exposure_response(
    transcript: DataFrame, portfolio: DataFrame, max_exposure: int = 5
) -> DataFrame:
    """Return conversion by exposure count and whether the customer responded to the offer before.

    Exposure counts are capped at ``max_exposure``.
    """
    return _with_conversion_rate(
        _filter_actionable_offers(labels.response_history(transcript).rows, portfolio)
        .groupBy(
            least("exposure", lit(max_exposure)).cast("int").alias("exposure"),
            col("prev_resp_strict").alias("responded_before"),
        )
        .agg(
            count("*").alias("receipts"),
            count_distinct("person").alias("customers"),
            F.sum("responded").alias("responses"),
        )
    )


def response_delays(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Summarize hours from receipt to view and completion for responses, to gauge label delay."""
    delays = (
        _filter_actionable_offers(
            labels.label_receipts_with_times(transcript), portfolio
        )
        .where(col("responded") == 1)
        .selectExpr(
            "offer_id",
            "view_time - time AS view",
            "completion_time - time AS completion",
        )
        .unpivot("offer_id", ["view", "completion"], "stage", "value")
    )
    keys = ["offer_id", "stage"]
    quantiles = {"median_hours": 0.5, "p90_hours": 0.9}
    return distributions.summarize(
        distributions.value_counts(delays, keys), keys, quantiles
    ).select(
        *keys,
        col("value_count").alias("responses"),
        col("mean").alias("mean_hours"),
        *quantiles,
        col("max_value").alias("max_hours"),
    )


def _filter_actionable_offers(receipts: DataFrame, portfolio: DataFrame) -> DataFrame:
    offers = broadcast_if_small(prepare.actionable_offers(portfolio).select("offer_id"))
    return receipts.join(offers, "offer_id")


def _counts() -> list[Column]:
    return [count("*").alias("receipts"), F.sum("responded").alias("responses")]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _with_conversion_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("conversion_rate", col("responses") / col("receipts"))
