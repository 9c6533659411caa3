"""Build features for offer receipts (training) and requests (scoring)."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    try_divide,
    when,
)

from offercast.campaign import Campaign
from offercast.functions.columns import all_not_null, flag
from offercast.operators.hot_keys import HotKeys
from offercast.operators.scratch import materialize
from offercast.operators.sliced import SlicedFrame
from offercast.operators.small_tables import broadcast_if_small
from offercast.plans import events, holdout, labels, prepare
from offercast.plans.labels import LABELLED_RECEIPT_COLUMNS
from offercast.plans.lookups import Lookups
from offercast.plans.spend import customer_spend
from offercast.settings import Settings

# Model input columns, in feature vector order.
FEATURES = (
    "trans_cnt",
    "avg_spent",
    "prev_resp",
    "reward",
    "social",
    "mobile",
    "age",
    "income",
    "days_registered",
    "gender_m",
)
SPEND_FEATURES = ("trans_cnt", "avg_spent")
OFFER_FEATURES = ("reward", "social", "mobile")
DEMOGRAPHIC_FEATURES = ("age", "income", "gender_m")
FLAG_FEATURES = ("prev_resp", "social", "mobile", "gender_m")
COHORT_FEATURES = {
    prepare.DEMOGRAPHICS: FEATURES,
    prepare.NO_DEMOGRAPHICS: tuple(
        name for name in FEATURES if name not in DEMOGRAPHIC_FEATURES
    ),
}

# Scoring routes: use the classifier, fall back to a constant "no response", or skip scoring.
MODEL = "model"
FALLBACK = "fallback"
UNSCORABLE = "unscorable"


def receipt_history(transcript: DataFrame) -> DataFrame:
    """Return labelled receipts with customer spend and prior responses to the same offer."""
    history = _with_spend(
        labels.response_history(transcript), customer_spend(transcript)
    )
    return history.rows.select(
        *LABELLED_RECEIPT_COLUMNS,
        *SPEND_FEATURES,
        "responses_so_far",
        "prev_resp",
        "prev_resp_strict"
    )


def point_in_time_history(transcript: DataFrame) -> DataFrame:
    """Return labelled receipts with the three history features as of the offer's send time."""
    receipts = _history_at_receipt(transcript).rows
    return receipts.select(*LABELLED_RECEIPT_COLUMNS, *SPEND_FEATURES, "prev_resp")


def build_receipt_features(
    campaign: Campaign, spend: DataFrame | None = None
) -> DataFrame:
    """Build all candidate features for every labelled receipt.

    ``listed`` is true when the offer is actionable and the customer is known. Pass a precomputed
    ``spend`` to reuse it.
    """
    if spend is None:
        spend = customer_spend(campaign.transcript, campaign.settings.spend_before)
    history = _with_spend(labels.response_history(campaign.transcript), spend)
    if campaign.settings.strict_history:
        history = history.with_columns(prev_resp=col("prev_resp_strict"))
    return _with_customer_and_offer(history, campaign)


def drop_hot_anonymous_accounts(campaign: Campaign) -> Campaign:
    """Drop the events of hot-key accounts that have no demographics.

    These accounts never reach the training table, and a shared walk-in account can make up 10% of
    the event log. The number of hot keys is capped at a fixed limit.
    """
    hot_keys = HotKeys.find(campaign.transcript, ["person"], [])
    if not hot_keys:
        return campaign
    anonymous = campaign.profiles.where(prepare.has_placeholder_age(campaign.settings))
    accounts = materialize(
        anonymous.select(col("id").alias("person")).where(hot_keys.is_hot())
    )
    transcript = campaign.transcript.join(broadcast(accounts), "person", "left_anti")
    return replace(campaign, transcript=transcript)


def point_in_time_features(campaign: Campaign) -> DataFrame:
    """Build features like ``build_receipt_features``, using only history as of each receipt."""
    return _with_customer_and_offer(_history_at_receipt(campaign.transcript), campaign)


def materialize_receipt_features(
    campaign: Campaign, spend: DataFrame | None = None
) -> DataFrame:
    """Materialize the model columns of ``build_receipt_features`` for reuse within a job."""
    receipts = build_receipt_features(campaign, spend)
    return materialize(receipts.select(*LABELLED_RECEIPT_COLUMNS, *FEATURES, "listed"))


def receipts_and_lookups(campaign: Campaign) -> tuple[DataFrame, Lookups]:
    """Build both the receipt features and ``Lookups``, labelling the event log only once."""
    spend = materialize(
        customer_spend(campaign.transcript, campaign.settings.spend_before)
    )
    receipts = materialize_receipt_features(campaign, spend)
    offers = prepare.prepare_offers(campaign.portfolio)
    customers = prepare.prepare_customers(campaign.profiles, campaign.settings.as_of)
    return receipts, Lookups.combine(
        offers, customers, spend, labels.responders(receipts)
    )


def build_training_table(receipts: DataFrame, settings: Settings) -> DataFrame:
    """Select the label and features of ``listed`` receipts from customers with demographics."""
    is_eligible = col("listed") & ~prepare.has_placeholder_age(settings)
    return receipts.where(is_eligible).select(*LABELLED_RECEIPT_COLUMNS, *FEATURES)


def build_cohort_table(receipts: DataFrame, settings: Settings) -> DataFrame:
    """Return pre-holdout receipts for model selection, each with its ``cohort`` and its features."""
    has_demographics = ~prepare.has_placeholder_age(settings)
    features = [
        (
            when(has_demographics, col(name)).alias(name)
            if name in DEMOGRAPHIC_FEATURES
            else name
        )
        for name in FEATURES
    ]
    cohort = prepare.cohort(settings).alias("cohort")
    pre_holdout = holdout.filter_before_holdout(receipts, settings)
    return pre_holdout.select(*labels.RECEIPT_COLUMNS, cohort, "responded", *features)


def select_cohort(cohorts: DataFrame, cohort: str) -> DataFrame:
    """Select one cohort from ``build_cohort_table`` output, keeping only its available features."""
    cohort_df = cohorts.where(col("cohort") == cohort)
    return cohort_df.select(*LABELLED_RECEIPT_COLUMNS, *COHORT_FEATURES[cohort])


def training_exclusions(receipts: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the ``seq`` and ``reason`` for each offer event or receipt excluded from training."""
    missing = concat_ws(", ", *(when(col(name).isNull(), name) for name in FEATURES))
    reason = (
        when(~col("listed"), "unknown customer, or no actionable offer")
        .when(prepare.has_placeholder_age(campaign.settings), "no demographics")
        .when(~all_not_null(FEATURES), concat(lit("missing feature: "), missing))
    )
    incomplete_events = events.incomplete_offer_events(campaign.transcript).select(
        "seq", concat(lit("missing key: "), "lacks").alias("reason")
    )
    return (
        receipts.select("seq", reason.alias("reason")).dropna().union(incomplete_events)
    )


def scoring_features(
    requests: DataFrame, lookups: Lookups, settings: Settings
) -> DataFrame:
    """Return each request with its unscaled features and ``route``, independently of other rows.

    Customers without demographics are routed to the fallback. Any other request with a missing
    feature (e.g. for an unknown customer or offer) is unscorable.
    """
    enriched = with_customer_features(lookups.enrich(requests))
    route = (
        when(prepare.has_placeholder_age(settings), FALLBACK)
        .when(all_not_null(FEATURES), MODEL)
        .otherwise(UNSCORABLE)
    )
    return enriched.select(
        "row_id", "person", "offer_id", route.alias("route"), *FEATURES
    )


def with_customer_features(accounts: DataFrame) -> DataFrame:
    """Fill null spend features with 0 and encode gender as indicator columns."""
    return accounts.withColumns(_spend_or_zero() | prepare.gender_flags())


def _spend_or_zero() -> dict[str, Column]:
    return {name: coalesce(name, lit(0)) for name in SPEND_FEATURES}


def _with_spend(by_customer: SlicedFrame, spend: DataFrame) -> SlicedFrame:
    joined = by_customer.lookup(spend.select("person", *SPEND_FEATURES))
    return joined.with_columns(**_spend_or_zero())


def _with_customer_and_offer(history: SlicedFrame, campaign: Campaign) -> DataFrame:
    customers = prepare.prepare_customers(campaign.profiles, campaign.settings.as_of)
    offers = broadcast_if_small(prepare.prepare_offers(campaign.portfolio))
    match_flags = ("is_member", "is_actionable")
    return (
        history.lookup(customers.withColumn("is_member", lit(True)))
        .rows.join(offers.withColumn("is_actionable", lit(True)), "offer_id", "left")
        .withColumns({"listed": all_not_null(match_flags), **prepare.gender_flags()})
        .drop(*match_flags)
    )


def _history_at_receipt(transcript: DataFrame) -> SlicedFrame:
    """Union receipts and purchases into one sequence per customer and compute running totals.

    Receipts sort first within an hour, so their totals include only purchases from earlier hours.
    """
    receipts = labels.response_history(transcript).rows.select(
        *LABELLED_RECEIPT_COLUMNS,
        col("prev_resp_strict").alias("prev_resp"),
        lit(0).alias("purchase")
    )
    purchases = events.transactions(transcript.where(all_not_null(["person", "time"])))
    timeline = SlicedFrame.of(
        receipts.unionByName(
            purchases.withColumn("purchase", lit(1)), allowMissingColumns=True
        ),
        key=["person"],
        order=["time", "purchase", "seq"],
        measured_on=transcript.withColumn(
            "purchase", flag(events.is_event(events.TRANSACTION))
        ),
    )
    amount = col("amount")
    return (
        timeline.running_sum(
            trans_cnt=col("purchase"),
            amount_cnt=flag(amount.isNotNull()),
            amount_sum=amount,
        )
        .where(col("purchase") == 0)
        .with_columns(
            avg_spent=coalesce(try_divide("amount_sum", "amount_cnt"), lit(0.0))
        )
    )
