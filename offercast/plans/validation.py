"""Validate input rows against the data quality rules that downstream jobs rely on."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, when

from offercast.campaign import Campaign
from offercast.functions.columns import all_not_null
from offercast.operators.sliced import SlicedFrame
from offercast.operators.small_tables import broadcast_if_small
from offercast.plans import events, prepare
from offercast.settings import Settings


def find_violations(campaign: Campaign) -> DataFrame:
    """Return one row per violation, with its ``rule``, ``table_name`` and ``row_key``."""
    customers = prepare.prepare_customers(campaign.profiles, campaign.settings.as_of)
    inputs = {
        "portfolio": (campaign.portfolio, "id"),
        "member_profiles": (customers, "person"),
        "transcript": (_enrich_events(campaign), "seq"),
    }
    violations = []
    for table_name, rules in _build_rules(campaign.settings).items():
        df, key_col = inputs[table_name]
        failed_rules = array(
            *(when(condition, rule) for rule, condition in rules.items())
        )
        violations.append(
            df.select(
                explode(failed_rules).alias("rule"),
                lit(table_name).alias("table_name"),
                col(key_col).cast("string").alias("row_key"),
            )
        )
    return reduce(DataFrame.union, violations).where(col("rule").isNotNull())


def violation_counts(campaign: Campaign, violations: DataFrame) -> DataFrame:
    """Count the rows ``checked`` and the ``violations`` for every rule."""
    rules = [
        campaign.tables[table_name]
        .agg(count("*").alias("checked"))
        .select(
            explode(lit(list(table_rules))).alias("rule"),
            lit(table_name).alias("table_name"),
            "checked",
        )
        for table_name, table_rules in _build_rules(campaign.settings).items()
    ]
    counts = violations.groupBy("rule").agg(count("*").alias("violations"))
    return (
        reduce(DataFrame.union, rules)
        .join(counts, "rule", "left")
        .fillna(0, "violations")
    )


def _build_rules(settings: Settings) -> Mapping[str, Mapping[str, Column]]:
    """Map each table to its rule names and their violation conditions."""
    has_demographics = ~prepare.has_placeholder_age(settings)
    return {
        "portfolio": {"incomplete_offer": ~all_not_null(["reward", "channels"])},
        "member_profiles": {
            "bad_member_date": col("days_registered").isNull(),
            "missing_demographics": has_demographics & ~all_not_null(["age", "income"]),
        },
        "transcript": {
            "null_field": ~all_not_null(["person", "event", "time"]),
            "unknown_event": ~col("event").isin(events.TRANSACTION, *events.FUNNEL),
            "no_offer_id": events.is_offer_event() & col("offer_id").isNull(),
            "no_amount": events.is_event(events.TRANSACTION) & col("amount").isNull(),
            "unknown_person": col("person").isNotNull() & col("is_member").isNull(),
            "unknown_offer": col("offer_id").isNotNull() & col("in_catalogue").isNull(),
            "repeated_event": col("occurrence") > 1,
        },
    }


def _enrich_events(campaign: Campaign) -> DataFrame:
    """Number each event among its duplicates and flag whether its customer and offer exist."""
    members = campaign.profiles.select(
        col("id").alias("person"), lit(True).alias("is_member")
    )
    offers = campaign.portfolio.select(
        col("id").alias("offer_id"), lit(True).alias("in_catalogue")
    )
    duplicate_groups = SlicedFrame.of(
        events.decode(campaign.transcript),
        key=["person"],
        order=events.EVENT_ORDER,
        within=["time", "event", "offer_id", "amount"],
    )
    numbered = duplicate_groups.row_number("occurrence").lookup(members).rows
    return numbered.join(broadcast_if_small(offers), "offer_id", "left")
