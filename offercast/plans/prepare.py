"""Prepare the offer and customer tables for feature extraction."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, when

from offercast.functions.columns import (
    parse_compact_date,
    days_until,
    finite_or_null,
    flag,
    one_hot,
)
from offercast.settings import Settings

GENDERS = ("F", "M", "O")
DEMOGRAPHICS = "demographics"
NO_DEMOGRAPHICS = "no_demographics"


def actionable_offers(portfolio: DataFrame) -> DataFrame:
    """Drop informational offers, which cannot be completed, and rename ``id`` to ``offer_id``."""
    is_informational = col("offer_type").eqNullSafe("informational")
    return portfolio.where(~is_informational).withColumnRenamed("id", "offer_id")


def prepare_offers(portfolio: DataFrame) -> DataFrame:
    """Return actionable offers with flags for the social and mobile channels and buy-one-get-one."""
    return actionable_offers(portfolio).select(
        "offer_id",
        "reward",
        "difficulty",
        finite_or_null(col("duration")).alias("duration"),
        *(
            flag(array_contains("channels", channel)).alias(channel)
            for channel in ("social", "mobile")
        ),
        flag(col("offer_type") == "bogo").alias("bogo"),
    )


def prepare_customers(profiles: DataFrame, as_of: date) -> DataFrame:
    """Return all customers keyed by ``person``, with days of membership instead of signup date."""
    return profiles.select(
        col("id").alias("person"),
        "gender",
        "age",
        finite_or_null(col("income")).alias("income"),
        days_until(parse_compact_date(col("became_member_on")), as_of).alias(
            "days_registered"
        ),
    )


def invalid_member_dates(profiles: DataFrame) -> DataFrame:
    """Return the customers whose signup date is missing or invalid."""
    invalid = profiles.where(parse_compact_date(col("became_member_on")).isNull())
    return invalid.select(col("id").alias("person"), "became_member_on")


def has_placeholder_age(settings: Settings) -> Column:
    """Check whether ``age`` is the placeholder. Null-safe: a missing age evaluates to false."""
    return col("age").eqNullSafe(settings.placeholder_age)


def cohort(settings: Settings) -> Column:
    return when(has_placeholder_age(settings), NO_DEMOGRAPHICS).otherwise(DEMOGRAPHICS)


def gender_flags() -> dict[str, Column]:
    """One-hot encode ``gender`` as ``gender_m`` and ``gender_o``."""
    return one_hot("gender", GENDERS)
