"""Queries that report on campaign performance."""

from pyspark.sql import DataFrame, SparkSession

from offercast.plans import conversion, journeys, uplift
from offercast.queries.folder import load_campaign, table, tables


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received offers with and without a response."""
    return conversion.label_balance(table(spark, data_dir, "transcript"))


def offer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's conversion rate: the fraction of receipts viewed and then completed."""
    return conversion.offer_conversion(*_load_transcript_and_portfolio(spark, data_dir))


def segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by gender, age and income, with all subtotals."""
    return conversion.segment_conversion(load_campaign(spark, data_dir))


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offer view and response rates per channel."""
    return conversion.channel_conversion(
        *_load_transcript_and_portfolio(spark, data_dir)
    )


def conversion_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer's conversion rate across consecutive send days."""
    return conversion.conversion_by_day(
        *_load_transcript_and_portfolio(spark, data_dir)
    )


def repeat_exposure_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how customers respond to repeated exposure to the same offer."""
    return conversion.repeat_exposure_response(
        *_load_transcript_and_portfolio(spark, data_dir)
    )


def response_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute responders' time to view and time to complete for each offer."""
    return conversion.response_delays(*_load_transcript_and_portfolio(spark, data_dir))


def receipt_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each received offer by funnel path, including non-converting paths."""
    return journeys.receipt_paths(table(spark, data_dir, "transcript"))


def unviewed_reward_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's reward cost and the portion paid to customers who never viewed it."""
    return journeys.unviewed_reward_cost(
        *_load_transcript_and_portfolio(spark, data_dir)
    )


def offer_window_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer spend within each received offer's validity window."""
    return journeys.offer_window_spend(*_load_transcript_and_portfolio(spark, data_dir))


def offer_spend_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's spend uplift against customers who received no offer in that wave."""
    return uplift.offer_spend_uplift(load_campaign(spark, data_dir))


def transaction_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each transaction to the last offer the customer viewed before it (last touch)."""
    return journeys.transaction_attribution(table(spark, data_dir, "transcript"))


def _load_transcript_and_portfolio(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return tables(spark, data_dir, "transcript", "portfolio")
