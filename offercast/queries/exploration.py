"""Queries that profile and validate the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from offercast.jobs import inspection
from offercast.plans import holdout, profiling
from offercast.queries.folder import (
    SETTINGS,
    load_campaign,
    campaign_paths,
    resolve_output_dir,
    table,
)


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape of the three input tables and the missing values in each column."""
    return inspection.profile_inputs(spark, *campaign_paths(data_dir))


def validate_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the violations of each data quality rule and write out the invalid rows."""
    return inspection.validate_inputs(
        load_campaign(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def preview_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five events in the log."""
    return profiling.preview(table(spark, data_dir, "transcript"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric input column."""
    return profiling.numeric_summary(load_campaign(spark, data_dir))


def event_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and latest hour per event type.

    Use this to check whether customers had time to respond to the last offers.
    """
    return profiling.event_overview(table(spark, data_dir, "transcript"))


def payload_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payload keys per event type, exposing the two spellings of the offer ID key."""
    return profiling.payload_key_counts(table(spark, data_dir, "transcript"))


def funnel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from received to viewed to completed over the full event log."""
    return profiling.funnel_shares(table(spark, data_dir, "transcript"))


def sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the sentinel age coincides with missing gender and income."""
    return profiling.sentinel_audit(table(spark, data_dir, "member_profiles"), SETTINGS)


def holdout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last wave with the others to check that it is a representative test set."""
    return holdout.holdout_profile(load_campaign(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of customer ages."""
    return profiling.age_histogram(table(spark, data_dir, "member_profiles"))


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed density estimate of customer ages."""
    return profiling.age_density(table(spark, data_dir, "member_profiles"))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper quantiles of amounts, transaction counts and average spend."""
    return profiling.approx_spend_quantiles(table(spark, data_dir, "transcript"))


def approx_offer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of customers who received, viewed and completed offers."""
    return profiling.approx_offer_reach(table(spark, data_dir, "transcript"))
