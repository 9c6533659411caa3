"""Profile and validate the raw inputs before downstream processing."""

from pyspark.sql import DataFrame, SparkSession

from offercast.campaign import Campaign
from offercast.plans import profiling, validation
from offercast.sources.sinks import write_table


def profile_inputs(
    spark: SparkSession, portfolio_path: str, profiles_path: str, transcript_path: str
) -> DataFrame:
    """Report the shape of the three inputs and the missing values in each column."""
    campaign = Campaign.read(spark, portfolio_path, profiles_path, transcript_path)
    return profiling.profile_tables(campaign.tables)


def validate_inputs(campaign: Campaign, out_dir: str) -> DataFrame:
    """Write each invalid row's key and failed rule to ``violations``; return counts per rule."""
    violations = write_table(
        validation.find_violations(campaign), f"{out_dir}/violations"
    )
    return validation.violation_counts(campaign, violations)
