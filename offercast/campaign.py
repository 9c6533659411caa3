"""Container for the three raw input tables used by most jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from offercast.operators.concurrency import run_concurrently
from offercast.settings import Settings
from offercast.sources import schemas
from offercast.sources.readers import read_input


@dataclass(frozen=True)
class Campaign:
    """The offer catalogue, customer profiles, event log and settings for a campaign."""

    portfolio: DataFrame
    profiles: DataFrame
    transcript: DataFrame
    settings: Settings = field(default_factory=Settings)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        portfolio_path: str,
        profiles_path: str,
        transcript_path: str,
        settings: Settings | None = None,
    ) -> Campaign:
        """Read each input from Parquet or JSON Lines."""
        tables = run_concurrently(
            spark,
            lambda: read_input(spark, portfolio_path, schemas.PORTFOLIO),
            lambda: read_input(spark, profiles_path, schemas.PROFILES),
            lambda: read_input(spark, transcript_path, schemas.TRANSCRIPT),
        )
        return cls(*tables, settings or Settings())

    @property
    def spark(self) -> SparkSession:
        return self.transcript.sparkSession

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The input DataFrames, keyed by the table names used in reports."""
        return {
            "portfolio": self.portfolio,
            "member_profiles": self.profiles,
            "transcript": self.transcript,
        }
