"""Data directory layout: one ``<table>.parquet`` per table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offercast.campaign import Campaign
from offercast.models import response
from offercast.operators.scratch import scratch_dir
from offercast.settings import Settings
from offercast.sources import schemas
from offercast.sources.readers import read_table
from offercast.sources.versions import get_latest_version

# The campaign in these data directories ran through January 2024.
SETTINGS = Settings(as_of=date(2024, 2, 1))

TABLES = {
    "portfolio": schemas.PORTFOLIO,
    "member_profiles": schemas.PROFILES,
    "transcript": schemas.TRANSCRIPT,
    "score_requests": schemas.REQUESTS,
    "past_predictions": schemas.PREDICTIONS,
    "past_outcomes": schemas.OUTCOMES,
    "portfolio_lines": schemas.LINES,
    "profile_lines": schemas.LINES,
    "transcript_lines": schemas.LOG_LINES,
    "request_lines": schemas.FILE_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def campaign_paths(data_dir: str) -> list[str]:
    return [
        table_path(data_dir, name)
        for name in ("portfolio", "member_profiles", "transcript")
    ]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), TABLES[name])


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [table(spark, data_dir, name) for name in names]


def load_campaign(spark: SparkSession, data_dir: str) -> Campaign:
    return Campaign.read(spark, *campaign_paths(data_dir), SETTINGS)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or scratch_dir(spark, "output")


def save_untuned_model(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Train and save the default random forest, and return the model directory.

    This is needed because data directories do not include a trained model.
    """
    model_dir = f"{out_dir}/model"
    response.train(load_campaign(spark, data_dir), response.DEFAULT_GRID).model.save(
        model_dir
    )
    return model_dir


def get_or_train_model(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Return the model directory, calling ``save_untuned_model`` only if no saved model exists."""
    model_dir = f"{out_dir}/model"
    if not get_latest_version(spark, model_dir):
        save_untuned_model(spark, data_dir, out_dir)
    return model_dir
