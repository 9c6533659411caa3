"""Train and save models for scoring. Each run adds a new version to its model directory."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from offercast.campaign import Campaign
from offercast.models import experiments, forest, logistic, response
from offercast.models.dataset import Examples, ModelData
from offercast.models.forest import ForestCandidate
from offercast.models.response import ResponseModel
from offercast.models.scaled import ScaledClassifier
from offercast.models.tuning import TuningResult
from offercast.plans import features, holdout
from offercast.settings import Settings
from offercast.sources.versions import get_latest_version

log = logging.getLogger(__name__)


def fit_response_model(
    spark: SparkSession,
    portfolio_path: str,
    profiles_path: str,
    transcript_path: str,
    model_dir: str,
    settings: Settings | None = None,
    grid: Sequence[ForestCandidate] = forest.PARAM_GRID,
    hold_out: bool = False,
) -> DataFrame:
    """Train the response model from the raw inputs, save it, and return a one-row report.

    The saved version includes a ``left_out`` table with the exclusion reason for each unused row.
    If there are too few rows to fit a random forest, any previously saved model remains active.

    Args:
        hold_out: Whether to exclude receipts from the holdout hour, reserving them for testing.
    """
    campaign = Campaign.read(
        spark, portfolio_path, profiles_path, transcript_path, settings
    )
    if hold_out:
        campaign = holdout.drop_holdout_receipts(campaign)
    training_result = response.train(campaign, grid)
    if training_result.winner is None and get_latest_version(spark, model_dir):
        log.warning(
            "Too few rows to fit a forest; keeping the earlier model in %s", model_dir
        )
    else:
        exclusions = features.training_exclusions(training_result.receipts, campaign)
        training_result.model.save(model_dir, left_out=exclusions)
    return training_result.report()


def tune_forest(campaign: Campaign, model_dir: str) -> DataFrame:
    """Cross-validate the random forest grid, refit the best on all training rows and save it."""
    return _tune_and_save(forest.tune, campaign, model_dir).report(forest.PARAMS_SCHEMA)


def tune_logistic(campaign: Campaign, model_dir: str) -> DataFrame:
    """Cross-validate logistic regression, refit the best model on all training rows and save it."""
    return _tune_and_save(logistic.tune, campaign, model_dir).report(
        logistic.PARAMETERS
    )


def compare_models(campaign: Campaign, model_dir: str) -> DataFrame:
    """Compare three classifier families, and save a model that uses the best one per cohort."""
    rankings, best_model = experiments.compare_families(campaign)
    if any(rankings.values()) or not get_latest_version(campaign.spark, model_dir):
        best_model.save(model_dir)
    return experiments.comparison_report(campaign.spark, rankings)


def _tune_and_save(
    tune: Callable[[Examples], TuningResult], campaign: Campaign, model_dir: str
) -> TuningResult:
    settings = campaign.settings
    receipts, lookups = features.receipts_and_lookups(campaign)
    data = ModelData.of(features.build_training_table(receipts, settings), settings)
    result = tune(data.train)
    if result.best:
        ResponseModel(ScaledClassifier.fit(result.best, data), lookups, settings).save(
            model_dir
        )
    return result
