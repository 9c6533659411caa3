"""The response model: a classifier plus the lookups and settings to score customer-offer pairs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from offercast.campaign import Campaign
from offercast.models import forest
from offercast.models.dataset import ModelData
from offercast.models.forest import ForestCandidate
from offercast.models.scaled import ScaledClassifier
from offercast.models.tuning import Candidate, measure
from offercast.operators.concurrency import run_concurrently
from offercast.operators.scratch import materialize
from offercast.operators.small_tables import constant_table
from offercast.plans import features, prepare
from offercast.plans.lookups import Lookups
from offercast.settings import Settings
from offercast.sources import filesystem
from offercast.sources.sinks import write_table
from offercast.sources.versions import get_latest_path, new_version

# Pass this grid to skip tuning.
DEFAULT_GRID = (ForestCandidate(),)

_REQUEST_COLUMNS = ("row_id", "person", "offer_id")
_ROLES = ("main", "fallback")


@dataclass(frozen=True)
class ResponseModel:
    """A model that stores customer history in lookup tables, so scoring never reads the event log.

    ``main`` can be of any model family and scores customers with demographics. The rest are
    scored by ``fallback``; without a fallback they are predicted as 0, since they rarely respond.
    """

    main: ScaledClassifier
    lookups: Lookups
    settings: Settings
    fallback: ScaledClassifier | None = None

    def score(self, requests: DataFrame) -> DataFrame:
        """Return one row per request, with its ``route`` and the prediction ``responded``.

        The prediction is null if a feature is missing or the classifier could not be fitted.
        """
        return self.score_in_detail(requests).select(
            *_REQUEST_COLUMNS, "route", "responded"
        )

    def score_in_detail(self, requests: DataFrame) -> DataFrame:
        """Like ``score``, but also return the ``cohort``, ``model`` family and raw ``inputs``."""
        features_df = features.scoring_features(
            requests, self.lookups, self.settings
        ).withColumns(
            {
                "cohort": prepare.cohort(self.settings),
                "inputs": struct(*features.FEATURES),
            }
        )
        is_fallback = col("route") == features.FALLBACK
        prediction = col("prediction")

        def predict(
            classifier: ScaledClassifier, df: DataFrame, responded: Column
        ) -> DataFrame:
            family = lit(classifier.family).cast("string").alias("model")
            detail_cols = (
                "route",
                "cohort",
                family,
                "inputs",
                responded.alias("responded"),
            )
            return classifier.predict(df).select(*_REQUEST_COLUMNS, *detail_cols)

        if self.fallback is None:
            return predict(
                self.main, features_df, when(is_fallback, 0).otherwise(prediction)
            )
        features_df = materialize(features_df)
        main_scores = predict(self.main, features_df.where(~is_fallback), prediction)
        return main_scores.union(
            predict(self.fallback, features_df.where(is_fallback), prediction)
        )

    def save(self, model_dir: str, **reports: DataFrame) -> None:
        """Save a new version under ``model_dir``, with any ``reports`` as additional tables.

        ``load`` keeps returning the previous version until the last file is written.
        """
        spark = self.lookups.offers.sparkSession
        roles = [role for role in _ROLES if getattr(self, role)]
        with new_version(spark, model_dir, "model") as path:
            run_concurrently(
                spark,
                partial(self.lookups.save, path),
                *(
                    partial(write_table, df, f"{path}/{name}")
                    for name, df in reports.items()
                ),
                *(
                    partial(getattr(self, role).save, spark, f"{path}/{role}")
                    for role in roles
                ),
            )
            settings_json = json.dumps(self.settings.to_dict())
            filesystem.write_text(spark, f"{path}/settings.json", settings_json)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> ResponseModel:
        """Load ``version`` from ``model_dir``, defaulting to the latest complete version."""
        path = get_latest_path(spark, model_dir, version)
        roles = [role for role in _ROLES if role in filesystem.children(spark, path)]
        lookups, main, *fallback = run_concurrently(
            spark,
            partial(Lookups.load, spark, path),
            *(
                partial(ScaledClassifier.load, spark, f"{path}/{role}")
                for role in roles
            ),
        )
        settings = json.loads(filesystem.read_text(spark, f"{path}/settings.json"))
        return cls(main, lookups, Settings.from_dict(settings), *fallback)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its training data and tuning outcome."""

    model: ResponseModel
    receipts: DataFrame
    data: ModelData
    winner: Candidate | None
    cv_accuracy: float | None

    def report(self) -> DataFrame:
        """Return one row with the split sizes, the best hyperparameters and their accuracies."""
        train = self.data.train
        classifier = self.model.main.classifier
        sizes = (train.size, train.responses, self.data.validation_size)
        best_params = astuple(self.winner) if self.winner else (None, None, None)
        accuracy = classifier and measure(classifier, self.data.validation).accuracy
        return constant_table(
            train.spark,
            [(*sizes, *best_params, self.cv_accuracy, accuracy)],
            "train_rows bigint, train_responses bigint, validation_rows bigint, "
            f"{forest.PARAMS_SCHEMA}, cv_accuracy double, validation_accuracy double",
        )


def train(
    campaign: Campaign, grid: Sequence[Candidate] = forest.PARAM_GRID
) -> TrainingResult:
    """Build labels and features, tune a forest by cross-validation and fit it on the training set.

    A single-candidate grid skips cross-validation, and its candidate can be of any model family.
    """
    receipts, lookups = features.receipts_and_lookups(campaign)
    data = ModelData.of(
        features.build_training_table(receipts, campaign.settings), campaign.settings
    )
    if not data.train.fills_folds:
        best_candidate, cv_accuracy = None, None
    elif len(grid) == 1:
        best_candidate, cv_accuracy = grid[0], None
    else:
        tuning = forest.tune(data.train, grid)
        best_candidate = tuning.best
        cv_accuracy = float(tuning.accuracies[tuning.best])
    model = ResponseModel(
        ScaledClassifier.fit(best_candidate, data), lookups, campaign.settings
    )
    return TrainingResult(model, receipts, data, best_candidate, cv_accuracy)
