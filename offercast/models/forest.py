"""MLlib random forests, with a grid search over tree count, depth and impurity criterion."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import product

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from offercast.functions.columns import all_not_null
from offercast.models import joint_forests
from offercast.models.dataset import LABEL, Examples, class_label, feature_vector
from offercast.models.tuning import TuningResult, measure
from offercast.operators.concurrency import map_concurrently
from offercast.operators.fit_budget import reserve_fit_capacity

PARAMS_SCHEMA = "trees int, max_depth int, criterion string"

# Minimum row count at which grid candidates are trained jointly, sharing passes over the data.
JOINT_TUNING_ROWS = 20_000


@dataclass(frozen=True)
class ForestCandidate:
    """Random forest hyperparameters. The mid-grid defaults are used when tuning is skipped."""

    trees: int = 20
    max_depth: int = 8
    criterion: str = "gini"

    def fit(self, examples: Examples, rows: DataFrame | None = None) -> Forest:
        """Fit on all examples, or on ``rows``, a subset already repartitioned for training."""
        rows = examples.for_fitting() if rows is None else rows
        estimator = RandomForestClassifier(
            labelCol=LABEL,
            numTrees=self.trees,
            maxDepth=self.max_depth,
            impurity=self.criterion,
            # Round the square root down; MLlib's "sqrt" rounds up.
            featureSubsetStrategy=str(math.isqrt(len(examples.features))),
            cacheNodeIds=True,
            checkpointInterval=-1,
            seed=examples.settings.seed,
        )
        vector = feature_vector(examples.features).alias("features")
        with reserve_fit_capacity(examples.spark, examples.size):
            model = estimator.fit(rows.select(class_label(LABEL, 2), vector))
        return Forest(model, examples.features)


PARAM_GRID = tuple(
    ForestCandidate(*p) for p in product((20, 40), (6, 8, 10), ("gini", "entropy"))
)


@dataclass(frozen=True)
class Forest:
    model: RandomForestClassificationModel
    features: tuple[str, ...]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``; both are null if any feature is null."""
        scored = self.model.transform(
            rows.withColumn("features", feature_vector(self.features))
        )
        probability = when(
            all_not_null(self.features), vector_to_array("probability")[1]
        )
        return scored.select(
            *rows.columns, probability.alias("probability")
        ).withColumn("prediction", (col("probability") > 0.5).cast("int"))

    def importances(self) -> dict[str, float]:
        """Return each feature's importance, as its share of the total impurity reduction."""
        values = self.model.featureImportances.toArray().tolist()
        return dict(zip(self.features, values, strict=True))

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: Sequence[str]) -> Forest:
        model = RandomForestClassificationModel.read().session(spark).load(path)
        return cls(model, tuple(features))


def tune(
    examples: Examples, grid: Sequence[ForestCandidate] = PARAM_GRID
) -> TuningResult:
    """Run k-fold cross-validation for every candidate in the grid.

    On small datasets, candidates are fitted separately, so ``ForestCandidate.fit`` reproduces their
    scores. On large ones, ``joint_forests`` trains them together, using the same algorithm but
    different random samples.
    """
    if not examples.fills_folds:
        return TuningResult(examples, {})
    forest_params = [
        joint_forests.ForestParams(*astuple(candidate)) for candidate in grid
    ]
    if (
        forest_params
        and examples.size >= JOINT_TUNING_ROWS
        and joint_forests.can_train_jointly(forest_params)
    ):
        results = joint_forests.cross_validate(examples, forest_params)
        return TuningResult.of(
            examples, grid, ((grid[index], *counts) for index, *counts in results)
        )

    concurrent_fits = examples.fits_at_once()
    rows = examples.for_cross_validation(concurrent_fits)

    def evaluate_fold(
        trial: tuple[ForestCandidate, int],
    ) -> tuple[ForestCandidate, int, int]:
        candidate, fold = trial
        is_held_out = col("fold") == fold
        metrics = measure(
            candidate.fit(examples, rows.where(~is_held_out)), rows.where(is_held_out)
        )
        n_correct = metrics.tp + metrics.tn
        return candidate, n_correct, n_correct + metrics.fp + metrics.fn

    # Schedule the largest forests first so that they don't become stragglers.
    trials = product(reversed(grid), range(examples.settings.folds))
    return TuningResult.of(
        examples,
        grid,
        map_concurrently(examples.spark, evaluate_fold, trials, concurrent_fits),
    )
