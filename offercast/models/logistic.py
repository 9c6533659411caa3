"""L2-regularized logistic regression using MLlib."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from offercast.models import joint_logistic
from offercast.models.dataset import LABEL, Examples, feature_vector
from offercast.models.tuning import TuningResult
from offercast.operators.concurrency import map_concurrently
from offercast.operators.fit_budget import reserve_fit_capacity
from offercast.sources import filesystem

PARAMETERS = "c int"
MAX_ITERATIONS = 500

# Minimum row count at which grid candidates are fitted jointly, sharing passes over the data.
JOINT_TUNING_ROWS = 20_000

# A fit makes about 100 cheap passes, so the overhead of small partitions would outweigh the gain.
_MIN_PARTITION_ROWS = 20_000


class ConvergenceError(RuntimeError):
    """Raised when a fit fails to converge, leaving its coefficients unreliable."""


@dataclass(frozen=True)
class LogisticCandidate:
    """Minimises half the squared L2 norm of the coefficients plus ``c`` times the summed log loss."""

    c: int = 2

    def fit(self, examples: Examples) -> Logistic:
        rows = examples.for_fitting(min_rows=_MIN_PARTITION_ROWS)
        return self.fit_rows(rows, examples.size, examples.features)

    def fit_rows(self, rows: DataFrame, size: int, features: Sequence[str]) -> Logistic:
        # MLlib averages the loss instead of summing it, so regParam depends on the row count.
        estimator = LogisticRegression(
            labelCol=LABEL,
            regParam=1 / (self.c * size),
            standardization=False,
            tol=1e-8,
            maxIter=MAX_ITERATIONS,
        )
        with reserve_fit_capacity(rows.sparkSession, size):
            model = estimator.fit(
                rows.select(LABEL, feature_vector(features).alias("features"))
            )
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"{self} has not converged in {MAX_ITERATIONS} iterations"
            )
        weights = dict(
            zip(features, model.coefficients.toArray().tolist(), strict=True)
        )
        return Logistic(weights, model.intercept)


GRID = tuple(LogisticCandidate(c) for c in (2, 5, 10))


@dataclass(frozen=True)
class Logistic:
    coefficients: Mapping[str, float]
    intercept: float

    def probability(self) -> Column:
        """Return the response probability as a column expression; null if any feature is null."""
        terms = (col(name) * weight for name, weight in self.coefficients.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def predict(self, rows: DataFrame) -> DataFrame:
        scored = rows.withColumn("probability", self.probability())
        return scored.withColumn("prediction", (col("probability") > 0.5).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_text(spark, f"{path}/weights.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: Sequence[str]) -> Logistic:
        stored = json.loads(filesystem.read_text(spark, f"{path}/weights.json"))
        return cls(
            {name: stored["coefficients"][name] for name in features},
            stored["intercept"],
        )


def tune(examples: Examples, grid: Sequence[LogisticCandidate] = GRID) -> TuningResult:
    """Cross-validate the grid, fitting candidates jointly when the row and feature counts allow."""
    if not examples.fills_folds:
        return TuningResult(examples, {})
    if (
        examples.size >= JOINT_TUNING_ROWS
        and len(examples.features) <= joint_logistic.MAX_FEATURES
    ):
        joint_fits = joint_logistic.cross_validate(
            examples, [params.c for params in grid], MAX_ITERATIONS
        )
        if unconverged := [grid[fit.place] for fit in joint_fits if not fit.converged]:
            raise ConvergenceError(
                f"{unconverged[0]} has not converged in {MAX_ITERATIONS} iterations"
            )
        return TuningResult.of(
            examples,
            grid,
            ((grid[fit.place], fit.right, fit.size) for fit in joint_fits),
        )

    trials = list(product(grid, range(examples.settings.folds)))
    parallelism = examples.fits_at_once()
    rows = examples.for_cross_validation(parallelism, _MIN_PARTITION_ROWS)
    fold_sizes = dict(rows.groupBy("fold").count().collect())

    def evaluate(
        trial: tuple[LogisticCandidate, int],
    ) -> tuple[LogisticCandidate, int, int]:
        candidate, fold = trial
        is_held_out = col("fold") == fold
        train_size = examples.size - fold_sizes[fold]
        model = candidate.fit_rows(
            rows.where(~is_held_out), train_size, examples.features
        )
        correct_rows = model.predict(rows.where(is_held_out)).where(
            col("prediction") == col(LABEL)
        )
        return candidate, correct_rows.count(), fold_sizes[fold]

    return TuningResult.of(
        examples, grid, map_concurrently(examples.spark, evaluate, trials, parallelism)
    )
