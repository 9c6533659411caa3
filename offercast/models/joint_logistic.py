"""Cross-validate a logistic regression regularization grid in a few shared passes over the data.

Each (penalty, fold) pair is fitted with Newton's method. In each pass, tasks sum the loss, gradient
and Hessian over their rows for all unconverged fits, and only the per-fit totals are collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offercast.models.dataset import LABEL, Examples

# A fit has converged when another step would reduce its loss by less than this.
TOLERANCE = 1e-12
# The Hessian grows quadratically with the feature count, so wider data is better fitted without it.
MAX_FEATURES = 100

# A relative loss increase within this tolerance may be due to floating-point rounding alone.
_ROUNDING_TOLERANCE = 1e-11


@dataclass
class FoldFit:
    """Optimizer state for one penalty and held-out fold. ``weights[-1]`` is the intercept."""

    place: int
    c: float
    fold: int
    weights: np.ndarray
    step: np.ndarray | float = 0.0
    loss: float = math.inf
    converged: bool = False
    right: int = 0
    size: int = 0

    def sums(self, fold: int, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return a flat array of correct predictions, row count, loss, gradient and Hessian.

        The held-out fold contributes only the two counts; training folds contribute only the rest.
        """
        margins = self.weights @ inputs
        num_weights = len(self.weights)
        if fold == self.fold:
            scores = [((margins > 0) == labels).sum(), len(labels)]
            return np.concatenate([scores, np.zeros(1 + num_weights + num_weights**2)])
        odds = np.exp(-np.abs(margins))
        loss = (np.log1p(odds) + (np.maximum(margins, 0) - labels * margins)).sum()
        residuals = np.where(margins > 0, 1, odds) / (1 + odds) - labels
        hessian = (inputs * (odds / (1 + odds) ** 2)) @ inputs.T
        return np.concatenate([[0, 0, loss], inputs @ residuals, hessian.ravel()])

    def advance(self, totals: np.ndarray) -> None:
        """Take a Newton step, or backtrack by half of the previous step if it increased the loss."""
        num_weights = len(self.weights)
        (num_correct, num_rows, loss), gradient, hessian = np.split(
            totals, [3, 3 + num_weights]
        )
        penalty = np.append(np.full(num_weights - 1, 1 / self.c), 0)
        loss += penalty @ self.weights**2 / 2
        if not loss <= self.loss * (1 + _ROUNDING_TOLERANCE):
            self.step /= 2
            self.weights = self.weights + self.step
            return
        gradient = gradient + penalty * self.weights
        self.step = np.linalg.solve(
            hessian.reshape(num_weights, num_weights) + np.diag(penalty), gradient
        )
        self.loss, self.right, self.size = loss, int(num_correct), int(num_rows)
        self.converged = gradient @ self.step / 2 < TOLERANCE
        if not self.converged:
            self.weights = self.weights - self.step


def cross_validate(
    examples: Examples, c_values: Sequence[float], max_passes: int
) -> list[FoldFit]:
    """Return one fit per ``c`` value and fold, scored on its held-out fold."""
    columns = [col(name).cast("double") for name in (LABEL, *examples.features)]
    num_cores = examples.spark.sparkContext.defaultParallelism
    rows = examples.dealt().rows.select("fold", *columns).coalesce(num_cores)
    pairs = product(enumerate(c_values), range(examples.settings.folds))
    fits = [
        FoldFit(grid_idx, c, fold, np.zeros(len(columns)))
        for (grid_idx, c), fold in pairs
    ]
    for _ in range(max_passes):
        if not (unconverged := [fit for fit in fits if not fit.converged]):
            break
        for fit, totals in zip(unconverged, _totals(rows, unconverged), strict=True):
            fit.advance(totals)
    return fits


def _totals(rows: DataFrame, fits: Sequence[FoldFit]) -> np.ndarray:
    """Aggregate each fit's ``sums`` over all rows."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0.0
        for batch in batches:
            folds, labels, *features = (column.to_numpy() for column in batch.columns)
            inputs = np.stack([*features, np.ones(len(batch))])
            for fold in np.unique(folds):
                row_indices = np.flatnonzero(folds == fold)
                fold_data = (
                    fold,
                    inputs.take(row_indices, axis=1),
                    labels.take(row_indices),
                )
                sums += np.concatenate([fit.sums(*fold_data) for fit in fits])
        yield pa.record_batch(
            {"entry": np.arange(np.size(sums)), "part": np.ravel(sums)}
        )

    partial_sums = rows.mapInArrow(sum_partition, "entry long, part double")
    totals = (
        partial_sums.groupBy("entry")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("entry")
    )
    totals = totals["total"].to_numpy().reshape(len(fits), -1)
    if not np.isfinite(totals).all():
        raise ValueError("logistic regression needs finite features")
    return totals
