"""Interfaces shared by all model families, and grid search results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction
from statistics import mean
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession

from offercast.models.dataset import LABEL, Examples
from offercast.operators.small_tables import constant_table
from offercast.plans import evaluation


class Classifier(Protocol):
    def predict(self, df: DataFrame) -> DataFrame:
        """Add the binary ``prediction`` and the response ``probability`` to scaled feature rows."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state to a new directory."""


class Candidate(Protocol):
    """One hyperparameter combination for a model family, as a frozen dataclass."""

    def fit(self, examples: Examples) -> Classifier: ...


@dataclass(frozen=True)
class TuningResult:
    """Mean cross-validation accuracy per candidate; empty if there are too few examples to fold.

    Accuracies are stored as fractions so that rounding errors cannot break ties.
    """

    examples: Examples
    accuracies: Mapping[Candidate, Fraction]

    @classmethod
    def of(
        cls,
        examples: Examples,
        grid: Sequence[Candidate],
        fold_results: Iterable[tuple[Candidate, int, int]],
    ) -> TuningResult:
        """Average the fold accuracies, each given as (candidate, correct count, row count)."""
        fold_scores = defaultdict(list)
        for candidate, correct_count, row_count in fold_results:
            fold_scores[candidate].append(Fraction(correct_count, row_count))
        return cls(
            examples, {candidate: mean(fold_scores[candidate]) for candidate in grid}
        )

    @property
    def best(self) -> Candidate | None:
        """The most accurate candidate, with ties broken by grid order."""
        return max(self.accuracies, key=self.accuracies.get, default=None)

    def report(self, params_schema: str) -> DataFrame:
        """Return one row per candidate. ``params_schema`` is the DDL schema of its fields."""
        rows = [
            (
                *astuple(candidate),
                self.examples.size,
                float(accuracy),
                candidate == self.best,
            )
            for candidate, accuracy in self.accuracies.items()
        ]
        schema = f"{params_schema}, train_rows bigint, cv_accuracy double, best boolean"
        return constant_table(self.examples.spark, rows, schema)


def measure(classifier: Classifier, labelled_df: DataFrame) -> Row:
    """Return a classifier's confusion matrix counts, ``accuracy`` and ``f1`` on labelled data."""
    counts = evaluation.confusion(classifier.predict(labelled_df), LABEL, "prediction")
    return evaluation.with_scores(counts).first()
