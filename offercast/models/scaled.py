"""A fitted classifier bundled with the scaler and feature order used to train it."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from offercast.models import forest, knn, logistic
from offercast.models.dataset import Examples, ModelData
from offercast.models.scaling import Scaler
from offercast.models.tuning import Candidate, Classifier, TuningResult
from offercast.sources import filesystem


class ModelFamily(NamedTuple):
    candidate: type
    classifier: type
    tune: Callable[[Examples], TuningResult]


FAMILIES = {
    "knn": ModelFamily(knn.KnnCandidate, knn.Knn, knn.tune),
    "log_reg": ModelFamily(
        logistic.LogisticCandidate, logistic.Logistic, logistic.tune
    ),
    "rfc": ModelFamily(forest.ForestCandidate, forest.Forest, forest.tune),
}


@dataclass(frozen=True)
class ScaledClassifier:
    """A classifier that accepts unscaled features. ``candidate`` is ``None`` if it is unfitted."""

    candidate: Candidate | None
    classifier: Classifier | None
    scaler: Scaler
    features: tuple[str, ...]
    train_rows: int

    @classmethod
    def fit(cls, candidate: Candidate | None, data: ModelData) -> ScaledClassifier:
        """Fit a candidate on the full training set."""
        classifier = candidate and candidate.fit(data.train)
        return cls(candidate, classifier, data.scaler, data.features, data.train.size)

    @property
    def family(self) -> str | None:
        names_by_type = {family.candidate: name for name, family in FAMILIES.items()}
        return names_by_type.get(type(self.candidate))

    def predict(self, df: DataFrame) -> DataFrame:
        """Scale the features and add ``probability`` and ``prediction``, both null if unfitted."""
        if self.classifier is None:
            return df.selectExpr(
                "*", "double(NULL) AS probability", "int(NULL) AS prediction"
            )
        return self.classifier.predict(self.scaler.transform(df))

    def save(self, spark: SparkSession, path: str) -> None:
        self.scaler.save(spark, f"{path}/scaler")
        if self.classifier:
            self.classifier.save(spark, f"{path}/classifier")
        manifest = {
            "family": self.family,
            "candidate": self.candidate and asdict(self.candidate),
            "features": self.features,
            "train_rows": self.train_rows,
        }
        filesystem.write_text(spark, f"{path}/classifier.json", json.dumps(manifest))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScaledClassifier:
        manifest = json.loads(filesystem.read_text(spark, f"{path}/classifier.json"))
        family = FAMILIES.get(manifest["family"])
        features = tuple(manifest["features"])
        return cls(
            family and family.candidate(**manifest["candidate"]),
            family and family.classifier.load(spark, f"{path}/classifier", features),
            Scaler.load(spark, f"{path}/scaler"),
            features,
            manifest["train_rows"],
        )
