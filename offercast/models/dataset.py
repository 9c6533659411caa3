"""Prepare a feature table for training: scaling, train/validation split and fold assignment.

The split and folds are derived from each row's ``seq``, never from partitioning, so they are
deterministic across runs, clusters and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from offercast.functions.columns import all_not_null, unit_hash
from offercast.models.scaling import Scaler
from offercast.operators import fit_budget
from offercast.operators.scratch import checkpoint, materialize
from offercast.operators.sliced import SlicedFrame
from offercast.plans.features import FEATURES, FLAG_FEATURES
from offercast.settings import Settings

LABEL = "responded"
TRAIN, VALIDATION = "train", "validation"

# MLlib estimators have a fixed overhead per partition and iteration, so partitions should be large.
MIN_PARTITION_ROWS = 4_000
MAX_PARTITION_ROWS = 2_000_000


@dataclass(frozen=True)
class Examples:
    """Labelled training rows: ``seq``, ``responded`` and the features, all non-null."""

    rows: DataFrame
    features: tuple[str, ...]
    settings: Settings
    size: int
    responses: int

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], settings: Settings) -> Examples:
        row_count, response_count = df.agg(
            count("*"), count_if(col(LABEL) == 1)
        ).first()
        return cls(
            df.select("seq", LABEL, *features),
            tuple(features),
            settings,
            row_count,
            response_count,
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.responses < self.size

    @property
    def fills_folds(self) -> bool:
        """Whether every fold contains both classes. If not, tuning and training are skipped."""
        return min(self.responses, self.size - self.responses) >= self.settings.folds

    def fits_at_once(self) -> int:
        """Return the maximum number of concurrent fits, or 1 if the data saturates the cluster."""
        return fit_budget.fits_at_once(self.spark, self.size)

    def without(self, feature: str) -> Examples:
        return replace(
            self, features=tuple(name for name in self.features if name != feature)
        )

    def with_folds(self) -> DataFrame:
        """Add a stratified ``fold`` column: shuffle each class, then assign folds round-robin."""
        if "fold" in self.rows.columns:
            return self.rows
        shuffled = self.rows.withColumn(
            "draw", xxhash64("seq", lit(self.settings.seed))
        )
        numbered = (
            SlicedFrame.of(shuffled, [LABEL], ["draw", "seq"]).row_number("turn").rows
        )
        fold = ((col("turn") - 1) % self.settings.folds).cast("int")
        return numbered.select(*self.rows.columns, fold.alias("fold"))

    def dealt(self) -> Examples:
        """Return the examples with their folds materialized, for reuse across grid searches."""
        df = self.with_folds()
        return self if df is self.rows else replace(self, rows=materialize(df))

    def for_fitting(
        self, concurrent_fits: int = 1, min_rows: int = MIN_PARTITION_ROWS
    ) -> DataFrame:
        return repartition_for_training(
            self.rows, "seq", self.size, concurrent_fits, min_rows
        )

    def for_cross_validation(
        self, concurrent_fits: int = 1, min_rows: int = MIN_PARTITION_ROWS
    ) -> DataFrame:
        return repartition_for_training(
            self.with_folds(), "seq", self.size, concurrent_fits, min_rows
        )


@dataclass(frozen=True)
class ModelData:
    """Feature table rows without null features, standardised and tagged with their ``split``."""

    rows: DataFrame
    unscaled: DataFrame
    features: tuple[str, ...]
    settings: Settings
    scaler: Scaler

    @classmethod
    def of(
        cls,
        feature_table: DataFrame,
        settings: Settings,
        features: Sequence[str] = FEATURES,
    ) -> ModelData:
        is_validation = unit_hash(col("seq"), settings.seed) < settings.validation_share
        split = when(is_validation, VALIDATION).otherwise(TRAIN).alias("split")
        complete_rows = feature_table.where(all_not_null(features))
        unscaled = materialize(complete_rows.select("seq", split, LABEL, *features))
        scaler_input = (
            unscaled.where(col("split") == TRAIN)
            if settings.scale_on_train
            else unscaled
        )
        scaler = Scaler.fit(
            scaler_input, [name for name in features if name not in FLAG_FEATURES]
        )
        return cls(
            scaler.transform(unscaled), unscaled, tuple(features), settings, scaler
        )

    @cached_property
    def train(self) -> Examples:
        return Examples.of(
            self.rows.where(col("split") == TRAIN), self.features, self.settings
        )

    @property
    def validation(self) -> DataFrame:
        return self.rows.where(col("split") == VALIDATION)

    @cached_property
    def validation_size(self) -> int:
        return self.validation.count()


def repartition_for_training(
    df: DataFrame,
    key: str,
    row_count: int,
    concurrent_fits: int,
    min_rows: int = MIN_PARTITION_ROWS,
) -> DataFrame:
    """Repartition and sort by ``key`` into partitions sized for MLlib, then checkpoint.

    MLlib draws bootstrap samples by row position, so a deterministic layout makes a fit
    reproducible and lets a lost partition be recomputed with the same samples.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    concurrent_fits = min(
        concurrent_fits, fit_budget.fits_at_once(df.sparkSession, row_count)
    )
    cores_per_fit = min(cores, 2 * cores / concurrent_fits)
    n_partitions = min(
        row_count / min_rows, max(cores_per_fit, row_count / MAX_PARTITION_ROWS)
    )
    repartitioned = df.repartition(max(1, math.ceil(n_partitions)), key)
    return checkpoint(repartitioned.sortWithinPartitions(key))


def feature_array(features: Sequence[str]) -> Column:
    return array(*(col(name).cast("double") for name in features))


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the features into an MLlib vector, filling nulls with 0 as MLlib rejects them."""
    values = (coalesce(col(name).cast("double"), lit(0.0)) for name in features)
    return array_to_vector(array(*values))


def class_label(name: str, n_classes: int) -> Column:
    """Return the label column with its class count as metadata, which saves MLlib a scan."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    return col(name).cast("double").alias(name, metadata=metadata)
