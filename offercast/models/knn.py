"""k-nearest neighbours classification by majority vote, using the distributed neighbour join."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    when,
)

from offercast.functions.columns import all_not_null, flag
from offercast.models.dataset import LABEL, Examples, feature_array
from offercast.models.tuning import TuningResult
from offercast.operators.fit_budget import reserve_fit_capacity
from offercast.operators.neighbours import nearest_neighbours
from offercast.operators.scratch import materialize
from offercast.sources import filesystem
from offercast.sources.sinks import write_table

PARAMS_SCHEMA = "k int"

# Fraction of the exact search radius used by the approximate search. With ten features, recall
# is about 96%, using at most about half of the distance computations.
APPROXIMATE_RADIUS_FACTOR = 0.55


@dataclass(frozen=True)
class KnnCandidate:
    k: int = 5

    def fit(self, examples: Examples) -> Knn:
        return Knn(examples.rows, examples.features, self.k)


PARAM_GRID = (KnnCandidate(5), KnnCandidate(10))


@dataclass(frozen=True)
class Knn:
    """A k-nearest neighbours classifier that stores its training rows as the model."""

    examples: DataFrame
    features: tuple[str, ...]
    k: int

    def neighbours(self, rows: DataFrame, reach: float = 1.0) -> DataFrame:
        """Return each row's neighbours ranked by distance, with their majority-vote ``prediction``.

        Input rows must have a unique ``seq`` and no missing features.
        """
        query_window = Window.partitionBy("seq")
        return self._search(rows, reach).withColumns(
            {
                # Rank by the reported distance; the search treats nearly equal distances as ties.
                "place": row_number().over(
                    query_window.orderBy("distance", "neighbour_seq")
                ),
                "prediction": flag(avg("neighbour_label").over(query_window) > 0.5),
            }
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``nearest_seq``, ``positive_votes``, ``probability`` and ``prediction``.

        The prediction is 0 for a tied vote or an empty training set, and null if any feature is null.
        """
        keyed_rows = materialize(rows.withColumn("_row", monotonically_increasing_id()))
        has_all_features = all_not_null(self.features)
        votes = (
            self._search(
                keyed_rows.where(has_all_features).withColumn("seq", col("_row")),
                reach=1.0,
            )
            .groupBy(col("seq").alias("_row"))
            .agg(
                min_by("neighbour_seq", "place").alias("nearest_seq"),
                F.sum("neighbour_label").cast("int").alias("positive_votes"),
                avg("neighbour_label").alias("probability"),
            )
        )
        scored = (
            keyed_rows.join(votes, "_row", "left")
            .fillna(0, "positive_votes")
            .drop("_row")
        )
        return scored.withColumn(
            "prediction", when(has_all_features, flag(col("probability") > 0.5))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.examples, f"{path}/examples")
        filesystem.write_text(spark, f"{path}/k.json", json.dumps(self.k))

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: Sequence[str]) -> Knn:
        k = json.loads(filesystem.read_text(spark, f"{path}/k.json"))
        return cls(spark.read.parquet(f"{path}/examples"), tuple(features), k)

    def _search(self, rows: DataFrame, reach: float) -> DataFrame:
        queries = rows.select(*_point_columns(self.features, group=lit(0)))
        points = self.examples.select(
            *_point_columns(self.features, group=lit(1)), _label_column()
        )
        neighbours = nearest_neighbours(queries, points, self.k, reach)
        return neighbours.withColumnsRenamed(
            {"id": "seq", "neighbour_id": "neighbour_seq"}
        )


def tune(examples: Examples, grid: Sequence[KnnCandidate] = PARAM_GRID) -> TuningResult:
    """Cross-validate the whole grid with a single neighbour join.

    Each row's neighbours are searched outside its own fold using the largest ``k``. Candidates
    with a smaller ``k`` reuse the nearest of those neighbours.
    """
    if not examples.fills_folds:
        return TuningResult(examples, {})
    rows_with_folds = examples.dealt().rows
    points = rows_with_folds.select(
        *_point_columns(examples.features, group=col("fold")), _label_column()
    )

    def majority_vote(k: int) -> Column:
        return flag(avg(when(col("place") <= k, col("neighbour_label"))) > 0.5)

    correct_counts = [
        count_if(col("votes")[index] == col("label")) for index in range(len(grid))
    ]
    with reserve_fit_capacity(examples.spark, examples.size):
        fold_scores = (
            nearest_neighbours(points, points, max(candidate.k for candidate in grid))
            .groupBy("id")
            .agg(
                array(*(majority_vote(candidate.k) for candidate in grid)).alias(
                    "votes"
                )
            )
            .join(points, "id")
            .groupBy("group")
            .agg(array(*correct_counts).alias("right"), count("*").alias("size"))
            .collect()
        )
    results = [
        (c, fold.right[index], fold.size)
        for fold in fold_scores
        for index, c in enumerate(grid)
    ]
    return TuningResult.of(examples, grid, results)


def _point_columns(features: Sequence[str], group: Column) -> list[Column]:
    return [
        col("seq").alias("id"),
        feature_array(features).alias("vector"),
        group.alias("group"),
    ]


def _label_column() -> Column:
    return col(LABEL).alias("label")
