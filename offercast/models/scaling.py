"""Standardise numeric features with statistics that are fitted once and then reused."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, when

from offercast.functions.columns import safe_stddev_pop
from offercast.operators.small_tables import constant_table
from offercast.sources.schemas import DOUBLE, LONG, TEXT, make_schema
from offercast.sources.sinks import write_table

STATISTICS_SCHEMA = make_schema(feature=TEXT, row_count=LONG, mean=DOUBLE, scale=DOUBLE)


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each feature; both are ``None`` if fitted on an empty DataFrame.

    The scale is the population standard deviation, or 1 for a constant feature. MLlib's
    ``StandardScaler`` uses the sample standard deviation and takes vectors, not named columns.
    """

    row_count: int
    statistics: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        agg_exprs = [
            when(
                F.min(column) == F.max(column), array(F.min(column), lit(1.0))
            ).otherwise(array(avg(column), safe_stddev_pop(column)))
            for column in (col(name).cast("double") for name in features)
        ]
        row_count, *stats = df.agg(count("*"), *agg_exprs).first()
        return cls(row_count, dict(zip(features, map(tuple, stats), strict=True)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted feature with its z-score."""
        return df.withColumns(
            {
                name: (col(name).cast("double") - lit(mean)) / lit(scale)
                for name, (mean, scale) in self.statistics.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write one row per feature and return the written table."""
        rows = [
            (name, self.row_count, *stats) for name, stats in self.statistics.items()
        ]
        return write_table(
            constant_table(spark, rows, STATISTICS_SCHEMA).coalesce(1), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        rows = spark.read.schema(STATISTICS_SCHEMA).parquet(path).collect()
        return cls(
            rows[0].row_count, {row.feature: (row["mean"], row.scale) for row in rows}
        )
