"""Detect hot keys that would skew a shuffle, and compute split points for them.

A key is hot when it has more rows than an average shuffle partition. Its rows are range-partitioned
by sort order into slices, each about an eighth of such a partition. Split points are estimated from
a sample. They affect only load balancing, never the results.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from offercast.operators.small_tables import constant_table

log = logging.getLogger(__name__)

# Overrides the row count threshold for hot keys.
HOT_KEY_ROWS_CONF = "spark.offercast.hotKeyRows"

MIN_HOT_KEY_ROWS = 65_536
MAX_HOT_KEYS = 8_192
# Expected sample count for a key at the threshold. Every eighth sampled row becomes a split point.
# This bounds the sample at 2**19 rows and the split points at 2**16, regardless of input size.
SAMPLES_PER_HOT_KEY = 64
SLICES_PER_HOT_KEY = 8

# Slice ID for keys that are not hot.
UNSPLIT_KEY = -1

_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class HotKeys:
    """Split points (``cuts``) for all hot keys, as sorted tuples of key hash and order columns."""

    key: tuple[str, ...]
    order: tuple[str, ...]
    cut_type: StructType
    cuts: tuple[tuple, ...] = ()

    @classmethod
    def find(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> HotKeys:
        """Detect hot keys with a count and one scan of the key and order columns (no shuffle)."""
        key, order = tuple(key), tuple(order)
        split_schema = StructType().add(_KEY_HASH, LongType())
        for name in order:
            split_schema.add(name, df.schema[name].dataType)
        row_count = df.count()
        threshold = _get_hot_key_threshold(df.sparkSession, row_count)
        if row_count <= threshold:
            return cls(key, order, split_schema)

        sample_threshold = min(SAMPLES_PER_HOT_KEY, threshold)
        sample_df = df.sample(fraction=sample_threshold / threshold, seed=0)
        sort_keys = sample_df.select(xxhash64(*key).alias(_KEY_HASH), *order).toArrow()
        splits = _choose_split_points(sort_keys, sample_threshold)
        log.info(
            "%d cuts through values of %s with over %d rows",
            len(splits),
            key,
            threshold,
        )
        return cls(key, order, split_schema, splits)

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def is_hot(self) -> Column:
        hashes = ", ".join(
            f"{key_hash}L" for key_hash in sorted({split[0] for split in self.cuts})
        )
        key_sql = ", ".join(f"`{name}`" for name in self.key)
        return expr(f"xxhash64({key_sql}) IN ({hashes})")

    def sliced_rows(self, df: DataFrame, slice_col: str) -> DataFrame:
        """Return hot-key rows with a slice ID: the number of split points at or before the row.

        Uses a binary search, unrolled into one projection per step so that Spark compiles it.
        """
        # A scalar subquery sends the splits to tasks in binary form; a literal is slow to unpack.
        schema = StructType().add("cuts", ArrayType(self.cut_type))
        splits = constant_table(df.sparkSession, [(self.cuts,)], schema).scalar()
        sort_key = struct(xxhash64(*self.key), *self.order).cast(self.cut_type)
        hot_df = df.where(self.is_hot()).withColumns(
            {slice_col: lit(0), "_position": sort_key}
        )
        for power in reversed(range(len(self.cuts).bit_length())):
            probe = col(slice_col) + 2**power
            advance = get(splits, probe - 1) <= col("_position")
            hot_df = hot_df.withColumn(
                slice_col, when(advance, probe).otherwise(col(slice_col))
            )
        return hot_df.drop("_position")

    def slices_of_key(self) -> Column:
        """Return an array of all possible slice IDs for the row's key."""
        ranges = {}
        for index, split in enumerate(self.cuts):
            ranges.setdefault(split[0], {"first": index})["last"] = index + 1
        by_hash = from_json(
            lit(json.dumps(ranges)), "map<string, struct<first int, last int>>"
        )
        slice_range = by_hash[xxhash64(*self.key).cast("string")]
        slice_ids = sequence(slice_range["first"], slice_range["last"])
        return when(self.is_hot(), slice_ids).otherwise(lit([UNSPLIT_KEY]))


def _get_hot_key_threshold(spark: SparkSession, row_count: int) -> int:
    minimum = max(row_count // MAX_HOT_KEYS, 1)
    setting = spark.conf.get(HOT_KEY_ROWS_CONF, None)
    if setting is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return max(MIN_HOT_KEY_ROWS, row_count // num_partitions, minimum)
    if int(setting) < minimum:
        raise ValueError(
            f"{HOT_KEY_ROWS_CONF} is {setting}, but must be at least {minimum} for a table of {row_count} "
            "rows; the sample that finds hot keys would not be bounded otherwise"
        )
    return int(setting)


def _choose_split_points(sample: pa.Table, sample_threshold: int) -> tuple[tuple, ...]:
    """Return evenly spaced split points, in Spark's sort order, for keys above the threshold."""
    sort_keys = [(name, "ascending") for name in sample.column_names]
    sorted_sample = sample.sort_by(sort_keys, null_placement="at_start")
    _, starts, counts = np.unique(
        sorted_sample[_KEY_HASH], return_index=True, return_counts=True
    )
    rank = np.arange(sorted_sample.num_rows) - np.repeat(starts, counts)
    step = max(1, sample_threshold // SLICES_PER_HOT_KEY)
    is_split_point = (
        np.repeat(counts > sample_threshold, counts) & (rank > 0) & (rank % step == 0)
    )
    return tuple(
        tuple(row.values()) for row in sorted_sample.filter(is_split_point).to_pylist()
    )
