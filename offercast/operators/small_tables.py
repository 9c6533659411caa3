"""Helpers for broadcastable tables: constant tables, size checks and key prefilters."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offercast.operators.key_filter import Transform, build_bloom_filter
from offercast.operators.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
# Higher limit for broadcasts that avoid the only shuffle of a much larger table.
LARGE_BROADCAST_BYTES = 128 * 2**20
MAX_LISTED_KEYS = 500

# Broadcast size of a row with a single numeric column.
_MIN_ROW_BYTES = 16


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    if not rows:
        return spark.range(0).select(
            *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )
    columns = dict(zip(schema.names, map(list, zip(*rows, strict=True)), strict=True))
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )


def is_small(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether a table fits in ``max_bytes``, which defaults to the broadcast limit.

    If its estimated size is over the limit, the table is counted first, which for Parquet reads
    only footers. A table with too many rows is rejected without scanning its data.
    """
    max_bytes = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    if estimate_size(table) > max_bytes and table.count() * _MIN_ROW_BYTES > max_bytes:
        return False
    return _size(table) <= max_bytes


def broadcast_if_small(table: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table is small. Larger tables use a shuffle join."""
    return broadcast(table) if is_small(table, max_bytes) else table


def prefilter(keys: DataFrame) -> Transform:
    """Return a transform that semi-joins a table with ``keys`` to drop unmatched rows.

    If the keys are too large to broadcast, only rows that pass their Bloom filter are shuffled.
    """
    keys = materialize(keys.distinct())
    pushdown = build_pushdown_filter(keys, keys.columns[0])
    if is_small(keys, LARGE_BROADCAST_BYTES):
        return lambda table: table.where(pushdown).join(
            broadcast(keys), keys.columns, "left_semi"
        )
    bloom_filter = build_bloom_filter(keys, keys.count(), LARGE_BROADCAST_BYTES)
    # Use an inner join on distinct keys, since Spark would push a semi-join below the Bloom filter.
    return (
        lambda table: bloom_filter(table.where(pushdown))
        .join(keys, keys.columns)
        .select(*table.columns)
    )


def approx_prefilter(keys: DataFrame) -> Transform:
    """Like ``prefilter``, but allows false positives and never shuffles the table."""
    pushdown = build_pushdown_filter(keys, keys.columns[0])
    bloom_filter = build_bloom_filter(keys, keys.count(), LARGE_BROADCAST_BYTES)
    return lambda table: bloom_filter(table.where(pushdown))


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether keys used to filter a much larger table are small enough to broadcast."""
    return is_small(keys, LARGE_BROADCAST_BYTES)


def build_pushdown_filter(keys: DataFrame, name: str) -> Column:
    """Build a predicate covering a key column's values that Parquet can use to skip pages.

    Uses an IN list for a few values, and otherwise a min/max range, which may match other values.
    """
    values = [
        value for (value,) in keys.select(name).limit(MAX_LISTED_KEYS + 1).collect()
    ]
    if len(values) <= MAX_LISTED_KEYS:
        return col(name).isin(set(values))
    return col(name).between(*keys.agg(F.min(name), F.max(name)).first())


def estimate_size(table: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, based on file sizes. Runs no Spark job."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _size(table: DataFrame) -> int:
    """Return the table's JSON size in bytes. Unlike Spark's estimate, it ignores compression."""
    return table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
