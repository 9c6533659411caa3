"""Partition documents into size-bounded shards using extendible hashing.

A shard holds the rows whose hash starts with its prefix. Starting from the empty prefix, a bucket
that exceeds the byte limit is split on the next bit, leaving other buckets unchanged. As the
corpus grows, a document is therefore reassigned only if its own shard overflows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from offercast.llm.frames import temp_column_name
from offercast.operators.scratch import materialize
from offercast.operators.small_tables import broadcast_if_small

HASH_BITS = 60
# Each aggregation extends the prefix by this many bits, resolving that many split levels at once.
BITS_PER_PASS = 10
# Include the text so that rows with duplicate or null ids are still distributed across shards.
DEFAULT_SHARD_KEY = ("doc_id", "text")


def text_bytes() -> Column:
    return octet_length("text")


def build_shard_directory(
    documents: DataFrame,
    max_bytes: int,
    size: Column | None = None,
    key: Sequence[str] = DEFAULT_SHARD_KEY,
) -> DataFrame:
    """Return ``shard``, ``depth``, ``prefix``, ``shard_rows`` and ``shard_bytes`` for each shard.

    ``size`` is the row size in bytes and defaults to the text size; null counts as 0. Rows with the
    same ``key`` share a hash and cannot be split. If they alone exceed ``max_bytes`` (e.g. one very
    long document), they get a dedicated shard flagged as ``oversized``. Empty buckets are omitted,
    so empty input produces an empty directory.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    size = zeroifnull((text_bytes() if size is None else size).cast("long"))
    rows = materialize(
        documents.select(_hash_key(key).alias("hash"), size.alias("bytes"))
    )
    resolved_cells = []
    for depth in range(0, HASH_BITS, BITS_PER_PASS):
        cells = materialize(_split(rows, depth, max_bytes))
        resolved_cells.append(cells.where(col("depth").isNotNull()))
        overflow_cells = cells.where(col("depth").isNull()).select("cell")
        if overflow_cells.isEmpty():
            break
        join_condition = _hash_prefix("hash", depth + BITS_PER_PASS) == col("cell")
        rows = rows.join(
            broadcast_if_small(overflow_cells), join_condition, "left_semi"
        )

    buckets = (
        reduce(DataFrame.union, resolved_cells)
        .groupBy("depth", _hash_prefix("lowest", col("depth")).alias("prefix"))
        .agg(F.sum("rows").alias("shard_rows"), F.sum("bytes").alias("shard_bytes"))
    )
    shard_name = concat(lit("b"), lpad(F.bin("prefix"), col("depth"), "0"))
    oversized = col("shard_bytes") > max_bytes
    return materialize(
        buckets.select(shard_name.alias("shard"), "*", oversized.alias("oversized"))
    )


def assign_shards(
    documents: DataFrame, directory: DataFrame, key: Sequence[str] = DEFAULT_SHARD_KEY
) -> DataFrame:
    """Add a ``shard`` column, overwriting any existing column with that name.

    The directory is expanded to about as many slots as shards, indexed by the leading hash bits.
    A shallow shard spans several slots and deeper shards share one, so a single deep split does
    not double the directory size. A row that matches no bucket, because the directory was built
    without it, gets a null shard.
    """
    slot_bits = directory.count().bit_length()
    depth, prefix = col("depth"), col("prefix")
    min_hash = call_function("shiftleft", prefix, HASH_BITS - depth)
    max_hash = call_function("shiftleft", prefix + 1, HASH_BITS - depth) - 1
    slots = directory.select(
        explode(
            sequence(
                _hash_prefix(min_hash, slot_bits), _hash_prefix(max_hash, slot_bits)
            )
        ),
        struct("shard", "depth", "prefix").alias("entry"),
    )
    hash_col = temp_column_name()
    slot_col = temp_column_name()
    entry_col = temp_column_name()
    join_condition = (_hash_prefix(hash_col, slot_bits) == col(slot_col)) & (
        _hash_prefix(hash_col, col(entry_col)["depth"]) == col(entry_col)["prefix"]
    )
    return (
        documents.withColumn(hash_col, _hash_key(key))
        .join(
            broadcast_if_small(slots).toDF(slot_col, entry_col), join_condition, "left"
        )
        .withColumn("shard", col(entry_col)["shard"])
        .drop(hash_col, slot_col, entry_col)
    )


def write_shards(assigned: DataFrame, out_dir: str) -> DataFrame:
    """Write one Parquet file per ``shard`` under a new directory and read the rows back.

    This is the only step that shuffles the text. Each task receives only whole shards.
    """
    assigned.repartition("shard").write.partitionBy("shard").parquet(
        out_dir, compression="zstd"
    )
    return assigned.sparkSession.read.schema(assigned.schema).parquet(out_dir)


def _split(rows: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Aggregate rows into cells by a longer prefix and find the ``depth`` where each bucket fits.

    The depth is null if the cell itself needs splitting. Each window partition covers one bucket.
    """
    max_depth = depth + BITS_PER_PASS
    cells = rows.groupBy(_hash_prefix("hash", max_depth).alias("cell")).agg(
        count("*").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )

    def depth_if_leaf(level: int) -> Column:
        bucket_window = Window.partitionBy("parent", _hash_prefix("lowest", level))
        within_limit = F.sum("bytes").over(bucket_window) <= max_bytes
        is_single_key = F.min("lowest").over(bucket_window) == F.max("highest").over(
            bucket_window
        )
        return when(within_limit | is_single_key, level)

    leaf_depth = coalesce(*map(depth_if_leaf, range(depth, max_depth + 1)))
    return cells.withColumn("parent", _hash_prefix("lowest", depth)).withColumn(
        "depth", leaf_depth
    )


def _hash_key(key: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(*key), 64 - HASH_BITS)


def _hash_prefix(hash_col: Column | str, num_bits: Column | int) -> Column:
    return call_function("shiftright", hash_col, lit(HASH_BITS) - num_bits)
