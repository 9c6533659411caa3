"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from offercast.operators.scratch import materialize
from offercast.operators.small_tables import is_small

# Salt keys with more rows than this. Keys outside the top MAX_SKEWED_KEYS cause negligible skew.
ROWS_PER_SALT = 500_000
MAX_SKEWED_KEYS = 50_000
ROWS_PER_FILE = 200_000

Store = Callable[[DataFrame], DataFrame]


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def flatten_struct(frame: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    struct_col = temp_column_name()
    frame = frame.withColumn(struct_col, struct)
    fields = frame.schema[struct_col].dataType.names
    return frame.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` using null-safe equality."""
    aliases = {key: temp_column_name() for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition).drop(
        *aliases.values()
    )


def make_narrow_materializer(spark: SparkSession, rows: int) -> Store:
    """Return a ``materialize`` wrapper for narrow tables of up to roughly ``rows`` rows.

    The file count is based on the row count or default parallelism, since shuffle partitions are
    sized for full texts. Otherwise, the overhead of thousands of small files would dominate loops.
    """
    num_files = max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_FILE)
    return lambda table: materialize(table.coalesce(num_files))


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join narrow rows to a lookup table with one row per ``key``, handling key skew.

    The table is broadcast if its measured size allows. Otherwise the most frequent keys are salted
    and their lookup rows are replicated for each salt. Both inputs are read more than once.
    """
    if is_small(table):
        return rows.join(broadcast(table), key, how)
    num_salts_col = temp_column_name()
    salt_col = temp_column_name()
    salt_counts = rows.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_SALT).alias(num_salts_col)
    )
    skewed_keys = (
        salt_counts.where(col(num_salts_col) > 1)
        .orderBy(desc(num_salts_col))
        .limit(MAX_SKEWED_KEYS)
    )
    skewed_keys = broadcast(materialize(skewed_keys))

    def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
        return (
            frame.join(skewed_keys, key, "left")
            .withColumn(salt_col, salt)
            .drop(num_salts_col)
        )

    num_salts = coalesce(num_salts_col, lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(*rows.columns), num_salts))
    salted_lookup = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(salted_lookup, [key, salt_col], how).drop(salt_col)


def with_running_totals(
    frame: DataFrame,
    group_cols: Sequence[str],
    block: str,
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Add ``<value>_before`` (the exclusive running sum) and ``<value>_total`` for each group.

    The ``block`` column must be non-decreasing in ``order``. Blocks are summed independently and
    only their subtotals are combined per group, so a large group is spread over as many tasks as
    it has blocks. ``frame`` is read twice.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_blocks = group_window.orderBy(block).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_sums = frame.groupBy(*group_cols, block).agg(
        *(F.sum(value).alias(value) for value in values)
    )
    offsets = block_sums.select(
        *group_cols,
        block,
        *(
            zeroifnull(F.sum(v).over(preceding_blocks)).alias(f"{v}_before")
            for v in values
        ),
        *(F.sum(v).over(group_window).alias(f"{v}_total") for v in values),
    )

    # Union in each block's offsets as a row that sorts first in the block, to avoid a join.
    is_data_col = temp_column_name()
    rows = frame.withColumn(is_data_col, lit(True)).unionByName(
        offsets.withColumn(is_data_col, lit(False)), allowMissingColumns=True
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, block)
        .orderBy(is_data_col, *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sums = {
        f"{v}_before": F.sum(coalesce(v, f"{v}_before")).over(preceding_rows)
        for v in values
    }
    totals = {f"{v}_total": F.max(f"{v}_total").over(preceding_rows) for v in values}
    return rows.withColumns(running_sums | totals).where(is_data_col).drop(is_data_col)


def replicate_rows(
    documents: DataFrame, fingerprint: Column, copy_counts: DataFrame
) -> DataFrame:
    """Replicate each document according to ``copy_counts``, leaving its columns unchanged.

    ``copy_counts`` has one row per ``doc_id`` and ``fingerprint``, where ``times`` is the number of
    output rows for that key. Documents are deduplicated before the only shuffle of the texts.
    """
    key_col = temp_column_name()
    times_col = temp_column_name()
    copy_col = temp_column_name()
    # Struct keys match even when both ids are null. A shared type avoids a reshuffle from a cast.
    key_type = copy_counts.select("doc_id", "fingerprint").schema.simpleString()
    join_key = F.struct("doc_id", "fingerprint").cast(key_type)
    counts_by_key = copy_counts.select(join_key, "times").toDF(key_col, times_col)
    return (
        documents.withColumn(key_col, F.struct("doc_id", fingerprint).cast(key_type))
        .withColumn(
            copy_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        )
        .where(col(copy_col) == 1)
        .join(counts_by_key.where(col(times_col) > 0), key_col)
        .withColumn(copy_col, explode(sequence(lit(1), times_col)))
        .drop(key_col, times_col, copy_col)
    )
