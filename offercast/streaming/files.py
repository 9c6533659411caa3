"""Parquet streaming sources: read a landing directory or replay stored tables as a backfill."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from offercast.sources.versions import get_latest_version, get_latest_path, new_version

ROWS_PER_PARTITION = 250_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def backfill(
    job: Callable[..., DataStreamWriter],
    landing_dir: str,
    *tables: DataFrame,
    batches: int = 3,
) -> None:
    """Run a streaming job over stored tables, replaying each in about ``batches`` micro-batches.

    The rows are staged under ``landing_dir`` once. A rerun with the same directory resumes from the
    job's checkpoint over the same files, and is a no-op if the job had finished.

    A stream's shuffle partition count is fixed at its first start, and every partition commits its
    state in each micro-batch. The count is therefore capped based on row count and available cores.
    """
    spark = tables[0].sparkSession
    row_counts = [df.count() for df in tables]
    writer = job(
        *(
            _replay_as_stream(df, row_counts[i], batches, f"{landing_dir}/{i}")
            for i, df in enumerate(tables)
        )
    )

    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    max_partitions = max(
        spark.sparkContext.defaultParallelism, sum(row_counts) // ROWS_PER_PARTITION
    )
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY, min(int(original_partitions), max_partitions)
    )
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
    query.awaitTermination()


def _replay_as_stream(
    df: DataFrame, row_count: int, batches: int, landing_dir: str
) -> DataFrame:
    """Stage rows in small files and stream them, since a file cannot span micro-batches."""
    spark = df.sparkSession
    if not get_latest_version(spark, landing_dir):
        with new_version(spark, landing_dir, "files", 1) as version_dir:
            df.write.option(
                "maxRecordsPerFile", math.ceil(row_count / batches)
            ).parquet(version_dir)
    version_dir = get_latest_path(spark, landing_dir)
    file_count = len(spark.read.schema(df.schema).parquet(version_dir).inputFiles())
    return read_file_stream(
        spark, version_dir, df.schema, math.ceil(file_count / batches)
    )
