"""Apply functions to Arrow batches while keeping Python worker memory low.

Workers are reused across tasks and jobs. Allocators retain freed memory, so each worker would
otherwise hold the peak memory of the largest task it ever ran, even while idle.
"""

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 * 2**20

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a bounded batch size, releasing worker memory after each task."""
    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(lambda batches: release_memory_after(func(batches)), schema)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    A batch is copied several times off-heap, and by default holds 10,000 full documents.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, DEFAULT_BATCH_BYTES)


def release_memory_after(results: Iterable[Item]) -> Iterator[Item]:
    """Yield a task's results, then release freed memory to the operating system."""
    yield from results
    release_memory()


def release_memory() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    # Only glibc provides malloc_trim, and only its allocator needs it.
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
