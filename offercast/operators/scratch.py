"""Write intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from offercast.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_pending_cleanup: ContextVar[list[str]] = ContextVar(
    "scratch folders of the current block"
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not shared_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="offercast-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    path = f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    _pending_cleanup.get([]).append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this context.

    DataFrames materialized within the context cannot be read afterwards.
    """
    created_dirs = []
    token = _pending_cleanup.set(created_dirs)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for path in created_dirs:
            filesystem.remove_folder(spark, path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    Uses Parquet, which is several times smaller than a checkpoint, supports column pruning, and
    gives Spark accurate size statistics for planning the next join.
    """
    spark = frame.sparkSession
    path = scratch_dir(spark, "rows")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserves partitioning and row order within partitions."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()
