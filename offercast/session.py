"""SparkSession builder with defaults tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the number of customers, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A grid search runs more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("offercast").config(
        map={**DEFAULT_SPARK_CONF, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
