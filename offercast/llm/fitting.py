"""Helpers for drawing bounded training samples and fitting models on executors."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from offercast.llm.frames import temp_column_name
from offercast.llm.text import sanitize_text
from offercast.llm.workers import map_batches


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_documents`` ids, sampled by hash.

    Labels other than 0 and 1, null ids, and ids with conflicting labels are excluded.
    """
    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .where(col("label") == col("highest"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        .select("doc_id", "label")
    )
    return documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def collect_sample(
    df: DataFrame, key_col: str, text_col: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a training sample in ``key_col`` hash order, up to ``max_rows`` and ``max_bytes``.

    Texts are never truncated. Any text larger than a quarter of ``max_bytes`` is skipped.
    """
    size = octet_length(text_col)
    sort_keys = [xxhash64(key_col), text_col]
    running_bytes_col = temp_column_name()
    window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.withColumn(text_col, sanitize_text(text_col))
        .where(size <= max_bytes // 4)
        .orderBy(*sort_keys)
        .limit(max_rows)
        .withColumn(running_bytes_col, F.sum(size).over(window))
        .where(col(running_bytes_col) <= max_bytes)
        .drop(running_bytes_col)
        .toArrow()
    )


def fit_in_tasks(
    spark: SparkSession, fit: Callable[[int], object], num_tasks: int
) -> list:
    """Run ``fit(0)`` to ``fit(num_tasks - 1)`` as separate tasks and return results in order."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield pa.record_batch(
                    {"number": [index], "fitted": [pickle.dumps(fit(index))]}
                )

    results = map_batches(
        spark.range(num_tasks, numPartitions=num_tasks),
        fit_partition,
        "number long, fitted binary",
    )
    return [pickle.loads(fitted) for _, fitted in sorted(results.collect())]
