"""Write results to Parquet or CSV directories. Reruns overwrite the previous output."""

from pyspark.sql import DataFrame, DataFrameWriter

from offercast.operators.concurrency import map_concurrently
from offercast.sources import filesystem

# Use standard quoting and no trimming: Spark's defaults would alter ids with spaces or quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Name prefixes of the entries Spark creates in an output directory.
_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write Parquet and return a DataFrame backed by the written files."""
    _make_overwrite_writer(frame, path).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_tables(folder: str, **frames: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently to ``<folder>/<name>`` and return the written tables by name."""

    def write(name: str) -> tuple[str, DataFrame]:
        return name, write_table(frames[name], f"{folder}/{name}")

    spark = next(iter(frames.values())).sparkSession
    return dict(map_concurrently(spark, write, frames))


def write_csv(frame: DataFrame, path: str) -> None:
    """Write CSV part files, each with a header, so that strings round-trip unchanged."""
    _make_overwrite_writer(frame, path).options(**_CSV_OPTIONS).csv(path)


def _make_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if the path contains anything but Spark output."""
    names = filesystem.children(frame.sparkSession, path)
    unexpected_names = [
        name for name in names if not name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is not part of an earlier result"
        )
    return frame.write.mode("overwrite")
