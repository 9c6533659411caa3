"""Directory listings and small-file I/O via Hadoop, so any path Spark can read is supported."""

import os

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def children(spark: SparkSession, path: str) -> list[str]:
    """List the names in a directory. A file yields its own name; a missing path yields none."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the first non-hidden file at a path or glob pattern, if any."""
    for match in glob(spark, pattern):
        fs, hadoop_path = _resolve(spark, match)
        files = fs.listFiles(hadoop_path, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI for use on any node."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.resolvePath(hadoop_path).toUri().toASCIIString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically publish a staged file at ``path``, or raise FileExistsError if it exists.

    If concurrent callers target the same path, exactly one succeeds.
    """
    fs, source = _resolve(spark, draft)
    _, target = _resolve(spark, path)
    fs.mkdirs(target.getParent())
    if fs.getScheme() == "file":
        # Use a hard link, since a local rename would overwrite an existing file.
        os.link(
            *(
                fs.makeQualified(hadoop_path).toUri().getPath()
                for hadoop_path in (source, target)
            )
        )
    elif not fs.rename(source, target):
        raise FileExistsError(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
