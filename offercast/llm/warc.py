"""Write pages to WARC archives with payload deduplication, and read archives into a DataFrame.

Each task streams whole archives through ``pyarrow.fs``, so memory does not depend on their size.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import regex
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offercast.llm.text import SLICE_BYTES, sanitize_text
from offercast.llm.warc_format import (
    WarcRecord,
    WarcError,
    gzip_record,
    read_records,
    format_sha1_digest,
)
from offercast.operators.scratch import materialize
from offercast.operators.small_tables import broadcast_if_small
from offercast.sources import filesystem

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# WARC requires a target URI, so this replaces a null url.
PLACEHOLDER_URL = "urn:offercast:no-url"
UNSAFE_HEADER_PATTERN = regex.compile(r"[\x00-\x20\x7f]")

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    Among pages with the same payload of at least ``min_revisit_bytes``, the largest ``page_id`` is
    written as the response and the others as revisits of it. If that id is duplicated, each of its
    rows is a response. A null id sorts lowest, a null html becomes an empty payload, and spaces and
    control characters in a url are percent-encoded. Other columns are ignored.

    ``output_dir`` must be new or empty, and stays empty for an empty table. Writes are idempotent:
    an archive is renamed to its final name only when complete, and a retried task uses the same
    name, so an executor failure neither drops nor duplicates records.
    """
    spark = pages.sparkSession
    if filesystem.children(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_uri = filesystem.make_folder(spark, output_dir)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        if (first_row := next(rows, None)) is not None:
            gzip_members = (
                _build_page_record(row, date, compression_level)
                for row in chain([first_row], rows)
            )
            yield pa.record_batch(
                {"records": [_write_archive(gzip_members, output_uri)]}
            )

    record_counts = _with_original_pages(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records long"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read the ``.warc.gz`` files at a path or glob into one ``RECORD_SCHEMA`` row per record.

    Every block and payload is verified against its digest, and corruption fails the job with the
    archive and offset. If ``with_payloads`` is false, payloads are verified but not returned.
    A revisit has a null ``payload``, and the digest and length of the payload it refers to.
    ``page_id`` and ``refers_to`` are null in archives from other writers.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _rows(batches):
            yield from _read_archive(file["file_path"], with_payloads)

    return files.select("_metadata.file_path").mapInArrow(
        read_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def _with_original_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the pages with a ``payload`` and, for revisits, the ``original`` page id.

    Pages are salted by id and url to avoid skew. Only the per-salt aggregates are combined per
    payload, and the salt is part of the join key, so a very common payload spreads over all tasks.
    """
    n_salts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    payload = coalesce("html", lit("")).cast("binary")
    salted = pages.select(
        col("page_id").cast("long"),
        sanitize_text(coalesce("url", lit(PLACEHOLDER_URL))).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("sha256"),
        pmod(xxhash64("page_id", "url"), lit(n_salts)).alias("slice"),
    )

    def per_payload(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("sha256"))

    duplicates = materialize(
        salted.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha256", "slice")
        .agg(F.max("page_id").alias("last"), count("*").alias("pages"))
        .withColumns(
            {"original": per_payload(F.max("last")), "all": per_payload(F.sum("pages"))}
        )
        .where(col("all") > 1)
        .select("sha256", "slice", "original")
    )
    joined = salted.join(broadcast_if_small(duplicates), ["sha256", "slice"], "left")
    return joined.withColumn("original", nullif("original", "page_id")).drop("slice")


def _build_page_record(page: dict, date: str, compression_level: int) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{date}/{page_id}/{page['sha256'].hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    original_id = page["original"]
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": UNSAFE_HEADER_PATTERN.sub(
            lambda match: quote(match[0]), page["url"]
        ),
        "WARC-Payload-Digest": format_sha1_digest(hashlib.sha1(payload).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original_id is None:
        return gzip_record(
            headers, HTTP_HEADER_TEMPLATE % len(payload) + payload, compression_level
        )
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
        "Refers-To-Page-ID": original_id,
    }
    return gzip_record(headers, HTTP_HEADER_TEMPLATE % len(payload), compression_level)


def _write_archive(gzip_members: Iterable[bytes], output_uri: str) -> int:
    """Write this task's archive to a hidden temp file, rename it, and return the record count."""
    task_context = TaskContext.get()
    fs, path = _resolve_filesystem(output_uri)
    temp_path = f"{path}/_attempt-{task_context.taskAttemptId()}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as archive:
        for member in gzip_members:
            archive.write(member)
            record_count += 1
    fs.move(temp_path, f"{path}/part-{task_context.partitionId():06d}.warc.gz")
    return record_count


def _read_archive(uri: str, with_payloads: bool) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(uri)
    rows, batch_bytes = [], 0
    with fs.open_input_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    ) as archive:
        try:
            for record in read_records(archive):
                rows.append(_record_to_row(record, with_payloads) | {"archive": uri})
                batch_bytes += len(record.payload) + sum(
                    map(len, record.headers.values())
                )
                if batch_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        except WarcError as error:
            raise WarcError(f"{uri}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(record: WarcRecord, with_payload: bool) -> dict:
    get_header = record.headers.get
    is_revisit = get_header("warc-type") == "revisit"
    content_length = _parse_int(record.http_headers.get("content-length"))
    return {
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "date": get_header("warc-date"),
        "url": (
            None
            if get_header("warc-target-uri") == PLACEHOLDER_URL
            else get_header("warc-target-uri")
        ),
        "page_id": _parse_int(get_header("page-id")),
        "refers_to_record": get_header("warc-refers-to"),
        "refers_to": _parse_int(get_header("refers-to-page-id")),
        "payload_digest": get_header("warc-payload-digest"),
        "payload_bytes": content_length if is_revisit else len(record.payload),
        "payload": record.payload if with_payload and not is_revisit else None,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _rows(batches: Iterator[pa.RecordBatch], chunk_size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI. Only the S3 schemes differ."""
    return FileSystem.from_uri(regex.sub(r"^s3[an]:", "s3:", uri))
