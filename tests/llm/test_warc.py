"""Tests for WARC round trips and corrupt archive detection."""

import gzip
import io
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException

from offercast.llm import queries, warc
from offercast.llm.warc_format import WarcError, gzip_record, read_records
from offercast.operators.small_tables import constant_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import to_sorted_rows

# Synthetic payload that mimics a WARC record boundary.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://example.org/a b\r\nWARC-Type: revisit", FAKE_WARC_RECORD),
    (4, "http://example.org/é", "<p>Été 😀\x00"),
    (5, "http://example.org/long", generate_text(400_000, seed=0)),
    (6, "http://example.org/twice", "twice"),
    (6, "http://example.org/twice", "twice"),
    (None, "http://example.org/no-id", "twice"),
    *((n, f"http://example.org/{n}", "<p>common") for n in range(-40, 0)),
]


def make_pages_df(spark, rows):
    pages_df = constant_table(spark, rows, "page_id long, url string, html string")
    return with_conflicting_columns(
        pages_df, "payload original slice record_type refers_to"
    )


@pytest.mark.parametrize("size", ["small", "large"])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, request, tmp_path, size
):
    if size == "large":
        request.getfixturevalue("nothing_is_small")
    make_pages_df(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        max_id = max(
            n
            for n, _, other in PAGES
            if n is not None and (other or "") == (html or "")
        )
        type_and_ref = ("response", None) if page_id == max_id else ("revisit", max_id)
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    result = queries.warc_round_trip(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    output_dir = tmp_path / "with blank"
    assert (
        warc.write_warc(
            make_pages_df(spark, PAGES[:6]), str(output_dir), min_revisit_bytes=1
        )
        == 6
    )
    records = sorted(
        warc.read_warc(spark, str(output_dir)).collect(), key=lambda row: row.page_id
    )
    assert [row.payload.decode() for row in records] == [
        html or "" for _, _, html in PAGES[:6]
    ]
    assert [records[n].url for n in (0, 1, 3)] == [PAGES[n][1] for n in (0, 1, 3)]
    for row in records:
        tail_bytes = (output_dir / row.archive.rpartition("/")[2]).read_bytes()[
            row.offset :
        ]
        assert gzip.decompress(tail_bytes).startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        assert (
            next(read_records(io.BytesIO(tail_bytes))).headers["warc-record-id"]
            == row.record_id
        )
    with pytest.raises(FileExistsError):
        warc.write_warc(make_pages_df(spark, PAGES[:1]), str(output_dir))


def test_empty_table_produces_no_records(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert to_sorted_rows(queries.warc_round_trip(spark, str(tmp_path))) == []


GZIP_MEMBER = gzip_record({"WARC-Type": "resource"}, b"some content", level=6)
# Deliberately corrupted gzip members, keyed by the expected error message.
CORRUPT_MEMBERS = {
    "cut short": GZIP_MEMBER[:-5],
    "gzip member": GZIP_MEMBER[:-8] + bytes(8),
    "digest": gzip.compress(gzip.decompress(GZIP_MEMBER).replace(b"some", b"same")),
    "where its length says": gzip.compress(
        gzip.decompress(GZIP_MEMBER).replace(b": 12", b": 11")
    ),
    "no record header": gzip.compress(b"HTTP/1.1 200 OK\r\n\r\n"),
}


@pytest.mark.parametrize("complaint", CORRUPT_MEMBERS)
def test_corrupt_record_raises_warc_error(complaint):
    with pytest.raises(WarcError, match=complaint):
        list(read_records(io.BytesIO(GZIP_MEMBER + CORRUPT_MEMBERS[complaint])))


def test_corrupt_record_fails_job_with_archive_name_and_offset(spark, tmp_path):
    (tmp_path / "bad.warc.gz").write_bytes(GZIP_MEMBER + CORRUPT_MEMBERS["digest"])
    with pytest.raises(
        PySparkException, match=f"bad.warc.gz: the record at byte {len(GZIP_MEMBER)} "
    ):
        warc.read_warc(spark, str(tmp_path)).collect()
