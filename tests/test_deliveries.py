"""Tests for parsing raw lines. All lines, including the malformed ones, are synthetic test data."""

import csv
import math

import pandas as pd
import pytest

from offercast.jobs import ingest
from offercast.operators.small_tables import constant_table
from offercast.plans import deliveries
from offercast.queries import deliveries as queries
from offercast.queries.folder import table_path
from offercast.sources import schemas
from tests.support import to_sorted_rows

MALFORMED_PROFILES = [
    '{"id": "a"} and more',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"},{"id": "b"}',
    '{"id": "a"},',
    '{"id": "a"}]}',
    '{"id": "a"}],"items":[{},{"id": "b"}',
    '[{"id": "a"}]',
    "{'id': 'a'}",
    '{"id": "a",}',
    '"a"',
    "null",
    "\t",
    '{"id": 7}',
    '{"id": true}',
    '{"id": {"twice": 1, "twice": 2}}',
    '{"id": "a", "gender": {"is": "F"}}',
    '{"id": "a", "age": 30.0}',
    '{"id": "a", "age": 3e1}',
    '{"id": "a", "age": 030}',
    '{"id": "a", "age": "30"}',
    '{"id": "a", "age": ""}',
    '{"id": "a", "age": 9223372036854775808}',
    '{"id": "a", "income": NaN}',
    '{"id": "a", "income": "NaN"}',
    '{"id": "a", "income": "5"}',
    '{"id": "a", "unknown": tru}',
    '{"id": null, "age": "30"}',
]


def make_lines_df(spark, lines):
    return constant_table(spark, enumerate(lines), schemas.LINES)


def test_lines_that_are_not_one_well_typed_object_are_malformed(spark):
    parsed = deliveries.parse_profiles(make_lines_df(spark, MALFORMED_PROFILES))
    expected = sorted((line, "malformed", None, None) for line in MALFORMED_PROFILES)
    assert to_sorted_rows(parsed.select("line", "status", "id", "age")) == expected


def test_well_formed_profiles_preserve_values(spark):
    lines = [
        ' {"income": 5, "x": [{"id": 1}], "id": " \\u00e9\\"\\n", "age": -9223372036854775808} ',
        '{"id": "", "gender": "null", "income": 1e999, "error": "a field like any other"}',
        '{"id": null, "age": 30}',
        "{}",
        None,
        "  ",
    ]
    parsed = deliveries.parse_profiles(make_lines_df(spark, lines))
    assert to_sorted_rows(
        parsed.select("line_id", "status", "id", "age", "gender", "income")
    ) == [
        (0, "ok", ' é"\n', -(2**63), None, 5.0),
        (1, "ok", "", None, "null", math.inf),
        (2, "no_id", None, None, None, None),
        (3, "no_id", None, None, None, None),
    ]


def test_channels_must_be_a_list_of_strings(spark):
    channels = [
        '["web", null]',
        "[]",
        "null",
        '["web", 1]',
        '[["web"]]',
        '"web"',
        '""',
        "{}",
    ]
    lines = [
        f'{{"id": "a", "channels": {channels_json}}}' for channels_json in channels
    ]
    parsed = (
        deliveries.parse_offers(make_lines_df(spark, lines))
        .orderBy("line_id")
        .collect()
    )
    assert [row.channels for row in parsed[:3]] == [["web", None], [], None]
    assert [row.status for row in parsed] == ["ok"] * 3 + ["malformed"] * 5


def test_ingest_preserves_payloads_and_overwrites_outputs_on_rerun(spark, tmp_path):
    valid = '{"person": "p", "value": {"z": 1, "amount": 2.5, "note": null, "in": {"a": [true]}}}'
    lines = [(1, "x", valid), (1, "x", valid), (2, "y", '{"value": []}'), (3, "y", "")]
    for _ in range(2):
        ingest.ingest_transcript(
            constant_table(spark, lines, schemas.LOG_LINES), str(tmp_path)
        )

    table = spark.read.parquet(f"{tmp_path}/table")
    payload = [("z", "1"), ("amount", "2.5"), ("note", None), ("in", '{"a":[true]}')]
    assert table.schema == schemas.TRANSCRIPT
    assert to_sorted_rows(table) == [(1, "p", None, None, payload)]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert to_sorted_rows(quarantine) == [(2, "y", "malformed", '{"value": []}')]


def test_csv_lines_are_parsed_with_per_file_headers(spark):
    long_field = 'x""' * 50_000
    files = {
        "plain": [
            "",
            "person,offer_id",
            " p ,O",
            None,
            '"a,""b""",""',
            "p",
            ",",
            "p,o,",
            '"p,o',
        ],
        "swapped": ['"offer_id",note,person', "o,n,p", f'"{long_field}",,p', 'o,,"p""'],
        "twice": ["person,offer_id,person", "p,o"],
        "lacking": ["person,Offer_id", "p,o"],
        "header only": ["person,offer_id"],
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    rows = [(10 * index, *line) for index, line in enumerate(lines)]
    parsed = deliveries.parse_requests(
        constant_table(spark, rows[::-1], schemas.FILE_LINES)
    )
    assert to_sorted_rows(
        parsed.select("file_name", "row_id", "status", "person", "offer_id")
    ) == [
        ("lacking", 0, "malformed", None, None),
        ("plain", 0, "ok", " p ", "O"),
        ("plain", 1, "ok", 'a,"b"', None),
        ("plain", 2, "ok", "p", None),
        ("plain", 3, "ok", None, None),
        ("plain", 4, "malformed", None, None),
        ("plain", 5, "malformed", None, None),
        ("swapped", 0, "ok", "p", "o"),
        ("swapped", 1, "ok", "p", 'x"' * 50_000),
        ("swapped", 2, "malformed", None, None),
        ("twice", 0, "malformed", None, None),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_request_parsing_matches_csv_module(spark, sample_dir):
    lines = (
        pd.read_parquet(table_path(sample_dir, "request_lines"))
        .dropna()
        .sort_values("line_id")
    )
    expected = []
    for name, file_lines in lines[lines["line"].str.strip(" ") != ""].groupby(
        "file_name"
    ):
        header = next(csv.reader([file_lines["line"].iloc[0]]))
        for row_id, row in enumerate(file_lines.iloc[1:].itertuples()):
            fields = next(csv.reader([row.line]))
            is_valid = row.line.count('"') % 2 == 0 and len(fields) <= len(header)
            values = dict(zip(header, fields)) if is_valid else {}
            pair = (values.get("person") or None, values.get("offer_id") or None)
            expected.append(
                (name, row_id, row.line_id, "ok" if is_valid else "malformed", *pair)
            )
    assert to_sorted_rows(queries.ingest_requests_csv(spark, sample_dir)) == expected
