"""Tests for CSV parsing against Python's csv module and for row IDs in multi-file inputs.

All stray quotes and malformed lines are synthetic test data.
"""

import csv
import io
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import substring

from offercast import evaluate_predictions
from offercast.sources import csv_records, schemas
from offercast.sources.readers import InputError, read_csv_records, read_input
from tests.support import (
    LARGE_DATA_CONF,
    SMALL_SPLITS_CONF,
    configured,
    to_sorted_rows,
    stored_plans,
)

FUZZ_TOKENS = [
    '"',
    '"',
    '""',
    ',"',
    '",',
    ",",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "a",
    "é ",
    "1",
]
HEADERS = {"named": "row_id,responded", "index": ",responded", "keyless": "responded"}


def write_fuzz_files(directory: Path, num_files: int) -> dict[str, str]:
    """Write CSV files with a header and random tokens, and return their contents by file name."""
    rng, contents = Random(0), {}
    for index in range(num_files):
        body = "".join(rng.choices(FUZZ_TOKENS, k=rng.choice([0, 3, 10, 40, 4_000])))
        contents[f"{index:02}.csv"] = f"person,offer_id\n{body}"
        (directory / f"{index:02}.csv").write_bytes(
            contents[f"{index:02}.csv"].encode()
        )
    return contents


def parse_reference_records(text: str) -> list[tuple[str, list[str] | None]]:
    """Return (raw text, fields) for each record, with None for fields if strict parsing fails."""
    lines = list(io.StringIO(text if text.endswith("\n") else f"{text}\n", newline=""))
    reader, records, start = csv.reader(lines), [], 0
    for _ in reader:
        record_lines = lines[start : reader.line_num]
        start = reader.line_num
        try:
            (fields,) = csv.reader(record_lines, strict=True)
        except csv.Error:
            fields = None
        records.append(
            ("".join(record_lines).removesuffix("\n").removesuffix("\r"), fields)
        )
    return records


def write_outcomes(directory: Path, *files: tuple[str, list[int]]) -> str:
    """Write one CSV file per (key type, IDs) pair, using each ID modulo 2 as its outcome."""
    directory.mkdir(exist_ok=True)
    for index, (key_type, ids) in enumerate(files):
        lines = [f"{n % 2}" if key_type == "keyless" else f"{n},{n % 2}" for n in ids]
        (directory / f"{index}.csv").write_text("\n".join([HEADERS[key_type], *lines]))
    return str(directory)


def test_fuzzed_record_boundaries_match_csv_module(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "RUN_LENGTH", 8)
    contents = write_fuzz_files(tmp_path, 25)
    with configured(spark, SMALL_SPLITS_CONF | LARGE_DATA_CONF):
        records = csv_records.read_records(spark, str(tmp_path), multiline=True).records
    actual = records.orderBy("line_id").select(
        substring("file_name", -6, 6), "line", "is_cut"
    )
    expected = [
        (name, raw, False)
        for name in contents
        for raw, _ in parse_reference_records(contents[name])
    ]
    assert actual.collect() == expected
    assert sum("\n" in raw for _, raw, _ in expected) > 100


def test_fuzzed_fields_match_csv_module_or_are_flagged_malformed(spark, tmp_path):
    expected = []
    for text in write_fuzz_files(tmp_path, 25).values():
        for _, fields in filter(
            lambda record: record[0], parse_reference_records(text)[1:]
        ):
            is_valid = fields is not None and len(fields) <= 2
            person, offer_id, *_ = [*fields, ""] if is_valid else ["", ""]
            expected.append((len(expected), not is_valid, person, offer_id))
    with configured(spark, SMALL_SPLITS_CONF):
        records = read_csv_records(
            spark, str(tmp_path), schemas.REQUESTS, multiline=True
        )
    actual = records.select("row_id", "malformed", "person", "offer_id").fillna("")
    assert to_sorted_rows(actual) == expected


def test_quotes_in_unquoted_fields_do_not_merge_lines(spark, tmp_path):
    lines = ["row_id,responded", *(f"{n},1" for n in range(1_000))]
    (tmp_path / "guesses.csv").write_text("\n".join(lines))
    lines[11], lines[901] = '10,1"', '900,0"'
    (tmp_path / "outcomes.csv").write_text("\n".join(lines))
    paths = (f"{tmp_path}/guesses.csv", f"{tmp_path}/outcomes.csv")
    report = evaluate_predictions(spark, *paths, multiline=True).first()
    assert (report.evaluated, report.invalid, report.no_outcome) == (998, 2, 0)


def test_records_merged_by_stray_quotes_in_numeric_field_are_rejected(spark, tmp_path):
    (tmp_path / "outcomes.csv").write_text(
        'row_id,responded\n0,"1\n1,1\n2,0"\n3,"no"\n'
    )
    with pytest.raises(InputError, match="1 malformed line.*line 2 "):
        read_input(spark, str(tmp_path), schemas.OUTCOMES, multiline=True)


def test_record_exceeding_max_lines_is_rejected_in_full(spark, tmp_path):
    # Lines past the limit could otherwise be mistaken for separate requests.
    long_field = "\n".join(f"{n},p,a" for n in range(100, 107))
    (tmp_path / "pairs.csv").write_text(
        f'row_id,person,offer_id\n1,"{long_field}",a\n2,q,b'
    )
    path = str(tmp_path)
    intact_df = read_input(
        spark, path, schemas.REQUESTS, multiline=True, max_record_lines=7
    )
    assert to_sorted_rows(intact_df) == [(1, long_field, "a"), (2, "q", "b")]

    split_df = read_csv_records(
        spark, path, schemas.REQUESTS, multiline=True, max_record_lines=3
    )
    *chunks, last = split_df.orderBy("line_id").collect()
    assert [(chunk.malformed, chunk.row_id) for chunk in chunks] == [(True, None)] * 3
    assert (
        "\n".join(chunk.line for chunk in chunks) == f'1,"{long_field}",a'
        and last.row_id == 2
    )


def test_single_line_keyed_records_are_not_shuffled(spark, tmp_path):
    path = write_outcomes(tmp_path, ("named", range(500)), ("named", range(500, 900)))
    with configured(
        spark, SMALL_SPLITS_CONF | LARGE_DATA_CONF
    ), stored_plans() as plans:
        assert read_input(spark, path, schemas.OUTCOMES, multiline=True).count() == 900
    assert "malformed" in plans[-1] and "hashpartitioning(file_name" not in plans[-1]
    assert "SortMergeJoin" not in plans[-1] and not any(
        "collect_list" in plan for plan in plans
    )


@pytest.mark.parametrize(
    "files",
    [
        [
            ("keyless", [0, 1]),
            ("keyless", [2]),
            ("named", [701, 500]),
            ("index", [9, 8]),
        ],
        [("named", []), ("keyless", [0, 1]), ("index", []), ("keyless", [2, 3])],
        [("index", [3, 4]), ("index", [0]), ("keyless", [])],
    ],
    ids=["all kinds", "keyed files without records", "indexes apart"],
)
def test_row_ids_are_preserved_per_file(spark, tmp_path, files):
    outcomes = read_input(spark, write_outcomes(tmp_path, *files), schemas.OUTCOMES)
    assert to_sorted_rows(outcomes) == sorted(
        (n, n % 2) for _, ids in files for n in ids
    )


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ([("named", [7]), ("keyless", [1])], "1.csv has no row_id but follows .*0.csv"),
        (
            [("keyless", [0, 1]), ("named", [5, 1])],
            "row_id 1 to records of .*0.csv and .*1.csv",
        ),
        (
            [("index", [0, 1]), ("index", [0, 1])],
            "row_id 0 to records of .*0.csv and .*1.csv",
        ),
    ],
    ids=["positions after keys", "a position is also an id", "two exports"],
)
def test_conflicting_keys_across_files_are_rejected(spark, tmp_path, files, complaint):
    with pytest.raises(InputError, match=complaint):
        read_input(spark, write_outcomes(tmp_path, *files), schemas.OUTCOMES)


def test_missing_column_in_later_file_is_reported_with_file_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("offer_id,row_id,person\na,1,p")
    (tmp_path / "b.csv").write_text("row_id,person\n2,q")
    with pytest.raises(
        InputError, match=r"b.csv lacks the declared column\(s\) offer_id$"
    ):
        read_input(spark, str(tmp_path), schemas.REQUESTS)


def test_predictions_with_mixed_key_types_join_to_outcomes(spark, tmp_path):
    predictions = write_outcomes(
        tmp_path / "guesses", ("keyless", [0, 1]), ("named", [701, 500])
    )
    outcomes = write_outcomes(tmp_path / "outcomes", ("named", [500, 701, 3, 2, 1, 0]))
    report = evaluate_predictions(spark, predictions, outcomes).first()
    assert (report.evaluated, report.no_prediction, report.accuracy) == (4, 2, 1.0)


@pytest.mark.parametrize("multiline", [False, True])
def test_headers_after_blank_splits_are_found_without_rescanning_text(
    spark, tmp_path, multiline
):
    body = "".join(f"{n},{n % 2}\r\n \r\n" for n in range(900))
    (tmp_path / "a.csv").write_bytes(
        ("\r\n" * 3_000 + f"row_id,responded\r\n{body}").encode()
    )
    (tmp_path / "b.csv").write_bytes('responded,"row_id"\n0,900'.encode("utf-8-sig"))
    (tmp_path / "c.csv").write_text("\n \n")
    with configured(spark, SMALL_SPLITS_CONF):
        records, headers = csv_records.read_records(spark, str(tmp_path), multiline)
        outcomes = read_input(spark, str(tmp_path), schemas.OUTCOMES, multiline)
    assert to_sorted_rows(headers.select("header_id", "records", "titles")) == [
        (3_000, 900, ["row_id", "responded"]),
        (4_801, 1, ["responded", "row_id"]),
    ]
    assert set(headers.inputFiles()) < set(records.inputFiles())
    assert to_sorted_rows(outcomes) == [(n, n % 2) for n in range(901)]
