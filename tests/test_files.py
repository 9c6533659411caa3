"""Tests for reading and writing JSON Lines and CSV, including reader and sink errors."""

import csv
import gzip
import json

import pytest

from offercast import evaluate_predictions
from offercast.jobs.ingest import ingest_evaluation
from offercast.operators.scratch import get_checkpoint_root
from offercast.operators.small_tables import constant_table
from offercast.sources import filesystem, schemas
from offercast.sources.lines import read_lines
from offercast.sources.readers import InputError, read_delivery, read_input
from offercast.sources.sinks import write_csv, write_table
from tests.support import LARGE_DATA_CONF, SMALL_SPLITS_CONF, configured, to_sorted_rows


def test_line_ids_are_sequential_across_files_and_splits(spark, tmp_path):
    lines = [f"line {index} " + "x" * (index % 40) for index in range(900)]
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:5]))
    (tmp_path / "b.jsonl").write_text("\r\n".join(lines[5:800]) + "\n")
    (tmp_path / "c.jsonl.gz").write_bytes(
        gzip.compress("\n".join(lines[800:]).encode())
    )
    with configured(spark, SMALL_SPLITS_CONF):
        lines_df = read_lines(spark, str(tmp_path), first_id=100)
    assert to_sorted_rows(lines_df.select("line_id", "line")) == list(
        enumerate(lines, 100)
    )


def test_jsonl_event_seq_follows_file_order(spark, tmp_path):
    events = [
        {"person": f"p{n}", "event": "e", "time": 0, "value": {"n": n}}
        for n in range(300)
    ]
    path = tmp_path / "transcript.json"
    path.write_text("\n".join(map(json.dumps, events)))
    with configured(spark, SMALL_SPLITS_CONF):
        transcript = read_input(spark, str(path), schemas.TRANSCRIPT)
    assert to_sorted_rows(transcript) == [
        (n, f"p{n}", "e", 0, [("n", str(n))]) for n in range(300)
    ]


def test_strict_read_fails_on_malformed_line(spark, tmp_path):
    path = tmp_path / "transcript.jsonl"
    path.write_text(
        '{"person": "p", "event": "e", "time": 0, "value": {}}\n{"time": "noon"}\n'
    )
    with pytest.raises(
        InputError, match="1 malformed line.*line 2 .* transcript.jsonl"
    ):
        read_input(spark, str(path), schemas.TRANSCRIPT)


def test_missing_column_is_rejected_but_null_column_is_allowed(spark, tmp_path):
    (tmp_path / "p.json").write_text(
        '{"id": "p", "age": 1, "became_member_on": 2, "gender": null}'
    )
    (tmp_path / "r.csv").write_text("person\np\n")
    spark.range(1).toDF("row_id").write.parquet(f"{tmp_path}/o")
    for name, schema, missing_column in [
        ("p.json", schemas.PROFILES, "income"),
        ("r.csv", schemas.REQUESTS, "offer_id"),
        ("o", schemas.OUTCOMES, "responded"),
    ]:
        with pytest.raises(InputError, match=rf"column\(s\) {missing_column}$"):
            read_input(spark, f"{tmp_path}/{name}", schema)


def test_text_deliveries_require_first_position(spark, tmp_path):
    (tmp_path / "log.jsonl").write_text("{}\n")
    with pytest.raises(InputError, match="position"):
        read_delivery(spark, str(tmp_path), schemas.LOG_LINES)
    lines = read_delivery(spark, str(tmp_path), schemas.LOG_LINES, first_position=8)
    assert to_sorted_rows(lines) == [(8, "log.jsonl", "{}")]


@pytest.mark.parametrize(
    "extra", [[], ["two\nlines", "cr\r\nlf", "\r"]], ids=["flat", "multiline"]
)
def test_csv_round_trip_preserves_strings(spark, tmp_path, extra):
    texts = [
        None,
        "",
        " padded ",
        "a,b",
        'say "hi"',
        "\\",
        '\\"',
        "#1",
        "null",
        "\t",
        "é",
        *extra,
    ]
    rows = [(index, text, texts[-1 - index]) for index, text in enumerate(texts)]
    write_csv(constant_table(spark, rows, schemas.REQUESTS), f"{tmp_path}/pairs")
    assert (
        to_sorted_rows(
            read_input(spark, f"{tmp_path}/pairs", schemas.REQUESTS, bool(extra))
        )
        == rows
    )


def test_multiline_records_are_read_across_splits(spark, tmp_path):
    rows = [(n, f"p{n}" + "\n" * (n % 4) + '"' * (n % 3), "a\r\nb") for n in range(600)]
    path = tmp_path / "pairs.csv"
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([schemas.REQUESTS.names, *rows])
    with configured(spark, SMALL_SPLITS_CONF | LARGE_DATA_CONF):
        assert (
            to_sorted_rows(
                read_input(spark, str(path), schemas.REQUESTS, multiline=True)
            )
            == rows
        )
    with pytest.raises(InputError, match="malformed"):
        read_input(spark, str(path), schemas.REQUESTS)


@pytest.mark.parametrize("multiline", [False, True])
def test_evaluation_fails_on_unclosed_quote(spark, tmp_path, multiline):
    lines = ["row_id,responded", *(f"{n},1" for n in range(1_000))]
    (tmp_path / "guesses.csv").write_text("\n".join(lines))
    # Intentionally malformed.
    lines[11] = '10,"1'
    (tmp_path / "outcomes.csv").write_text("\n".join(lines))
    paths = (f"{tmp_path}/guesses.csv", f"{tmp_path}/outcomes.csv")
    with pytest.raises(InputError, match="1 malformed line.*line 12 .*outcomes.csv"):
        evaluate_predictions(spark, *paths, multiline)


@pytest.mark.parametrize(
    "key", ["row_id,", ",", ""], ids=["keyed", "indexed", "keyless"]
)
def test_accepts_short_rows_and_float_labels_and_quarantines_malformed_lines(
    spark, tmp_path, key
):
    def write_input(name: str, header: str, lines: list[str]) -> str:
        data_lines = [
            f"{index},{line}" if key else line for index, line in enumerate(lines)
        ]
        (tmp_path / name).write_text("\n".join([key + header, *data_lines]))
        return f"{tmp_path}/{name}"

    predictions = write_input(
        "g.csv", "person,offer_id,responded", ["p,a,1.0", "q", '"",b,0', "r,c,-1.0"]
    )
    # The second outcome is intentionally malformed.
    outcomes = write_input("o.csv", "responded", ["0.0", '"1.0', "NaN", "1"])
    assert to_sorted_rows(
        ingest_evaluation(spark, predictions, outcomes, f"{tmp_path}/out")
    ) == [
        (0, "p", "a", 1, 0, "ok"),
        (1, "q", None, None, None, "ok" if key else "malformed"),
        (2, None, "b", 0, None, "ok"),
        (3, "r", "c", -1, 1, "ok"),
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "line_id", "line"
    )
    assert to_sorted_rows(quarantine) == [(2, '1,"1.0' if key else '"1.0')]


def test_jsonl_input_is_checkpointed_once(spark, tmp_path):
    path = tmp_path / "transcript.jsonl"
    path.write_text('{"person": "p", "event": "e", "time": 0, "value": {}}\n\n' * 50)
    root = get_checkpoint_root(spark)
    existing = set(filesystem.children(spark, root))
    transcript = read_input(spark, str(path), schemas.TRANSCRIPT)
    assert to_sorted_rows(transcript.select("seq")) == [
        (seq,) for seq in range(0, 100, 2)
    ]
    created = set(filesystem.children(spark, root)) - existing
    assert sorted(spark.read.parquet(f"{root}/{name}").count() for name in created) == [
        1,
        100,
    ]


def test_csv_without_row_ids_is_aligned_by_position(spark, tmp_path):
    labels = [index % 3 % 2 for index in range(2_000)]
    (tmp_path / "labels.csv").write_text("\n".join(["responded", *map(str, labels)]))
    with configured(spark, SMALL_SPLITS_CONF):
        outcomes = read_input(spark, f"{tmp_path}/labels.csv", schemas.OUTCOMES)
    assert to_sorted_rows(outcomes) == list(enumerate(labels))


def test_unnamed_index_column_is_used_as_row_id(spark, tmp_path):
    (tmp_path / "guesses.csv").write_text(
        ",person,offer_id,responded\n4,p,a,1\n2,q,b,0\n"
    )
    predictions = read_input(spark, f"{tmp_path}/guesses.csv", schemas.PREDICTIONS)
    assert to_sorted_rows(predictions) == [(2, "q", "b", 0), (4, "p", "a", 1)]


def test_sink_overwrites_only_previous_output(spark, tmp_path):
    write_table(spark.range(5), f"{tmp_path}/result")
    assert write_table(spark.range(2), f"{tmp_path}/result").count() == 2

    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
