"""End-to-end CLI tests, from raw JSON Lines input to prediction evaluation."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from offercast import ResponseModel, Store
from offercast.cli import main
from offercast.queries.folder import campaign_paths, table_path
from offercast.sources import schemas
from offercast.sources.readers import read_input
from tests.support import assert_same_rows, to_sorted_rows, run_statement_as_arrow


@pytest.fixture(scope="module")
def raw(small_dir, tmp_path_factory) -> Path:
    """Write the small campaign as three JSON Lines files, dropping ``seq`` from the events."""
    raw_dir = tmp_path_factory.mktemp("raw")
    for name in ("portfolio", "member_profiles", "transcript"):
        table = pq.read_table(table_path(small_dir, name))
        if name == "transcript":
            table = table.sort_by("seq").drop_columns("seq")
        records = table.to_pylist(maps_as_pydicts="strict")
        (raw_dir / f"{name}.json").write_text("\n".join(map(json.dumps, records)))
    return raw_dir


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        assert main(command.split(), spark) == 0
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end_from_raw_files(spark, run, raw, small_dir, tmp_path):
    input_args = (
        f"--portfolio {raw}/portfolio.json --profiles {raw}/member_profiles.json "
        f"--transcript {raw}/transcript.json"
    )
    assert "became_member_on" in run(f"profile {input_args}")
    run(f"datasets {input_args} --out {tmp_path}")
    run(
        f"fit {input_args} --model {tmp_path}/model --as-of 2024-02-01 --hold-out --no-tuning --seed 1"
    )
    settings = ResponseModel.load(spark, f"{tmp_path}/model").settings
    assert (settings.as_of.isoformat(), settings.seed) == ("2024-02-01", 1)

    holdout = run_statement_as_arrow("export_holdout", small_dir).sort_by("row_id")
    holdout.select(["person", "offer_id"]).to_pandas().to_csv(
        tmp_path / "pairs.csv", index=False
    )
    run(
        f"score --model {tmp_path}/model --pairs {tmp_path}/pairs.csv --result {tmp_path}/result"
    )
    scored_df = read_input(spark, f"{tmp_path}/result", schemas.REQUESTS)
    assert_same_rows(scored_df, holdout.select(schemas.REQUESTS.names))

    report = run(
        f"evaluate --predictions {tmp_path}/result --outcomes {tmp_path}/holdout_labels"
    )
    evaluated, invalid, no_outcome, no_prediction = map(
        int, report.splitlines()[3].split("|")[1:5]
    )
    assert (evaluated + invalid, no_outcome, no_prediction) == (holdout.num_rows, 0, 0)

    offer_id = (
        ResponseModel.load(spark, f"{tmp_path}/model")
        .lookups.offers.dropna()
        .first()
        .offer_id
    )
    (tmp_path / "quotas.csv").write_text(f"offer_id,quota\n{offer_id},7\nunlisted,50\n")
    run(
        f"plan --model {tmp_path}/model --quotas {tmp_path}/quotas.csv --result {tmp_path}/plan"
    )
    assert (
        to_sorted_rows(spark.read.parquet(f"{tmp_path}/plan")["offer_id", "quota"])
        == [(offer_id, 7)] * 7
    )


def test_seeded_store_ingests_incremental_batch(spark, run, raw, tmp_path):
    purchase = {
        "person": "newcomer",
        "event": "transaction",
        "time": 1,
        "value": {"amount": 2.5},
    }
    (tmp_path / "next.jsonl").write_text(json.dumps(purchase) + "\nnot JSON\n")
    store_arg = f"--store {tmp_path}/store"
    run(
        f"seed --profiles {raw}/member_profiles.json --transcript {raw}/transcript.json {store_arg}"
    )
    run(
        f"deliver transcript --lines {tmp_path}/next.jsonl --first-position 1000000 {store_arg}"
    )

    store = Store(spark, f"{tmp_path}/store")
    assert to_sorted_rows(store.spend.read().where("person = 'newcomer'")) == [
        ("newcomer", 1, 1, 2.5)
    ]
    assert to_sorted_rows(store.rejected_events.read()) == [
        (1_000_001, "next.jsonl", "not JSON")
    ]


def test_ingest_counts_lines_by_status(run, raw, tmp_path):
    report = run(f"ingest portfolio --lines {raw}/portfolio.json --out {tmp_path}")
    assert "|ok    |30   |" in report


def test_query_runs_by_name(spark, run, small_dir, tmp_path):
    run(f"query offer_conversion --data {small_dir} --result {tmp_path}")
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        run_statement_as_arrow("offer_conversion", small_dir),
    )


def test_uplift_writes_result_for_given_inputs(spark, run, small_dir, tmp_path):
    input_args = "--portfolio {} --profiles {} --transcript {}".format(
        *campaign_paths(small_dir)
    )
    run(f"uplift {input_args} --result {tmp_path}")
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        run_statement_as_arrow("offer_spend_uplift", small_dir),
    )


def test_missing_input_prints_single_line_error(spark, tmp_path, capsys):
    assert (
        main(
            ["evaluate", "--predictions", f"{tmp_path}/none", "--outcomes", "x"], spark
        )
        == 1
    )
    assert capsys.readouterr().err == f"offercast: no files at {tmp_path}/none\n"
