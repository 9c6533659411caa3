"""Command-line interface: ``python -m offercast <command>``. Each command runs one job."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offercast.campaign import Campaign
from offercast.jobs import (
    datasets,
    ingest,
    inspection,
    refresh,
    scoring,
    training,
    upkeep,
)
from offercast.models import forest, response
from offercast.plans import profiling, uplift
from offercast.queries import all_queries
from offercast.session import build_session
from offercast.settings import Settings
from offercast.sources import schemas
from offercast.sources.csv_records import MAX_RECORD_LINES
from offercast.sources.readers import InputError, read_delivery, read_input
from offercast.sources.sinks import write_table
from offercast.sources.versions import ConflictError
from offercast.store import Store

_INGESTERS = {
    "portfolio": (ingest.ingest_portfolio, schemas.LINES),
    "profiles": (ingest.ingest_profiles, schemas.LINES),
    "transcript": (ingest.ingest_transcript, schemas.LOG_LINES),
    "requests": (ingest.ingest_requests, schemas.FILE_LINES),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print the first rows of its report, and return the exit code."""
    args = _build_parser().parse_args(argv)
    try:
        report = args.run(spark or build_session(), args)
    except (InputError, ConflictError, FileExistsError, FileNotFoundError) as error:
        print(f"offercast: {error}", file=sys.stderr)
        return 1
    if report is not None:
        report.show(args.show, truncate=False)
    return 0


def _run_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the shape of the inputs and their missing values."""
    return inspection.profile_inputs(
        spark, args.portfolio, args.profiles, args.transcript
    )


def _run_describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarise the numeric columns of any Parquet table."""
    return profiling.describe(spark.read.parquet(args.table))


def _run_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count and list the input rows that fail validation."""
    return inspection.validate_inputs(_load_campaign(spark, args), args.out)


def _run_training_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the label and features of every received offer."""
    return datasets.write_training_table(_load_campaign(spark, args), args.out)


def _run_datasets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one modelling table per cohort, and export the holdout wave as CSV."""
    return datasets.write_analysis_datasets(_load_campaign(spark, args), args.out)


def _run_compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune three classifier families, and save a model that uses the best one per cohort."""
    return training.compare_models(_load_campaign(spark, args), args.model)


def _run_backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train without the holdout wave, then score it and evaluate the predictions."""
    return scoring.holdout_backtest(_load_campaign(spark, args), args.out)


def _run_fit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the response model and save it as a new version in the model directory."""
    paths = (args.portfolio, args.profiles, args.transcript, args.model)
    grid = response.DEFAULT_GRID if args.no_tuning else forest.PARAM_GRID
    return training.fit_response_model(
        spark, *paths, _build_settings(args), grid, args.hold_out
    )


def _run_score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict responses for customer-offer pairs, and write them as CSV."""
    return scoring.score_pairs(
        spark, args.model, args.pairs, args.result, **_get_csv_options(args)
    )


def _run_send_list(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the top-ranked offer for each customer."""
    return scoring.write_send_list(spark, args.model, args.result)


def _run_plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Allocate offers to customers subject to quotas, and write the send list."""
    quotas = read_input(spark, args.quotas, schemas.QUOTAS)
    model = response.ResponseModel.load(spark, args.model)
    return scoring.write_wave_plan(model, quotas, args.result)


def _run_uplift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare spend between each offer's recipients and customers who received no offer."""
    return write_table(
        uplift.offer_spend_uplift(_load_campaign(spark, args)), args.result
    )


def _run_evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate predictions against actual outcomes."""
    paths = (args.predictions, args.outcomes)
    return scoring.evaluate_predictions(spark, *paths, **_get_csv_options(args))


def _run_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw lines into a typed table, and quarantine invalid records."""
    job, schema = _INGESTERS[args.kind]
    lines = read_delivery(spark, args.lines, schema, args.first_position)
    return job(lines, args.out).groupBy("status").count()


def _run_ingest_results(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load and join prediction and outcome CSV files, and quarantine malformed lines."""
    joined = ingest.ingest_evaluation(spark, args.predictions, args.outcomes, args.out)
    return joined.groupBy("status").count()


def _run_seed(spark: SparkSession, args: Namespace) -> None:
    """Seed a store with existing customers and events."""
    store = Store(spark, args.store)
    refresh.seed_profiles(store, read_input(spark, args.profiles, schemas.PROFILES))
    refresh.seed_events(store, read_input(spark, args.transcript, schemas.TRANSCRIPT))
    refresh.refresh_all(store)


def _run_deliver(spark: SparkSession, args: Namespace) -> None:
    """Merge an incoming batch into a store, and refresh the spend and label tables."""
    store = Store(spark, args.store)
    merge = refresh.merge_profiles if args.kind == "profiles" else refresh.merge_events
    _, schema = _INGESTERS[args.kind]
    merge(store, read_delivery(spark, args.lines, schema, args.first_position))
    refresh.refresh_all(store)


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a store's growing tables into a small number of sorted files."""
    Store(spark, args.store).compact()


def _run_refresh_model(spark: SparkSession, args: Namespace) -> None:
    """Refresh a saved model's lookup tables from a store, without retraining."""
    upkeep.refresh_lookups(Store(spark, args.store), args.model)


def _run_retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain a saved model on a store's data, and replace it if F1 improves."""
    portfolio = read_input(spark, args.portfolio, schemas.PORTFOLIO)
    return upkeep.retrain(Store(spark, args.store), portfolio, args.model)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables."""
    result = all_queries()[args.name](spark, args.data)
    return write_table(result, args.result) if args.result else result


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="offercast", description="Offer-response analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *path_options: str) -> ArgumentParser:
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        return subparser

    inputs = ("portfolio", "profiles", "transcript")
    add_command("profile", _run_profile, *inputs)
    add_command("describe", _run_describe, "table")
    _add_settings_options(add_command("validate", _run_validate, *inputs, "out"))
    _add_settings_options(
        add_command("training-table", _run_training_table, *inputs, "out")
    )
    _add_settings_options(add_command("datasets", _run_datasets, *inputs, "out"))
    _add_settings_options(add_command("compare", _run_compare, *inputs, "model"))
    _add_settings_options(add_command("backtest", _run_backtest, *inputs, "out"))
    _add_settings_options(add_command("uplift", _run_uplift, *inputs, "result"))

    fit_cmd = add_command("fit", _run_fit, *inputs, "model")
    fit_cmd.add_argument(
        "--hold-out", action="store_true", help="ignore the held-out wave's receipts"
    )
    fit_cmd.add_argument(
        "--no-tuning", action="store_true", help="fit the default forest only"
    )
    _add_settings_options(fit_cmd)

    _add_csv_options(add_command("score", _run_score, "model", "pairs", "result"))
    add_command("send-list", _run_send_list, "model", "result")
    add_command("plan", _run_plan, "model", "quotas", "result")
    _add_csv_options(add_command("evaluate", _run_evaluate, "predictions", "outcomes"))
    add_command("ingest-results", _run_ingest_results, "predictions", "outcomes", "out")

    position_kwargs = {
        "type": int,
        "metavar": "N",
        "help": "the number of the first line of text files",
    }
    ingest_cmd = add_command("ingest", _run_ingest, "lines", "out")
    ingest_cmd.add_argument("kind", choices=list(_INGESTERS))
    ingest_cmd.add_argument("--first-position", default=0, **position_kwargs)

    add_command("seed", _run_seed, "profiles", "transcript", "store")
    deliver_cmd = add_command("deliver", _run_deliver, "lines", "store")
    deliver_cmd.add_argument("kind", choices=["profiles", "transcript"])
    deliver_cmd.add_argument("--first-position", **position_kwargs)
    add_command("compact", _run_compact, "store")
    add_command("refresh-model", _run_refresh_model, "store", "model")
    add_command("retrain", _run_retrain, "portfolio", "store", "model")

    query_cmd = add_command("query", _run_query, "data")
    query_cmd.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query_cmd.add_argument(
        "--result", metavar="PATH", help="write all rows here as Parquet"
    )
    return parser


def _add_csv_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("CSV input").add_argument
    add("--multiline", action="store_true", help="let quoted fields hold line breaks")
    add(
        "--max-record-lines",
        type=int,
        default=MAX_RECORD_LINES,
        help="how many a record may span",
    )


def _get_csv_options(args: Namespace) -> dict[str, object]:
    return {"multiline": args.multiline, "max_record_lines": args.max_record_lines}


def _add_settings_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("settings").add_argument
    add(
        "--as-of",
        type=date.fromisoformat,
        help="count membership up to this day (default: today)",
    )
    add("--placeholder-age", type=int, help="the age that stands for 'not given'")
    add("--holdout-hour", type=int, help="the hour of the held-out wave")
    add(
        "--validation-share",
        type=float,
        help="the share of rows that is not trained on",
    )
    add("--folds", type=int, help="the number of cross-validation folds")
    add("--seed", type=int, help="fixes the split, the folds and the forests")
    add(
        "--strict-history",
        action="store_true",
        help="train prev_resp on earlier receipts only",
    )
    add(
        "--spend-before",
        type=int,
        metavar="HOUR",
        help="ignore purchases from this hour on",
    )
    add(
        "--scale-on-train",
        action="store_true",
        help="fit the scaler on the train rows only",
    )


def _build_settings(args: Namespace) -> Settings:
    overrides = {field.name: getattr(args, field.name) for field in fields(Settings)}
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _load_campaign(spark: SparkSession, args: Namespace) -> Campaign:
    return Campaign.read(
        spark, args.portfolio, args.profiles, args.transcript, _build_settings(args)
    )
