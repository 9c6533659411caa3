"""Load raw lines into typed tables.

Each job writes valid rows to ``<out_dir>/table`` and rejected rows, with their raw line, to
``<out_dir>/quarantine``. It returns one row per non-blank line with its ``status``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from offercast.operators.concurrency import run_concurrently
from offercast.operators.scratch import materialize
from offercast.plans import deliveries, evaluation
from offercast.sources import schemas
from offercast.sources.readers import read_csv_records
from offercast.sources.sinks import write_tables


def ingest_portfolio(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load the offer catalogue from JSON Lines."""
    return _write_and_quarantine(
        deliveries.parse_offers(lines), out_dir, schemas.PORTFOLIO.names, ["line_id"]
    )


def ingest_profiles(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load customer records from JSON Lines. ``line_id`` identifies the latest record per id."""
    columns = [*schemas.PROFILES.names, "line_id"]
    return _write_and_quarantine(
        deliveries.parse_profiles(lines), out_dir, columns, ["line_id"]
    )


def ingest_transcript(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load events from JSON Lines, preserving the full payload."""
    lineage_cols = ["seq", "file_name"]
    return _write_and_quarantine(
        deliveries.parse_events(lines), out_dir, schemas.TRANSCRIPT.names, lineage_cols
    )


def ingest_requests(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load scoring requests from CSV. ``row_id`` starts at 0 for each ``file_name``."""
    lineage_cols = ["file_name", "row_id", "line_id"]
    columns = [*lineage_cols, "person", "offer_id"]
    return _write_and_quarantine(
        deliveries.parse_requests(lines), out_dir, columns, lineage_cols
    )


def ingest_evaluation(
    spark: SparkSession, predictions_path: str, outcomes_path: str, out_dir: str
) -> DataFrame:
    """Load prediction and outcome CSV files, and join them into one row per ``position``.

    Each input may have a ``row_id`` column, an unnamed index or no join key. Without a key, a
    malformed line keeps its position, so other rows do not shift. With a key, it has no position
    and appears only in the quarantine table. Empty ids are converted to null.
    """
    predictions, outcomes = run_concurrently(
        spark,
        lambda: read_csv_records(spark, predictions_path, schemas.PREDICTIONS),
        lambda: read_csv_records(spark, outcomes_path, schemas.OUTCOMES),
    )
    inputs = (
        predictions.select(
            *schemas.PREDICTIONS.names, col("malformed").alias("bad_guess")
        ),
        outcomes.select(*schemas.OUTCOMES.names, col("malformed").alias("bad_outcome")),
    )
    status = when(col("bad_guess") | col("bad_outcome"), deliveries.MALFORMED)
    joined = materialize(
        evaluation.join_outcomes(
            *(df.dropna(subset="row_id") for df in inputs), "full"
        ).select(
            col("row_id").alias("position"),
            *(nullif(name, lit("")).alias(name) for name in ("person", "offer_id")),
            "predicted",
            "actual",
            status.otherwise(deliveries.OK).alias("status"),
        )
    )
    all_records = predictions.unionByName(outcomes, allowMissingColumns=True)
    quarantine = all_records.where("malformed").select("file_name", "line_id", "line")
    write_tables(
        out_dir,
        table=deliveries.filter_accepted(joined).drop("status"),
        quarantine=quarantine,
    )
    return joined


def _write_and_quarantine(
    parsed: DataFrame, out_dir: str, columns: Sequence[str], lineage_cols: Sequence[str]
) -> DataFrame:
    parsed = materialize(parsed)
    write_tables(
        out_dir,
        table=deliveries.filter_accepted(parsed).select(*columns),
        quarantine=deliveries.filter_rejected(parsed).select(
            *lineage_cols, "status", "line"
        ),
    )
    return parsed.drop("line")
