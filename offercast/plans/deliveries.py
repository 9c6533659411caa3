"""Parse raw lines into typed rows with a validation ``status``.

Blank lines are skipped. Only accepted rows have field values, and only rejected rows retain the
raw ``line``. Validation is structural only: an invalid date passes if it is a well-formed number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from offercast.operators.small_tables import prefilter
from offercast.sources import schemas
from offercast.sources.csv_fields import parse_csv_lines
from offercast.sources.lines import parse_json_lines

OK, MALFORMED, NO_ID = "ok", "malformed", "no_id"


def parse_offers(lines: DataFrame) -> DataFrame:
    """Parse JSON offer catalogue records from rows of ``line_id`` and ``line``."""
    parsed = parse_json_lines(lines, schemas.PORTFOLIO)
    return _with_status(parsed, schemas.PORTFOLIO.names)


def parse_profiles(lines: DataFrame) -> DataFrame:
    """Parse JSON customer profiles from rows of ``line_id`` and ``line``."""
    return _with_status(
        parse_json_lines(lines, schemas.PROFILES), schemas.PROFILES.names
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse JSON events from ``seq``, ``file_name`` and ``line`` rows, deduplicated by ``seq``."""
    schema = schemas.without(schemas.TRANSCRIPT, "seq")
    return _with_status(
        parse_json_lines(lines.dropDuplicates(["seq"]), schema), schema.names
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse CSV scoring requests from rows of ``line_id``, ``file_name`` and ``line``."""
    fields = ["person", "offer_id"]
    return _with_status(parse_csv_lines(lines, fields), fields)


def filter_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("status") == OK)


def filter_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("status") != OK)


def get_profile_updates(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest record per ID by ``line_id``, if it is new or newer than the stored one."""
    prefilter_by_id = prefilter(incoming.select("id"))
    stored_versions = prefilter_by_id(stored).select(
        "id", col("line_id").alias("stored_line_id")
    )
    return (
        incoming.groupBy("id")
        .agg(
            max_by(struct(*schemas.PROFILES.names, "line_id"), "line_id").alias(
                "latest"
            )
        )
        .select("latest.*")
        .join(stored_versions, "id", "left")
        .where("stored_line_id IS NULL OR line_id > stored_line_id")
        .drop("stored_line_id")
    )


def _with_status(parsed: DataFrame, fields: Sequence[str]) -> DataFrame:
    status = when(col("malformed"), MALFORMED)
    if "id" in fields:
        status = status.when(col("id").isNull(), NO_ID)
    is_ok = col("status") == OK
    masked = {name: when(is_ok, col(name)) for name in fields} | {
        "line": when(~is_ok, col("line"))
    }
    return (
        parsed.withColumn("status", status.otherwise(OK))
        .withColumns(masked)
        .drop("malformed")
    )
