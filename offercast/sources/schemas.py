"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def without(schema: StructType, name: str) -> StructType:
    return StructType([field for field in schema if field.name != name])


# The offer catalogue. ``duration`` is in days.
PORTFOLIO = make_schema(
    id=TEXT,
    offer_type=TEXT,
    difficulty=LONG,
    reward=LONG,
    duration=DOUBLE,
    channels=ArrayType(TEXT),
)

# Customer profiles. ``became_member_on`` is a date in yyyyMMdd format.
PROFILES = make_schema(
    id=TEXT, age=LONG, became_member_on=LONG, gender=TEXT, income=DOUBLE
)

# The event log. ``seq`` is the position in the log, ``time`` the hour of the campaign.
TRANSCRIPT = make_schema(
    seq=LONG, person=TEXT, event=TEXT, time=LONG, value=MapType(TEXT, TEXT)
)

REQUESTS = make_schema(row_id=LONG, person=TEXT, offer_id=TEXT)
PREDICTIONS = make_schema(row_id=LONG, person=TEXT, offer_id=TEXT, responded=INT)
OUTCOMES = make_schema(row_id=LONG, responded=INT)

# Maximum number of sends per offer in a campaign wave.
QUOTAS = make_schema(offer_id=TEXT, quota=LONG)

# Raw deliveries, landed as one row per line.
LINES = make_schema(line_id=LONG, line=TEXT)
FILE_LINES = make_schema(line_id=LONG, file_name=TEXT, line=TEXT)
LOG_LINES = make_schema(seq=LONG, file_name=TEXT, line=TEXT)
