"""Event types, and filters that select the event log rows each analysis can use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from offercast.functions import payload
from offercast.functions.columns import all_not_null
from offercast.operators.sliced import SlicedFrame

RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
TRANSACTION = "transaction"
FUNNEL = (RECEIVED, VIEWED, COMPLETED)

# Time has hourly granularity, so the log sequence number breaks ties within an hour.
EVENT_ORDER = ("time", "seq")

_REQUIRED_COLUMNS = ("person", "time", "offer_id")


def is_event(kind: str) -> Column:
    return col("event") == kind


def is_offer_event() -> Column:
    """Match non-transaction events. Null and unknown types match, as they interrupt a response."""
    return ~col("event").eqNullSafe(TRANSACTION)


def decode(transcript: DataFrame) -> DataFrame:
    """Replace the event payload with the extracted ``offer_id`` and ``amount`` columns."""
    value = col("value")
    decoded = {
        "offer_id": payload.offer_id(value),
        "amount": payload.extract_amount(value),
    }
    return transcript.withColumns(decoded).drop("value")


def transactions(transcript: DataFrame) -> DataFrame:
    """Return all transactions, with a null ``amount`` where it is unknown."""
    return decode(transcript.where(is_event(TRANSACTION))).select(
        "seq", "person", "time", "amount"
    )


def offer_events(transcript: DataFrame) -> DataFrame:
    """Return offer events with non-null ``person``, ``time`` and ``offer_id``."""
    events = decode(transcript.where(is_offer_event())).where(
        all_not_null(_REQUIRED_COLUMNS)
    )
    return events.select("seq", "person", "offer_id", "time", "event")


def incomplete_offer_events(transcript: DataFrame) -> DataFrame:
    """Return offer events dropped by ``offer_events``, listing the missing fields in ``lacks``."""
    missing_fields = [when(col(name).isNull(), name) for name in _REQUIRED_COLUMNS]
    return (
        transcript.where(is_offer_event())
        .withColumn("offer_id", payload.offer_id(col("value")))
        .where(~all_not_null(_REQUIRED_COLUMNS))
        .select(*transcript.columns, concat_ws(", ", *missing_fields).alias("lacks"))
    )


def as_sequences(
    events: DataFrame, measured_on: DataFrame | None = None
) -> SlicedFrame:
    """Group ``offer_events`` rows into one ordered sequence per customer and offer.

    Rows are partitioned by customer only, so joins to per-customer tables avoid a second
    shuffle.
    """
    return SlicedFrame.of(events, ["person"], EVENT_ORDER, ["offer_id"], measured_on)


def offer_sequences(transcript: DataFrame) -> SlicedFrame:
    """Build offer sequences for the full log, detecting hot keys without reading the payload."""
    return as_sequences(offer_events(transcript), measured_on=transcript)


def is_receipt_at(hour: int) -> Column:
    return col("event").eqNullSafe(RECEIVED) & col("time").eqNullSafe(hour)
