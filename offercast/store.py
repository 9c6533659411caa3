"""Tables maintained by batch ingestion and streaming jobs, under a single root directory."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from offercast.sources import schemas
from offercast.sources.schemas import DOUBLE, INT, LONG, TEXT, make_schema
from offercast.sources.tables import KeyedTable, LogTable

_SPEND_TOTALS_SCHEMA = make_schema(
    person=TEXT, trans_cnt=LONG, amount_cnt=LONG, amount_sum=DOUBLE
)


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    root: str

    @property
    def events(self) -> LogTable:
        """The event log, deduplicated by ``seq``."""
        return self._log("events", schemas.TRANSCRIPT, "seq")

    @property
    def offer_events(self) -> LogTable:
        """The decoded subset of ``events`` used for labels, sorted by customer, offer and time."""
        schema = make_schema(
            seq=LONG, person=TEXT, offer_id=TEXT, time=LONG, event=TEXT
        )
        return self._log(
            "offer_events", schema, "seq", ("person", "offer_id", "time", "seq")
        )

    @property
    def rejected_events(self) -> LogTable:
        return self._log("rejected_events", schemas.LOG_LINES, "seq")

    @property
    def profiles(self) -> KeyedTable:
        """Customer profiles. ``line_id`` identifies the record's source line, if any."""
        schema = StructType([*schemas.PROFILES, StructField("line_id", LONG)])
        return self._keyed("profiles", schema, "id")

    @property
    def rejected_profiles(self) -> LogTable:
        schema = make_schema(line_id=LONG, status=TEXT, line=TEXT)
        return self._log("rejected_profiles", schema, "line_id")

    @property
    def spend(self) -> KeyedTable:
        """Per-customer spend totals aggregated from ``events``."""
        return self._keyed("spend", _SPEND_TOTALS_SCHEMA, "person")

    @property
    def streamed_spend(self) -> KeyedTable:
        """Per-customer spend totals aggregated from a stream, which may bypass ``events``."""
        return self._keyed("streamed_spend", _SPEND_TOTALS_SCHEMA, "person")

    @property
    def labels(self) -> KeyedTable:
        """Received offers with their response labels."""
        schema = make_schema(
            seq=LONG, person=TEXT, offer_id=TEXT, time=LONG, responded=INT
        )
        return self._keyed("labels", schema, "seq")

    @property
    def funnel(self) -> KeyedTable:
        """Received, viewed and completed counts per day and offer."""
        count_fields = dict.fromkeys(["received", "viewed", "completed"], LONG)
        schema = make_schema(day=LONG, offer_id=TEXT, offer_type=TEXT, **count_fields)
        return self._keyed("funnel", schema, "day", "offer_id")

    @property
    def predictions(self) -> LogTable:
        """Scored requests, deduplicated by ``row_id``."""
        schema = make_schema(
            row_id=LONG, person=TEXT, offer_id=TEXT, route=TEXT, responded=INT
        )
        return self._log("predictions", schema, "row_id")

    @property
    def confusion(self) -> KeyedTable:
        """The confusion matrix of all predictions with a known outcome."""
        schema = make_schema(actual=INT, predicted=INT, cases=LONG)
        return self._keyed("confusion", schema, "actual", "predicted")

    def compact(self) -> None:
        """Compact the tables that accumulate files with every delivery or batch."""
        for table in (self.events, self.offer_events, self.predictions):
            table.compact()

    def _log(
        self, name: str, schema: StructType, position_col: str, sort_cols: tuple = ()
    ) -> LogTable:
        return LogTable(
            self.spark, f"{self.root}/{name}", schema, position_col, sort_cols
        )

    def _keyed(self, name: str, schema: StructType, *key_cols: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key_cols)
