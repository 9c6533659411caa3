"""Queries that ingest raw lines and merge them into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit

from offercast.functions import payload
from offercast.jobs import ingest, refresh
from offercast.plans import events, spend
from offercast.queries.folder import resolve_output_dir, table
from offercast.sources import schemas
from offercast.store import Store


def ingest_portfolio_jsonl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the offer catalogue from JSON Lines and return each line with its status."""
    lines = table(spark, data_dir, "portfolio_lines")
    parsed = ingest.ingest_portfolio(lines, resolve_output_dir(spark, out_dir))
    flattened = parsed.withColumn("channels", array_join("channels", ","))
    return flattened.select("line_id", "status", *schemas.PORTFOLIO.names)


def ingest_profiles_jsonl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest customer profiles from JSON Lines and return each line with its status."""
    parsed = ingest.ingest_profiles(
        table(spark, data_dir, "profile_lines"), resolve_output_dir(spark, out_dir)
    )
    return parsed.select("line_id", "status", *schemas.PROFILES.names)


def ingest_transcript_jsonl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a batch of events from JSON Lines and return the status of each sequence number."""
    lines = table(spark, data_dir, "transcript_lines")
    parsed = ingest.ingest_transcript(lines, resolve_output_dir(spark, out_dir))
    with_keys = parsed.withColumn("payload_keys", payload.format_keys(col("value")))
    return events.decode(with_keys).select(
        "seq", "status", "person", "event", "time", "payload_keys", "offer_id", "amount"
    )


def ingest_requests_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest scoring requests from CSV files and assign row IDs within each file."""
    parsed = ingest.ingest_requests(
        table(spark, data_dir, "request_lines"), resolve_output_dir(spark, out_dir)
    )
    return parsed.select(
        "file_name", "row_id", "line_id", "status", "person", "offer_id"
    )


def upsert_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert customer profiles into the stored table and return each one's change status."""
    store = Store(spark, resolve_output_dir(spark, out_dir))
    refresh.seed_profiles(store, table(spark, data_dir, "member_profiles"))
    refresh.merge_profiles(store, table(spark, data_dir, "profile_lines"))
    return store.profiles.changes_since(
        refresh.SEED_BATCH_ID, schemas.PROFILES.names
    ).drop("line_id")


def merge_transcript_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge an overlapping, at-least-once batch into the event log and return the full log."""
    store = _create_store_with_events(spark, data_dir, out_dir)
    refresh.merge_events(store, table(spark, data_dir, "transcript_lines"))
    existing_events = store.events.read(upto=refresh.SEED_BATCH_ID).withColumn(
        "origin", lit("stored")
    )
    new_events = store.events.read(after=refresh.SEED_BATCH_ID).withColumn(
        "origin", lit("delivered")
    )
    return events.decode(existing_events.union(new_events)).select(
        "seq", "origin", "person", "event", "time", "offer_id", "amount"
    )


def refresh_customer_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh spend and return it with each customer's new transaction count."""
    store = _create_store_with_events(spark, data_dir, out_dir)
    refresh.refresh_spend(store)
    refresh.merge_events(store, table(spark, data_dir, "transcript_lines"))
    refresh.refresh_spend(store)
    previous_counts = store.spend.read(refresh.SEED_BATCH_ID).select(
        "person", col("trans_cnt").alias("had")
    )
    return (
        spend.with_avg_spent(store.spend.read())
        .join(previous_counts, "person", "left")
        .withColumn("new_transactions", col("trans_cnt") - coalesce("had", lit(0)))
        .drop("had")
    )


def refresh_receipt_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh stored labels from new and late-arriving events and report which ones changed."""
    store = _create_store_with_events(spark, data_dir, out_dir)
    refresh.refresh_labels(store)
    refresh.merge_events(store, table(spark, data_dir, "transcript_lines"))
    refresh.refresh_labels(store)
    return store.labels.changes_since(refresh.SEED_BATCH_ID, ["responded"])


def _create_store_with_events(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Store:
    store = Store(spark, resolve_output_dir(spark, out_dir))
    refresh.seed_events(store, table(spark, data_dir, "transcript"))
    return store
