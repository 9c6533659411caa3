"""Apply incoming batches to the store incrementally.

The event log is the source of truth. The spend and label tables are derived from it, and each uses
the last log version it processed as its own version. A refresh processes all events added since
that version, so it is idempotent, can be skipped for some batches, and is safe to interrupt. The
first refresh of an empty table performs a full build.

Any number of jobs may append events concurrently. If two jobs update the same derived table or the
customer profiles concurrently, one may raise ConflictError; it makes no changes and can be retried.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offercast.operators.concurrency import run_concurrently
from offercast.operators.scratch import materialize
from offercast.plans import deliveries, events, labels, spend
from offercast.store import Store

# The table version that holds the seed data, if the store was seeded before any other batch.
SEED_BATCH_ID = 1


def seed_events(store: Store, transcript: DataFrame) -> None:
    """Backfill an event log, before or after other batches. Existing positions are skipped."""
    store.events.append_new(transcript)


def merge_events(store: Store, lines: DataFrame) -> None:
    """Append a JSON Lines batch to the event log, skipping positions that already exist."""
    parsed = materialize(deliveries.parse_events(lines))
    run_concurrently(
        store.spark,
        lambda: store.events.append_new(deliveries.filter_accepted(parsed)),
        lambda: store.rejected_events.append_new(deliveries.filter_rejected(parsed)),
    )


def refresh_spend(store: Store) -> None:
    """Update customer spend totals with purchases logged since the last refresh."""
    last_processed = store.spend.version
    latest = store.events.version
    if latest > last_processed:
        delta = spend.spend_totals(store.events.read(after=last_processed, upto=latest))
        store.spend.upsert(
            (
                spend.merge_totals(store.spend.read(last_processed), delta)
                if last_processed
                else delta
            ),
            latest,
        )


def refresh_labels(store: Store) -> None:
    """Label new receipts, and relabel those that immediately precede a new event.

    Late-arriving events are ordered by event time, so they can flip a stored label either way. Each
    event is decoded only once; historical events are read from ``store.offer_events``.
    """
    last_processed = store.labels.version
    latest = store.events.version
    if latest <= last_processed:
        return
    decoded = store.offer_events
    for version in range(decoded.version + 1, latest + 1):
        decoded.append(
            events.offer_events(store.events.read(version - 1, version)), version
        )
    history = decoded.read(upto=last_processed) if last_processed else None
    store.labels.upsert(
        labels.label_incrementally(decoded.read(last_processed, latest), history),
        latest,
    )


def refresh_all(store: Store) -> None:
    """Refresh all tables derived from the event log."""
    run_concurrently(
        store.spark, lambda: refresh_spend(store), lambda: refresh_labels(store)
    )


def seed_profiles(store: Store, profiles: DataFrame) -> None:
    """Backfill customer profiles, before or after other batches. Existing ids are skipped."""
    version = store.profiles.version
    if version:
        profiles = profiles.join(store.profiles.read(version), "id", "left_anti")
    store.profiles.upsert(profiles.withColumn("line_id", lit(None)), version + 1)


def merge_profiles(store: Store, lines: DataFrame) -> None:
    """Upsert a batch of full customer records, keeping the highest ``line_id`` for each id.

    This also applies across batches, so replaying a batch cannot overwrite a newer record.
    """
    parsed = materialize(deliveries.parse_profiles(lines))
    version = store.profiles.version
    updates = deliveries.get_profile_updates(
        deliveries.filter_accepted(parsed), store.profiles.read(version)
    )
    run_concurrently(
        store.spark,
        lambda: store.profiles.upsert(updates, version + 1),
        lambda: store.rejected_profiles.append_new(deliveries.filter_rejected(parsed)),
    )
