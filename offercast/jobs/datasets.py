"""Write training and test datasets, each to a subdirectory of ``out_dir``.

Jobs that label the event log also write ``set_aside``: offer events that cannot be sequenced
because their person, time or offer is missing.
"""

from pyspark.sql import DataFrame

from offercast.campaign import Campaign
from offercast.operators.concurrency import run_concurrently
from offercast.operators.scratch import materialize
from offercast.plans import events, features, holdout, labels, prepare
from offercast.plans.labels import LABELLED_RECEIPT_COLUMNS
from offercast.settings import Settings
from offercast.sources import schemas
from offercast.sources.sinks import write_csv, write_tables

HOLDOUT_PAIRS = "holdout_pairs"
HOLDOUT_LABELS = "holdout_labels"


def write_customers(profiles: DataFrame, out_dir: str, settings: Settings) -> DataFrame:
    """Write the prepared ``customers``, and list those with ``invalid_member_dates``."""
    return write_tables(
        out_dir,
        customers=prepare.prepare_customers(profiles, settings.as_of),
        invalid_member_dates=prepare.invalid_member_dates(profiles),
    )["customers"]


def write_labels(transcript: DataFrame, out_dir: str) -> DataFrame:
    """Write the labelled ``receipts`` table."""
    return write_tables(
        out_dir,
        receipts=labels.label_receipts(transcript),
        set_aside=events.incomplete_offer_events(transcript),
    )["receipts"]


def write_training_table(campaign: Campaign, out_dir: str) -> DataFrame:
    """Write ``training`` and its upstream ``offers``, ``customers`` and ``receipts`` tables."""
    receipts = features.materialize_receipt_features(campaign)
    return write_tables(
        out_dir,
        training=features.build_training_table(receipts, campaign.settings),
        offers=prepare.prepare_offers(campaign.portfolio),
        customers=prepare.prepare_customers(campaign.profiles, campaign.settings.as_of),
        receipts=receipts.select(
            *LABELLED_RECEIPT_COLUMNS, *features.SPEND_FEATURES, "prev_resp"
        ),
        set_aside=events.incomplete_offer_events(campaign.transcript),
    )["training"]


def write_analysis_datasets(campaign: Campaign, out_dir: str) -> DataFrame:
    """Write one modelling table per cohort, and export the holdout wave excluded from them."""
    receipts = features.materialize_receipt_features(campaign)
    cohorts = features.build_cohort_table(receipts, campaign.settings)
    tables = {
        name: features.select_cohort(cohorts, name) for name in features.COHORT_FEATURES
    }
    incomplete_events = events.incomplete_offer_events(campaign.transcript)
    run_concurrently(
        campaign.spark,
        lambda: write_tables(out_dir, **tables, set_aside=incomplete_events),
        lambda: _write_holdout(receipts, out_dir, campaign.settings),
    )
    return cohorts


def export_holdout(campaign: Campaign, out_dir: str) -> DataFrame:
    """Export the holdout wave as two CSV outputs keyed by ``row_id``: pairs and true labels."""
    return _write_holdout(holdout.listed_receipts(campaign), out_dir, campaign.settings)


def _write_holdout(receipts: DataFrame, out_dir: str, settings: Settings) -> DataFrame:
    cases = materialize(holdout.holdout_cases(receipts, settings))
    run_concurrently(
        receipts.sparkSession,
        lambda: write_csv(
            cases.select(*schemas.REQUESTS.names), f"{out_dir}/{HOLDOUT_PAIRS}"
        ),
        lambda: write_csv(
            cases.select(*schemas.OUTCOMES.names), f"{out_dir}/{HOLDOUT_LABELS}"
        ),
    )
    return cases
