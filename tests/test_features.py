"""Tests for labels and features, using a campaign small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest

from offercast import Campaign, Settings
from offercast.jobs import datasets, inspection
from offercast.operators.small_tables import constant_table
from offercast.plans import events, features, labels, prepare
from offercast.plans.lookups import Lookups
from offercast.sources import schemas
from offercast.sources.readers import read_input
from tests.support import to_sorted_rows

EVENT_TYPES = {"R": events.RECEIVED, "V": events.VIEWED, "C": events.COMPLETED}
OFFER_KEYS = {"R": "offer id", "V": "offer id", "C": "offer_id"}

# Events per (customer, offer) in log order. Each token is an event type code followed by the hour.
SEQUENCES = {
    ("p1", "A"): "R0 V6 C12 R168 R336 V336 C336 R504 R576 V582 C588",
    ("p2", "A"): "R0 C6 V12",
    ("p2", "B"): "R0 V400 C410",
    ("p3", "A"): "R0 R168 V170 C180",
    ("p3", "B"): "R168",
    ("p4", "A"): "V6 C12",
    ("p4", "C"): "R0 V6",
}
OTHER_EVENTS = [
    ("p1", events.TRANSACTION, 12, {"amount": "10.0"}),
    ("p1", events.TRANSACTION, 336, {"amount": "20"}),
    ("p1", events.TRANSACTION, 588, {"amount": "6e1"}),
    ("p2", events.TRANSACTION, 6, {"amount": "5.0"}),
    ("p2", events.TRANSACTION, 410, {}),
    (None, events.RECEIVED, 0, {"offer id": "A"}),
    ("p1", events.VIEWED, None, {}),
]


@pytest.fixture(scope="module")
def campaign(spark):
    portfolio = [
        ("A", "bogo", 5, 5, 7.0, ["email", "mobile", "social"]),
        ("B", "discount", 10, 2, 5.0, ["web", "email"]),
        ("C", "informational", 0, 0, 3.0, ["email", "mobile"]),
    ]
    profiles = [
        ("p1", 35, 20181231, "F", 60_000.0),
        ("p2", 50, 20160229, "M", 80_000.0),
        ("p3", 118, 20180101, None, None),
        ("p4", 28, 20170701, "O", 40_000.0),
        ("p5", 40, 20170229, "F", 40_000.0),
    ]
    offer_events = [
        (person, EVENT_TYPES[token[0]], int(token[1:]), {OFFER_KEYS[token[0]]: offer})
        for (person, offer), sequence in SEQUENCES.items()
        for token in sequence.split()
    ]
    transcript = [
        (seq, *event) for seq, event in enumerate(offer_events + OTHER_EVENTS)
    ]
    return Campaign(
        constant_table(spark, portfolio, schemas.PORTFOLIO),
        constant_table(spark, profiles, schemas.PROFILES),
        constant_table(spark, transcript[::-1], schemas.TRANSCRIPT),
        Settings(as_of=date(2019, 1, 1)),
    )


def collect_by_person_offer(receipts, column):
    values = {}
    for row in receipts.orderBy("seq").collect():
        values.setdefault((row.person, row.offer_id), []).append(row[column])
    return values


def test_response_requires_view_then_completion_directly_after_receipt(campaign):
    assert collect_by_person_offer(
        labels.label_receipts(campaign.transcript), "responded"
    ) == {
        ("p1", "A"): [1, 0, 1, 0, 1],
        ("p2", "A"): [0],
        ("p2", "B"): [1],
        ("p3", "A"): [0, 1],
        ("p3", "B"): [0],
        ("p4", "C"): [0],
    }


def test_completion_after_expiry_is_not_labelled_in_time(campaign):
    labelled = labels.label_within_duration(campaign.transcript, campaign.portfolio)
    assert collect_by_person_offer(labelled, "responded_in_time")["p2", "B"] == [0]


def test_masking_a_wave_attributes_its_response_to_previous_receipt(campaign):
    effect = labels.mask_effect(campaign.transcript, 576)
    assert collect_by_person_offer(effect, "responded_masked") == {
        ("p1", "A"): [1, 0, 1, 1]
    }


@pytest.mark.parametrize(
    ("options", "column", "expected"),
    [
        ({}, "prev_resp", [0, 0, 1, 1, 1]),
        ({"strict_history": True}, "prev_resp", [0, 1, 1, 1, 1]),
        ({}, "avg_spent", [30.0] * 5),
        ({"spend_before": 576}, "avg_spent", [15.0] * 5),
    ],
)
def test_history_features_respect_settings(campaign, options, column, expected):
    updated = replace(campaign, settings=replace(campaign.settings, **options))
    assert (
        collect_by_person_offer(features.build_receipt_features(updated), column)[
            "p1", "A"
        ]
        == expected
    )


def test_point_in_time_spend_excludes_receipt_hour(campaign):
    history = features.point_in_time_history(campaign.transcript)
    assert collect_by_person_offer(history, "avg_spent")["p1", "A"] == [
        0.0,
        10.0,
        10.0,
        15.0,
        15.0,
    ]


def test_every_request_gets_features_and_a_route(spark, campaign):
    pairs = ["p3 A", "p1 A", "p2 A", "p1 A", "p4 B", "p9 A", "p1 C", "p5 A"]
    rows = [(index, *pair.split()) for index, pair in enumerate(pairs)]
    requests = constant_table(spark, rows, schemas.REQUESTS)
    routed = features.scoring_features(
        requests, Lookups.of(campaign), campaign.settings
    )
    actual = routed.select(
        "row_id", "route", "trans_cnt", "avg_spent", "prev_resp", "gender_m"
    )
    assert to_sorted_rows(actual) == [
        (0, "fallback", 0, 0.0, 1, 0),
        (1, "model", 3, 30.0, 1, 0),
        (2, "model", 2, 5.0, 0, 1),
        (3, "model", 3, 30.0, 1, 0),
        (4, "model", 0, 0.0, 0, 0),
        (5, "unscorable", 0, 0.0, 0, 0),
        (6, "unscorable", 3, 30.0, 0, 0),
        (7, "unscorable", 0, 0.0, 0, 0),
    ]


def test_customers_with_invalid_member_dates_are_retained_and_reported(
    spark, campaign, tmp_path
):
    customers = datasets.write_customers(
        campaign.profiles, str(tmp_path), campaign.settings
    )
    days = dict(customers.select("person", "days_registered").collect())
    assert days == {"p1": 1, "p2": 1037, "p3": 365, "p4": 549, "p5": None}
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/invalid_member_dates")) == [
        ("p5", 20170229)
    ]


def test_training_table_job_writes_all_outputs(spark, campaign, tmp_path):
    datasets.write_training_table(campaign, str(tmp_path))
    counts = {
        path.name: spark.read.parquet(str(path)).count() for path in tmp_path.iterdir()
    }
    assert counts == {
        "training": 7,
        "offers": 2,
        "customers": 5,
        "receipts": 11,
        "set_aside": 2,
    }
    rejected = spark.read.parquet(f"{tmp_path}/set_aside")
    assert to_sorted_rows(rejected.select("lacks")) == [
        ("person",),
        ("time, offer_id",),
    ]


def test_analysis_datasets_split_by_cohort_and_time(spark, campaign, tmp_path):
    for _ in range(2):
        datasets.write_analysis_datasets(campaign, str(tmp_path))
    demographics = spark.read.parquet(f"{tmp_path}/{prepare.DEMOGRAPHICS}")
    no_demographics = spark.read.parquet(f"{tmp_path}/{prepare.NO_DEMOGRAPHICS}")
    assert (demographics.count(), no_demographics.count()) == (6, 3)
    assert set(demographics.columns) - set(no_demographics.columns) == {
        "age",
        "income",
        "gender_m",
    }

    pairs = read_input(spark, f"{tmp_path}/{datasets.HOLDOUT_PAIRS}", schemas.REQUESTS)
    outcomes = read_input(
        spark, f"{tmp_path}/{datasets.HOLDOUT_LABELS}", schemas.OUTCOMES
    )
    assert (to_sorted_rows(pairs), to_sorted_rows(outcomes)) == (
        [(0, "p1", "A")],
        [(0, 1)],
    )


def test_validation_reports_each_invalid_record(spark, campaign, tmp_path):
    inspection.validate_inputs(campaign, str(tmp_path))
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/violations")) == [
        ("bad_member_date", "member_profiles", "p5"),
        ("no_amount", "transcript", "30"),
        ("no_offer_id", "transcript", "32"),
        ("null_field", "transcript", "31"),
        ("null_field", "transcript", "32"),
    ]
