"""Test that saved lookups reproduce the event log's features and that scoring prunes its reads."""

import re

import pyarrow.compute as pc
import pytest

from offercast.plans import labels, lookups, prepare
from offercast.plans.features import scoring_features
from offercast.plans.lookups import Lookups
from offercast.queries.folder import SETTINGS, load_campaign, table
from offercast.sources.sinks import write_tables
from tests.support import (
    STATIC_PLAN_CONF,
    assert_same_rows,
    configured,
    collect_plan_metrics,
    to_sorted_rows,
    run_statement_as_arrow,
)


def save_and_reload(lookup_tables: Lookups, output_dir) -> Lookups:
    lookup_tables.save(str(output_dir))
    return Lookups.load(lookup_tables.offers.sparkSession, str(output_dir))


@pytest.fixture(scope="module")
def saved(spark, sample_dir, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lookups, "ACCOUNTS_PER_BUCKET", 100)
        return save_and_reload(
            Lookups.of(load_campaign(spark, sample_dir)),
            tmp_path_factory.mktemp("lookups"),
        )


def test_features_from_saved_lookups_match_reference_sql(spark, sample_dir, saved):
    features_df = scoring_features(
        table(spark, sample_dir, "score_requests"), saved, SETTINGS
    )
    assert_same_rows(
        features_df, run_statement_as_arrow("scoring_features", sample_dir)
    )


def test_small_batch_prunes_buckets_and_shuffles_only_requested_accounts(
    spark, sample_dir, saved
):
    expected = run_statement_as_arrow("scoring_features", sample_dir).filter(
        pc.field("prev_resp") == 1
    )[:3]
    requests_df = table(spark, sample_dir, "score_requests")
    with configured(spark, STATIC_PLAN_CONF):
        batch_df = requests_df.where(
            requests_df.row_id.isin(expected["row_id"].to_pylist())
        )
        features_df = scoring_features(batch_df, saved, SETTINGS)
        plan_metrics = collect_plan_metrics(features_df)
    assert_same_rows(features_df, expected)

    (scan,) = [
        metrics
        for node, metrics in plan_metrics
        if re.match("FileScan.*answered", node)
    ]
    assert saved.buckets > 20 and scan["numFiles"] <= 3 and scan["numOutputRows"] < 400
    shuffle_counts = [
        metrics["shuffleRecordsWritten"]
        for node, metrics in plan_metrics
        if "Exchange h" in node
    ]
    assert len(shuffle_counts) == 2 and max(shuffle_counts) == 3
    assert sum(node.startswith("SortMergeJoin") for node, _ in plan_metrics) == 1


@pytest.mark.parametrize(
    "limit", [10**9, -1], ids=["broadcast", "too many to broadcast"]
)
def test_accounts_are_filtered_when_keys_exceed_list_limit(
    spark, saved, monkeypatch, limit
):
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", 1)
    monkeypatch.setattr(lookups, "LARGE_BROADCAST_BYTES", limit)
    requests_df = spark.createDataFrame(
        saved.accounts.select("person").limit(2).toArrow()
    )
    actual = to_sorted_rows(saved.narrowed_to(requests_df).accounts.select("person"))
    assert set(to_sorted_rows(requests_df)) <= set(actual) and len(actual) <= (
        2 if limit > 0 else 300
    )


def test_accounts_are_filtered_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, sample_dir, saved, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", 1)
    monkeypatch.setattr(lookups, "LARGE_BROADCAST_BYTES", 2_000)
    expected = run_statement_as_arrow("scoring_features", sample_dir).sort_by("row_id")[
        :200
    ]
    requests_df = table(spark, sample_dir, "score_requests")
    with configured(spark, STATIC_PLAN_CONF):
        batch_df = requests_df.where(
            requests_df.row_id.isin(expected["row_id"].to_pylist())
        )
        features_df = scoring_features(batch_df, saved, SETTINGS)
        plan_metrics = collect_plan_metrics(features_df)
    assert_same_rows(features_df, expected)

    (scan,) = [
        metrics
        for node, metrics in plan_metrics
        if re.match("FileScan.*answered", node)
    ]
    shuffle_counts = [
        metrics["shuffleRecordsWritten"]
        for node, metrics in plan_metrics
        if "Exchange h" in node
    ]
    assert scan["numOutputRows"] > 2_000 and max(shuffle_counts) < 250


def test_empty_requests_and_null_persons_read_no_buckets(spark, sample_dir, saved):
    null_person_df = table(spark, sample_dir, "score_requests").where("person IS NULL")
    assert saved.narrowed_to(null_person_df).accounts.count() == 0
    assert set(
        to_sorted_rows(scoring_features(null_person_df, saved, SETTINGS)[["route"]])
    ) == {("unscorable",)}
    assert scoring_features(null_person_df.limit(0), saved, SETTINGS).count() == 0


@pytest.mark.usefixtures("as_if_large")
def test_previous_responses_are_found_beyond_list_limit(
    spark, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_LISTED_ANSWERS", 1)
    reloaded = save_and_reload(Lookups.of(load_campaign(spark, messy_dir)), tmp_path)
    assert reloaded.accounts.selectExpr("max(size(answered))").first()[0] == 1
    features_df = scoring_features(
        table(spark, messy_dir, "score_requests"), reloaded, SETTINGS
    )
    assert_same_rows(features_df, run_statement_as_arrow("scoring_features", messy_dir))

    pairs = run_statement_as_arrow("distinct_responders", messy_dir).select(
        ["person", "offer_id"]
    )
    assert_same_rows(reloaded.responders, pairs)
    requests_df = reloaded.accounts.selectExpr(
        "*", "explode(array('a', 'b')) AS offer_id"
    )
    responders_df = (
        reloaded.with_prev_resp(requests_df)
        .where("prev_resp = 1")
        .select(*pairs.column_names)
    )
    assert_same_rows(responders_df, pairs.filter(pc.field("offer_id").isin(["a", "b"])))


def test_loads_lookups_saved_as_separate_tables(spark, small_dir, tmp_path):
    inputs = load_campaign(spark, small_dir)
    current = Lookups.of(inputs)
    write_tables(
        str(tmp_path),
        offers=current.offers,
        customers=prepare.prepare_customers(inputs.profiles, SETTINGS.as_of),
        spend=current.spend,
        responders=labels.responders(labels.label_receipts(inputs.transcript)),
    )
    loaded = Lookups.load(spark, str(tmp_path))
    assert_same_rows(loaded.packed().accounts, current.packed().accounts)
