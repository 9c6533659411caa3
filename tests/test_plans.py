"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from offercast.operators.hot_keys import HOT_KEY_ROWS_CONF, HotKeys
from offercast.operators.small_tables import is_small
from offercast.plans import features
from offercast.queries import all_queries
from offercast.queries.folder import SETTINGS, load_campaign
from tests.support import (
    assert_same_rows,
    configured,
    physical_plan,
    run_statement_as_arrow,
    stored_plans,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def training_plan(spark, data_dir) -> str:
    receipts = features.build_receipt_features(load_campaign(spark, data_dir))
    return physical_plan(features.build_training_table(receipts, SETTINGS))


def test_training_table_shuffles_each_input_once(spark, small_dir):
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        plan = training_plan(spark, small_dir)
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)#\d+, \d+\)", plan)
        == ["person"] * 3
    )
    assert plan.count("Exchange hashpartitioning") == 3


def test_windows_and_shuffle_joins_partition_hot_keys_by_slice(spark, messy_dir):
    with configured(spark, {**NO_AUTO_BROADCAST_CONF, HOT_KEY_ROWS_CONF: "200"}):
        plan = training_plan(spark, messy_dir)
    nodes = [
        line
        for line in plan.splitlines()
        if re.search(r"- (Window|SortMergeJoin) ", line)
    ]
    assert len(nodes) == 4 and all("_slice" in node for node in nodes)


def test_customer_spend_pushes_down_filter_and_prunes_columns(spark, small_dir):
    plan = physical_plan(all_queries()["customer_spend"](spark, small_dir), "formatted")
    assert "EqualTo(event,transaction)" in plan
    assert (
        "ReadSchema: struct<person:string,event:string,value:map<string,string>>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "scoring_features",
        "point_in_time_features",
        "offer_window_spend",
        "offer_spend_uplift",
        "transaction_attribution",
        "receipt_paths",
        "segment_conversion",
        "evaluation_by_offer",
    ],
)
def test_queries_avoid_python_udfs_nested_loop_joins_and_single_partitions(
    spark, small_dir, name
):
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        plan = physical_plan(all_queries()[name](spark, small_dir))
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize("name", ["split_by_time", "export_holdout"])
def test_time_split_does_not_read_transactions(spark, messy_dir, name):
    with configured(spark, {HOT_KEY_ROWS_CONF: "200"}), stored_plans() as plans:
        plans.append(physical_plan(all_queries()[name](spark, messy_dir), "formatted"))
    assert any("_slice" in plan for plan in plans)
    assert not any(
        "EqualTo(event,transaction)" in plan or "amount" in plan for plan in plans
    )


def test_hot_account_without_demographics_is_dropped_before_labelling(
    spark, sample_dir
):
    inputs = load_campaign(spark, sample_dir)
    with configured(spark, {HOT_KEY_ROWS_CONF: "1000"}):
        filtered_inputs = features.drop_hot_anonymous_accounts(inputs)
        training_df = features.build_training_table(
            features.build_receipt_features(filtered_inputs), SETTINGS
        )
    assert filtered_inputs.transcript.count() < 0.95 * inputs.transcript.count()
    assert "_slice" not in physical_plan(training_df)
    assert_same_rows(
        training_df, run_statement_as_arrow("training_features", sample_dir)
    )


def test_is_small_rejects_large_table_without_scanning_it(spark):
    unreadable_df = spark.range(10**7).selectExpr(
        "string(raise_error('read')) AS value"
    )
    assert not is_small(unreadable_df)
    assert is_small(spark.range(10**7).where("id % 1000000 = 0"))


def test_hot_key_threshold_below_minimum_raises(spark):
    with configured(spark, {HOT_KEY_ROWS_CONF: "2"}), pytest.raises(
        ValueError, match="at least 12"
    ):
        HotKeys.find(spark.range(100_000), ["id"], [])
