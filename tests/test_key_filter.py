"""Tests that the Bloom filter has no false negatives, fits its size limit and reduces shuffling."""

import pytest
from pyspark.sql.functions import col, count, count_if

from offercast.operators import small_tables
from offercast.operators.key_filter import build_bloom_filter
from tests.support import (
    STATIC_PLAN_CONF,
    configured,
    collect_plan_metrics,
    to_sorted_rows,
)

ROWS, KEYS = 100_000, 10_000


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(ROWS).selectExpr(
        "id", "md5(string(id div 2)) AS person", "id % 2 AS side"
    )


@pytest.fixture(scope="module")
def keys(table):
    return table.where("id % 10 = 0").select("person", "side")


@pytest.mark.parametrize(
    ("max_bytes", "share"), [(2**20, 0.02), (8_000, 0.35)], ids=["roomy", "crowded"]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, table, keys, max_bytes, share
):
    with configured(spark, STATIC_PLAN_CONF):
        filtered_df = build_bloom_filter(keys, KEYS, max_bytes)(table)
        plan_metrics = collect_plan_metrics(filtered_df)
    num_matches, num_rows = filtered_df.agg(
        count_if(col("id") % 10 == 0), count("*")
    ).first()
    assert filtered_df.columns == table.columns
    assert num_matches == KEYS and num_rows - KEYS < share * (ROWS - KEYS)

    (broadcast,) = [metrics for node, metrics in plan_metrics if "Exchange" in node]
    assert 96 * broadcast["numOutputRows"] <= min(max_bytes, 2.1 * KEYS)


def test_filter_is_noop_when_saturated_or_key_types_differ(table, keys):
    assert build_bloom_filter(keys, KEYS, 1_000)(table) is table
    cast_df = table.withColumn("side", col("side").cast("int"))
    assert build_bloom_filter(keys, KEYS, 2**20)(cast_df) is cast_df


def test_null_and_duplicate_keys_preserve_rows_and_empty_key_set_matches_nothing(spark):
    df = small_tables.constant_table(
        spark, [(None,), ("",), ("a",), ("a",)], "person string"
    )
    assert to_sorted_rows(build_bloom_filter(df, 3, 2**20)(df)) == to_sorted_rows(df)
    assert build_bloom_filter(df.limit(0), 0, 2**20)(df).count() == 0


def test_prefilter_with_large_key_set_shuffles_few_unmatched_rows(
    spark, table, keys, monkeypatch
):
    monkeypatch.setattr(small_tables, "LARGE_BROADCAST_BYTES", 50_000)
    with configured(spark, STATIC_PLAN_CONF):
        filtered_df = small_tables.prefilter(keys)(table)
        plan_metrics = collect_plan_metrics(filtered_df)
    assert to_sorted_rows(filtered_df) == to_sorted_rows(table.where("id % 10 = 0"))
    shuffled = [
        metrics["shuffleRecordsWritten"]
        for node, metrics in plan_metrics
        if "Exchange h" in node
    ]
    assert len(shuffled) == 2 and max(shuffled) < KEYS + 0.02 * ROWS
