"""Test that SlicedFrame matches native windows and joins and spreads hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    spark_partition_id,
    when,
)

from offercast.operators.hot_keys import HOT_KEY_ROWS_CONF, HotKeys
from offercast.operators.sliced import SlicedFrame, number_rows
from offercast.operators.small_tables import broadcast_if_small, constant_table
from tests.support import assert_same_rows, configured, physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    records = [
        (
            rng.choice(["hot", "hot", None, f"cold{rng.randrange(60)}"]),
            rng.choice(["x", "x", "y", None, f"rare{rng.randrange(30)}"]),
            rng.choice([None, 5, 5, 5, rng.randrange(-9, 9)]),
            row_id,
            rng.choice([None, None, rng.randrange(100)]),
        )
        for row_id in range(600)
    ]
    return constant_table(
        spark, records, "key string, part string, time long, id long, value long"
    )


@pytest.mark.parametrize("hot_key_rows", ["1", "40", "100000"])
def test_sliced_windows_match_native_windows(spark, rows, hot_key_rows):
    window = Window.partitionBy("key", "part").orderBy("time", "id")
    value = col("value")
    expected = (
        rows.withColumn("next", lead(value).over(window))
        .withColumn("third", lead("id", 3).over(window))
        .where(col("id") % 5 > 0)
        .withColumn("total", coalesce(F.sum("next").over(window), lit(0)))
        .withColumn("latest", last(value, True).over(window))
    )
    with configured(spark, {HOT_KEY_ROWS_CONF: hot_key_rows}):
        sliced = SlicedFrame.of(rows, ["key"], ["time", "id"], within=["part"])
    actual = (
        sliced.lead(next=("value", 1), third=("id", 3))
        .where(col("id") % 5 > 0)
        .running_sum(total=col("next"))
        .carry_forward(latest=value)
    )
    assert bool(sliced.hot_keys) == (hot_key_rows != "100000")
    assert_same_rows(actual.rows, expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_sliced_lookup_matches_native_join(spark, rows, how):
    lookup_rows = [
        ("hot", "a"),
        ("cold1", "b"),
        (None, "matches nothing"),
        ("absent", "c"),
    ]
    lookup_df = constant_table(spark, lookup_rows, "key string, name string")
    joined_df = SlicedFrame.of(rows, ["key"], ["id"]).lookup(lookup_df, how).rows
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_number_rows_orders_strings_by_code_point(spark):
    words = [f"{letter}{n}" for letter in 'aBé\U0001f600\uffee"' for n in range(40)]
    numbered_df = number_rows(
        constant_table(spark, zip(words), "word string"), "place", ["word"]
    )
    assert dict(numbered_df.collect()) == {
        word: index for index, word in enumerate(sorted(words))
    }


def test_hot_key_with_identical_timestamps_is_spread_across_partitions(spark):
    is_duplicate = col("id") % 3 == 0
    events_df = spark.range(900_000).select(
        "id",
        when(is_duplicate, -1).otherwise(col("id") % 50_000).alias("key"),
        when(is_duplicate, 7).otherwise(col("id") % 700).alias("time"),
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        numbered_df = (
            SlicedFrame.of(events_df, ["key"], ["time", "id"]).row_number("step").rows
        )
        partition_stats = (
            numbered_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("step"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 90_000
    assert max(last_step for _, _, last_step in partition_stats) == 300_000


def test_uniformly_distributed_keys_are_not_hot(spark):
    uniform_df = spark.range(500_000).withColumn("key", col("id") % 1_000)
    assert not HotKeys.find(uniform_df, ["key"], ["id"])


@pytest.mark.usefixtures("as_if_large")
def test_broadcasts_only_tables_within_size_limit(spark):
    facts_df = spark.range(1_000)
    lookup_df = spark.range(100)
    assert "Broadcast" in physical_plan(
        facts_df.join(broadcast_if_small(lookup_df), "id")
    )
    assert "Broadcast" not in physical_plan(
        facts_df.join(broadcast_if_small(lookup_df, 500), "id")
    )
