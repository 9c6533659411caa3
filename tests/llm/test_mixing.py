"""Tests for per-source targets against a reference implementation, and for weighted sampling."""

import math
import unicodedata
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import get, isnull, lit, xxhash64

from offercast.llm import mixing, queries
from offercast.operators.small_tables import constant_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, physical_plan, to_sorted_rows

SOURCES = ["hot", "hot", "hot", "Zeta", "", None, "é", "😀", "ｚ", "hot", "a"]
ROWS = [
    *((n, generate_text(5 + n % 40, n), SOURCES[n % 11]) for n in range(400)),
    *((500 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
    (600, None, "wordless"),
    (None, "without an id", "a"),
    *[(601, "the same row", None)] * 3,
    (602, generate_text(20_000, 0), "long"),
]


def documents(spark, rows=ROWS):
    df = constant_table(spark, rows, "doc_id long, text string, source string")
    return with_conflicting_columns(
        df, "size target taken copies quality block fingerprint times rows"
    )


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name for name, weight in weights.items() if weight * scale > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: weight * scale for name, weight in weights.items()}
        targets |= {name: 2 * sizes[name] for name in capped_sources}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_sources
        }


def assert_meets_targets(plan, rows):
    plan, sizes = plan.collect(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    assert Counter(row[:2] for row in plan) == Counter(
        (n, len(split_words(t))) for n, t, _ in rows
    )
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row[2:4] == pytest.approx((sizes[source], target)) for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target // max(sizes[source], 1)
        assert all(
            row.taken in (epochs * row.size, min(epochs + 1, 2) * row.size)
            for row in source_rows
        )


@pytest.mark.usefixtures("nothing_is_small")
def test_meets_targets_with_edge_case_sources_and_rows(spark):
    assert_meets_targets(queries.plan_word_mix(documents(spark)), ROWS)


def test_query_meets_targets_without_python_udfs(spark, sample_dir):
    plan = queries.mix_sources(spark, sample_dir)
    df = queries.table(spark, sample_dir, "documents")
    assert_meets_targets(plan, df.select("doc_id", "text", "source").collect())
    assert "Python" not in physical_plan(plan)


def test_sampled_documents_match_sort_and_prefix_sum_reference(spark):
    df = documents(spark)
    fingerprint = xxhash64(isnull("source"), "source", "text")
    by_source, expected = defaultdict(list), Counter()
    for doc_id, text, source, row_hash in df.select(
        "doc_id", "text", "source", xxhash64(lit(0), "doc_id", fingerprint)
    ).collect():
        plain_chars = [
            c for c in text or "" if c == " " or unicodedata.category(c) in ("Ll", "Lo")
        ]
        quality = (
            len("".join(plain_chars).encode()) / len(text.encode())
            if plain_chars
            else 1e-12
        )
        sort_key = -math.log(((row_hash % 2**64 >> 12) + 0.5) / 2**52) / quality
        by_source[source].append((sort_key, doc_id, len(split_words(text))))

    sizes = {
        source: sum(size for *_, size in candidates)
        for source, candidates in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        epochs, remaining = divmod(target, max(sizes[source], 1))
        for _, doc_id, size in sorted(by_source[source]):
            expected[doc_id, size * (epochs + (size / 2 <= remaining))] += 1
            remaining -= size
    assert (
        Counter(to_sorted_rows(queries.plan_word_mix(df).select("doc_id", "taken")))
        == expected
    )


def test_plan_is_independent_of_row_order_and_partitioning(spark):
    repartitioned_df = documents(spark, ROWS[::-1]).repartition(7)
    assert_same_rows(
        queries.plan_word_mix(repartitioned_df), queries.plan_word_mix(documents(spark))
    )


def test_mix_contains_planned_copies_of_each_document(spark):
    df = documents(spark)
    plan = queries.plan_word_mix(df)
    mixed_df = mixing.apply_mix(df, plan)
    planned_counts = (
        plan.groupBy("doc_id").agg(F.sum("copies").alias("count")).where("count > 0")
    )
    assert to_sorted_rows(mixed_df.groupBy("doc_id").count()) == to_sorted_rows(
        planned_counts
    )
    assert set(to_sorted_rows(mixed_df)) <= set(to_sorted_rows(df))


def test_documents_are_sampled_in_proportion_to_quality(spark):
    df = spark.range(40_000).selectExpr("id AS doc_id", "'' AS text", "'web' AS source")
    quality = get(lit([1.0, 4.0, 0.0, float("nan")]), df.doc_id % 4)
    config = mixing.MixConfig(mixing.named_weights({"web": 1}), volume=0.04)
    sampled_rows = (
        mixing.plan_mix(df, config, lit(1), quality).where("taken > 0").collect()
    )
    by_quality = Counter(row.doc_id % 4 for row in sampled_rows)
    assert len(sampled_rows) == 1_600 and set(by_quality) == {0, 1}
    assert by_quality[1] / by_quality[0] == pytest.approx(3.8, abs=0.6)


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, [])
    assert mixing.apply_mix(empty_df, queries.plan_word_mix(empty_df)).count() == 0
