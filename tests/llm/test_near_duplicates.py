"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from offercast.llm import queries, verification
from offercast.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from offercast.llm.sketches import EMPTY_BIN, ShingleSets
from offercast.operators.scratch import materialize
from offercast.operators.small_tables import constant_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


def make_shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_connected_components(sets: dict[int, set]) -> dict[int, int]:
    roots = {node: node for node in sets}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= 75 * (len(sets[a]) + len(sets[b]) - overlap):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_near_duplicates(rows) -> list[tuple]:
    sets = {doc_id: make_shingles(text) for doc_id, text in rows}
    return [
        (n, len(sets[n]), root, n == root)
        for n, root in sorted(find_connected_components(sets).items())
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for index in Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_sketches_are_dense_and_estimate_jaccard_similarity():
    words = [f"w{n}" for n in range(1_000)]
    texts = ["one", " ".join(words[:704]), " ".join(words[100:804]), ""]
    short, first, second, empty = ShingleSets.of(pa.array(texts), 5).sketches(1_024)
    assert EMPTY_BIN not in [*short, *first, *second] and set(empty) == {EMPTY_BIN}
    assert (first == second).mean() == pytest.approx(0.75, abs=0.04)


def test_intersection_sizes_match_python_sets(monkeypatch):
    monkeypatch.setattr(verification, "COLUMNS_AT_ONCE", 7)
    sets = [Random(n).sample(range(-60, 60), n + 1) for n in range(30)]
    sizes = verification.intersection_sizes(pa.array(sets))
    assert all(
        sizes[a, b] == len({*sets[a]} & {*sets[b]})
        for a, b in combinations(range(30), 2)
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        queries.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert to_sorted_rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == brute_force_near_duplicates(rows)


@pytest.mark.usefixtures("nothing_is_small")
def test_handles_thresholds_transitive_matches_exact_duplicates_and_edge_cases(spark):
    words = [f"w{n}" for n in range(200)]
    long_text = generate_text(100_000, 0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "a b c d", "A  B\nC D", "a b c d e", "Été", "été"),
        *(" ".join(f"x{n}" for n in range(size)) for size in (7, 8, 10)),
        *(" ".join(words[start : start + 100]) for start in (36, 0, 24, 48, 12, 90)),
        *[generate_text(30, 1)] * 40,
        *(
            long_text,
            apply_random_edits(long_text, 1_000, 0),
            apply_random_edits(long_text, 6_000, 1),
        ),
    ]
    documents = with_conflicting_columns(
        make_corpus(spark, texts), "kept component_id node root fingerprint sketch"
    )
    assert to_sorted_rows(
        find_duplicate_groups(documents)
    ) == brute_force_near_duplicates(enumerate(texts))


def test_handles_large_groups_near_threshold_and_shared_passage(spark, monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_SETS", 8)
    original = generate_text(90, 0)
    passage = generate_text(70, 1)
    texts = [apply_random_edits(original, 1 + n % 3, n) for n in range(120)]
    texts += [f"{passage} {generate_text(8 + n % 40, n)}" for n in range(120, 240)]
    assert to_sorted_rows(
        find_duplicate_groups(make_corpus(spark, texts))
    ) == brute_force_near_duplicates(enumerate(texts))


def test_template_variants_avoid_pairwise_block_comparison(spark, monkeypatch):
    tile_inputs = []
    link_tiles = verification._link_tiles
    monkeypatch.setattr(verification, "BLOCK_SETS", 64)
    monkeypatch.setattr(
        verification,
        "_link_tiles",
        lambda *args: tile_inputs.append(args[0]) or link_tiles(*args),
    )
    texts = [
        apply_random_edits(generate_text(90, 0), 1 + n % 4, n) for n in range(1_000)
    ]
    assert to_sorted_rows(
        find_duplicate_groups(make_corpus(spark, texts))
    ) == brute_force_near_duplicates(enumerate(texts))
    assert sum(df.count() for df in tile_inputs[1:]) < 2 * len(texts)


def test_overlapping_buckets_are_merged_only_when_it_reduces_comparisons(
    spark, monkeypatch
):
    monkeypatch.setattr(verification, "BLOCK_SETS", 10)
    buckets = {
        0: range(100),
        1: range(1, 110),
        200: range(200, 300),
        299: range(299, 400),
    }
    rows = [
        (bucket, node, 50, node) for bucket, nodes in buckets.items() for node in nodes
    ]
    members = constant_table(
        spark, rows, "cell long, node long, n_shingles long, root long"
    )
    merged = verification._merge_overlapping_buckets(members, materialize).groupBy(
        "cell"
    )
    bucket_stats = merged.agg(F.min("node"), count("*")).drop("cell")
    assert to_sorted_rows(bucket_stats) == [(0, 110), (200, 100), (299, 101)]


def test_finds_edges_across_blocks_of_same_bucket(spark, monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_SETS", 5)
    starts = np.random.default_rng(0).permutation(
        [*range(0, 60, 2), *range(100, 400, 9), 110, 399]
    )
    sets = {
        node: set(range(start, start + 28))
        for node, start in enumerate(starts.tolist())
    }
    node_shingles = [(node, sorted(shingles)) for node, shingles in sets.items()]
    node_shingles = constant_table(
        spark, node_shingles, "node long, shingles array<long>"
    )
    members = node_shingles.selectExpr("0L AS cell", "node", "28L AS n_shingles")
    expected = [
        (node, root)
        for node, root in find_connected_components(sets).items()
        if node != root
    ]
    assert (
        to_sorted_rows(
            verification.find_verified_components(members, node_shingles, 75)
        )
        == expected
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    first, second, third = (generate_text(100, seed) for seed in range(3))
    rows = [
        (1, first),
        (1, first),
        (2, apply_random_edits(first, 1, 0)),
        (None, first),
        (1, second),
    ]
    doc_ids, texts = zip(*rows, (None, third), (7, None), (8, None), strict=True)
    documents = with_conflicting_columns(make_corpus(spark, texts, doc_ids), "times")
    expected = [(None, third), *sorted([(1, first), (1, second)]), (7, None), (8, None)]
    assert to_sorted_rows(drop_near_duplicates(documents)) == [
        (*row, "extra") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(make_corpus(spark, [])).count() == 0
