"""Tests for the source divergence audit against Python and SQL reference implementations."""

import re
import tracemalloc
from collections import Counter, defaultdict
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from offercast.llm import divergence, queries, stripes
from offercast.llm.divergence import AuditConfig, audit_sources
from offercast.operators.small_tables import constant_table
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, configured, physical_plan, to_sorted_rows


def make_documents_df(spark, rows):
    df = constant_table(spark, rows, "lang string, source string, text string")
    return with_conflicting_columns(
        df, "term count counts documents part item value rank total"
    )


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_divergence(rows, config: AuditConfig) -> list[tuple]:
    doc_freqs = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        doc_freqs[lang or ""].update(set(terms(text)))
        term_counts[lang or ""][source or ""].update(terms(text))

    def compute_shares(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] + config.smoothing for term in vocab)
        return {
            term: 1 + 10**9 * (counts[term] + config.smoothing) // total
            for term in vocab
        }

    def rank_items(values: dict[str, int]) -> list[tuple]:
        sorted_items = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [(item, values[item], rank) for rank, item in enumerate(sorted_items, 1)]

    result = []
    for lang, source_counts in term_counts.items():
        vocab = [
            term for term, n in doc_freqs[lang].items() if n >= config.min_documents
        ]
        q = compute_shares(sum(source_counts.values(), Counter()), vocab)
        source_shares = {
            source: compute_shares(counts, vocab)
            for source, counts in source_counts.items()
        }
        for source, p in source_shares.items():
            distances = {
                o: sum(abs(p[t] - source_shares[o][t]) for t in vocab)
                for o in source_shares
                if o != source
            }
            overrepresented = {
                t: p[t] - q[t]
                for t in vocab
                if source_counts[source][t] and p[t] > q[t]
            }
            result += [(lang, source, "pair", *row) for row in rank_items(distances)]
            result += [
                (lang, source, "term", *row)
                for row in rank_items(overrepresented)[: config.top_terms]
            ]
    return sorted(result)


def test_query_matches_python_and_sql_references(spark, sample_dir):
    documents = queries.table(spark, sample_dir, "documents")
    result = queries.source_divergences(spark, sample_dir).toArrow()
    rows = documents.select("lang", "source", "text").collect()
    assert to_sorted_rows(result) == reference_divergence(rows, AuditConfig())
    with duckdb.connect() as connection:
        connection.register("documents", documents.toArrow())
        assert_same_rows(
            result, pa.table(connection.sql(queries.SOURCE_DIVERGENCES_SQL))
        )


@pytest.mark.usefixtures("nothing_is_small")
def test_spilling_and_tiling_preserve_results_with_skewed_sources(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TERMS_PER_TILE", 40)
    monkeypatch.setattr(divergence, "SOURCES_PER_TILE", 1)
    monkeypatch.setattr(divergence, "COUNTS_AT_ONCE", 45)
    monkeypatch.setattr(stripes, "STRIPES_PER_BATCH", 50)
    rng = Random(0)
    config = AuditConfig(min_documents=3, smoothing=2, top_terms=7)
    rows = [
        (rng.choice("xxy"), rng.choice("aaaabcdef"), generate_text(60, n))
        for n in range(300)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        result = audit_sources(make_documents_df(spark, rows), config, spill_cells=500)
    assert to_sorted_rows(result) == reference_divergence(rows, config)


def test_handles_edge_cases_long_texts_ties_and_duplicates(spark):
    rows = [
        (lang, source, text)
        for text in EDGE_CASE_TEXTS
        for lang, source in [(None, ""), ("", "b")]
    ]
    rows += [("en", None, "É é Z z_Z9z ￿ 😀 İ K"), ("en", "😀", "￿ 😀 a a a")] * 2
    rows += [
        ("en", "￿", None),
        ("en", "silent", "123"),
        ("en", "long", generate_text(400_000, 0)),
    ]
    rows += [("en", "b", "x" * 100_000)] * 2 + [
        ("rare", "a", "once"),
        ("rare", "b", "only"),
    ]
    rows += [("alone", "a", "word")] * 2
    config = AuditConfig(min_documents=2, top_terms=4)
    assert to_sorted_rows(
        audit_sources(make_documents_df(spark, rows), config)
    ) == reference_divergence(rows, config)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_documents_df(spark, [])).count() == 0


def test_sources_without_terms_have_zero_distance(spark):
    result = audit_sources(
        make_documents_df(spark, [("en", "a", None), ("en", "b", "1 2")])
    )
    assert to_sorted_rows(result) == [
        ("en", "a", "pair", "b", 0, 1),
        ("en", "b", "pair", "a", 0, 1),
    ]


def test_frequent_term_is_preaggregated_per_task_before_single_shuffle(spark):
    documents = make_documents_df(
        spark, [("en", f"s{n % 3}", "the The, THE") for n in range(900)]
    )
    partial_stripes = stripes.build_partial_stripes(documents.coalesce(2))
    merged = stripes.merge_stripes(partial_stripes, min_documents=900)
    assert partial_stripes.count() == 2 and physical_plan(merged).count("Exchange") == 1
    ((term, _, doc_freq, counts),) = merged.collect()
    assert (term, doc_freq, sorted(counts)) == (
        "the",
        900,
        [(f"s{n}", 900) for n in range(3)],
    )


def test_shares_are_exact_for_very_large_counts():
    counts = [0, 1, 9_876_543_210_987, 2 * 10**15]
    total = 3 * 10**15 + 7
    expected = [1 + 10**9 * (count + 5) // (total + 5 * 1_000) for count in counts]
    assert (
        divergence.shares(np.array(counts), np.int64(total), 1_000, 5).tolist()
        == expected
    )


def test_peak_memory_is_bounded_for_tile_with_many_sources():
    sources = [f"site{n:05}" for n in range(20_000)]
    indices = np.arange(20_000)
    constant_columns = {"lang": "en", "total": 9, "terms": 500, "source_block": 0}
    groups = {"source": sources, "own_block": indices // 2}
    groups = pa.table(
        groups
        | {name: [value] * len(sources) for name, value in constant_columns.items()}
    )
    counts = [[{"source": source, "count": 9}] for source in sources[:500]]
    tile = pa.table({"term": sources[:500], "counts": counts})
    tracemalloc.start()
    try:
        result = divergence._compute_divergences(
            tile, groups, AuditConfig(), divergence.COUNTS_AT_ONCE
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert Counter(result["part"].to_pylist()) == {"pair": 19_999 + 19_998, "term": 2}
    assert peak_bytes < 100 * 2**20
