"""Tests that token length histogram statistics match a full scan of the documents."""

import math
from fractions import Fraction

import pytest

from offercast.llm import queries, token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "twice",
    "twice",
    generate_text(50_000, 0),
    *(generate_text(3 * seed, seed) for seed in range(91)),
]


@pytest.fixture(scope="module")
def histogram(spark, vocabulary):
    documents_df = with_conflicting_columns(
        make_corpus(spark, TEXTS), "n_tokens documents tokens block"
    )
    return token_counts.length_histogram(documents_df, vocabulary)


def test_histogram_aggregates_match_reference_at_every_length(
    spark, small_dir, true_ids
):
    texts = queries.table(spark, small_dir, "documents").select("text").collect()
    lengths = [len(true_ids(text)) for (text,) in texts]
    expected = [
        (
            limit,
            lengths.count(limit),
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            len(lengths),
            sum(lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in sorted(set(lengths))
    ]
    assert to_sorted_rows(queries.token_length_histogram(spark, small_dir)) == expected


def test_truncated_totals_support_limits_not_in_histogram(histogram, true_ids):
    lengths = [len(true_ids(text)) for text in TEXTS]
    limits = [0, 1, 100, 2_048, 10**9]
    retained_counts = [
        sum(min(length, limit) for length in lengths) for limit in limits
    ]
    assert to_sorted_rows(token_counts.truncated_totals(histogram, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            num_tokens,
            sum(lengths) - num_tokens,
        )
        for limit, num_tokens in zip(limits, retained_counts, strict=True)
    ]


def test_length_quantiles_use_nearest_rank(histogram, true_ids):
    lengths = sorted(len(true_ids(text)) for text in TEXTS)
    quantiles = [0, 0.07, 0.5, 0.999, 1]
    indices = [
        max(math.ceil(Fraction(str(q)) * len(lengths)) - 1, 0) for q in quantiles
    ]
    expected = [
        (q, lengths[index]) for q, index in zip(quantiles, indices, strict=True)
    ]
    assert (
        to_sorted_rows(token_counts.length_quantiles(histogram, quantiles)) == expected
    )


def test_null_key_forms_a_group_and_empty_input_returns_no_rows(spark, vocabulary):
    documents_df = make_corpus(spark, ["a", "a b", None]).selectExpr(
        "*", "nullif(doc_id, 0) > 0 AS lang"
    )
    histogram_df = token_counts.length_histogram(documents_df, vocabulary, ["lang"])
    totals_df = histogram_df.select(
        "lang", "total_documents", "total_tokens"
    ).distinct()
    assert to_sorted_rows(totals_df) == [(None, 1, 1), (True, 2, 2)]
    assert (
        token_counts.length_histogram(make_corpus(spark, []), vocabulary).count() == 0
    )


def test_grouping_keys_can_share_names_with_internal_and_output_columns(
    spark, vocabulary
):
    documents_df = with_conflicting_columns(
        make_corpus(spark, ["a", "a b"]), "block tokens documents"
    )
    histogram_df = token_counts.length_histogram(
        documents_df, vocabulary, ["block", "tokens", "documents"]
    )
    result_df = histogram_df.select(
        "block", "tokens", "by_documents", "n_tokens", "documents_at_least"
    )
    assert to_sorted_rows(result_df) == [
        ("extra", "extra", "extra", 1, 2),
        ("extra", "extra", "extra", 2, 1),
    ]
