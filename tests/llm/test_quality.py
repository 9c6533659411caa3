"""Test text statistics against plain Python and the decision list on synthetic and sample labels."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from offercast.llm import queries
from offercast.llm.decision_list import first_matching_rule, learn_rules
from offercast.llm.quality import QualityRules
from offercast.operators.small_tables import constant_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan, to_sorted_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)


def test_statistics_match_reference_on_edge_case_rows(spark):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices("aaé#  \n\r", k=rng.randint(1, 150))) for _ in range(300)
    ]
    text_at_threshold = "a b c d e " + generate_text(40, 0) + " a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        text_at_threshold,
        "a " * 6,
        generate_text(400_000, 1),
    ]
    documents_df = with_conflicting_columns(
        make_corpus(spark, texts), "n_words kept base_failed counts"
    )
    assessed_df = QualityRules().assess(documents_df.union(documents_df))
    expected = [(doc_id, *statistics(text)) for doc_id, text in enumerate(texts)]
    assert to_sorted_rows(assessed_df.select(*BASE_COLUMNS, "base_failed")) == sorted(
        expected * 2
    )
    assert QualityRules().keep_good(documents_df).columns == documents_df.columns


def test_sequential_covering_recovers_rules_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    features_pdf = pd.DataFrame(rng.random((4_000, 4)), columns=list("abcd"))
    true_labels = features_pdf.eval("(a > 0.7 and b <= 0.4) or c > 0.9").to_numpy()
    rules = learn_rules(
        features_pdf, true_labels ^ (rng.random(4_000) < 0.02), min_support=20
    )
    assert {frozenset(c.feature for c in rule.conditions) for rule in rules} >= {
        frozenset("c")
    }

    df = spark.createDataFrame(features_pdf.assign(planted=true_labels))
    matched_rule = first_matching_rule(
        rules, {name: col(name) for name in features_pdf}
    )
    assert (
        df.where(matched_rule.isNotNull() != df.planted).count() < 40
        and len(rules) <= 4
    )


def test_classify_quality_matches_reference_and_uses_case_when_without_shuffle(
    spark, sample_dir
):
    result_df = queries.classify_quality(spark, sample_dir)
    rows = to_sorted_rows(
        queries.table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert to_sorted_rows(result_df.select(*BASE_COLUMNS, "base_failed")) == [
        (doc_id, *statistics(text)) for doc_id, text in rows
    ]
    assert result_df.where("base_failed AND kept").isEmpty()
    assert "CASE WHEN" in physical_plan(result_df) and "Exchange" not in physical_plan(
        result_df
    )


def test_predictions_match_labels_on_held_out_documents(spark, sample_dir):
    documents_df, labels_df = (
        queries.table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = QualityRules.fit(documents_df, labels_df.where("doc_id % 3 > 0"))
    held_out_pdf = (
        rules.assess(documents_df)
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    held_out_pdf = held_out_pdf[~held_out_pdf["base_failed"]]
    assert held_out_pdf["kept"][held_out_pdf["quality"] == 1].mean() > 0.98
    assert held_out_pdf["kept"][held_out_pdf["quality"] == 0].mean() < 0.2


def test_fit_handles_empty_labels_or_documents(spark):
    labels_df = constant_table(spark, [(0, 0)], "doc_id long, quality int")
    assert (
        QualityRules.fit(
            make_corpus(spark, [generate_text(50, 0)]), labels_df.limit(0)
        ).rules
        == ()
    )
    assert (
        QualityRules.fit(make_corpus(spark, []), labels_df)
        .assess(make_corpus(spark, []))
        .count()
        == 0
    )
