"""Test the string kernel against its definition and the classifier on held-out documents."""

import math
import re
from collections import Counter
from functools import cache
from itertools import combinations, product
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from offercast.llm import queries, sentence_svm, string_kernel, toxicity
from offercast.llm.sentence_svm import COST, fit_linear_svm
from offercast.llm.sentences import Sentences
from offercast.llm.toxicity import ToxicityModel
from offercast.operators.small_tables import constant_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, to_sorted_rows

# Words used to generate the synthetic toxic texts in these tests.
INSULTS = ["stupid", "worthless", "pathetic", "disgusting"]


def generate_toxic_text(insult: str, seed: int, words: int = 30) -> str:
    tokens = generate_text(words, seed).split(" ")
    tokens.insert(Random(seed).randrange(len(tokens)), insult)
    return " ".join(tokens)


def labels(spark, values):
    return constant_table(spark, enumerate(values), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [
        generate_toxic_text(INSULTS[seed % 4], seed, words=5 * seed + 5)
        for seed in range(60)
    ]
    texts = toxic_texts + [generate_text(seed - 55, seed) for seed in range(60, 360)]
    return ToxicityModel.fit(
        make_corpus(spark, texts), labels(spark, [1] * 60 + [0] * 300)
    )


@cache
def unit_vector(word: str) -> dict[str, float]:
    padded_word = f" {''.join(filter(str.isalpha, word.lower()))} "
    weights = Counter()
    for indices in combinations(
        range(len(padded_word)), string_kernel.SUBSEQUENCE_LENGTH
    ):
        gaps = indices[-1] - indices[0] + 1 - len(indices)
        if gaps <= string_kernel.MAX_GAPS:
            weights["".join(padded_word[i] for i in indices)] += (
                string_kernel.DECAY**gaps
            )
    return {
        key: weight / math.hypot(*weights.values()) for key, weight in weights.items()
    }


def reference_kernel(a: str, b: str) -> float:
    cosine = sum(
        weight * unit_vector(b).get(key, 0) for key, weight in unit_vector(a).items()
    )
    similarity = cosine**string_kernel.DEGREE
    return similarity if similarity >= string_kernel.SPARSITY_THRESHOLD else 0


def test_kernel_matrix_matches_reference():
    words = [
        "stupid",
        "S.t.u.p.i.d!",
        "stuupid",
        "cupid",
        "bananana",
        "anana",
        "Éléphant",
        "a",
        "",
    ]
    expected = np.array([[reference_kernel(a, b) for b in words] for a in words])
    assert string_kernel.Landmarks(words).kernel_matrix(words) == pytest.approx(
        expected
    )


def test_margins_and_probabilities_match_brute_force(spark, model):
    landmarks = list(zip(model.svm.landmarks.words, model.svm.weights, strict=True))

    def compute_margin(sentence: str) -> float:
        pairs = product(sentence.split(), landmarks)
        return model.svm.bias + sum(
            weight * reference_kernel(word, landmark)
            for word, (landmark, weight) in pairs
        )

    def compute_expected_scores(text: str) -> tuple[float, float]:
        margins = [
            compute_margin(sentence) for sentence in re.split(r"(?<=\.)\s", text)
        ]
        sentence_scores = [min(max((margin + 1) / 2, 0), 1) ** 2 for margin in margins]
        density = (
            100
            * sum(sentence_scores)
            / (len(text.split()) + toxicity.DENSITY_SMOOTHING)
        )
        odds = math.exp(
            model.calibration @ [1, max(sentence_scores), math.sqrt(density)]
        )
        return max(margins), odds / (1 + odds)

    texts = [
        generate_toxic_text(word, seed, 60)
        for seed, word in enumerate(["stupid", "pathxetic", "kind"])
    ]
    score_cols = (model.worst_margin("text"), model.probability("text"))
    for text, *actual in (
        make_corpus(spark, texts).select("text", *score_cols).collect()
    ):
        assert actual == pytest.approx(compute_expected_scores(text))


def test_long_clean_text_lowers_probability_but_not_max_margin(spark, model):
    texts = [
        f"{generate_text(num_words, 5)}.\nstupid worthless."
        for num_words in (1, 20_000)
    ] + [None]
    score_cols = (model.probability("text"), model.worst_margin("text"))
    short_row, long_row, null_row = to_sorted_rows(
        make_corpus(spark, texts).select("doc_id", *score_cols)
    )
    assert (
        short_row[1] > long_row[1]
        and long_row[2] == short_row[2] > 0
        and null_row[2] is None
    )


def test_fit_uses_all_sentences_unless_capped_by_working_set(monkeypatch):
    training_labels = []
    original_fit = sentence_svm.fit_linear_svm
    monkeypatch.setattr(
        sentence_svm,
        "fit_linear_svm",
        lambda x, y: training_labels.append(y) or original_fit(x, y),
    )
    sentences = Sentences.of(pa.array(["stupid. " * 300, "fine words. " * 500]))
    for working_set_size in (100, len(sentences)):
        sentence_svm.SentenceSvm.fit(
            sentences, np.array([True, False]), 8, working_set_size
        )
    assert [(sum(y), sum(~y)) for y in training_labels[::3]] == [(100, 100), (300, 500)]


def test_linear_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 5))
    signs = np.sign(features[:, 0] + rng.normal(size=300) / 2)
    weights, bias = fit_linear_svm(features, signs > 0)
    slack = np.maximum(1 - signs * (features @ weights + bias), 0) * signs
    assert [*weights, bias] == pytest.approx(
        COST * np.append(slack @ features, slack.sum())
    )


def test_sentences_split_on_punctuation_and_newlines():
    sentences = Sentences.of(pa.array(["One two. Three\nfour five!", "", "six"]))
    assert (sentences.lengths.tolist(), sentences.owners.tolist()) == (
        [2, 1, 2, 1],
        [0, 0, 0, 2],
    )


def test_filter_drops_obfuscated_insults_and_keeps_clean_texts(spark, model):
    obfuscated_insults = [
        "STUPID!",
        "s.t.u.p.i.d",
        "s t u p i d",
        "worthhless",
        "pathxetic",
        "disgu5sting",
    ]
    texts = [
        generate_toxic_text(word, seed)
        for seed, word in enumerate(obfuscated_insults, 1_000)
    ]
    texts += [generate_text(30 * i, seed=2_000 + i) for i in range(1, 40)]
    clean_df = model.keep_clean(make_corpus(spark, texts))
    assert to_sorted_rows(clean_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(len(obfuscated_insults), len(texts))
    ]
    assert "Exchange" not in physical_plan(clean_df)


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long_text = generate_text(400_000, seed=1)
    texts = [
        *EDGE_CASE_TEXTS,
        "stupid",
        "stupid",
        long_text,
        long_text + " stupid." * 5_000,
    ]
    documents_df = with_conflicting_columns(
        make_corpus(spark, texts, [None, *range(5), 6, 6, 7, 8]), "score predicted"
    )
    *edge_case_rows, toxic_row, duplicate_row, _, toxic_suffix_row = rows = (
        to_sorted_rows(model.assess(documents_df).drop("text"))
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for _, score, predicted in rows
    )
    assert not any(predicted for *_, predicted in edge_case_rows)
    assert (
        toxic_row == duplicate_row
        and toxic_row[2] == toxic_suffix_row[2] == 1
        and toxic_suffix_row[1] > rows[-2][1]
    )
    assert model.assess(documents_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "known", [[], [0, 0, 0], [0, 1, None]], ids=["none", "clean", "wordless"]
)
def test_fit_handles_degenerate_labels(spark, known):
    documents_df = make_corpus(spark, ["fine words here.", None, ""])
    scored_rows = (
        ToxicityModel.fit(documents_df, labels(spark, known))
        .assess(documents_df)
        .collect()
    )
    assert all(0 <= row.score <= (1 if 1 in known else 0.1) for row in scored_rows)


def test_held_out_f1_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    scored_df = queries.toxicity_scores(spark, sample_dir)
    labels_df = queries.table(spark, sample_dir, "labels")
    joined_pdf = scored_df.join(labels_df, "doc_id").toPandas()
    assert joined_pdf["held_out"].tolist() == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in joined_pdf["doc_id"]
    ]
    y_true, y_pred = (
        joined_pdf[name][joined_pdf["held_out"]] for name in ("toxic", "predicted")
    )
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.8

    is_held_out = col("doc_id").isin(
        joined_pdf["doc_id"][joined_pdf["held_out"]].tolist()
    )
    flipped_df = labels_df.withColumn(
        "toxic", when(is_held_out, 1 - labels_df.toxic).otherwise(labels_df.toxic)
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scored_df)
