"""Score document toxicity with a sentence-level string-kernel support vector machine (SVM).

The kernel compares words by their subsequences, so it still detects insults obfuscated with spaces
or inserted characters. Each sentence gets an SVM margin. Platt scaling then converts the maximum
margin and the density of toxic sentences into a document-level probability.

Scoring runs in the scan stage and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from offercast.llm.fitting import (
    collect_sample,
    fit_in_tasks,
    sample_labelled_documents,
)
from offercast.llm.sentence_svm import SentenceSvm
from offercast.llm.sentences import Sentences
from offercast.llm.string_kernel import Landmarks
from offercast.llm.text import make_text_udf

THRESHOLD = 0.3
CALIBRATION_FOLDS = 3
# Added to the word count when computing density, so one borderline word in five does not give 20%.
DENSITY_SMOOTHING = 50
# The prior dominates when labels are scarce: one toxic sentence per 100 words makes a text likely
# to be toxic.
PRIOR_CALIBRATION = (-4.0, 0.5, 5.0)
PRIOR_STRENGTH = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated document-level toxicity classifier.

    Scores depend only on the text, so duplicates get the same score. Null or empty text scores the
    same as text with no suspect words, long texts are scored in full, and empty input returns no
    rows.

    Like the labels, the score describes a document as a whole. One abusive sentence among thousands
    of clean words therefore scores low; ``worst_margin`` detects it regardless of surrounding text.
    """

    svm: SentenceSvm
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 3_000,
        max_bytes: int = 12 * 2**20,
        num_landmarks: int = 384,
        working_set_size: int | None = 6_000,
    ) -> ToxicityModel:
        """Train on ``labels.toxic``, using a sample capped by ``max_documents`` and ``max_bytes``.

        Documents may be single sentences. Probabilities are calibrated on out-of-fold margins. If
        the sample contains no toxic text, all scores are near 0.

        The SVM starts with at most ``working_set_size`` sampled sentences per label, then adds hard
        negatives. Pass None to use all sentences, which takes eight bytes of task memory per
        sentence-landmark pair.
        """
        labelled_df = sample_labelled_documents(
            documents, labels, "toxic", max_documents
        )
        sample = collect_sample(labelled_df, "doc_id", "text", max_documents, max_bytes)
        sentences = Sentences.of(sample["text"].combine_chunks())
        is_toxic = sample["label"].to_numpy() == 1

        rank_by_label = np.argsort(np.argsort(is_toxic, kind="stable"))
        folds = (rank_by_label % CALIBRATION_FOLDS)[sentences.owners]

        def fit_fold(fold: int) -> tuple:
            train_sentences = sentences.take(folds != fold).compacted()
            svm = SentenceSvm.fit(
                train_sentences,
                is_toxic,
                num_landmarks,
                working_set_size or len(train_sentences),
            )
            holdout_margins = svm.margins(sentences.take(folds == fold).compacted())
            return holdout_margins, svm.landmarks.words, svm.weights, svm.bias

        # The extra last fold is empty, so its model trains on all sentences.
        fold_results = fit_in_tasks(
            documents.sparkSession, fit_fold, CALIBRATION_FOLDS + 1
        )
        margins = np.zeros(len(sentences))
        for fold, (holdout_margins, *_) in enumerate(fold_results):
            margins[folds == fold] = holdout_margins
        features = _build_calibration_features(sentences, margins, len(is_toxic))
        prior = np.where([True, is_toxic.any(), is_toxic.any()], PRIOR_CALIBRATION, 0)
        calibration = _fit_logistic_regression(features, is_toxic, prior)
        _, landmark_words, weights, bias = fold_results[-1]
        return cls(SentenceSvm(Landmarks(landmark_words), weights, bias), calibration)

    def probability(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that the text would be labelled toxic."""
        return make_text_udf(self._probabilities, "double")(text)

    def worst_margin(self, text: Column | str) -> Column:
        """Return the maximum sentence margin: positive if toxic, null if there are no sentences."""
        return make_text_udf(self._worst_margins, "double")(text)

    def assess(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add or overwrite ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0)."""
        scored_df = documents.withColumn("score", self.probability("text"))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def keep_clean(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the documents that score below the threshold, with the schema unchanged."""
        return documents.where(self.probability("text") < threshold)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        features = _build_calibration_features(
            sentences, self.svm.margins(sentences), len(texts)
        )
        return pa.array(_sigmoid(features @ self.calibration))

    def _worst_margins(self, texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        max_margins = np.full(len(texts), -np.inf)
        np.maximum.at(max_margins, sentences.owners, self.svm.margins(sentences))
        return pa.array(max_margins, mask=np.isinf(max_margins))


def _build_calibration_features(
    sentences: Sentences, margins: np.ndarray, num_texts: int
) -> np.ndarray:
    """Build per-text features: intercept, maximum sentence toxicity and square root of density.

    Sentence toxicity rises from 0 at the clean margin (-1) to 1 at the toxic margin (+1). Density
    is the total sentence toxicity per 100 words.
    """
    toxicity = np.clip((margins + 1) / 2, 0, 1) ** 2
    max_toxicity = np.zeros(num_texts)
    np.maximum.at(max_toxicity, sentences.owners, toxicity)
    smoothed_word_counts = (
        np.bincount(sentences.owners, sentences.lengths, num_texts) + DENSITY_SMOOTHING
    )
    density = (
        100 * np.bincount(sentences.owners, toxicity, num_texts) / smoothed_word_counts
    )
    return np.column_stack([np.ones(num_texts), max_toxicity, np.sqrt(density)])


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression by Newton's method, with weak L2 regularization towards ``prior``.

    Features that would get a negative weight are dropped, so toxic content never lowers a score.
    """
    weights = np.zeros_like(prior)
    for _ in range(60):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - is_toxic) + PRIOR_STRENGTH * (weights - prior)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        weights -= np.linalg.solve(hessian, gradient) / 2
    keep_mask = np.append(True, weights[1:] >= 0)
    return (
        weights
        if keep_mask.all()
        else _fit_logistic_regression(features * keep_mask, is_toxic, prior * keep_mask)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
