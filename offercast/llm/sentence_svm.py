"""Sentence-level support vector machine using a Nystrom approximation with landmark words.

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs.
A sentence's margin is therefore a sum of per-word scores, and each word is scored only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np

from offercast.llm.sentences import Sentences
from offercast.llm.string_kernel import Landmarks, SparseRows, iter_word_vectors

COST = 1.5
RELABELLING_ROUNDS = 3
NEWTON_STEPS = 20
# The feature matrix is fully materialized. Other dense intermediates use batches of this size.
ROW_BATCH_SIZE = 1_024

# Rarer words may score as toxic by chance, and augmenting them would reinforce the error.
MIN_TOXIC_WORD_COUNT = 5
OBFUSCATIONS_PER_WORD = 3
MAX_OBFUSCATIONS = 1_000

# Landmark selection counts subsequences in hash buckets. One seen in SHRINKAGE_PSEUDOCOUNT texts
# gets half the weight of a very common one with the same fraction of toxic texts.
SUBSEQUENCE_BUCKETS = 2**21
SHRINKAGE_PSEUDOCOUNT = 5


@dataclass(frozen=True)
class SentenceSvm:
    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        sentences: Sentences,
        is_toxic_text: np.ndarray,
        num_landmarks: int,
        working_set_size: int,
    ) -> SentenceSvm:
        """Fit the model, initialising each sentence's label from its parent text.

        Most sentences in a toxic text are non-toxic. As in multiple-instance SVMs, after each fit
        a sentence stays labelled toxic only if its margin is non-negative or the highest in its
        text. Single-sentence texts keep their labels. The training data is augmented with the toxic
        words found so far, each with a letter inserted, for robustness to obfuscated spellings.

        Each fit uses up to ``working_set_size`` random sentences per class. Each round also mines
        hard negatives from all sentences, since examples far from the margin do not affect the fit.
        """
        landmarks = _choose_landmarks(sentences, is_toxic_text, num_landmarks)
        kernel = landmarks.kernel(sentences.vocabulary)
        whitening = _compute_whitening_matrix(landmarks)
        rng = np.random.default_rng(0)
        obfuscated_words = []
        in_toxic_text = is_toxic = is_toxic_text[sentences.owners]
        margins = random_keys = rng.random(len(sentences))
        negatives = _top_k_indices(random_keys, ~in_toxic_text, working_set_size)
        for _ in range(RELABELLING_ROUNDS):
            negatives = np.union1d(
                negatives,
                _top_k_indices(margins, ~in_toxic_text, working_set_size // 2),
            )
            working_set = sentences.take(
                np.append(
                    negatives, _top_k_indices(random_keys, is_toxic, working_set_size)
                )
            )
            weights, bias = fit_linear_svm(
                _compute_nystrom_features(
                    working_set,
                    kernel,
                    landmarks.kernel_matrix(obfuscated_words),
                    whitening,
                ),
                np.append(
                    is_toxic_text[working_set.owners],
                    np.ones(len(obfuscated_words), bool),
                ),
            )
            word_scores = kernel.times(whitening @ weights)
            margins = sentences.total(word_scores) + bias
            max_margins = np.full(len(is_toxic_text), -np.inf)
            np.maximum.at(max_margins, sentences.owners, margins)
            is_toxic = in_toxic_text & (
                margins >= np.minimum(max_margins[sentences.owners], 0)
            )
            toxic_codes = working_set.codes[word_scores[working_set.codes] > 1]
            toxic_codes = toxic_codes[
                np.bincount(toxic_codes)[toxic_codes] >= MIN_TOXIC_WORD_COUNT
            ]
            toxic_codes = rng.permutation(toxic_codes.repeat(OBFUSCATIONS_PER_WORD))[
                :MAX_OBFUSCATIONS
            ]
            obfuscated_words = [
                _obfuscate_word(sentences.vocabulary[code], rng) for code in toxic_codes
            ]
        return cls(landmarks, whitening @ weights, bias)

    def margins(self, sentences: Sentences) -> np.ndarray:
        """Return each sentence's margin. A positive margin predicts a toxic sentence."""
        word_scores = self.landmarks.kernel(sentences.vocabulary).times(self.weights)
        return sentences.total(word_scores) + self.bias


def fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising the squared hinge loss, using primal Newton steps."""
    signs = np.where(is_positive, 1.0, -1.0)

    def slack(solution: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signs * (features @ solution[:-1] + solution[-1]), 0)

    def objective(solution: np.ndarray) -> float:
        return solution @ solution + COST * np.sum(slack(solution) ** 2)

    solution = np.zeros(features.shape[1] + 1)
    for _ in range(NEWTON_STEPS):
        hessian = np.eye(len(solution)) / COST
        rhs = np.zeros(len(solution))
        for rows in _split_into_batches(np.flatnonzero(slack(solution))):
            support_vectors = np.column_stack([features[rows], np.ones(len(rows))])
            hessian += support_vectors.T @ support_vectors
            rhs += signs[rows] @ support_vectors
        step = np.linalg.solve(hessian, rhs) - solution
        if np.abs(step).max() < 1e-6:
            break
        solution = min(
            (solution + step / 2**halvings for halvings in range(4)), key=objective
        )
    return solution[:-1], float(solution[-1])


def _compute_nystrom_features(
    sentences: Sentences,
    kernel: SparseRows,
    extra_word_kernel: np.ndarray,
    whitening: np.ndarray,
) -> np.ndarray:
    """Return the Nystrom features of the sentences, followed by one row per extra word."""
    features = np.empty((len(sentences) + len(extra_word_kernel), whitening.shape[1]))
    for rows in _split_into_batches(np.arange(len(sentences))):
        batch = sentences.take(rows)
        shape = (len(rows), len(whitening))
        features[rows] = (
            kernel.sum_rows(batch.codes, batch.sentence_of_words(), shape) @ whitening
        )
    features[len(sentences) :] = extra_word_kernel @ whitening
    return features


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + ROW_BATCH_SIZE]
        for start in range(0, len(rows), ROW_BATCH_SIZE)
    ]


def _choose_landmarks(
    sentences: Sentences, is_toxic_text: np.ndarray, count: int
) -> Landmarks:
    """Select the words most associated with toxic texts, plus common words similar to them."""
    vocab_size = len(sentences.vocabulary)
    word_text_ids = np.repeat(sentences.owners.astype(np.int64), sentences.lengths)
    pairs = np.sort(word_text_ids * vocab_size + sentences.codes)
    text_ids, word_codes = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], max(vocab_size, 1)
    )
    doc_freq = np.bincount(word_codes, minlength=vocab_size)
    toxic_doc_freq = np.bincount(
        word_codes[is_toxic_text[text_ids]], minlength=vocab_size
    )
    residuals = toxic_doc_freq - doc_freq * toxic_doc_freq.sum() / max(
        len(word_codes), 1
    )
    toxicity_scores = residuals / np.sqrt(doc_freq + 1)
    toxicity_scores += _score_subsequence_toxicity(
        sentences.vocabulary, residuals, doc_freq
    )
    toxic_codes = _top_k_indices(toxicity_scores, residuals > 0, count * 2 // 3)

    toxic_landmarks = Landmarks([sentences.vocabulary[code] for code in toxic_codes])
    similarity = toxic_landmarks.kernel(sentences.vocabulary).times(
        toxicity_scores[toxic_codes]
    )
    similarity[toxic_codes] = 0
    confusion_scores = similarity * np.sqrt(doc_freq - toxic_doc_freq)
    similar_codes = _top_k_indices(
        confusion_scores, confusion_scores > 0, count - len(toxic_codes)
    )
    return Landmarks(
        toxic_landmarks.words + [sentences.vocabulary[code] for code in similar_codes]
    )


def _score_subsequence_toxicity(
    words: list[str], residuals: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Score each word by the toxicity of its subsequences, pooling rare variants of a stem."""
    batches = [
        (
            (start + vectors.rows).astype(np.int32),
            (vectors.columns % SUBSEQUENCE_BUCKETS).astype(np.int32),
        )
        for start, vectors in iter_word_vectors(words)
    ]
    bucket_residuals, bucket_doc_freq = np.zeros((2, SUBSEQUENCE_BUCKETS))
    for rows, buckets in batches:
        np.add.at(bucket_residuals, buckets, residuals[rows])
        np.add.at(bucket_doc_freq, buckets, texts[rows].astype(float))
    bucket_scores = np.maximum(bucket_residuals, 0) / (
        1 + bucket_doc_freq / SHRINKAGE_PSEUDOCOUNT
    )
    sum_squares = np.zeros(len(words))
    counts = np.ones(len(words))
    for rows, buckets in batches:
        np.add.at(sum_squares, rows, bucket_scores[buckets] ** 2)
        np.add.at(counts, rows, 1.0)
    return np.sqrt(sum_squares / counts)


def _compute_whitening_matrix(landmarks: Landmarks) -> np.ndarray:
    """Return the inverse square root of the landmark kernel matrix, dropping small eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.kernel_matrix(landmarks.words))
    above_threshold = eigenvalues > 0.01
    return eigenvectors[:, above_threshold] / np.sqrt(eigenvalues[above_threshold])


def _obfuscate_word(word: str, rng: np.random.Generator) -> str:
    position, letter_index = rng.integers([len(word) + 1, len(ascii_lowercase)])
    return word[:position] + ascii_lowercase[letter_index] + word[position:]


def _top_k_indices(values: np.ndarray, mask: np.ndarray, count: int) -> np.ndarray:
    indices = np.flatnonzero(mask)
    return indices[np.argsort(-values[indices], kind="stable")[:count]]
