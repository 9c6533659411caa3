"""Gap-weighted subsequence kernel between words and a fixed set of landmark words.

Each word is represented as a vector over its subsequences of ``SUBSEQUENCE_LENGTH`` characters,
counting both word boundaries as characters. An occurrence is weighted by ``DECAY`` raised to the
number of skipped characters, which is capped at ``MAX_GAPS`` to keep the cost linear in word
length. The kernel is the cosine similarity of two vectors raised to ``DEGREE``. Case and
non-letter characters are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import regex

from offercast.llm.text import (
    extend_hash,
    counts_to_offsets,
    concat_ranges,
    iter_batch_bounds,
    mix64,
)

SUBSEQUENCE_LENGTH = 4
MAX_GAPS = 1
DECAY = 0.8
DEGREE = 2
# Kernel values below this are treated as 0, so each word matches only a few landmarks.
SPARSITY_THRESHOLD = 0.01

CHARS_PER_BATCH = 2**13
NON_LETTER_PATTERN = regex.compile(r"[^\p{L} ]+")
# Each occurrence is packed into one integer sort key: word index, subsequence hash and gap count.
HASH_BITS, GAP_BITS = 46, 2


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)

    def sum_rows(
        self, row_indices: np.ndarray, group_ids: np.ndarray, shape: tuple
    ) -> np.ndarray:
        """Sum the selected rows by group into a dense matrix with one row per group."""
        counts = np.bincount(self.rows, minlength=self.height)
        entries = concat_ranges(
            counts_to_offsets(counts)[row_indices], counts[row_indices]
        )
        flat_indices = (
            np.repeat(group_ids, counts[row_indices]) * shape[1] + self.columns[entries]
        )
        return np.bincount(flat_indices, self.values[entries], np.prod(shape)).reshape(
            shape
        )


class Landmarks:
    """Landmark words with an inverted index on their subsequences."""

    def __init__(self, words: Sequence[str]) -> None:
        self.words = list(words)
        vectors = list(iter_word_vectors(words))
        keys = _concat_arrays([vector.columns for _, vector in vectors], np.uint64)
        order = np.argsort(keys)
        self._keys, self._counts = np.unique(keys, return_counts=True)
        self._starts = counts_to_offsets(self._counts)
        self._landmarks = _concat_arrays(
            [start + v.rows for start, v in vectors], np.int64
        )[order]
        self._values = _concat_arrays([vector.values for _, vector in vectors], float)[
            order
        ]
        # Most subsequences match no landmark, so prefilter on the low hash bits to skip the search.
        self._maybe_known = np.zeros(2**20, bool)
        self._maybe_known[self._keys % len(self._maybe_known)] = True

    def __len__(self) -> int:
        return len(self.words)

    def kernel(self, words: Sequence[str]) -> SparseRows:
        """Compute the sparse kernel matrix between words (rows) and landmarks (columns)."""
        flat_indices, values = [], []
        for start, vectors in iter_word_vectors(words):
            cosines = self._cosines(vectors)
            matches = np.flatnonzero(cosines >= SPARSITY_THRESHOLD ** (1 / DEGREE))
            flat_indices.append(start * len(self) + matches)
            values.append(cosines[matches] ** DEGREE)
        rows, columns = np.divmod(
            _concat_arrays(flat_indices, np.int64), max(len(self), 1)
        )
        return SparseRows(rows, columns, _concat_arrays(values, float), len(words))

    def kernel_matrix(self, words: Sequence[str]) -> np.ndarray:
        indices = np.arange(len(words))
        return self.kernel(words).sum_rows(indices, indices, (len(words), len(self)))

    def _cosines(self, vectors: SparseRows) -> np.ndarray:
        candidates = np.flatnonzero(
            self._maybe_known[vectors.columns % len(self._maybe_known)]
        )
        key_indices = np.searchsorted(self._keys[:-1], vectors.columns[candidates])
        counts = self._counts[key_indices] * (
            self._keys[key_indices] == vectors.columns[candidates]
        )
        postings = concat_ranges(self._starts[key_indices], counts)
        flat_indices = (
            np.repeat(vectors.rows[candidates] * len(self), counts)
            + self._landmarks[postings]
        )
        return np.bincount(
            flat_indices,
            np.repeat(vectors.values[candidates], counts) * self._values[postings],
        )


def iter_word_vectors(words: Sequence[str]) -> Iterator[tuple[int, SparseRows]]:
    """Yield (start index, unit vectors) per batch of words, with subsequence hashes as columns."""
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    for start, stop in iter_batch_bounds(word_lengths + 2, CHARS_PER_BATCH):
        yield start, _vectorize_subsequences(words[start:stop])


def _vectorize_subsequences(words: Sequence[str]) -> SparseRows:
    letters = NON_LETTER_PATTERN.sub("", f" {'  '.join(words)} ".lower())
    code_points = np.frombuffer(letters.encode("utf-32-le"), np.uint32)
    is_boundary = code_points == ord(" ")
    word_ids = ((np.cumsum(is_boundary) - 1) // 2).astype(np.uint64)
    char_hashes = mix64(code_points.astype(np.uint64))

    occurrences = []
    for offsets in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_GAPS), SUBSEQUENCE_LENGTH - 1
    ):
        count = max(len(code_points) - offsets[-1], 0)
        hashes = char_hashes[:count]
        for offset in offsets:
            hashes = extend_hash(hashes, char_hashes[offset : offset + count])
        keys = word_ids[:count] << HASH_BITS | hashes >> 64 - HASH_BITS
        within_word = word_ids[:count] == word_ids[offsets[-1] :]
        occurrences.append(
            keys[within_word] << GAP_BITS | offsets[-1] + 1 - SUBSEQUENCE_LENGTH
        )

    sorted_occurrences = np.sort(np.concatenate(occurrences))
    keys = sorted_occurrences >> GAP_BITS
    gaps = sorted_occurrences & 2**GAP_BITS - 1
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    weights = np.bincount(
        np.cumsum(is_first) - 1, (DECAY ** np.arange(MAX_GAPS + 1))[gaps]
    )
    rows = (keys[is_first] >> HASH_BITS).astype(np.int64)
    norms = np.sqrt(np.bincount(rows, weights**2))
    return SparseRows(
        rows, keys[is_first] & 2**HASH_BITS - 1, weights / norms[rows], len(words)
    )


def _concat_arrays(arrays: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *arrays])
