"""Split a batch of texts into sentences of dictionary-encoded words."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offercast.llm.text import Words, counts_to_offsets, concat_ranges

SENTENCE_MARKS = ".!?"
# A run of at least this many single characters is also treated as one word, e.g. "s p a c e d".
MIN_SPACED_LETTERS = 4


@dataclass(frozen=True)
class Sentences:
    """Sentences as ``codes`` into ``vocabulary``, with a word count and text index per sentence."""

    vocabulary: list[str]
    codes: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split texts at line breaks and after words that end in terminal punctuation."""
        lines = pc.split_pattern(texts, "\n")
        words = Words.of(lines.flatten())
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
        stripped_lengths = pc.utf8_length(
            pc.ascii_rtrim(words.vocabulary, SENTENCE_MARKS)
        ).to_numpy()

        is_line_end = np.diff(words.owners, append=-1) != 0
        sentence_ends = np.flatnonzero(
            is_line_end | (stripped_lengths < word_lengths)[words.codes]
        )
        text_ids = lines.value_parent_indices().to_numpy()[words.owners[sentence_ends]]

        codes = words.codes.copy()
        is_single_char = (stripped_lengths == 1)[codes]
        continues_run = is_single_char[:-1] & is_single_char[1:] & ~is_line_end[:-1]
        runs = np.flatnonzero(
            np.diff(continues_run, prepend=False, append=False)
        ).reshape(-1, 2)
        for first, last in runs[runs[:, 1] - runs[:, 0] + 1 >= MIN_SPACED_LETTERS]:
            vocabulary.append(
                "".join(vocabulary[code] for code in codes[first : last + 1])
            )
            codes[first] = len(vocabulary) - 1
        return cls(vocabulary, codes, np.diff(sentence_ends, prepend=-1), text_ids)

    def __len__(self) -> int:
        return len(self.lengths)

    def take(self, indexer: np.ndarray) -> Sentences:
        """Select sentences by index array or boolean mask."""
        lengths = self.lengths[indexer]
        word_indices = concat_ranges(
            counts_to_offsets(self.lengths)[:-1][indexer], lengths
        )
        return Sentences(
            self.vocabulary, self.codes[word_indices], lengths, self.owners[indexer]
        )

    def compacted(self) -> Sentences:
        """Return the same sentences with unused words removed from the vocabulary."""
        is_used = np.bincount(self.codes, minlength=len(self.vocabulary)) > 0
        codes = (np.cumsum(is_used) - 1)[self.codes]
        return Sentences(
            list(compress(self.vocabulary, is_used)), codes, self.lengths, self.owners
        )

    def sentence_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per vocabulary entry) over the words of each sentence."""
        return np.bincount(self.sentence_of_words(), word_values[self.codes], len(self))
