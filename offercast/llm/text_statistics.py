"""Per-text statistics: word, symbol, line and repetition counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from offercast.llm.text import (
    Words,
    extend_hash,
    counts_to_offsets,
    mix64,
    make_text_udf,
    unpack_bytes,
)

SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
SENTENCE_MARKS = b".!?"
REPEAT_WINDOW = 5

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_sentence_marks",
    "n_capital_words",
    "n_doubled_words",
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for the full text; all are 0 for null or empty text.

    ``word_chars`` counts code points in words. Blank lines are ignored, and a line is a duplicate
    if it equals an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs
    more than once, and ``n_doubled_words`` counts words equal to the preceding word.
    """
    fields = ", ".join(f"{name} long" for name in COUNT_FIELDS)
    return make_text_udf(_compute_counts, f"struct<{fields}>")(text)


def _compute_counts(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    vocab_bytes, offsets = unpack_bytes(words.vocabulary)

    def count_chars(characters: bytes) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(characters))
        return words.total(
            pa.array(np.diff(counts_to_offsets(byte_mask[vocab_bytes])[offsets]))
        )

    line_counts, distinct_line_counts = _count_lines(texts)
    is_doubled = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": line_counts,
        "n_digits": count_chars(DIGITS),
        "n_sentence_marks": count_chars(SENTENCE_MARKS),
        "n_capital_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_doubled_words": np.bincount(
            words.owners[1:][is_doubled], minlength=len(texts)
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name]) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = (
        line_lists.value_parent_indices().to_numpy()[has_word].astype(np.int64)
    )
    distinct_keys = np.unique(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    num_texts = len(texts)
    return np.bincount(text_indices, minlength=num_texts), np.bincount(
        distinct_keys >> 32, minlength=num_texts
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    Sorting by hash makes equal n-grams adjacent. Candidate pairs are then compared word by word to
    rule out hash collisions.
    """
    vocab_hashes = mix64(np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64))
    starts, hashes = words.windows(vocab_hashes[words.codes], REPEAT_WINDOW)
    hashes = extend_hash(hashes, words.owners[starts].astype(np.uint64))
    order = np.argsort(hashes)
    candidates = np.flatnonzero(np.diff(hashes[order]) == 0)
    left_starts = starts[order[candidates]]
    right_starts = starts[order[candidates + 1]]
    is_match = words.owners[left_starts] == words.owners[right_starts]
    for offset in range(REPEAT_WINDOW):
        is_match &= (
            words.codes[left_starts + offset] == words.codes[right_starts + offset]
        )
    repeat_starts = np.concatenate([left_starts[is_match], right_starts[is_match]])
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))
