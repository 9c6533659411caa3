"""Arrow text utilities: size-bounded batching, word splitting and word n-gram hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from offercast.llm.workers import limit_batch_bytes, release_memory_after

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Working memory is a small multiple of this, or of the longest text if that is larger.
SLICE_BYTES = 2 * 2**20


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable:
    """Wrap a function over an Arrow string array as a Spark UDF on a text column.

    ``batch_fn`` receives whole texts in size-bounded slices. Nulls are replaced with empty
    strings, and invalid UTF-8 bytes with U+FFFD.
    """

    def iter_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in iter_batch_bounds(
                pc.binary_length(batch).to_numpy(), SLICE_BYTES
            ):
                yield batch[start:stop]

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(map(batch_fn, iter_slices(batches)))

    limit_batch_bytes(SparkSession.active())
    text_udf = arrow_udf(process_batches, return_type)
    return lambda text: text_udf(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def iter_batch_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges that exceed ``target_size`` by at most their last item."""
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(sizes)]
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def unpack_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as one flat byte array, along with their offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. Inverse of ``unpack_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that the byte-level split pattern never matches or looks across.

    Boundaries fall at the edges of each text, before a comma or period that follows a lowercase
    ASCII letter, and before a space or newline that follows a known non-whitespace character
    (visible ASCII, or U+00C0 to U+07FF).
    """
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (
        (data[1:] == 0x20) | (data[1:] == 0x0A)
    )
    before_punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[before_punct + 1] = (data[before_punct] >= ord("a")) & (
        data[before_punct] <= ord("z")
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hash(hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash by one item, which should itself be a well-mixed hash."""
    return (hashes ^ (hashes >> 29)) * np.uint64(0x9E3779B97F4A7C15) + item_hashes


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, dictionary-encoded against a shared vocabulary.

    Computations that depend only on the word itself run once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        word_lists = pc.ascii_split_whitespace(texts)
        flat_words = word_lists.flatten()
        is_word = pc.binary_length(flat_words).to_numpy() > 0
        encoded = flat_words.dictionary_encode()
        text_indices = word_lists.value_parent_indices().to_numpy()[is_word]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            text_indices,
            counts,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values`` (one count per vocabulary entry) over the words of each text."""
        values = vocab_values.to_numpy(zero_copy_only=False)[self.codes]
        return np.diff(counts_to_offsets(values)[counts_to_offsets(self.counts)])

    def windows(
        self, word_hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words within a text."""
        num_windows = max(len(word_hashes) - width + 1, 0)
        hashes = word_hashes[:num_windows]
        for offset in range(1, width):
            hashes = extend_hash(hashes, word_hashes[offset : offset + num_windows])
        starts = np.flatnonzero(self.owners[:num_windows] == self.owners[width - 1 :])
        return starts, hashes[starts]


class Lexicon:
    """Assigns sequential ids to byte strings in first-seen order, across batches."""

    def __init__(self) -> None:
        self.entries = pa.array([], pa.binary())

    def __len__(self) -> int:
        return len(self.entries)

    def add(self, distinct_values: pa.Array) -> np.ndarray:
        """Return the id of each string, appending unseen strings to ``entries``."""
        # Build the hash table on the batch (the smaller side) and probe it with the known entries.
        batch_indices = pc.index_in(self.entries, distinct_values)
        ids = np.full(len(distinct_values), -1)
        ids[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        is_new = ids < 0
        ids[is_new] = len(self) + np.arange(np.count_nonzero(is_new))
        self.entries = pa.concat_arrays([self.entries, distinct_values.filter(is_new)])
        return ids


class BoundedCache(dict):
    """Memoizes a bytes-to-bytes function for short keys, evicting all entries when full."""

    MAX_BYTES = 32 * 2**20
    MAX_KEY_LENGTH = 64
    # Per-entry overhead of the key object, value object and dict slot, excluding the payload.
    ENTRY_BYTES = 120

    def __init__(self, function: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self._function, self._bytes = function, 0

    def __missing__(self, key: bytes) -> bytes:
        value = self._function(key)
        if len(key) <= self.MAX_KEY_LENGTH:
            if self._bytes >= self.MAX_BYTES:
                self.clear()
                self._bytes = 0
            self[key] = value
            self._bytes += len(key) + len(value) + self.ENTRY_BYTES
        return value
