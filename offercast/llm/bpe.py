"""Byte-level BPE as a tree reduction over a monoid.

Encodings form a monoid: the product of two is the encoding of their concatenated bytes. Each piece
of text is recursively halved down to a few bytes, and the halves' encodings are joined bottom-up.

A join only re-encodes a window around the split point. This is exact because a token sequence is
the BPE encoding of its bytes if and only if each adjacent pair is the encoding of its own bytes:
the first merge across a boundary would also happen with the two tokens alone. If the window's first
and last tokens are unchanged, every pair in the result comes from a valid encoding, so the tokens
outside it remain valid. Otherwise the window doubles on the side that changed.

All transformations here are narrow and need no shuffle. They return one row per input row,
including duplicates, and overwrite input columns that share a name with an output column. Null
text is treated as empty and has no tokens.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, is_valid_utf8, lit

from offercast.llm.frames import flatten_struct
from offercast.llm.text import (
    SLICE_BYTES,
    BoundedCache,
    to_list_array,
    counts_to_offsets,
    pack_bytes,
    concat_ranges,
    iter_batch_bounds,
    make_text_udf,
    unpack_bytes,
    find_word_boundaries,
)

# The pre-tokenization pattern that byte-level vocabularies expect. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Latin letters with an optional leading space: always exactly one match of SPLIT_PATTERN.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Letters and digits added after Unicode 16.0, the version that tiktoken uses to split text.
POST_UNICODE_16_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
POST_UNICODE_16_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

LEAF_BYTES = 4
DECODE_FAN_IN = 32
PACKED_ID_DTYPE = np.dtype("<u4")
TOKEN_CONTINUATION = -1

Bytes = Entries = Places = np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Maps each token's bytes to its rank, which is both its id and its merge priority."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load base64 token and rank lines, by default from TOKENIZER_DIR's multilingual file."""
        path = path or Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE)
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def spellings(self) -> list[bytes | None]:
        """Return the token bytes indexed by id, with None for unused ids."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]


def compile_split_pattern() -> regex.Pattern:
    """Compile ``SPLIT_PATTERN`` with Unicode 16.0 letters and digits, even if ``regex`` is newer."""
    pattern = SPLIT_PATTERN
    for category, ranges in (
        (r"\p{L}", POST_UNICODE_16_LETTERS),
        (r"\p{N}", POST_UNICODE_16_DIGITS),
    ):
        excluded = regex.sub(
            r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), ranges
        )
        pattern = pattern.replace(category, f"[{category}--[{excluded}]]")
    return regex.compile(pattern, regex.VERSION1)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of the whole ``text`` without special tokens."""
    encoder = Encoder(vocabulary)
    encode_udf = make_text_udf(
        lambda texts: to_list_array(*encoder.encode(texts)), "array<int>"
    )
    return documents.withColumn("token_ids", encode_udf("text"))


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in ``text`` without transferring their ids from the Python worker."""
    encoder = Encoder(vocabulary)
    return make_text_udf(lambda texts: pa.array(encoder.encode(texts)[1]), "long")(text)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    decoder = Decoder(vocabulary)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = batch.value_lengths().fill_null(0).to_numpy()
            for start, stop in iter_batch_bounds(counts, SLICE_BYTES):
                ids = batch[start:stop].flatten().fill_null(-1).to_numpy()
                yield decoder.decode(ids, counts[start:stop])

    return encoded.withColumn("decoded", decode_batches("token_ids"))


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``decoded`` in a single Python UDF pass.

    If ``packed`` is true, ids are stored as binary little-endian unsigned 32-bit integers instead
    of an array, so a training job can memory-map them directly.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids, counts = encoder.encode(texts)
        if packed:
            token_ids = pack_bytes(
                ids.astype(PACKED_ID_DTYPE),
                counts_to_offsets(counts) * PACKED_ID_DTYPE.itemsize,
            )
        else:
            token_ids = to_list_array(ids, counts)
        columns = [pa.array(counts), token_ids, decoder.decode(ids, counts)]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "token_ids", "decoded"])

    fields = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    return flatten_struct(
        documents, make_text_udf(round_trip, f"struct<{fields}>")("text")
    )


def encode_and_verify(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and the round-trip check ``decodes_to_text``.

    The decoded bytes are compared in the Python worker, so only a boolean is returned for them.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def verify_round_trip(texts: pa.Array) -> pa.Array:
        ids, counts = encoder.encode(texts)
        matches_input = pc.equal(decoder.decode(ids, counts), texts.cast(pa.binary()))
        columns = [pa.array(counts), to_list_array(ids, counts), matches_input]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "token_ids", "decodes_to_text"]
        )

    schema = "struct<n_tokens long, token_ids array<int>, decodes_to_text boolean>"
    encoded = flatten_struct(
        documents, make_text_udf(verify_round_trip, schema)("text")
    )
    is_valid = coalesce(is_valid_utf8("text"), lit(True))
    return encoded.withColumn("decodes_to_text", col("decodes_to_text") & is_valid)


class Encoder:
    """Encodes batches of texts, deduplicating pieces and reducing all their trees level by level.

    An intermediate encoding has one entry per byte: the id of the token that starts there, or
    ``TOKEN_CONTINUATION``. This lets a window be re-encoded in place without shifting other entries.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._spellings = pa.array(vocabulary.spellings(), pa.binary())
        self._pattern = compile_split_pattern()
        self._windows = BoundedCache(self._merge)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, text_offsets = unpack_bytes(texts)
        boundaries = find_word_boundaries(data, text_offsets)
        chunks = pack_bytes(data, boundaries).dictionary_encode()
        entries = self._encode_pieces(self._split(chunks.dictionary))
        token_offsets = counts_to_offsets(entries != TOKEN_CONTINUATION)[
            unpack_bytes(chunks.dictionary)[1]
        ]
        encoded = pack_bytes(
            entries[entries != TOKEN_CONTINUATION], token_offsets * entries.itemsize
        )
        packed, offsets = unpack_bytes(encoded.take(chunks.indices))
        counts = (
            np.diff(offsets[np.searchsorted(boundaries, text_offsets)])
            // entries.itemsize
        )
        return packed.view(entries.dtype), counts

    def _split(self, chunks: pa.Array) -> pa.Array:
        """Split chunks into pattern matches. Most chunks are one plain word and need no split."""
        data, offsets = unpack_bytes(chunks)
        chunks = chunks.view(pa.string())
        needs_split = pc.invert(pc.match_substring_regex(chunks, PLAIN_WORD_PATTERN))
        chunks_to_split = chunks.filter(needs_split).to_numpy(zero_copy_only=False)
        matches = pa.array(
            chain.from_iterable(map(self._pattern.findall, chunks_to_split)),
            pa.string(),
        )
        positions = np.flatnonzero(np.repeat(np.array(needs_split), np.diff(offsets)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[positions[unpack_bytes(matches)[1][:-1]]] = (
            True
        )
        return pack_bytes(data, np.flatnonzero(is_boundary))

    def _encode_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Encode pieces. A piece in the vocabulary stays one token, even if no merges produce it."""
        data, offsets = unpack_bytes(pieces)
        entries = np.full(len(data), TOKEN_CONTINUATION, np.int32)
        entries[offsets[:-1]] = (
            pc.index_in(pieces, self._spellings)
            .fill_null(TOKEN_CONTINUATION)
            .to_numpy()
        )
        is_pending = entries[offsets[:-1]] == TOKEN_CONTINUATION
        self._reduce(data, entries, offsets[:-1][is_pending], offsets[1:][is_pending])
        return entries

    def _reduce(
        self, data: Bytes, entries: Entries, starts: Places, ends: Places
    ) -> None:
        """Recursively encode both halves of each range and join them."""
        is_leaf = ends - starts <= LEAF_BYTES
        self._encode_windows(data, entries, starts[is_leaf], ends[is_leaf])
        if not is_leaf.all():
            starts, ends = starts[~is_leaf], ends[~is_leaf]
            midpoints = (starts + ends) // 2
            self._reduce(
                data, entries, np.append(starts, midpoints), np.append(midpoints, ends)
            )
            self._join(data, entries, np.stack([starts, midpoints, ends]))

    def _join(self, data: Bytes, entries: Entries, nodes: Places) -> None:
        """Join adjacent encodings (the monoid product). ``nodes`` has start, mid and end rows."""
        is_boundary = np.append(entries != TOKEN_CONTINUATION, True)
        boundaries = np.flatnonzero(is_boundary)
        tokens = entries[is_boundary[:-1]]
        first, mid, last = np.cumsum(is_boundary)[nodes] - 1
        low, high = mid - 1, mid + 1
        while len(mid):
            self._encode_windows(data, entries, boundaries[low], boundaries[high])
            left_changed = (low > first) & (entries[boundaries[low]] != tokens[low])
            right_changed = (high < last) & (
                entries[boundaries[high - 1]] != tokens[high - 1]
            )
            low = np.maximum(low - left_changed * (mid - low), first)
            high = np.minimum(high + right_changed * (high - mid), last)
            is_pending = left_changed | right_changed
            first, low, mid, high, last = np.stack([first, low, mid, high, last])[
                :, is_pending
            ]

    def _encode_windows(
        self, data: Bytes, entries: Entries, starts: Places, ends: Places
    ) -> None:
        positions = concat_ranges(starts, ends - starts)
        windows = pack_bytes(
            data[positions], counts_to_offsets(ends - starts)
        ).dictionary_encode()
        unique_windows = windows.dictionary.to_numpy(zero_copy_only=False)
        merged = pa.array(
            [self._windows[window] for window in unique_windows], pa.large_binary()
        )
        entries[positions] = unpack_bytes(merged.take(windows.indices))[0].view(
            entries.dtype
        )

    def _merge(self, window: bytes) -> bytes:
        """Encode a window with standard BPE, merging the lowest-ranked pairs, leftmost first."""
        size, get_rank = len(window), self._ranks.get
        end_by_start = list(range(1, size + 1))
        start_by_end = list(range(-1, size))
        pairs = (
            (get_rank(window[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)
        )
        heap = sorted([pair for pair in pairs if pair[0] is not None])
        while heap:
            _, start, mid, end = heapq.heappop(heap)
            if end_by_start[start] != mid or end_by_start[mid] != end:
                continue
            end_by_start[mid], end_by_start[start], start_by_end[end] = None, end, start
            if (
                start
                and (rank := get_rank(window[start_by_end[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, start_by_end[start], start, end))
            if (
                end < size
                and (rank := get_rank(window[start : end_by_start[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, end_by_start[end]))
        entries = [
            get_rank(window[i:end]) if end else TOKEN_CONTINUATION
            for i, end in enumerate(end_by_start)
        ]
        return array("i", entries).tobytes()


class Decoder:
    """Decodes batches of token id sequences."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = pa.array([*vocabulary.spellings(), None], pa.large_binary())

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Concatenate token bytes by tree reduction until each text is a single node.

        Adjacent nodes are contiguous in memory, so each level only drops the offsets between them.
        """
        unknown_id = len(self._spellings) - 1
        leaves = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, offsets = unpack_bytes(leaves)
        node_counts = counts
        while node_counts.max(initial=0) > 1:
            parent_counts = -(-node_counts // DECODE_FAN_IN)
            parent_indices = concat_ranges(np.zeros_like(parent_counts), parent_counts)
            first_children = (
                np.repeat(counts_to_offsets(node_counts)[:-1], parent_counts)
                + parent_indices * DECODE_FAN_IN
            )
            offsets = np.append(offsets[first_children], offsets[-1])
            node_counts = parent_counts
        roots = pack_bytes(data, offsets[counts_to_offsets(node_counts)])
        if not leaves.null_count:
            return roots
        cumulative_nulls = counts_to_offsets(
            leaves.is_null().to_numpy(zero_copy_only=False)
        )[counts_to_offsets(counts)]
        return roots.take(
            pa.array(np.arange(len(roots)), mask=np.diff(cumulative_nulls) > 0)
        )
