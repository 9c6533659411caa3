"""Word shingle sets and fast similarity sketches.

Implements the sketch of Dahlgaard, Knudsen and Thorup (2017). Each round hashes every shingle to a
bin and a value, and each bin keeps the minimum value from the earliest round that filled it.
A set is done once all its bins are filled, so t bins cost the set size plus about t log t hashes,
versus t times the set size for t separate MinHashes. The probability that two sets match in a bin
equals their Jaccard similarity, and the number of matching bins satisfies Chernoff bounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from offercast.llm.text import Words, extend_hash, counts_to_offsets, mix64

EMPTY_BIN = np.iinfo(np.uint64).max
# A bin entry packs the round index above the value bits, so earlier rounds take precedence.
VALUE_BITS = 52


@dataclass(frozen=True)
class ShingleSets:
    """One shingle set per text, stored as 64-bit ``hashes`` (sorted per set) and set ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of ``width`` words. Shorter texts form one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        word_offsets = counts_to_offsets(words.counts)
        starts, hashes = words.windows(word_hashes, width)

        short_ids = np.flatnonzero((words.counts > 0) & (words.counts < width))
        short_hashes = [
            xxhash.xxh3_64_intdigest(word_hashes[slice(*word_offsets[i:][:2])])
            for i in short_ids
        ]
        insert_positions = np.searchsorted(starts, word_offsets[short_ids])
        hashes = np.insert(hashes, insert_positions, np.array(short_hashes, np.uint64))
        text_ids = np.insert(words.owners[starts], insert_positions, short_ids)

        for start, stop in pairwise(counts_to_offsets(np.bincount(text_ids)).tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
        return cls(
            hashes[is_first], np.bincount(text_ids[is_first], minlength=len(texts))
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set. Identical sets have identical digests."""
        sets = np.split(self.hashes, counts_to_offsets(self.sizes)[1:-1])
        return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())

    def sketches(self, num_bins: int) -> np.ndarray:
        """Return one sketch of ``num_bins`` entries per set. Only empty sets have empty bins.

        Sets with unfilled bins after ``num_bins`` rounds get up to ``num_bins`` fallback rounds,
        each of which assigns all shingles to one fixed bin.
        """
        sketches = np.full((len(self.sizes), num_bins), EMPTY_BIN)
        hashes = self.hashes
        active_sets = np.flatnonzero(self.sizes)
        for round_index, seed in enumerate(
            mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
        ):
            if not len(active_sets):
                break
            round_hashes = mix64(hashes ^ seed)
            if round_index < num_bins:
                bin_indices = ((round_hashes & 0xFFFFFFFF) * num_bins >> 32).view(
                    np.int64
                )
            else:
                bin_indices = round_index - num_bins
            flat_indices = (
                np.repeat(active_sets * num_bins, self.sizes[active_sets]) + bin_indices
            )
            np.minimum.at(
                sketches.ravel(),
                flat_indices,
                round_index << VALUE_BITS | round_hashes >> 64 - VALUE_BITS,
            )
            has_empty_bins = (sketches[active_sets] == EMPTY_BIN).any(axis=1)
            hashes = hashes[np.repeat(has_empty_bins, self.sizes[active_sets])]
            active_sets = active_sets[has_empty_bins]
        return sketches

    def band_keys(self, num_bands: int, rows_per_band: int) -> np.ndarray:
        """Return one LSH key per set and band of ``rows_per_band`` bins, seeded by band number."""
        bands = mix64(self.sketches(num_bands * rows_per_band)).reshape(
            -1, num_bands, rows_per_band
        )
        keys = np.arange(1, num_bands + 1, dtype=np.uint64)
        for row in range(rows_per_band):
            keys = extend_hash(keys, bands[:, :, row])
        return keys.view(np.int64)
