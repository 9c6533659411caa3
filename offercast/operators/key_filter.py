"""Prefilter a large table against a large key set, dropping most unmatched rows before a shuffle.

The keys are stored in a blocked Bloom filter (Putze, Sanders and Singler, 2007). Each key hashes to
one block and sets one bit in each of that block's words. The filter is a DataFrame with one row per
block, built by an aggregation and applied during the scan by a broadcast join.
Each key takes two bytes of the broadcast, regardless of its length.
"""

import math
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from offercast.operators.scratch import materialize

# The false positive rate is about 1% at the target load and about 50% at the maximum.
KEYS_PER_BLOCK = 48
MAX_KEYS_PER_BLOCK = 160

_HASH, _BLOCK = "_filter_hash", "_filter_block"
_WORD_COLUMNS = [f"_filter_word_{index}" for index in range(8)]
# Broadcast size of one block: its words, its ID and its hash table entry.
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS) + 32

Transform = Callable[[DataFrame], DataFrame]


def build_bloom_filter(keys: DataFrame, key_count: int, max_bytes: int) -> Transform:
    """Return a transform that keeps all rows matching ``keys``, plus a few false positives.

    The filter is capped at ``max_bytes``. If that is too small for ``key_count`` distinct keys, the
    false positive rate rises. At about 50%, no filter is built and the transform is a no-op. It is
    also a no-op for tables whose key column types differ, since those hash differently.
    """
    num_blocks = min(
        math.ceil(max(key_count, 1) / KEYS_PER_BLOCK), max_bytes // _BLOCK_BYTES
    )
    if max(key_count, 1) > num_blocks * MAX_KEYS_PER_BLOCK:
        return lambda df: df

    key_hash = xxhash64(*keys.columns)
    block_id = pmod(xxhash64(_HASH), lit(num_blocks))
    masks = {word: _bit_mask(index) for index, word in enumerate(_WORD_COLUMNS)}
    bloom_df = materialize(
        keys.select(key_hash.alias(_HASH))
        # Repartition first, or every task would shuffle a partial aggregate of nearly every block.
        .repartition(block_id)
        .groupBy(block_id.alias(_BLOCK))
        .agg(*(bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    all_set = reduce(
        and_, (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )

    def apply_filter(df: DataFrame) -> DataFrame:
        if df.select(*keys.columns).dtypes != keys.dtypes:
            return df
        hashed_df = df.withColumn(_HASH, key_hash)
        filtered_df = hashed_df.join(
            broadcast(bloom_df), (block_id == col(_BLOCK)) & all_set
        )
        return filtered_df.drop(_HASH, _BLOCK, *_WORD_COLUMNS)

    return apply_filter


def _bit_mask(word_index: int) -> Column:
    """Return a key's single-bit mask for a word, selected by six bits of the key's hash."""
    bit_index = shiftright(_HASH, 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
