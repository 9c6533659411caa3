"""Audit how term distributions differ between the sources of a corpus, per language.

A merged stripe holds a term's count in every source of its language. That is enough to compute the
term's contribution to the distance between any two sources and to find where it is overrepresented,
so counts from different sources are never joined. All arithmetic uses integers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from offercast.llm.frames import join_lookup
from offercast.llm.stripes import SPILL_CELLS, build_partial_stripes, merge_stripes
from offercast.llm.text import sanitize_text
from offercast.operators.scratch import materialize

PAIR, TERM = "pair", "term"

# Approximate tile size. A task compares its sources with the rest of their language on its terms.
SOURCES_PER_TILE = 256
TERMS_PER_TILE = 1_024
# Stripes are sparse, so limit how many counts are expanded into a dense matrix at a time.
COUNTS_AT_ONCE = 2**20

_GROUP_KEYS = ("lang", "source")
_TILE_KEYS = ("lang", "term_block", "source_block")


@dataclass(frozen=True)
class AuditConfig:
    """The minimum document frequency, additive smoothing and number of top terms per source."""

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50

    def __post_init__(self) -> None:
        if min(self.min_documents, self.smoothing, self.top_terms) < 1:
            raise ValueError("all rules of an audit must be positive")


DEFAULT_AUDIT_CONFIG = AuditConfig()


def audit_sources(
    documents: DataFrame,
    config: AuditConfig = DEFAULT_AUDIT_CONFIG,
    spill_cells: int = SPILL_CELLS,
) -> DataFrame:
    """Return two ranked lists (``part``) of ``item`` and ``value`` per ``lang`` and ``source``.

    A language's vocabulary is the V terms in at least ``min_documents`` of its documents. Among N
    occurrences of these, a term's share is 1 + floor(10^9 (count + smoothing) / (N + smoothing V)).

    - ``pair`` lists every other source of the language, with the L1 distance between the two
      sources' shares over the vocabulary. The distance is 0 if the vocabulary is empty.
    - ``term`` lists the ``top_terms`` that occur in the source and whose share there most exceeds
      their share in the language, with that excess.

    ``rank`` starts at 1 and orders by descending value, then by item in UTF-8 order. A null text,
    language or source is treated as an empty string, and a source without terms still gets its
    pairs. Texts are never truncated and rows are not deduplicated. Empty input returns no rows,
    and other columns are ignored.
    """
    documents = documents.select(
        *(sanitize_text(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    stripes = materialize(
        merge_stripes(
            build_partial_stripes(documents, spill_cells), config.min_documents
        )
    )
    groups = materialize(_compute_group_totals(documents, stripes))
    tile_plan = materialize(_plan_tiles(groups, stripes))

    stripe_tiles = join_lookup(stripes, tile_plan, "lang").select(
        "lang", _block_id("term"), _explode_block_ids("source"), "term", "counts"
    )
    group_tiles = (
        join_lookup(groups, tile_plan, "lang")
        .select("*", _block_id("source").alias("own_block"), _explode_block_ids("term"))
        .select("*", _explode_block_ids("source"))
    )
    tile_results = materialize(
        stripe_tiles.groupBy(*_TILE_KEYS)
        .cogroup(group_tiles.groupBy(*_TILE_KEYS))
        .applyInArrow(
            lambda terms, sources: _compute_divergences(
                terms, sources, config, COUNTS_AT_ONCE
            ),
            "lang string, source string, part string, item string, value long",
        )
    )

    directed_pairs = tile_results.where(col("part") == PAIR)
    symmetric_pairs = directed_pairs.union(
        directed_pairs.select("lang", "item", "part", "source", "value")
    )
    pairs = symmetric_pairs.groupBy(*_GROUP_KEYS, "part", "item").agg(
        F.sum("value").alias("value")
    )
    terms = _add_rank(tile_results.where(col("part") == TERM)).where(
        col("rank") <= config.top_terms
    )
    return _add_rank(pairs).union(terms)


def shares(
    counts: np.ndarray, totals: np.ndarray, terms: int, smoothing: int
) -> np.ndarray:
    """Compute smoothed shares in parts per billion, using long division to avoid overflow."""
    divisor = totals + smoothing * terms
    quotient, remainder = 0, counts + smoothing
    for _ in range(3):
        digits, remainder = np.divmod(1_000 * remainder, divisor)
        quotient = 1_000 * quotient + digits
    return 1 + quotient


def _compute_group_totals(documents: DataFrame, stripes: DataFrame) -> DataFrame:
    """Sum vocabulary term counts as ``total`` for every language and source, including zeros."""
    zero_counts = documents.select(*_GROUP_KEYS, lit(0).alias("count"))
    counts = stripes.select("lang", inline("counts")).union(zero_counts)
    return counts.groupBy(*_GROUP_KEYS).agg(F.sum("count").alias("total"))


def _plan_tiles(groups: DataFrame, stripes: DataFrame) -> DataFrame:
    """Compute each language's vocabulary size (``terms``) and its term and source block counts."""
    sources_and_terms = groups.select(*_GROUP_KEYS).unionByName(
        stripes.select("lang", "term"), True
    )
    return sources_and_terms.groupBy("lang").agg(
        count("term").alias("terms"),
        (floor(count("term") / TERMS_PER_TILE) + 1).alias("term_blocks"),
        (floor(count("source") / SOURCES_PER_TILE) + 1).alias("source_blocks"),
    )


def _block_id(name: str) -> Column:
    return pmod(xxhash64(name), f"{name}_blocks").alias(f"{name}_block")


def _explode_block_ids(name: str) -> Column:
    return explode(sequence(lit(0), col(f"{name}_blocks") - 1)).alias(f"{name}_block")


def _compute_divergences(
    stripes: pa.Table, groups: pa.Table, config: AuditConfig, max_dense_cells: int
) -> pa.Table:
    """For each source in a block, compute distances to later sources and top overrepresented terms."""
    groups, stripes = groups.sort_by("source"), stripes.sort_by("term")
    sources = groups["source"].combine_chunks()
    totals = groups["total"].to_numpy()
    block_sources = np.flatnonzero(
        pc.equal(groups["own_block"], groups["source_block"])
    )
    distances = np.zeros((len(block_sources), len(sources)), np.int64)
    excesses = np.zeros((len(block_sources), len(stripes)), np.int64)

    vocab_size = groups["terms"][0].as_py()
    batch_size = max(max_dense_cells // len(sources), 1)
    for start in range(0, len(stripes), batch_size):
        batch = slice(start, start + batch_size)
        counts = _pivot_by_source(stripes["counts"][batch].combine_chunks(), sources)
        source_shares = shares(counts, totals[:, None], vocab_size, config.smoothing)
        lang_shares = shares(
            counts.sum(axis=0), totals.sum(), vocab_size, config.smoothing
        )
        excesses[:, batch] = np.where(
            counts[block_sources] > 0, source_shares[block_sources] - lang_shares, 0
        )
        for source, distance in zip(block_sources, distances, strict=True):
            distance[source + 1 :] += np.abs(
                source_shares[source + 1 :] - source_shares[source]
            ).sum(axis=1)

    def build_rows(
        source: int, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        key_columns = groups.select(_GROUP_KEYS).take(np.full(len(items), source))
        value_columns = {
            "part": pa.repeat(part, len(items)),
            "item": items,
            "value": values,
        }
        return pa.table(
            {name: key_columns[name] for name in _GROUP_KEYS} | value_columns
        )

    results = []
    for source, distance, excess in zip(
        block_sources, distances, excesses, strict=True
    ):
        results.append(
            build_rows(source, PAIR, sources[source + 1 :], distance[source + 1 :])
        )
        overrepresented = np.flatnonzero(excess > 0)
        top_indices = overrepresented[
            np.argsort(-excess[overrepresented], kind="stable")[: config.top_terms]
        ]
        results.append(
            build_rows(
                source, TERM, stripes["term"].take(top_indices), excess[top_indices]
            )
        )
    return pa.concat_tables(results).combine_chunks() if results else pa.table({})


def _pivot_by_source(stripes: pa.Array, sources: pa.Array) -> np.ndarray:
    """Build a dense count matrix with one row per source and one column per stripe."""
    source_names, source_counts = map(stripes.flatten().field, ("source", "count"))
    counts = np.zeros((len(sources), len(stripes)), np.int64)
    counts[pc.index_in(source_names, sources), stripes.value_parent_indices()] = (
        source_counts
    )
    return counts


def _add_rank(items: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    return items.withColumn("rank", row_number().over(window))
