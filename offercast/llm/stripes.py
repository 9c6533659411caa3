"""Count terms using the stripes pattern: one row per language and term, with per-source counts.

Each task pre-aggregates its documents in a hash table of stripes and spills it to the shuffle when
full. Each key produces one row per spill regardless of term frequency or source size, which avoids
hot keys in the shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct

from offercast.llm.text import (
    SLICE_BYTES,
    Lexicon,
    to_list_array,
    pack_bytes,
    iter_batch_bounds,
    unpack_bytes,
)
from offercast.llm.workers import Batches, map_batches

# Spill the table when it reaches either limit: number of cells or total term bytes.
SPILL_CELLS = 1_000_000
SPILL_TERM_BYTES = 16 * 2**20
STRIPES_PER_BATCH = 32_768

_STRIPE_SCHEMA = "lang string, term string, documents long, counts array<struct<source string, count long>>"


def build_partial_stripes(
    documents: DataFrame, spill_cells: int = SPILL_CELLS
) -> DataFrame:
    """Build partial stripes per partition. ``lang``, ``source`` and ``text`` must be non-null.

    A term is a run of ASCII letters (lowercased) and non-ASCII characters. The ``documents``
    column holds the term's document frequency, which is exact because a document is never split
    across spills.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        table = _StripeTable(spill_cells)
        for batch in batches:
            for start, stop in iter_batch_bounds(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                table.add(batch[start:stop])
                if table.is_full():
                    yield from table.stripes()
                    table = _StripeTable(spill_cells)
        yield from table.stripes()

    return map_batches(
        documents.select("lang", "source", "text"), aggregate_partition, _STRIPE_SCHEMA
    )


def merge_stripes(stripes: DataFrame, min_documents: int) -> DataFrame:
    """Merge stripes by language and term, keeping terms in at least ``min_documents`` documents.

    All three aggregations share one shuffle. Most terms are rare and are filtered out before their
    counts are exploded.
    """
    key_cols = ["term", "lang"]
    return (
        stripes.withColumn(
            "documents", F.sum("documents").over(Window.partitionBy(*key_cols))
        )
        .where(col("documents") >= min_documents)
        .select(*key_cols, "documents", inline("counts"))
        .groupBy(*key_cols, "documents", "source")
        .agg(F.sum("count").alias("count"))
        .groupBy(*key_cols, "documents")
        .agg(collect_list(struct("source", "count")).alias("counts"))
    )


def extract_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts, returning all terms in order and the text index of each term."""
    data, offsets = unpack_bytes(pc.ascii_lower(texts))
    in_term = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    prev_in_term = np.append(False, in_term)
    prev_in_term[offsets] = False
    is_term_start = in_term & ~prev_in_term[:-1]
    term_bytes = data[in_term]
    terms = pack_bytes(
        term_bytes, np.append(np.flatnonzero(is_term_start[in_term]), len(term_bytes))
    )
    terms_per_text = np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))
    return terms.dictionary_encode(), np.repeat(np.arange(len(texts)), terms_per_text)


class _StripeTable:
    """Aggregation buffer of term and document frequencies per cell.

    A cell key packs the term id in the high bits and the (lang, source) group id in the low bits.
    """

    GROUP_BITS = 32

    def __init__(self, max_cells: int) -> None:
        self._max_cells = max_cells
        self._terms = Lexicon()
        self._groups: dict[tuple[str, str], int] = {}
        self._cells: list[pa.Table] = []

    def add(self, documents: pa.RecordBatch) -> None:
        group_keys = zip(
            documents["lang"].to_pylist(), documents["source"].to_pylist(), strict=True
        )
        group_ids = np.array(
            [self._groups.setdefault(key, len(self._groups)) for key in group_keys]
        )
        terms, text_ids = extract_terms(documents["text"])
        term_ids = self._terms.add(terms.dictionary)[terms.indices.to_numpy()]
        term_text_pairs, counts = np.unique(
            term_ids * len(group_ids) + text_ids, return_counts=True
        )
        cells = (
            term_text_pairs // len(group_ids) << self.GROUP_BITS
            | group_ids[term_text_pairs % len(group_ids)]
        )
        self._cells.append(
            pa.table({"cell": cells, "count": counts, "held": np.ones_like(counts)})
        )
        if sum(map(len, self._cells[1:])) > self._max_cells // 2:
            self._combine()

    def is_full(self) -> bool:
        num_entries = len(self._cells[0]) + len(self._groups)
        return (
            num_entries >= self._max_cells
            or self._terms.entries.nbytes >= SPILL_TERM_BYTES
        )

    def stripes(self) -> Batches:
        if not len(self._terms):
            return
        self._combine()
        cells, counts, doc_freq = (
            column.to_numpy() for column in self._cells[0].columns
        )
        term_ids, group_ids = np.divmod(cells, 2**self.GROUP_BITS)
        langs, sources = (
            pa.array(names, pa.string()) for names in zip(*self._groups, strict=True)
        )
        keys = (
            term_ids << self.GROUP_BITS
            | langs.dictionary_encode().indices.to_numpy()[group_ids]
        )
        order = np.argsort(keys)
        bounds = np.flatnonzero(np.diff(keys[order], prepend=-1, append=-1))
        for start in range(0, len(bounds) - 1, STRIPES_PER_BATCH):
            offsets = bounds[start : start + STRIPES_PER_BATCH + 1]
            rows = order[offsets[0] : offsets[-1]]
            first_rows = order[offsets[:-1]]
            fields = {"source": sources.take(group_ids[rows]), "count": counts[rows]}
            yield pa.record_batch(
                {
                    "lang": langs.take(group_ids[first_rows]),
                    "term": self._terms.entries.take(term_ids[first_rows]).view(
                        pa.string()
                    ),
                    "documents": np.add.reduceat(
                        doc_freq[rows], offsets[:-1] - offsets[0]
                    ),
                    "counts": to_list_array(
                        pa.record_batch(fields).to_struct_array(), np.diff(offsets)
                    ),
                }
            )

    def _combine(self) -> None:
        by_cell = pa.concat_tables(self._cells).group_by("cell", use_threads=False)
        totals = by_cell.aggregate([("count", "sum"), ("held", "sum")])
        renames = {"count_sum": "count", "held_sum": "held"}
        self._cells = [
            totals.select(["cell", *renames]).rename_columns(
                ["cell", *renames.values()]
            )
        ]
