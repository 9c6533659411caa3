"""Store a corpus as a single sequence of token ids, in ORC files sorted by ascending ``doc_id``.

Every column holds integers, which ORC run-length encodes: token ids are bit-packed, and the
increasing document ids and offsets are delta-encoded. Files are split into stripes that tasks read
in parallel. Selective reads are pruned at three levels before any token is decoded: the manifest
prunes files, stripe statistics prune stripes, and the row index with its Bloom filters on
``doc_id`` prunes row groups within a stripe.

A write task only knows offsets within its own file. The manifest adds each file's global start
offset; it is written last, so it also serves as the commit marker. ORC has no built-in checksums,
so the manifest also records one per file, which can be used to verify a copy of the store.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    bit_xor,
    col,
    count,
    exists,
    floor,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from offercast.llm.frames import with_running_totals
from offercast.llm.text import (
    SLICE_BYTES,
    to_list_array,
    counts_to_offsets,
    iter_batch_bounds,
    sanitize_text,
)
from offercast.llm.tokenizer_file import TokenizerFile
from offercast.llm.workers import Batches, limit_batch_bytes, map_batches
from offercast.operators.scratch import materialize
from offercast.operators.small_tables import (
    LARGE_BROADCAST_BYTES,
    broadcast_if_small,
    estimate_size,
)

PARTS_PER_BLOCK = 4_096

# ``begin`` and ``end`` are the document's token offsets within its file, identified by ``part``.
_ENCODED_SCHEMA = "doc_id long, part int, begin long, end long, token_ids array<int>"
_STORED_SCHEMA = f"{_ENCODED_SCHEMA}, checksum long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings.

    A stripe is the smallest unit a task reads, and a row group (one index entry) is the smallest
    unit that is decoded.
    """

    stripe_bytes: int = 16 * 2**20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"
    input_bytes_per_file: int = 48 * 2**20

    def files_for(self, documents: DataFrame) -> int:
        """Return the number of output files, targeting about ``input_bytes_per_file`` each.

        The count is rounded up to full task waves and capped at the session's shuffle partitions.
        Much smaller files would not fill a stripe, and every task has to re-encode common words.
        """
        spark = documents.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        num_waves = max(
            math.ceil(
                estimate_size(documents) / (self.input_bytes_per_file * num_cores)
            ),
            1,
        )
        return min(
            num_waves * num_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    @property
    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # Offsets are relative to a task's output, so each task must write a single file.
            "maxRecordsPerFile": 0,
            # This file version supports RLEv2 integer encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            # Each row is a whole document, so a stripe fills up long before the default 5,000 rows.
            "orc.rows.between.memory.checks": 64,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


DEFAULT_LAYOUT = OrcLayout()


@dataclass(frozen=True)
class TokenStore:
    """An ORC-backed store of tokenized documents.

    All reads return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` per document. ``start``
    is the global offset: the token count of all preceding documents, including their EOS tokens.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer: TokenizerFile,
        eos_token_id: int,
        layout: OrcLayout = DEFAULT_LAYOUT,
    ) -> TokenStore:
        """Tokenize each ``text`` in full, append ``eos_token_id``, and write to a new folder.

        Texts are shuffled once, before tokenization. Null or empty text is stored as just the EOS
        token, and very long texts use memory proportional to their length. Duplicate rows are kept.
        Texts that share a ``doc_id`` are ordered by hash, and null ids sort last. Empty input
        produces an empty store. Columns other than ``doc_id`` and ``text`` are ignored.
        """

        def encode_partition(batches: Batches) -> Batches:
            encode = tokenizer.encoder()
            partition_id = TaskContext.get().partitionId()
            tokens_written = 0
            for batch in batches:
                for start, stop in iter_batch_bounds(
                    pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
                ):
                    ids, counts = encode(batch["text"][start:stop])
                    ids_with_eos = np.insert(
                        ids, counts_to_offsets(counts)[1:], eos_token_id
                    )
                    offsets = tokens_written + counts_to_offsets(counts + 1)
                    tokens_written = offsets[-1]
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][start:stop],
                            "part": np.full(stop - start, partition_id, np.int32),
                            "begin": offsets[:-1],
                            "end": offsets[1:],
                            "token_ids": to_list_array(ids_with_eos, counts + 1),
                        }
                    )

        texts_df = documents.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        # Duplicate rows can go in any order, so salt them by source partition to reduce skew.
        tiebreakers = {"fingerprint": xxhash64("text"), "origin": spark_partition_id()}
        texts_df = texts_df.withColumns(tiebreakers)
        sort_keys = [asc_nulls_last("doc_id"), *tiebreakers]
        num_files = layout.files_for(documents)
        sorted_df = texts_df.repartitionByRange(
            num_files, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        store = cls(documents.sparkSession, folder)
        encoded_df = map_batches(
            sorted_df, encode_partition, _ENCODED_SCHEMA
        ).withColumn("checksum", _row_hash())
        encoded_df.write.options(**layout.options).orc(store._files)
        store._describe_parts().write.parquet(f"{folder}/manifest")
        return store

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per ``file``.

        Each row holds the file's ``part``, ``doc_id`` range, ``documents`` and ``tokens`` counts,
        ``checksum`` and global ``start`` offset.
        """
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def read(self) -> DataFrame:
        """Read all documents.

        Filters on ``doc_id`` are pushed down to stripe statistics, row indexes and Bloom filters.
        """
        return self._placed(self._scan([self._files]), self.manifest())

    def documents(self, doc_ids: Iterable[int]) -> DataFrame:
        """Read documents by id, scanning only files whose id range contains a requested id."""
        requested_ids = sorted(set(doc_ids))
        ids_array = lit(requested_ids).cast("array<long>")
        has_id_in_range = exists(
            ids_array, lambda x: x.between(col("min_doc_id"), col("max_doc_id"))
        )
        manifest_df = self.manifest().where(has_id_in_range)
        stored_df = self._scan(self._paths(manifest_df).values())
        return self._placed(
            stored_df.where(col("doc_id").isin(requested_ids)), manifest_df
        )

    def window(self, start: int, stop: int) -> DataFrame:
        """Read the documents that overlap the global token range ``[start, stop)``.

        Training runs use this to read their shard of the sequence or to resume from an offset.
        """
        file_start = col("start")
        file_end = col("start") + col("tokens")
        manifest_df = self.manifest().where(
            (file_start < stop) & (file_end > start) & lit(start < stop)
        )
        paths = self._paths(manifest_df)
        # At most two files partially overlap the range. Simple predicates allow ORC pushdown.
        boundary_dfs = [
            self._scan([paths.pop(entry.part)]).where(
                (col("begin") < stop - entry.start) & (col("end") > start - entry.start)
            )
            for entry in manifest_df.where(
                (file_start < start) | (file_end > stop)
            ).collect()
        ]
        return self._placed(
            reduce(DataFrame.union, boundary_dfs, self._scan(paths.values())),
            manifest_df,
        )

    def damaged_files(self) -> DataFrame:
        """Decode every stripe and return each ``file`` that fails validation, with its ``problem``.

        The problem is "missing" if none of its rows are readable, "altered" if any id, offset or
        row differs, and "unlisted" if the file is not in the manifest. An intact store returns no
        rows. Only a count and a checksum per task and file are shuffled.
        """
        reader = self.spark.read.schema(_STORED_SCHEMA).option(
            "ignoreCorruptFiles", True
        )
        file_stats_df = (
            reader.orc(self._files)
            .groupBy(_file_name())
            .agg(
                count("*").alias("rows_found"),
                bit_xor(_row_hash()).alias("checksum_found"),
            )
        )
        actual_rows = col("rows_found")
        expected_rows = col("documents")
        problem = (
            when(actual_rows.isNull(), "missing")
            .when(expected_rows.isNull(), "unlisted")
            .when(
                (actual_rows != expected_rows)
                | (col("checksum_found") != col("checksum")),
                "altered",
            )
        )
        joined_df = self.manifest().join(file_stats_df, "file", "full")
        return joined_df.select("file", problem.alias("problem")).dropna()

    @property
    def _files(self) -> str:
        return f"{self.folder}/ids"

    def _paths(self, manifest_df: DataFrame) -> dict[int, str]:
        return {row.part: f"{self._files}/{row.file}" for row in manifest_df.collect()}

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(_STORED_SCHEMA).orc(list(paths))

    def _describe_parts(self) -> DataFrame:
        """Build the manifest from the committed files, reading only their scalar columns."""
        file_stats_df = (
            self._scan([self._files])
            .groupBy("part", _file_name())
            .agg(
                F.min("doc_id").alias("min_doc_id"),
                F.max("doc_id").alias("max_doc_id"),
                count("*").alias("documents"),
                F.max("end").alias("tokens"),
                bit_xor("checksum").alias("checksum"),
            )
        )
        blocks_df = materialize(file_stats_df).withColumn(
            "block", floor(col("part") / PARTS_PER_BLOCK)
        )
        running_totals = with_running_totals(
            blocks_df, [], "block", ["part"], ["tokens"]
        )
        return running_totals.select(
            *file_stats_df.columns, col("tokens_before").alias("start")
        )

    @staticmethod
    def _placed(stored_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
        file_offsets_df = broadcast_if_small(
            manifest_df.select("part", "start"), LARGE_BROADCAST_BYTES
        )
        return stored_df.join(file_offsets_df, "part").select(
            "doc_id",
            (col("start") + col("begin")).alias("start"),
            (col("end") - col("begin")).alias("n_tokens"),
            "token_ids",
        )


def with_checksums(df: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of ``token_ids`` as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def compute_crc32(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = batch.flatten().to_numpy().astype("<u4")
            spans = pairwise(
                counts_to_offsets(
                    batch.value_lengths().fill_null(0).to_numpy()
                ).tolist()
            )
            yield pa.array(
                [zlib.crc32(ids[begin:end]) for begin, end in spans], pa.int64()
            )

    limit_batch_bytes(df.sparkSession)
    return df.withColumn("ids_crc32", compute_crc32("token_ids"))


def _row_hash() -> Column:
    return xxhash64("doc_id", "part", "begin", "end", "token_ids")


def _file_name() -> Column:
    return col("_metadata.file_name").alias("file")
