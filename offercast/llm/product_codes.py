"""Product quantization: encode one byte per subvector, using codebooks fitted on all vectors.

Components are converted to integers as floor(scale * x), so codebooks and codes are exact and
independent of partitioning. Each bounded block of rows gets one ball tree per subspace. The trees
are built once and checkpointed; each k-means iteration traverses them and shuffles only sums per
centroid. The vectors themselves are never shuffled, regardless of duplicates or cluster skew.

Rows whose vector is null, or has a null or non-finite component, are dropped. Vectors that differ
from the most common dimension, or have a scaled component beyond ``MAX_COMPONENT``, are excluded
from fitting and get a null code. Rows are not deduplicated, and empty input returns no rows.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    forall,
    get,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from offercast.llm.anchors import BallTree, select_exact_dtype
from offercast.llm.frames import join_lookup, temp_column_name, flatten_struct
from offercast.llm.text import to_list_array, pack_bytes, unpack_bytes
from offercast.llm.workers import (
    Batches,
    limit_batch_bytes,
    map_batches,
    release_memory_after,
)
from offercast.operators.scratch import checkpoint, materialize
from offercast.sources import filesystem

# Components per block of rows, and the magnitude limit that keeps a block's sums within 64 bits.
BLOCK_COMPONENTS = 2**20
MAX_COMPONENT = 2**42
SLOTS_PER_CENTROID = 4

_TOTALS_SCHEMA = "entry int, axis int, count long, sum decimal(38, 0)"


@dataclass(frozen=True)
class QuantizerConfig:
    """Quantizer settings: ``parts`` subspaces, each with ``entries`` centroids.

    ``rounds`` is the number of k-means iterations.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1_024

    def __post_init__(self) -> None:
        if (
            min(self.parts, self.entries, self.scale) < 1
            or self.entries > 256
            or self.rounds < 0
        ):
            raise ValueError(
                "parts, entries and scale must be positive, and entries at most 256"
            )


DEFAULT_QUANTIZER_CONFIG = QuantizerConfig()


@dataclass(frozen=True)
class Codebooks:
    """``entries`` holds the integer centroids, indexed by subspace, centroid and component."""

    entries: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls, embeddings: DataFrame, shape: QuantizerConfig = DEFAULT_QUANTIZER_CONFIG
    ) -> Codebooks:
        """Fit codebooks with k-means, seeded from the vectors with the smallest ``vec_id``.

        Null ids sort last, and all vectors are used as seeds if there are too few. Each iteration
        moves a centroid to the mean of its assigned subvectors, rounded down; centroids of empty
        clusters are unchanged. The most common vector dimension must be divisible by ``parts``.
        """
        valid_df = embeddings.where(_is_finite() & _is_in_range(shape.scale))
        valid_df = valid_df.select("vec_id", "embedding")
        dim, seed_filter = _get_dimension_and_seed_filter(valid_df, shape)
        if dim % shape.parts:
            raise ValueError(
                f"vectors of length {dim} have no {shape.parts} equal parts"
            )

        valid_df = valid_df.where(size("embedding") == dim)
        sorted_df = valid_df.where(seed_filter).orderBy(
            asc_nulls_last("vec_id"), "embedding"
        )
        seeds = sorted_df.limit(shape.entries).toArrow()["embedding"].combine_chunks()
        codebooks = cls(
            _split_subvectors(seeds, shape.parts, dim // shape.parts, shape.scale),
            shape.scale,
        )
        if len(seeds) and shape.rounds:
            trees = map_batches(
                valid_df.drop("vec_id"), codebooks._plant, "part int, tree binary"
            )
            trees = checkpoint(trees)
            for _ in range(shape.rounds):
                codebooks = codebooks._improved(trees)
        return codebooks

    def encode(self, embeddings: DataFrame) -> DataFrame:
        """Add or replace the ``code`` and ``error`` columns without a shuffle.

        The code has one byte per subvector: the index of the nearest centroid, with ties going to
        the lowest. The error is the squared distance from those centroids, or null if it overflows
        64 bits. Codebooks fitted on empty input produce null codes.
        """

        @arrow_udf("struct<code binary, error long>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            blocks = (block for batch in batches for block in self._blocks(batch))
            yield from release_memory_after(
                _apply_to_non_null(self._encode_block, block) for block in blocks
            )

        limit_batch_bytes(embeddings.sparkSession)
        is_valid = (size("embedding") == self._length) & _is_in_range(self.scale)
        valid_embedding = when(is_valid & lit(self.entries.size > 0), col("embedding"))
        return flatten_struct(
            embeddings.where(_is_finite()), encode_udf(valid_embedding)
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code, in the original units. Null codes decode to null."""

        def reconstruct_vectors(codes: pa.Array) -> pa.Array:
            num_subspaces = len(self.entries)
            centroids = self.entries[
                np.arange(num_subspaces),
                unpack_bytes(codes)[0].reshape(-1, num_subspaces),
            ]
            return to_list_array(
                centroids.ravel() / self.scale, np.full(len(codes), self._length)
            )

        @arrow_udf("array<double>")
        def decode_udf(codes: pa.Array) -> pa.Array:
            return _apply_to_non_null(reconstruct_vectors, codes)

        return decode_udf(code)

    def sha256(self) -> str:
        """Hash the comma-joined centroid components, so codes can be matched to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new JSON file. Codes cannot be decoded without it."""
        centroids = self.entries
        payload = {
            "scale": self.scale,
            "shape": centroids.shape,
            "entries": centroids.tolist(),
        }
        filesystem.write_text(spark, path, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        payload = json.loads(filesystem.read_text(spark, path))
        return cls(
            np.array(payload["entries"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )

    @property
    def _length(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def _blocks(self, vectors: pa.Array) -> Iterator[pa.Array]:
        rows_per_block = max(BLOCK_COMPONENTS // self._length, 1)
        return (
            vectors[start : start + rows_per_block]
            for start in range(0, len(vectors), rows_per_block)
        )

    def _parts_of(self, vectors: pa.Array) -> np.ndarray:
        return _split_subvectors(
            vectors, self.entries.shape[0], self.entries.shape[2], self.scale
        )

    def _plant(self, batches: Batches) -> Batches:
        for batch in batches:
            for block in self._blocks(batch["embedding"]):
                trees = [
                    BallTree.build(points).to_bytes()
                    for points in self._parts_of(block)
                ]
                yield pa.record_batch(
                    {"part": np.arange(len(trees), dtype="i4"), "tree": trees}
                )

    def _totals(self, batches: Batches) -> Batches:
        """Yield a task's counts and sums per centroid, using Python ints to avoid overflow."""
        counts, sums = np.zeros((2, *self.entries.shape), object)
        for batch in batches:
            for subspace, tree_bytes in zip(
                batch["part"].to_pylist(), batch["tree"], strict=True
            ):
                count, total = BallTree.from_bytes(tree_bytes.as_py()).totals(
                    self.entries[subspace]
                )
                counts[subspace] += count[:, None].astype(object)
                sums[subspace] += total.astype(object)
        nonempty_idx = np.flatnonzero(counts).astype(np.int32)
        centroid_idx, axis = np.divmod(nonempty_idx, self.entries.shape[2])
        count = counts.ravel()[nonempty_idx].astype(np.int64)
        total = pa.array(sums.ravel()[nonempty_idx].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {"entry": centroid_idx, "axis": axis, "count": count, "sum": total}
        )

    def _improved(self, trees: DataFrame) -> Codebooks:
        """Run one k-means iteration, collecting at most one row per codebook component."""
        totals = map_batches(trees, self._totals, _TOTALS_SCHEMA).groupBy(
            "entry", "axis"
        )
        new_centroids = self.entries.reshape(-1, self.entries.shape[2]).copy()
        for centroid_idx, axis, count, total in totals.sum("count", "sum").collect():
            new_centroids[centroid_idx, axis] = int(total) // count
        return replace(self, entries=new_centroids.reshape(self.entries.shape))

    def _encode_block(self, vectors: pa.Array) -> pa.Array:
        subvectors = self._parts_of(vectors)
        codes = np.zeros(subvectors.shape[:2], np.uint8)
        errors = np.zeros(len(vectors), object)
        for subspace, points in enumerate(subvectors if len(vectors) else ()):
            centroids = self.entries[subspace]
            codes[subspace] = BallTree.build(points).assign(centroids)
            residuals = points - centroids[codes[subspace]]
            residuals = (
                residuals.astype(object)
                if select_exact_dtype(residuals) is object
                else residuals
            )
            errors += (residuals * residuals).sum(axis=1).astype(object)
        packed_codes = pack_bytes(
            codes.T.flatten(), np.arange(len(vectors) + 1) * len(subvectors)
        )
        int64_errors = pa.array(
            np.where(errors < 2**63, errors, None).tolist(), pa.int64()
        )
        return pa.StructArray.from_arrays(
            [packed_codes, int64_errors], ["code", "error"]
        )


def with_group_errors(encoded_df: DataFrame, group_col: str, name: str) -> DataFrame:
    """Add column ``name`` with the total ``error`` per ``group_col``, treating nulls as one group.

    This shows whether some classes are quantized less accurately than others. ``encoded_df`` is
    read more than once, and sums that overflow 64 bits are null.
    """
    join_key = temp_column_name()
    keyed_df = encoded_df.withColumn(join_key, struct(group_col)).drop(name)
    total_error = F.sum(col("error").cast("decimal(20, 0)")).try_cast("long")
    return join_lookup(
        keyed_df,
        materialize(keyed_df.groupBy(join_key).agg(total_error.alias(name))),
        join_key,
    ).drop(join_key)


def _is_finite() -> Column:
    return forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))


def _is_in_range(scale: int) -> Column:
    return (
        greatest(array_max("embedding"), -array_min("embedding"))
        < MAX_COMPONENT / scale
    )


def _get_dimension_and_seed_filter(
    embeddings: DataFrame, shape: QuantizerConfig
) -> tuple[int, Column]:
    """Return the most common dimension and a filter that keeps the seed ids and few others.

    Ids are hashed into slots, and the n-th smallest slot minimum is an upper bound on the n-th
    smallest id. Without the filter, every partition would send its own top n vectors to one task.
    """
    slot = pmod(xxhash64("vec_id"), lit(SLOTS_PER_CENTROID * shape.entries))
    id_upper_bound = get(sort_array(collect_list("smallest")), shape.entries - 1)
    most_common = (
        embeddings.groupBy(size("embedding").alias("length"), slot)
        .agg(F.count("*").alias("rows"), F.min("vec_id").alias("smallest"))
        .groupBy("length")
        .agg(F.sum("rows").alias("rows"), id_upper_bound.alias("last_id"))
        .orderBy(desc("rows"), "length")
        .first()
    )
    if most_common is None:
        return shape.parts, lit(True)
    return most_common.length, (
        lit(True)
        if most_common.last_id is None
        else col("vec_id") <= most_common.last_id
    )


def _split_subvectors(
    vectors: pa.Array, parts: int, width: int, scale: int
) -> np.ndarray:
    """Split vectors into scaled integer subvectors, indexed by subspace, vector and component."""
    scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale).astype(
        np.int64
    )
    return np.ascontiguousarray(
        scaled.reshape(len(vectors), parts, width).transpose(1, 0, 2)
    )


def _apply_to_non_null(
    func: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    """Apply ``func`` to the non-null values, keeping nulls in their original positions."""
    is_null = values.is_null().to_numpy(zero_copy_only=False)
    return func(values.drop_null()).take(
        pa.array(np.cumsum(~is_null) - 1, mask=is_null)
    )
