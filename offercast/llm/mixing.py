"""Mix sources to target weights by Efraimidis-Spirakis sampling, using only Spark SQL functions.

Each source first contributes as many full epochs as fit its target. The remainder is a weighted
sample without replacement: each document gets an exponential key divided by its quality, and
documents are selected in key order until their cumulative size fills the remaining budget.

The texts are scanned once. All later steps use only a few numeric values per document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    octet_length,
    regexp_count,
    regexp_replace,
    row_number,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from offercast.llm.frames import join_null_safe, replicate_rows, with_running_totals
from offercast.llm.text import WORD_PATTERN
from offercast.operators.scratch import materialize
from offercast.operators.small_tables import broadcast_if_small

# Fallback for a null, non-finite or non-positive quality, so that such documents are sampled last.
MIN_QUALITY = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weight_of`` maps the source column to its weight, ``volume`` is the size of the mix as a
    multiple of the corpus, and each source is capped at ``max_epochs`` times its own size.
    """

    weight_of: Callable[[Column], Column]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs <= 0:
            raise ValueError(
                "volume must not be negative, and max_epochs must be positive"
            )


def named_weights(weights: Mapping[str | None, float]) -> Callable[[Column], Column]:
    """Return a function that looks up weights by source name. Unlisted sources get weight 0."""

    def get_weight(source: Column) -> Column:
        cases = (when(source.eqNullSafe(name), float(w)) for name, w in weights.items())
        return coalesce(*cases, lit(0.0))

    return get_weight


def round_robin_weights(weights: Sequence[float]) -> Callable[[Column], Column]:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def get_weight(source: Column) -> Column:
        index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return get(lit([float(weight) for weight in weights]), index % len(weights))

    return get_weight


def word_count(text: Column | str) -> Column:
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN)))


def prose_ratio(text: Column | str) -> Column:
    """Return a cheap quality weight: the fraction of bytes in spaces and non-uppercase letters."""
    non_prose = regexp_replace(text, r"[ a-z\p{Ll}\p{Lo}]+", "")
    return 1 - try_divide(octet_length(non_prose), octet_length(text))


def plan_mix(
    documents: DataFrame, config: MixConfig, size: Column, quality: Column
) -> DataFrame:
    """Compute the number of copies of each document in the mix. Returns one row per input row.

    ``size`` is a document's length in the unit of the budget, such as words or tokens. The result
    has ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (``copies`` times ``size``),
    ``source``, ``copies`` and the ``fingerprint`` that ``apply_mix`` uses in its join key.

    Documents are never split, so a source misses its target by at most half a document. Sampling
    keys depend only on the seed, id, source and text, so results are deterministic regardless of
    partitioning. Null sources and ids are treated as ordinary values. A null or negative size
    counts as 0, and such documents are never selected. Long texts are measured in full and never
    truncated. Duplicate rows are counted separately and selected consecutively. An empty input
    returns no rows, and other columns are ignored.
    """
    keyed = materialize(_compute_sampling_keys(documents, size, quality, config.seed))
    targets = broadcast_if_small(materialize(compute_source_targets(keyed, config)))

    # For any quality distribution, the density of the log key is at most 1/e. A block therefore
    # holds less of its source than one shuffle partition would under an even distribution.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks = keyed.withColumn("block", floor(col("log_key") * num_partitions))
    sort_keys = ["log_key", "doc_id", "fingerprint"]
    running_totals = with_running_totals(
        blocks, ["source"], "block", sort_keys, ["size"]
    )

    doc_size = col("size")
    target = col("target")
    source_size = col("source_size")
    epochs = floor(try_divide(target, source_size))
    is_sampled = col("size_before") + doc_size / 2 <= target - epochs * source_size
    copies = when(doc_size > 0, epochs + is_sampled.cast("long")).otherwise(0)
    return join_null_safe(running_totals, targets, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * doc_size).alias("taken"),
        "source",
        copies.alias("copies"),
        "fingerprint",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, leaving its columns unchanged."""
    copy_counts = plan.groupBy("doc_id", "fingerprint").agg(
        F.sum("copies").alias("times")
    )
    return replicate_rows(documents, _fingerprint(), copy_counts)


def compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``source_size`` and ``target`` per ``source`` from rows with a ``size`` column.

    Budget above a source's cap is redistributed to the others by weight (water filling). With
    sources sorted by when they reach their cap, the final level is the maximum of the levels
    obtained by capping each prefix of that order. The windows hold only one row per source.
    """
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", greatest(config.weight_of(col("source")), lit(0.0)))
    )
    saturation_order = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    preceding_sources = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_sources = Window.partitionBy()
    budget = float(config.volume) * F.sum("source_size").over(all_sources)
    level = try_divide(
        budget - zeroifnull(F.sum(cap).over(preceding_sources)),
        F.sum(weight).over(all_sources)
        - zeroifnull(F.sum(weight).over(preceding_sources)),
    )
    allocation = weight * zeroifnull(F.max("level").over(all_sources))
    return sources.withColumn("level", when(weight > 0, level)).select(
        "source", "source_size", least(cap, allocation).alias("target")
    )


def _compute_sampling_keys(
    documents: DataFrame, size: Column, quality: Column, seed: int
) -> DataFrame:
    doc_stats = documents.select(
        "doc_id",
        "source",
        _fingerprint().alias("fingerprint"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        quality.cast("double").alias("quality"),
    )
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "fingerprint"), 12)
    exponential = -log((hash_bits + 0.5) / 2**52)
    has_valid_quality = (col("quality") > 0) & (col("quality") < float("inf"))
    weight = when(has_valid_quality, col("quality")).otherwise(MIN_QUALITY)
    return doc_stats.withColumn("log_key", log(exponential) - log(weight)).drop(
        "quality"
    )


def _fingerprint() -> Column:
    return xxhash64(isnull("source"), "source", "text")
