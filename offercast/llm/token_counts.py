"""Exact token statistics from a histogram of tokenized document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. A corpus of T tokens has
at most about sqrt(2 T) distinct lengths, so downstream queries run against a small table.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, when, zeroifnull

from offercast.llm.bpe import Vocabulary, token_count
from offercast.llm.frames import with_running_totals, temp_column_name
from offercast.operators.scratch import materialize

LENGTHS_PER_BLOCK = 64


def length_histogram(
    documents: DataFrame, vocabulary: Vocabulary, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and token length ``n_tokens``, with suffix sums.

    The ``documents`` column counts documents of exactly that length. ``documents_at_least`` and
    ``tokens_at_least`` sum over that length and above; ``total_documents`` and ``total_tokens`` sum
    over the group. ``quantile`` is the fraction of documents that fit a context of that length, and
    ``truncated_tokens`` is the token total after truncating every document to it.

    Null text has length 0, null keys form their own group, and duplicate rows are each counted.
    Empty input returns no rows. Long texts are counted in full. Columns other than ``text`` and
    ``group_cols`` are ignored. A grouping column whose name collides with an output column is
    prefixed with ``by_``.
    """
    group_aliases = {temp_column_name(): name for name in group_cols}
    aliased_cols = (col(name).alias(alias) for alias, name in group_aliases.items())
    lengths = documents.select(
        *aliased_cols, token_count("text", vocabulary).alias("n_tokens")
    )
    counts = materialize(
        lengths.groupBy(*group_aliases, "n_tokens").agg(count("*").alias("documents"))
    )
    length = col("n_tokens")
    counts = counts.withColumns(
        {
            "tokens": length * col("documents"),
            "block": floor(length / LENGTHS_PER_BLOCK),
        }
    )
    running_totals = with_running_totals(
        counts, list(group_aliases), "block", ["n_tokens"], ["documents", "tokens"]
    )
    docs_at_least = col("documents_total") - col("documents_before")
    cumulative_docs = col("documents_before") + col("documents")
    histogram = running_totals.select(
        *group_aliases,
        "n_tokens",
        "documents",
        docs_at_least.alias("documents_at_least"),
        (col("tokens_total") - col("tokens_before")).alias("tokens_at_least"),
        col("documents_total").alias("total_documents"),
        col("tokens_total").alias("total_tokens"),
        (cumulative_docs / col("documents_total")).alias("quantile"),
        (col("tokens_before") + length * docs_at_least).alias("truncated_tokens"),
    )
    output_names = (
        f"by_{name}" if name in histogram.columns else name for name in group_cols
    )
    return histogram.withColumnsRenamed(
        dict(zip(group_aliases, output_names, strict=True))
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` per group and context limit.

    A ``context_limit`` need not be a length in the histogram: the totals come from the suffix sums
    of the next greater length.
    """
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    limit = col("context_limit")
    exploded_limits = explode(lit(sorted(set(limits))).cast("array<long>"))
    long_doc_count, long_doc_tokens = (
        zeroifnull(F.max(when(col("n_tokens") > limit, col(suffix_sum_col))))
        for suffix_sum_col in ("documents_at_least", "tokens_at_least")
    )
    tokens_lost = long_doc_tokens - limit * long_doc_count
    return (
        histogram.withColumn("context_limit", exploded_limits)
        .groupBy(*group_cols, limit)
        .agg(
            long_doc_count.alias("documents_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def length_quantiles(
    histogram: DataFrame, shares: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return exact length quantiles, one row per group and ``share``.

    Each quantile is the smallest ``n_tokens`` that covers at least that fraction of the documents.
    """
    if not all(0 <= share <= 1 for share in shares):
        raise ValueError("shares must lie between 0 and 1")
    # Use decimals to avoid floating-point error: 0.07 of 100 documents must be exactly 7.
    shares_array = lit([Decimal(str(share)) for share in set(shares)]).cast(
        "array<decimal(13, 12)>"
    )
    cumulative_docs = (
        col("total_documents") - col("documents_at_least") + col("documents")
    )
    return (
        histogram.withColumn("share", explode(shares_array))
        .where(cumulative_docs >= col("share") * col("total_documents"))
        .groupBy(*group_cols, col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
