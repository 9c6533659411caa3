"""Exact summary statistics, histograms and density curves of a numeric column named ``value``.

All of them first aggregate to a count per distinct value, so even a heavily skewed value takes only
one row. The distinct values stay distributed across the cluster.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from offercast.functions.columns import overflow_safe_statistic
from offercast.operators.scratch import materialize
from offercast.operators.sliced import SlicedFrame
from offercast.operators.small_tables import constant_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences (``weight``) of each non-null value per group."""
    non_null_df = df.where(col("value").isNotNull())
    return materialize(
        non_null_df.groupBy(*by, "value").agg(F.count("*").alias("weight"))
    )


def summarize(
    counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return the count, mean, sample std, min, max and exact quantiles per ``value_counts`` group.

    Quantiles interpolate linearly between neighbouring values. Spark's ``percentile`` gives the
    same results, but holds all distinct values of a group in the memory of one task.
    Sums that overflow are recomputed on scaled-down values, so results are finite where possible.
    """
    value = col("value").cast("double")
    weight = col("weight")
    count = col("value_count")
    raw_mean = overflow_safe_statistic(
        lambda scale: F.sum(value * scale * weight) / F.sum(weight)
    )
    mean = greatest(F.min(value), least(F.max(value), raw_mean))
    totals = counts.groupBy(*by).agg(
        F.sum(weight).alias("value_count"), mean.alias("mean")
    )
    ranked = (
        SlicedFrame.of(counts, by, ["value"])
        .running_sum(reached=weight)
        .lookup(totals)
        .rows
    )

    def value_at(index: Column) -> Column:
        return F.min(when(col("reached") > index, value))

    def quantile(q: float) -> Column:
        position = (count - 1) * q
        low = value_at(floor(position))
        high = value_at(ceil(position))
        frac = position - floor(position)
        return overflow_safe_statistic(
            lambda scale: low * scale + frac * (high * scale - low * scale)
        )

    def sample_std(scale: float) -> Column:
        sum_of_squares = F.sum(weight * (value * scale - col("mean") * scale) ** 2)
        return sqrt(try_divide(sum_of_squares, count - 1))

    return ranked.groupBy(*by, "value_count", "mean").agg(
        overflow_safe_statistic(sample_std).alias("std"),
        F.min("value").alias("min_value"),
        *(quantile(q).alias(name) for name, q in quantiles.items()),
        F.max("value").alias("max_value"),
    )


def histogram(df: DataFrame, max_bins: int = 50) -> DataFrame:
    """Build an equal-width histogram of integers, with bins sized by the Freedman-Diaconis rule."""
    spark = df.sparkSession
    counts = value_counts(df)
    summary = _summarize_all(counts)
    if summary is None:
        schema = "bin int, lower_edge double, upper_edge double, weight bigint, density double"
        return constant_table(spark, [], schema)

    value_range = summary.max_value - summary.min_value
    if value_range == 0:
        bins, start, width, bin_index = 1, summary.min_value - 0.5, 1.0, lit(0)
    else:
        bins = _bin_count(summary, max_bins)
        start = float(summary.min_value)
        width = value_range / bins
        # Use integer arithmetic so that a value on a bin edge is never rounded into the lower bin.
        scaled_expr = f"(CAST(value AS DECIMAL(20)) - ({summary.min_value})) * {bins}"
        bin_index = expr(f"least({scaled_expr} DIV {value_range}, {bins - 1})")

    binned = counts.select(bin_index.cast("int").alias("bin"), "weight")
    empty = constant_table(
        spark, [(index, 0) for index in range(bins)], "bin int, weight bigint"
    )
    return (
        binned.unionByName(empty)
        .groupBy("bin")
        .agg(
            (start + col("bin") * width).alias("lower_edge"),
            (start + (col("bin") + 1) * width).alias("upper_edge"),
            F.sum("weight").alias("weight"),
            (F.sum("weight") / (summary.value_count * width)).alias("density"),
        )
    )


def kernel_density(
    df: DataFrame, num_points: int = 200, margin: float = 3.0
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on an evenly spaced grid.

    The grid extends ``margin`` bandwidths beyond the minimum and maximum. The result is empty if
    the standard deviation is zero or undefined.
    """
    counts = value_counts(df)
    summary = _summarize_all(counts)
    if summary is None or not summary.std:
        return constant_table(
            df.sparkSession, [], "point int, value double, density double"
        )

    bandwidth = summary.std * summary.value_count**-0.2
    start = summary.min_value - margin * bandwidth
    step = (summary.max_value + margin * bandwidth - start) / (num_points - 1)
    grid_value = start + col("point") * step
    kernel = exp(-0.5 * ((grid_value - col("value")) / bandwidth) ** 2)
    norm_factor = summary.value_count * bandwidth * math.sqrt(2 * math.pi)
    return (
        counts.withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .groupBy("point")
        .agg((F.sum(col("weight") * kernel) / norm_factor).alias("density"))
        .select("point", grid_value.alias("value"), "density")
    )


def _summarize_all(counts: DataFrame) -> Row | None:
    return summarize(counts.withColumn("whole", lit(True)), ["whole"]).first()


def _bin_count(summary: Row, max_bins: int) -> int:
    twice_iqr = 2 * (Fraction(summary.p75) - Fraction(summary.p25))
    if twice_iqr == 0:
        return min(math.isqrt(summary.value_count), max_bins)
    # Find the fewest bins no wider than 2 * IQR / cbrt(n). Compare cubes to keep the result exact.
    threshold = (summary.max_value - summary.min_value) ** 3 * summary.value_count
    return next(
        (k for k in range(1, max_bins) if (k * twice_iqr) ** 3 >= threshold), max_bins
    )
