"""Compute pairwise Pearson correlations of many columns in a single pass.

Each partition is reduced to a few moments per column pair, and only those are shuffled. The moments
of all pairs come from a few matrix products per batch, with a non-null mask restricting each pair
to the rows where both columns are present. Spark's built-in ``corr`` would need one aggregate per
pair, and fails on a constant column in ANSI mode.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from offercast.operators.small_tables import constant_table

_MOMENTS = ["size", "mean_x", "spread_x", "mean_y", "spread_y", "r"]
_SCHEMA = ", ".join(["pair long", *(f"{name} double" for name in _MOMENTS)])

# Variance is computed as a difference of sums. Below this fraction of those sums, it is unreliable
# because of catastrophic cancellation.
_MIN_VARIANCE_RATIO = 1e-3


def pairwise_correlations(
    df: DataFrame, datasets: Mapping[str, tuple[Column, Sequence[str]]]
) -> DataFrame:
    """Return ``pair_count`` and ``r`` per ``dataset`` and ordered pair ``column_a``, ``column_b``.

    A dataset is defined by a row filter and a list of columns. Each pair uses the rows where both
    columns are present; ``r`` is null if either column is constant on those rows.
    """
    value_cols, pairs, cells = [], [], set()
    for dataset, (condition, names) in datasets.items():
        for (x, a), (y, b) in combinations_with_replacement(
            enumerate(names, len(value_cols)), 2
        ):
            cells |= {(len(pairs), dataset, a, b), (len(pairs), dataset, b, a)}
            pairs.append((x, y))
        value_cols += [when(condition, col(name).cast("double")) for name in names]
    x_indices, y_indices = np.array(pairs).T

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros((len(_MOMENTS), len(pairs)))
        for batch in filter(len, batches):
            rows = np.column_stack([np.asarray(column) for column in batch.columns])
            partials = [
                acc,
                *(part[:, x_indices, y_indices] for part in masked_moments(rows)),
            ]
            acc = _merge_moments(*np.stack(partials, axis=1))
        yield pa.record_batch([np.arange(len(pairs)), *acc], ["pair", *_MOMENTS])

    def merge_pair_moments(partials: pa.Table) -> pa.Table:
        merged = _merge_moments(
            *(partials[name].to_numpy()[:, None] for name in _MOMENTS)
        )
        return pa.table([partials["pair"][:1], *merged], ["pair", *_MOMENTS])

    moments_df = (
        df.select(
            *(column.alias(f"value_{index}") for index, column in enumerate(value_cols))
        )
        .mapInArrow(compute_partition_moments, _SCHEMA)
        .groupBy("pair")
        .applyInArrow(merge_pair_moments, _SCHEMA)
    )
    matrix_df = constant_table(
        df.sparkSession,
        cells,
        "pair long, dataset string, column_a string, column_b string",
    )
    return matrix_df.join(moments_df, "pair", "left").select(
        "dataset",
        "column_a",
        "column_b",
        coalesce(col("size").cast("long"), lit(0)).alias("pair_count"),
        when((col("spread_x") > 0) & (col("spread_y") > 0), col("r")).alias("r"),
    )


def masked_moments(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield partial moments of all pairs, indexed by moment, column x and column y.

    NaN marks a missing value. Columns are standardised over all their values, which usually gives
    a single result. However, a column x may have a much smaller variance, or even be constant, on
    the rows where y is present. In that case, the rows with and without y are standardised and
    processed separately.
    """
    is_present = ~np.isnan(rows)
    mask = is_present.astype(float)
    pair_counts = mask.T @ mask
    column_counts = pair_counts.diagonal()
    divisors = np.maximum(pair_counts, 1)
    mean, std, z_scores, _ = _standardise(
        mask / divisors.diagonal(), rows, np.zeros_like(rows)
    )

    z_means = z_scores.T @ mask / divisors
    mean_squares = (z_scores * z_scores).T @ mask / divisors
    variances = mean_squares - z_means**2
    is_unstable = (variances < _MIN_VARIANCE_RATIO * (1 + mean_squares)) & (
        std[:, None] > 0
    )
    is_unstable &= (pair_counts > 0) & (pair_counts < column_counts[:, None])
    if is_unstable.any():
        has_y = is_present[:, is_unstable.sum(axis=0).argmax()]
        yield from masked_moments(rows[has_y])
        yield from masked_moments(rows[~has_y])
        return

    z_stds = np.sqrt(np.maximum(variances, 0))
    r = _safe_divide(
        z_scores.T @ z_scores / divisors - z_means * z_means.T, z_stds * z_stds.T
    )
    means = mean[:, None] + std[:, None] * z_means
    stds = std[:, None] * z_stds
    yield np.stack([pair_counts, means, stds, means.T, stds.T, r])


def _merge_moments(counts, means_x, stds_x, means_y, stds_y, r) -> np.ndarray:
    """Merge partial moments along the first axis."""
    total_count = counts.sum(axis=0)
    weights = _safe_divide(counts, total_count)
    mean_x, std_x, offsets_x, rel_stds_x = _standardise(weights, means_x, stds_x)
    mean_y, std_y, offsets_y, rel_stds_y = _standardise(weights, means_y, stds_y)
    pooled_r = (weights * (offsets_x * offsets_y + r * rel_stds_x * rel_stds_y)).sum(
        axis=0
    )
    return np.stack([total_count, mean_x, std_x, mean_y, std_y, pooled_r.clip(-1, 1)])


def _standardise(weights: np.ndarray, means: np.ndarray, stds: np.ndarray) -> tuple:
    """Return each column's overall mean and std, and each group's offset and std in units of it.

    A single row is a group with zero standard deviation, and groups with zero weight are ignored.
    Shifting by an observed value keeps a constant column exactly constant, and dividing by the
    largest magnitude before squaring prevents overflow.
    """
    has_weight = weights > 0
    means = np.where(has_weight, means, 0)
    shift = np.take_along_axis(means, weights.argmax(axis=0)[None], axis=0)[0]
    mean = shift + (weights * (means - shift)).sum(axis=0)
    offsets = np.where(has_weight, means - mean, 0)
    max_abs = np.maximum(np.abs(offsets), stds).max(axis=0)
    scaled_squares = (
        _safe_divide(offsets, max_abs) ** 2 + _safe_divide(stds, max_abs) ** 2
    )
    std = max_abs * np.sqrt((weights * scaled_squares).sum(axis=0))
    return mean, std, _safe_divide(offsets, std), _safe_divide(stds, std)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the divisor is 0."""
    return values / np.where(divisors > 0, divisors, np.inf)
