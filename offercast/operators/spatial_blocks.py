"""Partition the points in each cell into size-bounded blocks with tight bounding boxes.

Oversized blocks get a multi-way split at the quantiles of their highest-variance axes. Only points
in those blocks are materialized again; all other points stay in their existing table.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    floor,
    least,
    lit,
    log2,
    percentile_approx,
    size,
    sort_array,
    struct,
    var_pop,
    when,
    xxhash64,
)

from offercast.operators.scratch import materialize
from offercast.operators.small_tables import broadcast_if_small

BLOCK_KEYS = ["cell", "block"]

# Maximum number of binary splits per block in one iteration, in total and along a single axis.
HALVINGS = 8
HALVINGS_PER_AXIS = 3

_STEPS = 2**HALVINGS_PER_AXIS


def split_into_blocks(
    points: DataFrame, axes: int, max_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with a ``block`` ID, and each block's ``size``, ``low`` and ``high``.

    ``points`` must be a materialized DataFrame with ``cell`` and ``vector`` columns. ``low`` and
    ``high`` are the bounding box corners. A block exceeds ``max_points`` only if all its points
    are identical.
    """
    points = points.withColumn("block", lit(0).cast("long"))
    is_oversized = (col("size") > max_points) & (col("low") != col("high"))
    leaf_points, leaf_blocks = [], []
    while True:
        blocks = materialize(_compute_block_stats(points, axes))
        leaf_blocks.append(blocks.where(~is_oversized).drop("variances"))
        oversized = blocks.where(is_oversized)
        if oversized.isEmpty():
            break
        plans = oversized.select(
            *BLOCK_KEYS, "high", _splits_per_axis(axes, max_points).alias("ways")
        )
        plans = broadcast_if_small(plans)
        leaf_points.append(points.join(plans, BLOCK_KEYS, "anti"))
        points = materialize(_apply_splits(points, plans, axes))
    union = DataFrame.unionByName
    return reduce(union, leaf_points, points), reduce(union, leaf_blocks)


def _compute_block_stats(points: DataFrame, axes: int) -> DataFrame:
    values = [col("vector")[axis] for axis in range(axes)]
    return points.groupBy(*BLOCK_KEYS).agg(
        F.count("*").alias("size"),
        array(*map(F.min, values)).alias("low"),
        array(*map(F.max, values)).alias("high"),
        array(*(when(F.min(v) < F.max(v), var_pop(v)) for v in values)).alias(
            "variances"
        ),
    )


def _splits_per_axis(axes: int, max_points: int) -> Column:
    """Return the bucket count per axis, greedily halving the axis with most remaining variance."""
    candidates = [
        struct(
            (col("variances")[axis] / 4**depth).alias("width"), lit(axis).alias("axis")
        )
        for axis in range(axes)
        for depth in range(HALVINGS_PER_AXIS)
    ]
    valid_splits = F.filter(array(*candidates), lambda split: split.width.isNotNull())
    num_splits = least(ceil(log2(col("size") / max_points)), lit(HALVINGS)).cast("int")
    split_axes = F.slice(sort_array(valid_splits, asc=False), 1, num_splits)["axis"]
    counts = (
        size(split_axes) - size(array_remove(split_axes, axis)) for axis in range(axes)
    )
    return array(*(F.pow(2, count).cast("int") for count in counts))


def _apply_splits(points: DataFrame, plans: DataFrame, axes: int) -> DataFrame:
    """Return the points of the blocks in ``plans`` with their new block IDs.

    Quantiles exclude each axis's maximum, so an axis with only two distinct values still splits.
    """

    def axis_quantiles(axis: int) -> Column:
        value = col("vector")[axis]
        is_included = (col("ways")[axis] > 1) & (value < col("high")[axis])
        probabilities = [step / _STEPS for step in range(1, _STEPS)]
        return percentile_approx(when(is_included, value), probabilities, accuracy=200)

    def bucket_index(axis: int) -> Column:
        lower_splits = F.filter(
            col("cuts")[axis], lambda split: split < col("vector")[axis]
        )
        return coalesce(
            floor(array_size(lower_splits) * col("ways")[axis] / _STEPS), lit(0)
        )

    quantiles = array(*map(axis_quantiles, range(axes))).alias("cuts")
    splits = materialize(
        points.join(plans, BLOCK_KEYS).groupBy(*BLOCK_KEYS, "ways").agg(quantiles)
    )
    new_block = xxhash64("block", *map(bucket_index, range(axes)))
    reassigned = points.join(broadcast_if_small(splits), BLOCK_KEYS).withColumn(
        "block", new_block
    )
    return reassigned.select(*points.columns)
