"""General-purpose column expressions for flags, numbers and dates."""

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    conv,
    datediff,
    expr,
    isnan,
    lit,
    md5,
    regexp_replace,
    stddev_pop,
    substring,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

HOURS_PER_DAY = 24


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def one_hot(col_name: str, levels: Sequence[str]) -> dict[str, Column]:
    """One-hot encode a column into flags named like ``gender_m``, dropping the first level.

    Levels are passed in rather than inferred from the data, so the encoding is consistent across
    batches. The first level, unknown values and nulls are encoded as all zeros.
    """
    return {
        f"{col_name}_{level.lower()}": flag(F.col(col_name) == level)
        for level in levels[1:]
    }


def finite_or_null(col: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col) < math.inf, col)


def overflow_safe_statistic(stat_fn: Callable[[float], Column]) -> Column:
    """Compute a statistic, falling back to scaled-down values if a sum or square overflows.

    ``stat_fn`` takes the factor to multiply the values by, and must scale linearly with it.
    """
    scale = 2.0**-600
    return coalesce(finite_or_null(stat_fn(1.0)), stat_fn(scale) / scale)


def safe_stddev_pop(col: Column) -> Column:
    return overflow_safe_statistic(lambda scale: stddev_pop(col * scale))


def is_missing(field: StructField) -> Column:
    """Check whether the field is null or, for floating-point columns, NaN."""
    value = F.col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNull() | isnan(value)
    return value.isNull()


def all_not_null(col_names: Sequence[str]) -> Column:
    """Check whether all of the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor)) - flag(dividend % divisor < 0)


def campaign_day(hour: Column) -> Column:
    """Convert a campaign hour to a zero-based campaign day."""
    return floor_divide(hour, HOURS_PER_DAY)


def parse_compact_date(col: Column) -> Column:
    """Parse an eight-digit yyyyMMdd number as a date, returning null if it is invalid."""
    digits = when(col.between(10_000_000, 99_999_999), col.cast("string"))
    return regexp_replace(digits, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3").try_cast("date")


def days_until(start_date: Column, as_of: date) -> Column:
    """Count the days from ``start_date`` to ``as_of``; negative if ``start_date`` is later."""
    return datediff(lit(as_of.isoformat()).cast("date"), start_date)


def unit_hash(key: Column, seed: int) -> Column:
    """Hash the key and seed to a deterministic value in [0, 1).

    Uses the first 32 bits of an MD5 digest, so any SQL engine can reproduce a split based on it.
    """
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)
