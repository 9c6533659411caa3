"""Window functions and lookup joins that stay parallel on skewed keys.

A plain window or join sends all rows of a key to one task. This module partitions by key and slice
instead (see ``hot_keys``). Windows run within each slice and are then corrected with carry values:
a few values per slice, computed from the key's other slices and joined back. Lookup joins replicate
the lookup row for each slice. Without hot keys these steps are skipped, and the plan is a plain
window or join.

Consecutive windows and lookups share one shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    last,
    lit,
    max_by,
    struct,
    when,
)

from offercast.operators.hot_keys import UNSPLIT_KEY, HotKeys
from offercast.operators.scratch import materialize
from offercast.operators.small_tables import broadcast_if_small

_SLICE = "_slice"
_CARRY = "_carry"


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame grouped into ordered sequences by key and optional ``within`` columns."""

    frame: DataFrame
    hot_keys: HotKeys
    within: tuple[str, ...] = ()
    partitioned: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        within: Sequence[str] = (),
        measured_on: DataFrame | None = None,
    ) -> SlicedFrame:
        """Detect hot keys and assign each row to a slice.

        Args:
            key: The columns to partition by.
            order: Ascending sort columns that together uniquely identify a row within a key.
            within: Additional window partition columns that split a key into separate sequences.
            measured_on: A DataFrame that is cheaper to scan for hot keys and covers the same key
                and order values, such as the table that ``df`` was filtered from.
        """
        hot_keys = HotKeys.find(df if measured_on is None else measured_on, key, order)
        if hot_keys:
            # Materialize hot rows separately, so that passes over them do not rescan the rest.
            hot_df = materialize(hot_keys.sliced_rows(df, _SLICE))
            df = (
                df.where(~hot_keys.is_hot())
                .withColumn(_SLICE, lit(UNSPLIT_KEY))
                .union(hot_df)
            )
        return cls(df, hot_keys, tuple(within))

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE)

    def where(self, condition: Column) -> SlicedFrame:
        return replace(self, frame=self.frame.where(condition))

    def with_columns(self, **columns: Column) -> SlicedFrame:
        return replace(self, frame=self.frame.withColumns(columns))

    def lookup(
        self, table: DataFrame, how: str = "left", also_on: Sequence[str] = ()
    ) -> SlicedFrame:
        """Join a lookup table that has at most one row per key and ``also_on``."""
        if self.hot_keys:
            table = table.withColumn(_SLICE, explode(self.hot_keys.slices_of_key()))
        return replace(
            self, frame=self.frame.join(table, [*self._partition_key, *also_on], how)
        )

    def lead(self, **columns: tuple[str, int]) -> SlicedFrame:
        """Add a lead column per ``name=(column, offset)``, null past the end of the sequence."""
        window = self._slice_window()
        leads = {
            name: F.lead(*lead_args).over(window) for name, lead_args in columns.items()
        }
        local = self._partition().with_columns(**leads)
        if not self.hot_keys:
            return local

        max_offset = max(offset for _, offset in columns.values())
        sources = sorted({source for source, _ in columns.values()})
        # Count the rows remaining in the slice to distinguish a null value from a missing row.
        remaining = sum(
            F.lead(lit(1), offset, 0).over(window)
            for offset in range(1, max_offset + 1)
        )
        corrected = {
            name: when(col("_left") >= offset, col(name)).otherwise(
                get(col(_CARRY)["rows"], offset - 1 - col("_left"))[source]
            )
            for name, (source, offset) in columns.items()
        }
        result = local.with_columns(_left=remaining)._mend(
            self._rows_after(sources, max_offset), corrected
        )
        return replace(result, frame=result.frame.drop("_left"))

    def running_sum(self, **columns: Column) -> SlicedFrame:
        """Add each expression's cumulative sum, including the current row. Nulls count as 0."""
        window = self._slice_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {name: F.sum(coalesce(value, lit(0))) for name, value in columns.items()}
        local = self._partition().with_columns(
            **{name: sums[name].over(window) for name in sums}
        )
        if not self.hot_keys:
            return local

        carry = self._totals_before(sums, {name: F.sum(name) for name in sums})
        corrected = {
            name: col(name) + coalesce(col(_CARRY)[name], lit(0)) for name in sums
        }
        return local._mend(carry, corrected)

    def row_number(self, name: str) -> SlicedFrame:
        """Add a 1-based, 64-bit row number within each sequence."""
        return self.running_sum(**{name: lit(1)})

    def carry_forward(self, **columns: Column) -> SlicedFrame:
        """Forward-fill each expression with its last non-null value at or before the row."""
        window = self._slice_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        filled = {
            name: last(value, True).over(window) for name, value in columns.items()
        }
        local = self._partition().with_columns(**filled)
        if not self.hot_keys:
            return local

        sort_key = struct(*self.hot_keys.order)
        last_per_slice = {
            name: max_by(value, when(value.isNotNull(), sort_key))
            for name, value in columns.items()
        }
        carry = self._totals_before(
            last_per_slice, {name: last(name, True) for name in columns}
        )
        return local._mend(
            carry, {name: coalesce(name, col(_CARRY)[name]) for name in columns}
        )

    @property
    def _hot_rows(self) -> DataFrame:
        return self.frame.where(col(_SLICE) != UNSPLIT_KEY)

    @property
    def _sequence_key(self) -> list[str]:
        return [*self.hot_keys.key, *self.within]

    @property
    def _partition_key(self) -> list[str]:
        return (
            [*self.hot_keys.key, _SLICE] if self.hot_keys else list(self.hot_keys.key)
        )

    def _slice_window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition_key, *self.within).orderBy(
            *self.hot_keys.order
        )

    def _partition(self) -> SlicedFrame:
        """Repartition without ``within``, so that windows and later lookups share the shuffle."""
        if self.partitioned:
            return self
        return replace(
            self, frame=self.frame.repartition(*self._partition_key), partitioned=True
        )

    def _rows_after(self, columns: Sequence[str], num_rows: int) -> DataFrame:
        """Return the ``num_rows`` rows following each slice, except the last in its sequence."""
        # Spark also applies this limit before the shuffle, so few rows per slice are shuffled.
        row_number = F.row_number().over(self._slice_window())
        head_df = self._hot_rows.withColumn("_place", row_number).where(
            col("_place") <= num_rows
        )
        window = Window.partitionBy(*self._sequence_key).orderBy(_SLICE, "_place")
        leads = [
            F.lead(struct(*columns), i).over(window) for i in range(1, num_rows + 1)
        ]
        is_slice_end = F.lead(_SLICE).over(window) != col(_SLICE)
        carry = struct(*self._sequence_key, _SLICE, array(*leads).alias("rows"))
        return head_df.select(when(is_slice_end, carry).alias(_CARRY)).dropna()

    def _totals_before(
        self, slice_aggs: Mapping[str, Column], merge_aggs: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate all preceding slices for each slice, except the first in its sequence."""
        totals = self._hot_rows.groupBy(*self._sequence_key, _SLICE).agg(
            *(agg.alias(name) for name, agg in slice_aggs.items())
        )
        window = (
            Window.partitionBy(*self._sequence_key)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_aggs = [
            agg.over(window).alias(name) for name, agg in merge_aggs.items()
        ]
        carry = struct(*self._sequence_key, _SLICE, *preceding_aggs)
        return totals.select(
            when(count("*").over(window) > 0, carry).alias(_CARRY)
        ).dropna()

    def _mend(self, carry: DataFrame, columns: Mapping[str, Column]) -> SlicedFrame:
        """Join each row to its slice's carry values and apply the corrections in ``columns``."""
        join_condition = [
            col(name).eqNullSafe(col(_CARRY)[name])
            for name in (*self._sequence_key, _SLICE)
        ]
        joined_df = self.frame.join(
            broadcast_if_small(materialize(carry)), join_condition, "left"
        )
        return replace(self, frame=joined_df.withColumns(dict(columns)).drop(_CARRY))


def running_total(
    df: DataFrame, name: str, value: Column, order: Sequence[str]
) -> DataFrame:
    """Add a global cumulative sum in the given order, without moving all rows to one partition.

    The input is scanned several times, so it should be a stored or materialized DataFrame.
    """
    sliced = SlicedFrame.of(df.withColumn("_whole", lit(0)), ["_whole"], order)
    return sliced.running_sum(**{name: value}).rows.drop("_whole")


def number_rows(
    df: DataFrame, name: str, order: Sequence[str], start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers in the given order."""
    return running_total(df, name, lit(1), order).withColumn(
        name, col(name) + (start - 1)
    )
