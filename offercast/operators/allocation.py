"""Assign each row at most one option, maximising total value subject to per-option quotas.

This is a transportation problem, far too large for one task, so it is partitioned into small,
representative subproblems (Narayanan et al., 2021). Rows are sorted by their best value and
distributed round-robin across blocks, as are the slots of each quota, and each block is solved
exactly. Blocks differ by at most one row and one slot, so together they fill as many slots as any
allocation can.

The optimality gap caused by partitioning is measured explicitly. Solving a block also yields a dual
price per option, and any set of prices gives an upper bound on the optimal total. If the allocation
is not within the tolerance of that bound, it is recomputed with larger blocks, using only the rows
that are already assigned or have a positive surplus.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, coalesce, col, greatest, lit, zip_with

from offercast.operators.scratch import materialize
from offercast.operators.sliced import number_rows

log = logging.getLogger(__name__)

# Maximum rows and values per block in the first round. Both limits double each round.
BLOCK_ROWS = 3_000
BLOCK_VALUES = 2**20
MAX_ROUNDS = 5
TASKS_PER_CORE = 4

NO_OPTION = -1


@dataclass(frozen=True)
class Allocation:
    """Assignments with their total value and an upper bound on the optimal total.

    ``chosen`` has the columns ``id``, ``option`` and ``value``.
    """

    chosen: DataFrame
    total: float
    bound: float


def allocate(
    rows: DataFrame, quotas: Sequence[int], tolerance: float = 0.005
) -> Allocation:
    """Fill as many quota slots as possible, with a total within ``tolerance`` of the optimum.

    If that cannot be proven within ``MAX_ROUNDS``, log a warning and return the best allocation
    found.

    Args:
        rows: A materialized DataFrame with a unique ``id`` and a ``values`` array holding one
            non-negative value per option.
        quotas: The maximum number of rows per option. All must be positive.
    """
    candidates, best, bound = rows, None, math.inf
    block_size = max(1, min(BLOCK_ROWS, BLOCK_VALUES // max(len(quotas), 1)))
    for round_index in range(MAX_ROUNDS):
        assignments = materialize(
            _solve_in_blocks(candidates, quotas, block_size * 2**round_index)
        )
        prices, total = np.zeros(len(quotas)), 0.0
        option_stats = assignments.groupBy("option").agg(avg("price"), F.sum("value"))
        for option, price, value in option_stats.collect():
            prices[option], total = price, total + value

        prices_col = lit(prices.tolist()).cast("array<double>")
        surplus = array_max(
            zip_with("values", prices_col, lambda value, price: value - price)
        )
        total_surplus = rows.agg(F.sum(greatest(surplus, lit(0.0)))).first()[0] or 0.0
        bound = min(bound, total_surplus + float(prices @ quotas))
        if best is None or total > best[1]:
            best = assignments.drop("price"), total
        if best[1] >= (1 - tolerance) * bound:
            break
        joined = rows.join(assignments.select("id", "option"), "id", "left")
        candidates = materialize(
            joined.where(col("option").isNotNull() | (surplus > 0)).drop("option")
        )
    else:
        log.warning(
            "The allocation reaches %.6g, and up to %.6g may be possible",
            best[1],
            bound,
        )
    return Allocation(*best, bound)


def solve_assignment(
    values: np.ndarray, quotas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve one block exactly, returning each row's option (or ``NO_OPTION``) and the dual prices.

    At these prices, each row's option maximises its value minus price. Rows are added one at a
    time along the shortest augmenting path, which reassigns other rows until it reaches an option
    with spare capacity. The path is found by Dijkstra's algorithm over the options.
    """
    # Add a zero-value dummy option for the rows that exceed the total quota.
    capacity = np.append(quotas, max(len(values) - quotas.sum(), 0))
    options = np.flatnonzero(capacity)
    values, capacity = (
        np.column_stack([values, np.zeros(len(values))])[:, options],
        capacity[options],
    )
    assigned = np.full(len(values), NO_OPTION)
    prices = np.zeros(len(options))
    move_cache = {}

    def get_cheapest_moves(option: int) -> tuple[np.ndarray, np.ndarray]:
        """For each target option, return the cheapest row to move from ``option`` and its loss."""
        if option not in move_cache:
            row_ids = np.flatnonzero(assigned == option)
            losses = values[row_ids, option, None] - values[row_ids]
            move_cache[option] = row_ids[losses.argmin(axis=0)], losses.min(axis=0)
        return move_cache[option]

    for row, row_values in enumerate(values):
        costs = prices - row_values
        predecessors = np.full(len(options), row)
        visited = np.zeros(len(options), bool)
        while not capacity[option := np.where(visited, np.inf, costs).argmin()]:
            visited[option] = True
            row_ids, losses = get_cheapest_moves(option)
            new_costs = costs[option] + losses + prices - prices[option]
            is_cheaper = (new_costs < costs) & ~visited
            costs[is_cheaper], predecessors[is_cheaper] = (
                new_costs[is_cheaper],
                row_ids[is_cheaper],
            )
        prices[visited] += costs[option] - costs[visited]
        capacity[option] -= 1
        while option != NO_OPTION:
            move_cache.pop(option, None)
            moved_row = predecessors[option]
            assigned[moved_row], option = option, assigned[moved_row]

    all_prices = np.zeros(len(quotas) + 1)
    all_prices[options] = prices
    assignments = np.where(
        options[assigned] < len(quotas), options[assigned], NO_OPTION
    )
    return assignments, np.maximum(all_prices[:-1] - all_prices[-1], 0)


def _solve_in_blocks(
    rows: DataFrame, quotas: Sequence[int], block_size: int
) -> DataFrame:
    num_blocks = math.ceil(max(rows.count(), 1) / block_size)
    quota_offsets = np.cumsum([0, *quotas])

    def solve_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("turn")
        values = block["values"].combine_chunks().flatten().to_numpy()
        values = values.reshape(len(block), len(quotas))
        block_quotas = np.diff(
            (quota_offsets - block["block"][0].as_py() - 1) // num_blocks
        )
        options, prices = solve_assignment(values, block_quotas)
        assigned = np.flatnonzero(options != NO_OPTION)
        options = options[assigned]
        columns = [
            block["id"].take(assigned),
            options,
            values[assigned, options],
            prices[options],
        ]
        return pa.table(columns, ["id", "option", "value", "price"])

    with_sort_key = rows.withColumn(
        "shortfall", coalesce(-array_max("values"), lit(0.0))
    )
    ranked = number_rows(with_sort_key, "turn", ["shortfall", "id"])
    schema = f"id {dict(rows.dtypes)['id']}, option long, value double, price double"
    blocks = ranked.withColumn("block", (col("turn") % num_blocks).cast("int"))
    # Blocks are small but CPU-intensive, so Spark must not coalesce the partitions by size.
    tasks = min(
        num_blocks, TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        blocks.repartitionById(tasks, "block")
        .groupBy("block")
        .applyInArrow(solve_block, schema)
    )
