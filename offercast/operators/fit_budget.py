"""Limit the total number of rows cached by concurrent model fits.

Each running fit caches a copy of its training rows. Studies nest their thread pools (cohorts,
families, folds), so no pool knows how many fits the others have started. Instead, each fit reserves
its rows from a shared budget while it runs. Only the innermost step acquires a reservation, and it
never waits on another step while holding one, so nested pools cannot deadlock.
"""

import threading
from collections import deque
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from offercast.operators.concurrency import get_max_concurrent_actions

# Overrides the maximum number of rows cached across all running fits.
FIT_ROWS_CONF = "spark.offercast.fitRows"
ROWS_PER_CORE = 1_000_000


class FifoSemaphore:
    """A weighted semaphore that grants claims in FIFO order, so large claims are never starved."""

    def __init__(self) -> None:
        self._changed = threading.Condition()
        self._waiting: deque[object] = deque()
        self._held: list[int] = []

    @contextmanager
    def claim(self, amount: int, max_total: int, max_claims: int) -> Iterator[None]:
        """Block until ``amount`` is available and hold it. Claims over ``max_total`` run alone."""
        waiter = object()

        def can_acquire() -> bool:
            has_capacity = (
                sum(self._held) + amount <= max_total and len(self._held) < max_claims
            )
            return self._waiting[0] is waiter and (has_capacity or not self._held)

        with self._changed:
            self._waiting.append(waiter)
            try:
                self._changed.wait_for(can_acquire)
            finally:
                self._waiting.remove(waiter)
                self._changed.notify_all()
            self._held.append(amount)
        try:
            yield
        finally:
            with self._changed:
                self._held.remove(amount)
                self._changed.notify_all()


# A process has one SparkContext and therefore one cluster, so all fits share this semaphore.
_CLUSTER_SEMAPHORE = FifoSemaphore()


def reserve_fit_capacity(
    spark: SparkSession, num_rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that reserves ``num_rows`` for a fit. It must not be nested."""
    return _CLUSTER_SEMAPHORE.claim(
        num_rows, _get_row_budget(spark), get_max_concurrent_actions(spark)
    )


def fits_at_once(spark: SparkSession, num_rows: int) -> int:
    """Return how many fits of ``num_rows`` rows each can run concurrently within the budget."""
    return max(
        1,
        min(
            _get_row_budget(spark) // max(num_rows, 1),
            get_max_concurrent_actions(spark),
        ),
    )


def _get_row_budget(spark: SparkSession) -> int:
    default_budget = ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(FIT_ROWS_CONF, str(default_budget)))
