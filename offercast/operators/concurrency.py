"""Run independent Spark actions concurrently to make use of otherwise idle cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS_CONF = "spark.offercast.concurrentActions"


def get_max_concurrent_actions(spark: SparkSession) -> int:
    return int(spark.conf.get(CONCURRENT_ACTIONS_CONF, "10"))


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``action`` to every item in a thread pool.

    Each call inherits the caller's job group, scheduler pool and context variables.
    """
    with ThreadPoolExecutor(max_workers or get_max_concurrent_actions(spark)) as pool:
        # Wrap the action per item so that threads never share Spark's local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
