"""Predefined queries over a directory of Parquet tables, as functions of ``(spark, data_dir)``.

Queries that also write files take an optional ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. If a result can be expressed in SQL, ``sql/<query>.sql`` is the reference
implementation that the tests compare the query against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from offercast.queries import (
    deliveries,
    exploration,
    modelling,
    predictions,
    preparation,
    reports,
    streams,
)

_MODULES = (
    exploration,
    deliveries,
    preparation,
    reports,
    modelling,
    predictions,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: func
        for module in _MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }
