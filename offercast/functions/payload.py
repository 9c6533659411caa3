"""Expressions that extract fields from an event's payload, the ``value`` map column."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, map_contains_key, map_keys, when

# Full-string match for a JSON number. A plain cast would also accept 'NaN', '+1', '1d' and ' 1'.
JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def offer_id(payload: Column) -> Column:
    """Extract the offer id, keyed ``offer id`` in receipts and views, else ``offer_id``."""
    has_spaced_key = map_contains_key(payload, "offer id")
    return when(has_spaced_key, payload["offer id"]).otherwise(payload["offer_id"])


def extract_amount(payload: Column) -> Column:
    """Extract the purchase amount, returning null unless it is a finite JSON number."""
    raw_amount = payload["amount"]
    amount = raw_amount.try_cast("double")
    return when(
        (F.abs(amount) < math.inf) & raw_amount.rlike(JSON_NUMBER_PATTERN), amount
    )


def format_keys(payload: Column) -> Column:
    """Join the payload keys into a comma-separated string, preserving their order."""
    return array_join(map_keys(payload), ", ")
