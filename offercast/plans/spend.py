"""Aggregate spend per customer.

Spend is stored as totals, which are additive across deliveries and streaming micro-batches.
The average is computed only on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide

from offercast.operators.small_tables import prefilter
from offercast.plans import events


def spend_totals(transcript: DataFrame) -> DataFrame:
    """Count transactions and non-null amounts, and sum amounts, per customer. Supports streaming."""
    return (
        events.transactions(transcript.where(col("person").isNotNull()))
        .groupBy("person")
        .agg(
            count("*").alias("trans_cnt"),
            count("amount").alias("amount_cnt"),
            coalesce(F.sum("amount"), lit(0.0)).alias("amount_sum"),
        )
    )


def merge_totals(stored_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Add stored totals to ``new_totals``, returning only the customers in ``new_totals``."""
    total_cols = ["trans_cnt", "amount_cnt", "amount_sum"]
    person_filter = prefilter(new_totals.select("person"))
    prior_totals = person_filter(stored_totals).select(
        "person", struct(*total_cols).alias("earlier")
    )
    merged_cols = [
        (col(name) + coalesce(f"earlier.{name}", lit(0))).alias(name)
        for name in total_cols
    ]
    return new_totals.join(prior_totals, "person", "left").select(
        "person", *merged_cols
    )


def with_avg_spent(totals: DataFrame) -> DataFrame:
    """Replace ``amount_sum`` with ``avg_spent``, which is null if all amounts are missing."""
    average = try_divide("amount_sum", "amount_cnt")
    return totals.withColumn("avg_spent", average).drop("amount_sum")


def customer_spend(transcript: DataFrame, cutoff_hour: int | None = None) -> DataFrame:
    """Return ``trans_cnt``, ``amount_cnt`` and ``avg_spent`` per buyer, before an optional cutoff."""
    if cutoff_hour is not None:
        transcript = transcript.where(col("time") < cutoff_hour)
    return with_avg_spent(spend_totals(transcript))
