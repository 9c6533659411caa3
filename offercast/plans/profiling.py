"""Profile the raw inputs: shapes, missing values, distributions and the offer funnel."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from offercast.campaign import Campaign
from offercast.functions import payload
from offercast.functions.columns import finite_or_null, is_missing
from offercast.operators import distributions
from offercast.operators.scratch import materialize
from offercast.operators.sliced import number_rows
from offercast.operators.small_tables import constant_table
from offercast.plans import events, prepare
from offercast.plans.spend import customer_spend
from offercast.settings import Settings

MEASURES = {
    "portfolio": ("difficulty", "reward", "duration"),
    "member_profiles": ("age", "became_member_on", "income"),
    "transcript": ("time",),
}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column, with its table's shape and its missing value count."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        null_counts = [
            struct(lit(field.name), count_if(is_missing(field))) for field in df.schema
        ]
        return (
            df.agg(count("*").alias("row_count"), array(*null_counts).alias("gaps"))
            .select("row_count", inline("gaps").alias("column_name", "null_count"))
            .withColumns(
                {"table_name": lit(name), "column_count": lit(len(df.columns))}
            )
        )

    profiles = reduce(
        DataFrame.union, (profile_table(name, df) for name, df in tables.items())
    )
    return profiles.select(
        "table_name", "column_name", "row_count", "column_count", "null_count"
    )


def preview(transcript: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` events of the log, with their payload keys."""
    keys = payload.format_keys(col("value")).alias("payload_keys")
    return (
        transcript.orderBy("seq")
        .limit(num_rows)
        .select("seq", "person", "event", "time", keys)
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for every numeric column.

    Null, NaN and infinite values are excluded. A column with no valid values has only a count of 0.
    """
    spark = next(iter(tables.values())).sparkSession
    measures = []
    unpivoted = [constant_table(spark, [], "measure int, value double")]
    for table_name, df in tables.items():
        # Reference columns by position, since names may contain any character or be duplicated.
        aliases = [f"_{index}" for index in range(len(df.columns))]
        values = []
        for alias, field in zip(aliases, df.schema, strict=True):
            if isinstance(field.dataType, NumericType):
                finite_value = finite_or_null(col(alias).cast("double"))
                values.append(struct(lit(len(measures)), finite_value.alias("value")))
                measures.append((len(measures), table_name, field.name))
        if values:
            unpivoted.append(df.toDF(*aliases).select(inline(array(*values))))

    counts = distributions.value_counts(reduce(DataFrame.union, unpivoted), ["measure"])
    measure_names = constant_table(
        spark, measures, "measure int, table_name string, column_name string"
    )
    summaries = measure_names.join(
        distributions.summarize(counts, ["measure"]), "measure", "left"
    )
    return summaries.fillna(0, "value_count").drop("measure")


def describe(df: DataFrame) -> DataFrame:
    """Run ``describe_tables`` on a single table."""
    return describe_tables({"": df}).drop("table_name")


def numeric_summary(campaign: Campaign) -> DataFrame:
    """Run ``describe_tables`` on the ``MEASURES`` columns of the three input tables."""
    measure_tables = {
        name: campaign.tables[name].select(*columns)
        for name, columns in MEASURES.items()
    }
    return describe_tables(measure_tables)


def age_histogram(profiles: DataFrame) -> DataFrame:
    """Count customers in equal-width age bins. The placeholder age shows up as a spike."""
    bins = distributions.histogram(profiles.select(col("age").alias("value")))
    return bins.withColumnRenamed("weight", "customers")


def age_density(profiles: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of the age distribution."""
    density = distributions.kernel_density(profiles.select(col("age").alias("value")))
    return density.withColumnRenamed("value", "age")


def sentinel_audit(profiles: DataFrame, settings: Settings) -> DataFrame:
    """Count missing values for customers with and without the placeholder age."""
    missing = {field.name: is_missing(field) for field in profiles.schema}
    null_checks = {
        "null_age": missing["age"],
        "null_gender": missing["gender"],
        "null_income": missing["income"],
        "null_member_date": missing["became_member_on"],
        "null_both": missing["gender"] & missing["income"],
    }
    groups = []
    for is_sentinel in (True, False):
        in_group = prepare.has_placeholder_age(settings) == is_sentinel
        groups.append(
            struct(
                lit(is_sentinel).alias("is_sentinel"),
                count_if(in_group).alias("customers"),
                try_divide(count_if(in_group), count("*")).alias("share"),
                *(
                    count_if(in_group & check).alias(name)
                    for name, check in null_checks.items()
                ),
            )
        )
    return profiles.agg(array(*groups).alias("groups")).select(inline("groups"))


def event_overview(transcript: DataFrame) -> DataFrame:
    """Return each event type with its count, latest hour and frequency rank (``place``)."""
    event_stats = materialize(
        transcript.where(col("event").isNotNull())
        .groupBy("event")
        .agg(count("*").alias("event_count"), F.max("time").alias("last_time"))
        .withColumn("rarity", -col("event_count"))
    )
    ranked = number_rows(event_stats, "place", ["rarity", "event"], start=1)
    return ranked.select("event", "event_count", "last_time", col("place").cast("int"))


def payload_key_counts(transcript: DataFrame) -> DataFrame:
    """Count events by event type and list of payload keys."""
    return (
        transcript.where(col("value").isNotNull())
        .groupBy("event", payload.format_keys(col("value")).alias("payload_keys"))
        .agg(
            count("*").alias("row_count"),
            count("person").alias("person_count"),
            count("time").alias("time_count"),
        )
        .withColumn(
            "keys_total", F.sum("row_count").over(Window.partitionBy("payload_keys"))
        )
        .where(col("event").isNotNull())
    )


def funnel_shares(transcript: DataFrame) -> DataFrame:
    """Compute each offer event type's share of all offer events and its rate per received offer."""
    counts = materialize(
        transcript.where(events.is_offer_event()).groupBy("event").count()
    )
    total = counts.agg(F.sum("count")).scalar()
    receipt_count = counts.agg(
        F.sum(when(events.is_event(events.RECEIVED), col("count")))
    ).scalar()
    return counts.where(col("event").isNotNull()).select(
        "event",
        col("count").alias("event_count"),
        try_divide("count", total).alias("share"),
        try_divide("count", receipt_count).alias("per_receipt"),
    )


def approx_spend_quantiles(
    transcript: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of amounts and spend features. Rank error is about ``1 / accuracy``."""

    def estimate_quantiles(measure: str) -> Column:
        probabilities = [percentile / 100 for percentile in percentiles]
        estimates = percentile_approx(
            col(measure).cast("double"), probabilities, accuracy
        )
        return struct(lit(measure), count(measure), estimates)

    amounts = events.transactions(transcript).agg(
        array(estimate_quantiles("amount")).alias("sketches")
    )
    features = customer_spend(transcript).agg(
        array(estimate_quantiles("trans_cnt"), estimate_quantiles("avg_spent"))
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        amounts.union(features)
        .select(inline("sketches").alias("measure", "value_count", "estimates"))
        .select(
            "measure", "value_count", explode(by_percentile).alias("pct", "estimate")
        )
        .select("measure", "pct", "value_count", "estimate")
    )


def approx_offer_reach(transcript: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate the distinct customer count at each funnel stage, per offer and overall.

    Uses HyperLogLog sketches (about 1% error by default) to avoid shuffling customers.
    The overall rows merge the per-offer sketches instead of rescanning the log.
    """
    sketches = (
        events.offer_events(transcript.where(col("event").isin(*events.FUNNEL)))
        .groupBy("offer_id", "event")
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg(xxhash64("person"), precision_bits).alias("sketch"),
        )
    )
    scopes = stack(lit(2), lit("offer"), "offer_id", lit("all"), lit(""))
    return (
        sketches.select(
            scopes.alias("scope", "offer_id"), "event", "event_count", "sketch"
        )
        .groupBy("scope", "offer_id", "event")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )
