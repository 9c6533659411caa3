"""Offer targeting: select each customer's best offer, or allocate offers subject to quotas."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from offercast.functions.columns import all_not_null
from offercast.models.response import ResponseModel
from offercast.operators.allocation import allocate
from offercast.operators.scratch import materialize
from offercast.operators.sliced import SlicedFrame, number_rows
from offercast.operators.small_tables import (
    broadcast_if_small,
    constant_table,
    is_small,
)
from offercast.plans import prepare
from offercast.plans.features import OFFER_FEATURES, with_customer_features
from offercast.sources.schemas import DOUBLE, LONG, TEXT, make_schema

_PLAN_SCHEMA = make_schema(person=TEXT, offer_id=TEXT, quota=LONG, probability=DOUBLE)


def select_best_offers(model: ResponseModel) -> DataFrame:
    """Return each scorable customer's best offer, its probability and the number of likely offers.

    Ties are broken by the lowest ``offer_id``. The model sees only an offer's reward and channels,
    which define its offer group (``kind``), and whether the customer has responded to it before.
    It therefore scores at most two rows per customer and group, regardless of catalogue size.
    Customers are exploded by group and aggregated in the same task, so the pairs are never
    shuffled.
    """
    offers = _scorable_offers(model)
    responses = _responses_by_offer_group(model.lookups.responders, offers)
    customers = (
        _scorable_customers(model).drop("answered").join(responses, "person", "left")
    )
    sort_key = struct((-col("probability")).alias("doubt"), "offer_id")
    return (
        model.main.predict(_build_offer_options(customers, offers))
        .groupBy("person")
        .agg(
            F.sum("offers").alias("candidates"),
            F.min(sort_key)["offer_id"].alias("offer_id"),
            F.max("probability").alias("probability"),
            F.sum(col("prediction") * col("offers")).alias("likely_offers"),
        )
        .where(col("probability").isNotNull())
    )


def plan_wave(model: ResponseModel, quotas: DataFrame) -> DataFrame:
    """Allocate at most one offer per customer to maximise expected responses within the quotas.

    ``quotas`` gives the maximum number of sends (``quota``) per ``offer_id``. Multiple rows for an
    offer are summed, and offers that the model cannot score are ignored. As many offers as possible
    are allocated. The result has one row per customer with a scorable offer: the planned
    ``offer_id``, its ``quota`` and the response ``probability``, all null if none is allocated.
    """
    spark = quotas.sparkSession
    if model.lookups.buckets is None:
        # Pack the response history into the accounts to avoid shuffling the customer-offer pairs.
        model = replace(model, lookups=model.lookups.packed())
    offers = _scorable_offers(model)
    customers = _scorable_customers(model)
    if model.main.classifier is None or offers.isEmpty():
        return constant_table(spark, [], _PLAN_SCHEMA)
    quotas = (
        quotas.groupBy("offer_id").agg(F.sum("quota").alias("quota")).where("quota > 0")
    )
    options = materialize(offers.join(quotas, "offer_id"))
    if not is_small(options):
        raise ValueError(
            "too many offers have a quota to weigh them all for every customer"
        )
    options = (
        options.orderBy("offer_id")
        .select("offer_id", "quota", *OFFER_FEATURES)
        .toArrow()
    )
    if not len(options):
        return customers.select("person").to(_PLAN_SCHEMA)
    option_lookup = options.append_column("option", [range(len(options))])
    option_lookup = broadcast(spark.createDataFrame(option_lookup))

    option_index = explode(sequence(lit(0), lit(len(options) - 1)))
    pairs = customers.withColumn("option", option_index).join(option_lookup, "option")
    sorted_scores = sort_array(collect_list(struct("option", "probability")))
    scores = materialize(
        model.main.predict(model.lookups.with_prev_resp(pairs))
        .groupBy(col("person").alias("id"))
        .agg(sorted_scores["probability"].alias("values"))
    )
    allocated = allocate(scores, options["quota"].to_pylist()).chosen.join(
        option_lookup, "option"
    )
    plan = scores.join(allocated, "id", "left")
    return plan.select("id", "offer_id", "quota", "value").toDF(*_PLAN_SCHEMA.names)


def _scorable_offers(model: ResponseModel) -> DataFrame:
    return model.lookups.offers.where(all_not_null(OFFER_FEATURES))


def _scorable_customers(model: ResponseModel) -> DataFrame:
    accounts = model.lookups.accounts.where(
        ~prepare.has_placeholder_age(model.settings)
    )
    return with_customer_features(
        accounts.where(all_not_null(["age", "income", "days_registered"]))
    )


def _responses_by_offer_group(responders: DataFrame, offers: DataFrame) -> DataFrame:
    """Summarise each customer's responses in an ``answers`` map keyed by offer group.

    Each value holds the ``count`` of offers responded to, the ``first`` of them by ID, and
    ``first_other``: the group's first offer without a response, or null if that is also the
    group's first offer overall.
    """
    ranked_offers = (
        SlicedFrame.of(offers, OFFER_FEATURES, ["offer_id"])
        .row_number("rank")
        .lead(next_offer=("offer_id", 1))
        .rows.select(
            "offer_id", "rank", "next_offer", struct(*OFFER_FEATURES).alias("kind")
        )
    )
    responses = responders.join(broadcast_if_small(ranked_offers), "offer_id")
    ordered = SlicedFrame.of(
        responses, ["person"], ["offer_id"], ["kind"], measured_on=responders
    )
    prefix_rank = when(col("rank") == col("nth"), col("rank"))
    summary = struct(
        count("*").alias("count"),
        F.min("offer_id").alias("first"),
        max_by("next_offer", prefix_rank).alias("first_other"),
    )
    return (
        ordered.row_number("nth")
        .rows.groupBy("person", "kind")
        .agg(summary.alias("summary"))
        .groupBy("person")
        .agg(map_from_entries(collect_list(struct("kind", "summary"))).alias("answers"))
    )


def _build_offer_options(customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per customer and set of offers with identical features for that customer.

    ``offer_id`` is the lowest ID in the set, and ``offers`` is the size of the set.
    """
    groups = materialize(
        offers.groupBy(*OFFER_FEATURES).agg(
            count("*").alias("kind_size"), F.min("offer_id").alias("first_offer")
        )
    )
    group_index = explode(sequence(lit(0), lit(max(groups.count() - 1, 0))))
    unpivot_expr = """stack(2,
        1, answered.count, answered.first,
        0, kind_size - coalesce(answered.count, 0), coalesce(answered.first_other, first_offer)
    ) AS (prev_resp, offers, offer_id)"""
    return (
        customers.withColumn("kind_number", group_index)
        .join(
            broadcast_if_small(number_rows(groups, "kind_number", OFFER_FEATURES)),
            "kind_number",
        )
        .withColumn("answered", col("answers")[struct(*OFFER_FEATURES)])
        .selectExpr("*", unpivot_expr)
        .where(col("offers") > 0)
    )
