"""Two alternatives to predicting a constant 0 for customers with missing demographics.

Either score them with a smaller cohort-specific model, or impute the missing demographics from
behavioural features so that the main model can score them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    log,
    mode,
    nullif,
    try_divide,
    when,
)

from offercast.campaign import Campaign
from offercast.functions.columns import all_not_null, unit_hash
from offercast.models.dataset import (
    ModelData,
    class_label,
    feature_vector,
    repartition_for_training,
)
from offercast.models.logistic import LogisticCandidate
from offercast.models.response import ResponseModel
from offercast.models.scaled import ScaledClassifier
from offercast.operators.concurrency import map_concurrently
from offercast.operators.fit_budget import reserve_fit_capacity
from offercast.operators.scratch import materialize
from offercast.operators.sliced import SlicedFrame
from offercast.operators.small_tables import constant_table
from offercast.plans import events, features, prepare
from offercast.plans.prepare import GENDERS, NO_DEMOGRAPHICS
from offercast.settings import Settings

DEMOGRAPHIC_COLUMNS = ("age", "gender", "income")
BEHAVIOUR_FEATURES = (
    "days_registered",
    "trans_cnt",
    "typical_amount",
    "receipts",
    "view_rate",
    "completion_rate",
)


def score_fallback_requests(campaign: Campaign, requests: DataFrame) -> DataFrame:
    """Score requests on the fallback route with a logistic regression fitted on their cohort."""
    settings = campaign.settings
    receipts, lookups = features.receipts_and_lookups(campaign)
    cohort_rows = features.select_cohort(
        features.build_cohort_table(receipts, settings), NO_DEMOGRAPHICS
    )
    data = ModelData.of(
        cohort_rows, settings, features.COHORT_FEATURES[NO_DEMOGRAPHICS]
    )
    model = ScaledClassifier.fit(
        LogisticCandidate() if data.train.has_both_labels else None, data
    )

    routed_requests = features.scoring_features(requests, lookups, settings)
    return model.predict(
        routed_requests.where(col("route") == features.FALLBACK)
    ).select(
        "row_id",
        "person",
        "offer_id",
        "probability",
        col("prediction").alias("responded"),
    )


def impute_demographics(
    profiles: DataFrame, transcript: DataFrame, settings: Settings
) -> DataFrame:
    """Impute age, gender and income for every customer with the placeholder age.

    Each column is imputed by a random forest trained on customers with a known value. Known values
    are preserved; ``estimated`` lists the other columns. A column with no known values stays null.
    """
    customers = _build_behaviour_features(profiles, transcript, settings)
    imputed = customers.where("gave_none").withColumn(
        "estimated",
        concat_ws(
            ", ", *(when(col(name).isNull(), name) for name in DEMOGRAPHIC_COLUMNS)
        ),
    )
    for imputer in _fit_imputers(customers, settings):
        observed = col(imputer.detail)
        imputed = imputer.estimate(imputed).withColumn(
            imputer.detail, coalesce(observed, "estimate")
        )
    return imputed.select(
        "person",
        F.round("age").cast("long").alias("age"),
        get(lit(list(GENDERS)), col("gender").cast("int")).alias("gender"),
        "income",
        "estimated",
    )


def score_imputed(
    model: ResponseModel, imputed: DataFrame, requests: DataFrame
) -> DataFrame:
    """Score requests for the customers in ``imputed`` using their imputed demographics."""
    imputed = materialize(imputed.select("person", *DEMOGRAPHIC_COLUMNS))
    accounts = model.lookups.accounts.drop(*DEMOGRAPHIC_COLUMNS).join(imputed, "person")
    matched_requests = (
        SlicedFrame.of(requests, ["person"], ["row_id"])
        .lookup(imputed, "left_semi")
        .rows
    )
    updated_model = replace(model, lookups=replace(model.lookups, accounts=accounts))
    return updated_model.score(materialize(matched_requests))


def imputation_error(
    profiles: DataFrame, transcript: DataFrame, settings: Settings
) -> DataFrame:
    """Evaluate the imputers on held-out customers with known demographics.

    ``error`` is the mean absolute error for age and income, and the misclassification rate for
    gender. ``baseline_error`` is the same metric for always predicting the mean (mode for gender).
    """
    customers = _build_behaviour_features(profiles, transcript, settings)
    is_held_out = unit_hash(col("person"), settings.seed) < settings.validation_share

    def evaluate(imputer: _Imputer) -> tuple:
        observed = col(imputer.detail)

        def mean_error(predicted: Column) -> Column:
            error = (
                (predicted != observed).cast("int")
                if imputer.detail == "gender"
                else predicted - observed
            )
            return avg(F.abs(error))

        scored = imputer.estimate(customers.where(is_held_out & observed.isNotNull()))
        metrics = scored.agg(
            count("*"), mean_error(col("estimate")), mean_error(lit(imputer.typical))
        )
        return imputer.detail, *metrics.first()

    spark = profiles.sparkSession
    return constant_table(
        spark,
        map_concurrently(
            spark, evaluate, _fit_imputers(customers.where(~is_held_out), settings)
        ),
        "detail string, customers bigint, error double, baseline_error double",
    )


@dataclass(frozen=True)
class _Imputer:
    detail: str
    model: Model
    typical: float
    lowest: float
    highest: float

    def estimate(self, customers: DataFrame) -> DataFrame:
        """Add an ``estimate`` column, clipped to the range of the training labels."""
        customers = customers.drop("estimate")
        scored = self.model.transform(
            customers.withColumn("features", feature_vector(BEHAVIOUR_FEATURES))
        )
        clipped = least(greatest("prediction", lit(self.lowest)), lit(self.highest))
        return scored.select(*customers.columns, clipped.alias("estimate"))


def _fit_imputers(customers: DataFrame, settings: Settings) -> list[_Imputer]:
    """Fit an imputer for each demographic column with at least one non-null value."""
    spark = customers.sparkSession

    def fit_imputer(target: str) -> _Imputer | None:
        labelled = customers.where(all_not_null([target])).select(
            "person", target, *BEHAVIOUR_FEATURES
        )
        is_categorical = target == "gender"
        baseline = mode(target, deterministic=True) if is_categorical else avg(target)
        num_rows, *stats = labelled.agg(
            count("*"), baseline, F.min(target), F.max(target)
        ).first()
        if not num_rows:
            return None
        estimator = (
            RandomForestClassifier if is_categorical else RandomForestRegressor
        )(
            labelCol=target,
            numTrees=20,
            maxDepth=6,
            minInstancesPerNode=10,
            featureSubsetStrategy="4",
            cacheNodeIds=True,
            checkpointInterval=-1,
            seed=settings.seed,
        )
        rows = repartition_for_training(
            labelled, "person", num_rows, len(DEMOGRAPHIC_COLUMNS)
        )
        label = class_label(target, len(GENDERS)) if is_categorical else target
        with reserve_fit_capacity(spark, num_rows):
            model = estimator.fit(
                rows.select(label, feature_vector(BEHAVIOUR_FEATURES).alias("features"))
            )
        return _Imputer(target, model, *stats)

    return [
        imputer
        for imputer in map_concurrently(spark, fit_imputer, DEMOGRAPHIC_COLUMNS)
        if imputer
    ]


def _build_behaviour_features(
    profiles: DataFrame, transcript: DataFrame, settings: Settings
) -> DataFrame:
    """Return per-customer behavioural features and demographics, with gender indexed into GENDERS."""
    event_counts = {
        event_type: count_if(events.is_event(event_type))
        for event_type in events.FUNNEL
    }
    purchase_amount = when(events.is_event(events.TRANSACTION), col("amount"))
    activity = (
        events.decode(transcript)
        .groupBy("person")
        .agg(
            count_if(events.is_event(events.TRANSACTION)).alias("trans_cnt"),
            # Use a log scale so that one large order does not dominate a customer's average.
            avg(log(purchase_amount)).alias("typical_amount"),
            event_counts[events.RECEIVED].alias("receipts"),
            try_divide(
                event_counts[events.VIEWED], event_counts[events.RECEIVED]
            ).alias("view_rate"),
            try_divide(
                event_counts[events.COMPLETED], event_counts[events.RECEIVED]
            ).alias("completion_rate"),
        )
    )
    has_placeholder_age = prepare.has_placeholder_age(settings)
    gender_index = nullif(array_position(lit(list(GENDERS)), col("gender")), lit(0)) - 1
    return materialize(
        prepare.prepare_customers(profiles, settings.as_of)
        .join(activity, "person", "left")
        .select(
            "person",
            has_placeholder_age.alias("gave_none"),
            when(~has_placeholder_age, col("age").cast("double")).alias("age"),
            gender_index.cast("double").alias("gender"),
            "income",
            *BEHAVIOUR_FEATURES,
        )
    )
