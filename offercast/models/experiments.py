"""Model selection: family comparison, feature analysis, threshold sweeps and backtesting."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offercast.campaign import Campaign
from offercast.functions.columns import all_not_null
from offercast.models.dataset import LABEL, Examples, ModelData
from offercast.models.forest import ForestCandidate
from offercast.models.logistic import LogisticCandidate
from offercast.models.response import ResponseModel
from offercast.models.scaled import FAMILIES, ScaledClassifier
from offercast.models.tuning import measure
from offercast.operators.concurrency import map_concurrently
from offercast.operators.scratch import materialize
from offercast.operators.small_tables import constant_table
from offercast.plans import evaluation, features
from offercast.plans.features import COHORT_FEATURES, FEATURES
from offercast.plans.prepare import DEMOGRAPHICS, NO_DEMOGRAPHICS
from offercast.sources.schemas import DOUBLE, INT, LONG, make_schema

# Features that are weak predictors of the label, or redundant with a stronger one.
ABLATION_FEATURES = ("days_registered", "income", "mobile", "reward", "age")

HOURS_PER_WEEK = 168


@dataclass(frozen=True)
class FamilyResult:
    """A family's best candidate for one cohort, refitted and evaluated on the validation set."""

    fitted: ScaledClassifier
    data: ModelData
    accuracy: float
    f1: float


def build_model_data(campaign: Campaign) -> ModelData:
    """Build a campaign's training table, scaled and split into train and validation sets."""
    receipts = features.build_receipt_features(
        features.drop_hot_anonymous_accounts(campaign)
    )
    return ModelData.of(
        features.build_training_table(receipts, campaign.settings), campaign.settings
    )


def compare_families(
    campaign: Campaign,
) -> tuple[dict[str, list[FamilyResult]], ResponseModel]:
    """Tune every family per cohort; return the results, best first, and a model using the best.

    Hyperparameters are selected by accuracy, but the family by F1: with few responders, accuracy
    would favour a model that never predicts a response. A cohort with too few rows has no results.
    """
    spark = campaign.spark
    settings = campaign.settings
    receipts, lookups = features.receipts_and_lookups(campaign)
    cohort_table = features.build_cohort_table(receipts, settings)

    def evaluate_cohort(cohort: str) -> tuple[list[FamilyResult], ScaledClassifier]:
        df = features.select_cohort(cohort_table, cohort)
        data = ModelData.of(df, settings, COHORT_FEATURES[cohort])
        if not (data.train.fills_folds and data.validation_size):
            return [], ScaledClassifier.fit(None, data)
        cv_examples = data.train.dealt()

        def evaluate_family(family: str) -> FamilyResult:
            fitted = ScaledClassifier.fit(FAMILIES[family].tune(cv_examples).best, data)
            metrics = measure(fitted.classifier, data.validation)
            return FamilyResult(fitted, data, metrics.accuracy, metrics.f1)

        results = map_concurrently(
            spark, evaluate_family, FAMILIES, data.train.fits_at_once()
        )
        results.sort(key=lambda result: (-result.f1, result.fitted.family))
        return results, results[0].fitted

    cohorts = (DEMOGRAPHICS, NO_DEMOGRAPHICS)
    ranked, (main, fallback) = zip(
        *map_concurrently(spark, evaluate_cohort, cohorts), strict=True
    )
    return dict(zip(cohorts, ranked, strict=True)), ResponseModel(
        main, lookups, settings, fallback
    )


def comparison_report(
    spark: SparkSession, ranked: dict[str, list[FamilyResult]]
) -> DataFrame:
    rows = [
        (
            cohort,
            result.fitted.family,
            result.data.train.size,
            result.data.validation_size,
            ", ".join(
                f"{key}={value}"
                for key, value in asdict(result.fitted.candidate).items()
            ),
            result.accuracy,
            result.f1,
            result is results[0],
        )
        for cohort, results in ranked.items()
        for result in results
    ]
    return constant_table(
        spark,
        rows,
        "cohort string, model string, train_rows bigint, validation_rows bigint, params string, "
        "accuracy double, f1 double, best boolean",
    )


def validation_predictions(data: ModelData) -> DataFrame:
    """Return the default forest's predictions on the validation set, for error analysis."""
    schema = make_schema(seq=LONG, responded=INT, probability=DOUBLE, prediction=INT)
    if not data.train.fills_folds:
        return constant_table(data.train.spark, [], schema)
    return (
        ForestCandidate().fit(data.train).predict(data.validation).select(*schema.names)
    )


def feature_ablation(
    data: ModelData, features_to_drop: Sequence[str] = ABLATION_FEATURES
) -> DataFrame:
    """Return the forest's validation metrics with all features ('none') and after each drop."""
    schema = (
        "dropped string, feature_count int, train_rows bigint, validation_rows bigint, "
        "accuracy double, f1 double, f1_change double"
    )
    spark = data.train.spark
    variants = ["none", *features_to_drop]
    if not (data.train.fills_folds and data.validation_size):
        return constant_table(spark, [], schema)
    train_df = data.train.for_fitting(len(variants))

    def run_trial(dropped_feature: str) -> tuple:
        examples = data.train.without(dropped_feature)
        metrics = measure(ForestCandidate().fit(examples, train_df), data.validation)
        sizes = (len(examples.features), examples.size, data.validation_size)
        return dropped_feature, *sizes, metrics.accuracy, metrics.f1

    trials = map_concurrently(spark, run_trial, variants)
    baseline_f1 = trials[0][-1]
    return constant_table(
        spark, [(*row, row[-1] - baseline_f1) for row in trials], schema
    )


def feature_importance(data: ModelData) -> DataFrame:
    """Rank the features by their share of the forest's impurity reduction."""
    importances = (
        ForestCandidate().fit(data.train).importances()
        if data.train.fills_folds
        else {}
    )
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [(name, importances[name], rank) for rank, name in enumerate(ranked, 1)]
    return constant_table(
        data.train.spark, rows, "feature string, importance double, place int"
    )


def logistic_coefficients(data: ModelData) -> DataFrame:
    """Return coefficients and odds ratios, per standard deviation or for a flag being set."""
    terms = {}
    if data.train.has_both_labels:
        model = LogisticCandidate().fit(data.train)
        terms = {**model.coefficients, "intercept": model.intercept}
    rows = [(term, weight, math.exp(weight)) for term, weight in terms.items()]
    return constant_table(
        data.train.spark, rows, "term string, coefficient double, odds_ratio double"
    )


def threshold_sweep(data: ModelData) -> DataFrame:
    """Return logistic regression's validation precision and recall at each threshold."""
    if not data.train.has_both_labels:
        return evaluation.threshold_sweep(
            data.rows.withColumn("probability", lit(0.0))
        ).limit(0)
    return evaluation.threshold_sweep(
        LogisticCandidate().fit(data.train).predict(data.validation)
    )


def walk_forward(
    campaign: Campaign,
    cutoffs: Sequence[int] = (168, 336, 504),
    horizon: int = HOURS_PER_WEEK,
) -> DataFrame:
    """At each cutoff hour, train a forest on earlier receipts and test on the next ``horizon``.

    The history features are point-in-time, so the metrics are free of the look-ahead bias that
    inflates them in a random split. Trees are scale-invariant, so nothing is standardised.
    """
    settings = campaign.settings
    table = features.build_training_table(
        features.point_in_time_features(campaign), settings
    )
    df = materialize(
        table.where(all_not_null(FEATURES)).select("seq", "time", LABEL, *FEATURES)
    )

    def evaluate_cutoff(cutoff: int) -> tuple:
        time = col("time")
        train = Examples.of(df.where(time < cutoff), FEATURES, settings)
        test_df = df.where((time >= cutoff) & (time < cutoff + horizon))
        test = Examples.of(test_df, FEATURES, settings)
        sizes = (cutoff, train.size, test.size, test.responses)
        if not (train.fills_folds and test.size):
            return *sizes, None, None
        metrics = measure(
            ForestCandidate().fit(train, train.for_fitting(len(cutoffs))), test.rows
        )
        return *sizes, metrics.accuracy, metrics.f1

    return constant_table(
        campaign.spark,
        map_concurrently(campaign.spark, evaluate_cutoff, cutoffs),
        "cutoff bigint, train_rows bigint, test_rows bigint, test_responses bigint, "
        "accuracy double, f1 double",
    )
