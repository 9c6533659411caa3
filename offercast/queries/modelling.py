"""Queries that fit, tune and compare classifiers."""

from pyspark.sql import DataFrame, SparkSession

from offercast.jobs import training
from offercast.models import experiments, knn, no_demographics
from offercast.models.dataset import ModelData
from offercast.plans import evaluation, features
from offercast.queries.folder import (
    SETTINGS,
    load_campaign,
    campaign_paths,
    resolve_output_dir,
    tables,
)


def fit_response_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune, train and save the response model, and return a training report."""
    model_dir = resolve_output_dir(spark, out_dir)
    return training.fit_response_model(
        spark, *campaign_paths(data_dir), model_dir, SETTINGS
    )


def compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare random forest, logistic regression and k-NN per cohort, and save the best by F1."""
    return training.compare_models(
        load_campaign(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def constant_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline metrics for classifiers that always predict the same class."""
    receipts = features.build_receipt_features(load_campaign(spark, data_dir))
    return evaluation.constant_baseline(features.build_cohort_table(receipts, SETTINGS))


def tune_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report cross-validated accuracy over the random forest grid; refit and save the best."""
    return training.tune_forest(
        load_campaign(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def tune_logistic_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report cross-validated accuracy per regularisation penalty; refit and save the best."""
    return training.tune_logistic(
        load_campaign(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def tune_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-validated k-NN accuracy for k=5 and k=10."""
    return knn.tune(_load_model_data(spark, data_dir).train).report(knn.PARAMS_SCHEMA)


def classify_with_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each validation receipt using exact k-NN (k=5) over the training set."""
    model_data = _load_model_data(spark, data_dir)
    predictions = (
        knn.KnnCandidate().fit(model_data.train).predict(model_data.validation)
    )
    return predictions.select(
        "seq", "responded", "nearest_seq", "positive_votes", "prediction"
    )


def find_approx_nearest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours in the training set per validation receipt."""
    model_data = _load_model_data(spark, data_dir)
    return (
        knn.KnnCandidate()
        .fit(model_data.train)
        .neighbours(model_data.validation, knn.APPROXIMATE_RADIUS_FACTOR)
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's effect on the odds of a response in a logistic regression."""
    return experiments.logistic_coefficients(_load_model_data(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false positives and false negatives at each probability threshold."""
    return experiments.threshold_sweep(_load_model_data(spark, data_dir))


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation receipt's label with its random forest probability and prediction."""
    return experiments.validation_predictions(_load_model_data(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the random forest's performance loss without each of five questionable features."""
    return experiments.feature_ablation(_load_model_data(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten features by random forest feature importance."""
    return experiments.feature_importance(_load_model_data(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a weekly walk-forward backtest of the random forest with point-in-time features."""
    return experiments.walk_forward(load_campaign(spark, data_dir))


def impute_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age, gender and income from behaviour for customers without demographics."""
    inputs = tables(spark, data_dir, "member_profiles", "transcript")
    return no_demographics.impute_demographics(*inputs, SETTINGS)


def imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare imputation error on held-out customers against a constant baseline."""
    inputs = tables(spark, data_dir, "member_profiles", "transcript")
    return no_demographics.imputation_error(*inputs, SETTINGS)


def _load_model_data(spark: SparkSession, data_dir: str) -> ModelData:
    return experiments.build_model_data(load_campaign(spark, data_dir))
