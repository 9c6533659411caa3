"""Queries for receipt labelling, feature engineering and feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offercast.jobs import datasets
from offercast.models.dataset import ModelData
from offercast.models.experiments import build_model_data
from offercast.models.scaling import Scaler
from offercast.plans import (
    events,
    features,
    holdout,
    labels,
    prepare,
    profiling,
    screening,
    spend,
)
from offercast.plans.lookups import Lookups
from offercast.queries.folder import (
    SETTINGS,
    load_campaign,
    resolve_output_dir,
    table,
    tables,
)


def prepare_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers a customer can respond to, with channels and type encoded as flags."""
    return prepare.prepare_offers(table(spark, data_dir, "portfolio"))


def prepare_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each customer's membership tenure in days and report invalid signup dates."""
    profiles = table(spark, data_dir, "member_profiles")
    return datasets.write_customers(
        profiles, resolve_output_dir(spark, out_dir), SETTINGS
    )


def offer_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered events per customer and offer, each with the next two events."""
    return labels.event_sequences(table(spark, data_dir, "transcript"))


def label_receipts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each received offer by whether the customer viewed and then completed it."""
    return datasets.write_labels(
        table(spark, data_dir, "transcript"), resolve_output_dir(spark, out_dir)
    )


def label_within_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labels computed with and without offer expiry."""
    return labels.label_within_duration(
        *tables(spark, data_dir, "transcript", "portfolio")
    )


def holdout_mask_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that may change when only the last wave's receipts are removed from the log."""
    return labels.mask_effect(
        table(spark, data_dir, "transcript"), SETTINGS.holdout_hour
    )


def distinct_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer-offer pairs with at least one response."""
    return labels.responders(
        labels.label_receipts(table(spark, data_dir, "transcript"))
    )


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's transaction count and average transaction amount."""
    return spend.customer_spend(table(spark, data_dir, "transcript"))


def receipt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled receipts with the customer's spend and responses to the same offer."""
    return features.receipt_history(table(spark, data_dir, "transcript"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features using only the data available before each receipt."""
    return features.point_in_time_history(table(spark, data_dir, "transcript"))


def training_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training table, with the label and ten features per received offer."""
    return datasets.write_training_table(
        load_campaign(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles for each numeric training column."""
    receipts = features.build_receipt_features(
        features.drop_hot_anonymous_accounts(load_campaign(spark, data_dir))
    )
    return profiling.describe(features.build_training_table(receipts, SETTINGS))


def analysis_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pre-holdout modelling tables for customers with and without demographics."""
    return datasets.write_analysis_datasets(
        load_campaign(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split receipts by time, flagging the last wave as held out."""
    receipts = holdout.listed_receipts(load_campaign(spark, data_dir))
    return holdout.split_by_time(receipts, SETTINGS).select(
        *labels.LABELLED_RECEIPT_COLUMNS, "held_out"
    )


def filter_holdout_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log without the last wave's receipts, as used for backtest training."""
    return events.decode(
        holdout.drop_holdout_receipts(load_campaign(spark, data_dir)).transcript
    )


def export_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the last wave as a test set: one CSV of customer-offer pairs and one of labels."""
    return datasets.export_holdout(
        load_campaign(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring request with its ten features and its route."""
    lookups = Lookups.of(load_campaign(spark, data_dir))
    return features.scoring_features(
        table(spark, data_dir, "score_requests"), lookups, SETTINGS
    )


def scaler_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the mean and scale of the six numeric features and save them for scoring."""
    scaler = build_model_data(load_campaign(spark, data_dir)).scaler
    return scaler.save(spark, f"{resolve_output_dir(spark, out_dir)}/scaler")


def scale_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training table and split it into training and validation sets."""
    return build_model_data(load_campaign(spark, data_dir)).rows


def scale_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the requests routed to the model using the saved training statistics."""
    training_df, requests_df = _load_training_and_requests(spark, data_dir)
    scaler_path = f"{resolve_output_dir(spark, out_dir)}/scaler"
    ModelData.of(training_df, SETTINGS).scaler.save(spark, scaler_path)
    scorable_df = requests_df.where(col("route") == features.MODEL)
    return (
        Scaler.load(spark, scaler_path)
        .transform(scorable_df)
        .select("row_id", *features.FEATURES)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five folds, stratified by label."""
    with_folds = build_model_data(load_campaign(spark, data_dir)).train.with_folds()
    return with_folds.select("seq", "responded", "fold")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the label and candidate features for all customers and those with demographics."""
    receipts = features.build_receipt_features(load_campaign(spark, data_dir))
    return screening.correlation_matrix(receipts, SETTINGS)


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find correlated feature pairs and which feature in each is more predictive of the label."""
    return screening.correlated_pairs(correlation_matrix(spark, data_dir))


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features to keep and which to drop as weak or redundant."""
    return screening.prune_features(correlation_matrix(spark, data_dir))


def scoring_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between training and scoring data."""
    return screening.feature_drift(*_load_training_and_requests(spark, data_dir))


def _load_training_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    receipts, lookups = features.receipts_and_lookups(load_campaign(spark, data_dir))
    routed_requests = features.scoring_features(
        table(spark, data_dir, "score_requests"), lookups, SETTINGS
    )
    return features.build_training_table(receipts, SETTINGS), routed_requests
