"""Queries that score requests and evaluate predictions."""

from pyspark.sql import DataFrame, SparkSession

from offercast.jobs import refresh, scoring, training, upkeep
from offercast.models import no_demographics, response
from offercast.models.response import ResponseModel
from offercast.operators.concurrency import run_concurrently
from offercast.plans import evaluation
from offercast.queries.folder import (
    SETTINGS,
    load_campaign,
    resolve_output_dir,
    save_untuned_model,
    get_or_train_model,
    table,
    table_path,
    tables,
)
from offercast.store import Store


def score_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the response for each requested customer-offer pair and write the results as CSV."""
    out_dir = resolve_output_dir(spark, out_dir)
    model_dir = save_untuned_model(spark, data_dir, out_dir)
    pairs_path = table_path(data_dir, "score_requests")
    return scoring.score_pairs(spark, model_dir, pairs_path, f"{out_dir}/predictions")


def score_with_best_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each request with the best model for its cohort across all model families."""
    out_dir = resolve_output_dir(spark, out_dir)
    training.compare_models(load_campaign(spark, data_dir), f"{out_dir}/model")
    paths = (
        f"{out_dir}/model",
        table_path(data_dir, "score_requests"),
        f"{out_dir}/predictions",
    )
    return scoring.score_pairs(spark, *paths, details=["cohort", "model"])


def rescore_after_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each request with the same model before and after merging new events and profiles."""
    store, model_dir = _prepare_rescoring_inputs(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    )
    upkeep.refresh_lookups(store, model_dir)
    history_features = ("trans_cnt", "avg_spent", "prev_resp")
    paths = (
        model_dir,
        table_path(data_dir, "score_requests"),
        f"{store.root}/rescored",
    )
    after_df = scoring.score_pairs(
        spark,
        *paths,
        details=["route", *(f"inputs.{name}" for name in history_features)],
    )

    original_model = ResponseModel.load(spark, model_dir, version=1)
    before_df = original_model.score(table(spark, data_dir, "score_requests"))
    before_df = before_df.withColumnsRenamed(
        {"route": "route_before", "responded": "responded_before"}
    )
    return before_df.join(after_df.drop("person", "offer_id"), "row_id")


def retrain_after_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain after merging new data and keep the better of the saved and new models by F1."""
    store, model_dir = _prepare_rescoring_inputs(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    )
    return upkeep.retrain(store, table(spark, data_dir, "portfolio"), model_dir)


def best_offer_per_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a send list with the offer each customer is most likely to respond to."""
    out_dir = resolve_output_dir(spark, out_dir)
    model_dir = save_untuned_model(spark, data_dir, out_dir)
    return scoring.write_send_list(spark, model_dir, f"{out_dir}/send_list")


def plan_campaign(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate the next wave's offers to maximise responses within the previous wave's budget."""
    return scoring.plan_next_wave(
        load_campaign(spark, data_dir),
        f"{resolve_output_dir(spark, out_dir)}/send_list",
    )


def score_without_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests for customers without demographics using a dedicated fallback model."""
    requests = table(spark, data_dir, "score_requests")
    return no_demographics.score_fallback_requests(
        load_campaign(spark, data_dir), requests
    )


def score_with_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing demographics and score those customers' requests with the main model."""
    campaign = load_campaign(spark, data_dir)
    model = response.train(campaign, response.DEFAULT_GRID).model
    imputed = no_demographics.impute_demographics(
        campaign.profiles, campaign.transcript, SETTINGS
    )
    return no_demographics.score_imputed(
        model, imputed, table(spark, data_dir, "score_requests")
    )


def holdout_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hold out the last wave, train a model, then score and evaluate the holdout set."""
    return scoring.holdout_backtest(
        load_campaign(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1, accuracy and confusion matrix counts for a past campaign's predictions."""
    paths = (
        table_path(data_dir, name) for name in ("past_predictions", "past_outcomes")
    )
    return scoring.evaluate_predictions(spark, *paths)


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a past campaign's predictions to their outcomes, in request order."""
    inputs = tables(spark, data_dir, "past_predictions", "past_outcomes")
    return evaluation.join_outcomes(*inputs).orderBy("row_id")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for a past campaign's predictions, one row per cell."""
    return evaluation.confusion_matrix(_load_valid_matches(spark, data_dir))


def evaluation_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per offer and cohort, with lift from targeting only predicted responders."""
    dimensions = tables(spark, data_dir, "portfolio", "member_profiles")
    return evaluation.evaluate_by_offer(
        _load_valid_matches(spark, data_dir), *dimensions, SETTINGS
    )


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for F1 and accuracy to distinguish gains from noise."""
    return evaluation.confidence_intervals(_load_valid_matches(spark, data_dir))


def _prepare_rescoring_inputs(
    spark: SparkSession, data_dir: str, out_dir: str
) -> tuple[Store, str]:
    """Return a store with new events and profiles merged, and the pre-merge model's directory."""
    store = Store(spark, out_dir)

    def seed_and_merge_events() -> None:
        refresh.seed_events(store, table(spark, data_dir, "transcript"))
        refresh.merge_events(store, table(spark, data_dir, "transcript_lines"))

    def seed_and_merge_profiles() -> None:
        refresh.seed_profiles(store, table(spark, data_dir, "member_profiles"))
        refresh.merge_profiles(store, table(spark, data_dir, "profile_lines"))

    model_dir, *_ = run_concurrently(
        spark,
        lambda: get_or_train_model(spark, data_dir, out_dir),
        seed_and_merge_events,
        seed_and_merge_profiles,
    )
    return store, model_dir


def _load_valid_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.valid_matches(
        *tables(spark, data_dir, "past_predictions", "past_outcomes")
    )
