"""Test response model training, persistence and scoring."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from offercast import ResponseModel, Store
from offercast.jobs import scoring, training
from offercast.models import response, targeting
from offercast.models.forest import ForestCandidate
from offercast.operators.small_tables import constant_table
from offercast.plans import features
from offercast.plans.lookups import Lookups
from offercast.plans.prepare import GENDERS
from offercast.queries import all_queries, modelling, predictions, statements
from offercast.queries.folder import load_campaign, campaign_paths, table, table_path
from offercast.sources import schemas
from offercast.sources.readers import InputError, read_input
from offercast.sources.versions import get_latest_path
from tests import messy
from tests.support import (
    assert_same_rows,
    copy_with_overrides,
    reference_accuracy,
    reference_probability,
    to_sorted_rows,
    run_statement_as_pandas,
    run_statement_as_arrow,
    standardise,
    split_train_validation,
    write_data_dir,
)


@pytest.fixture(scope="module")
def model(spark, messy_dir):
    return response.train(load_campaign(spark, messy_dir), response.DEFAULT_GRID).model


@pytest.fixture(scope="module")
def requests(spark, messy_dir):
    return table(spark, messy_dir, "score_requests")


def test_fit_reports_split_sizes_and_reconciles_receipt_counts(
    spark, sample_dir, tmp_path
):
    report = modelling.fit_response_model(spark, sample_dir, str(tmp_path)).first()

    rows = run_statement_as_pandas("scale_and_split", sample_dir)
    train, validation = split_train_validation(rows)
    assert report[:3] == (len(train), train["responded"].sum(), len(validation))
    assert ResponseModel.load(spark, str(tmp_path)).main.candidate == ForestCandidate(
        *report[3:6]
    )
    assert report.validation_accuracy >= reference_accuracy(train, validation) - 0.05
    assert (
        report.validation_accuracy
        > validation["responded"].value_counts(True).max() + 0.05
    )

    excluded_df = spark.read.parquet(
        f"{get_latest_path(spark, str(tmp_path))}/left_out"
    )
    num_excluded_receipts = excluded_df.where(
        ~col("reason").startswith("missing key")
    ).count()
    assert len(rows) + num_excluded_receipts == len(
        run_statement_as_pandas("label_receipts", sample_dir)
    )


@pytest.mark.usefixtures("as_if_large")
def test_saved_model_scores_requests_by_route(
    spark, messy_dir, model, requests, tmp_path
):
    model.save(f"{tmp_path}/model")
    paths = (
        f"{tmp_path}/model",
        table_path(messy_dir, "score_requests"),
        f"{tmp_path}/result",
    )
    scored_df = scoring.score_pairs(spark, *paths)

    assert_same_rows(scored_df, model.score(requests))
    expected_routes = run_statement_as_arrow("scoring_features", messy_dir).select(
        scored_df.columns[:-1]
    )
    assert_same_rows(scored_df.drop("responded"), expected_routes)
    outcomes = set(to_sorted_rows(scored_df.select("route", "responded")))
    assert outcomes == {
        ("fallback", 0),
        ("unscorable", None),
        ("model", 0),
        ("model", 1),
    }
    written_df = read_input(spark, paths[-1], schemas.PREDICTIONS, multiline=True)
    assert_same_rows(written_df, scored_df.drop("route"))


def test_prediction_is_independent_of_other_requests(model, requests):
    in_subset = col("row_id") < 100
    all_scored_df = model.score(requests).checkpoint()
    assert_same_rows(
        model.score(requests.where(in_subset)), all_scored_df.where(in_subset)
    )


def test_failed_save_preserves_previous_model(spark, model, requests, tmp_path):
    model.save(str(tmp_path))
    failing_df = model.lookups.accounts.withColumn(
        "avg_spent", raise_error("stop").cast("double")
    )
    with pytest.raises(PySparkException):
        replace(model, lookups=replace(model.lookups, accounts=failing_df)).save(
            str(tmp_path)
        )
    reloaded = ResponseModel.load(spark, str(tmp_path))
    assert_same_rows(reloaded.score(requests), model.score(requests))


@pytest.mark.usefixtures("as_if_large")
def test_best_offers_match_exhaustive_scoring(spark, model):
    persons = [profile[0] for profile in messy.tables()["member_profiles"]]
    pairs = [(person, offer[0]) for person in persons for offer in messy.PORTFOLIO]
    pairs_df = constant_table(
        spark, [(n, *p) for n, p in enumerate(pairs)], schemas.REQUESTS
    )
    features_df = features.scoring_features(pairs_df, model.lookups, model.settings)
    scored = model.main.predict(features_df.where("route = 'model'")).toPandas()

    ranked = scored.sort_values(["probability", "offer_id"], ascending=[False, True])
    expected = [
        (
            person,
            len(rows),
            *rows[["offer_id", "probability"]].iloc[0],
            rows["prediction"].sum(),
        )
        for person, rows in ranked.groupby("person")
    ]
    assert to_sorted_rows(targeting.select_best_offers(model)) == expected


def test_backtest_reconciles_counts_and_beats_majority_baseline(
    spark, sample_dir, tmp_path
):
    holdout = run_statement_as_pandas("listed_receipts", sample_dir).query(
        "time == 576"
    )
    is_unscorable = ~holdout["is_sentinel"] & holdout[
        list(features.FEATURES)
    ].isna().any(axis=1)
    y_true = holdout["responded"][~is_unscorable]
    report = predictions.holdout_backtest(spark, sample_dir).first()
    assert report[:4] == (
        len(holdout),
        holdout["is_sentinel"].sum(),
        is_unscorable.sum(),
        y_true.sum(),
    )
    assert (report.tp + report.fn, report.tn + report.fp) == (
        y_true.sum(),
        (y_true == 0).sum(),
    )
    assert report.accuracy > max(y_true.mean(), 1 - y_true.mean())

    history_sql = (
        "FROM transcript WHERE (event, time) IS DISTINCT FROM ('offer received', 576)"
    )
    history = run_statement_as_pandas(
        "complete_training_rows",
        copy_with_overrides(sample_dir, tmp_path, transcript=history_sql),
    )
    train, _ = split_train_validation(standardise(history, history))
    reference_pred = (
        reference_probability(train, standardise(holdout, history)) > 0.5
    ) & ~holdout["is_sentinel"]
    assert report.accuracy >= (reference_pred[~is_unscorable] == y_true).mean() - 0.05


def test_scoring_raises_on_unclosed_csv_quote(spark, model, tmp_path):
    model.save(f"{tmp_path}/model")
    # Request 10 deliberately has an unclosed quote.
    lines = ['10,p10,"a' if n == 10 else f"{n},p{n},a" for n in range(1_000)]
    (tmp_path / "pairs.csv").write_text("\n".join(["row_id,person,offer_id", *lines]))
    with pytest.raises(InputError, match="1 malformed line"):
        scoring.score_pairs(
            spark, *(f"{tmp_path}/{n}" for n in ("model", "pairs.csv", "result"))
        )


def test_scoring_preserves_ids_and_quotes_across_mixed_csv_schemas(
    spark, model, tmp_path
):
    model.save(f"{tmp_path}/model")
    (tmp_path / "pairs").mkdir()
    # The quotes embedded in the person IDs are synthetic test data.
    (tmp_path / "pairs/a.csv").write_text('offer_id,person\na,p1"\nb,p2\nb,p3"\n')
    (tmp_path / "pairs/b.csv").write_text(
        'row_id,person,offer_id\n700,"two\nlines",a\n500,p4,b\n'
    )
    paths = (f"{tmp_path}/{name}" for name in ("model", "pairs", "result"))
    scored_df = scoring.score_pairs(spark, *paths, multiline=True)
    expected_requests = [
        (0, 'p1"', "a"),
        (1, "p2", "b"),
        (2, 'p3"', "b"),
        (500, "p4", "b"),
    ]
    expected_requests = constant_table(
        spark, [*expected_requests, (700, "two\nlines", "a")], schemas.REQUESTS
    )
    assert_same_rows(scored_df, model.score(expected_requests))


@pytest.fixture(scope="module")
def delivered(spark, sample_dir, tmp_path_factory):
    """Return the rescored requests, the store root and a data directory with the deliveries merged."""
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    rescored = predictions.rescore_after_delivery(
        spark, sample_dir, store.root
    ).toArrow()
    merged_tables = {
        "transcript": store.events.read().toArrow(),
        "member_profiles": store.profiles.read().drop("line_id").toArrow(),
    }
    return (
        rescored,
        store.root,
        copy_with_overrides(
            sample_dir, tmp_path_factory.mktemp("merged"), **merged_tables
        ),
    )


def test_rescoring_uses_updated_features_with_existing_model(
    spark, sample_dir, delivered
):
    rescored, out_dir, merged_dir = delivered
    columns = [
        "row_id",
        "person",
        "offer_id",
        "route",
        "trans_cnt",
        "avg_spent",
        "prev_resp",
    ]
    expected = run_statement_as_arrow("scoring_features", merged_dir)
    assert_same_rows(rescored.select(columns), expected.select(columns))

    original_model = ResponseModel.load(spark, f"{out_dir}/model", version=1)
    requests_df = table(spark, sample_dir, "score_requests")
    for data_dir, suffix in ((sample_dir, "_before"), (merged_dir, "")):
        model = replace(
            original_model, lookups=Lookups.of(load_campaign(spark, data_dir))
        )
        scored_df = model.score(requests_df).select("row_id", "route", "responded")
        actual = rescored.select(["row_id", f"route{suffix}", f"responded{suffix}"])
        assert to_sorted_rows(actual) == to_sorted_rows(scored_df)
    assert rescored["responded"] != rescored["responded_before"]
    assert_same_rows(
        predictions.rescore_after_delivery(spark, sample_dir, out_dir), rescored
    )


def test_retraining_keeps_model_with_higher_f1(spark, sample_dir, delivered, tmp_path):
    report = predictions.retrain_after_delivery(
        spark, sample_dir, str(tmp_path)
    ).collect()
    updated = run_statement_as_pandas("complete_training_rows", delivered[2])
    histories = {
        "current": run_statement_as_pandas("complete_training_rows", sample_dir),
        "retrained": updated,
    }
    assert [row.model for row in report] == list(histories)
    for row, history in zip(report, histories.values(), strict=True):
        train, _ = split_train_validation(standardise(history, history))
        _, validation = split_train_validation(standardise(updated, history))
        assert row[1:4] == (len(train), len(validation), validation["responded"].sum())
        assert row.accuracy >= reference_accuracy(train, validation) - 0.05

    (active_row,) = [row for row in report if row.active]
    assert active_row is max(report, key=lambda row: row.f1)
    saved_model = ResponseModel.load(spark, f"{tmp_path}/model")
    assert saved_model.main.train_rows == active_row.train_rows
    assert_same_rows(
        saved_model.lookups.spend,
        run_statement_as_arrow("customer_spend", delivered[2]),
    )


def test_fallback_probabilities_match_reference_logistic_regression(spark, sample_dir):
    columns = list(features.COHORT_FEATURES["no_demographics"])
    rows = run_statement_as_pandas("analysis_datasets", sample_dir).query(
        "cohort == 'no_demographics'"
    )
    rows = rows.dropna(subset=columns)
    train, _ = split_train_validation(standardise(rows, rows, columns))
    fallback_requests = run_statement_as_pandas("scoring_features", sample_dir).query(
        "route == 'fallback'"
    )
    fallback_requests = standardise(
        fallback_requests.sort_values("row_id"), rows, columns
    )
    expected = reference_probability(train, fallback_requests, columns=columns)
    scored = (
        predictions.score_without_demographics(spark, sample_dir)
        .orderBy("row_id")
        .toPandas()
    )
    assert scored["probability"].to_numpy() == pytest.approx(
        expected, abs=1e-4, nan_ok=True
    )


def test_imputed_customers_become_scorable(spark, messy_dir):
    imputed_df = modelling.impute_demographics(spark, messy_dir)
    sentinel_df = table(spark, messy_dir, "member_profiles").where("age = 118")
    assert to_sorted_rows(imputed_df.select("person")) == to_sorted_rows(
        sentinel_df.select("id")
    )
    assert all(
        row.age < 100 and row.gender in GENDERS and row.income
        for row in imputed_df.collect()
    )
    known_income_df = sentinel_df.where("income < 1e9").select("id", "income")
    assert set(to_sorted_rows(known_income_df)) <= set(
        to_sorted_rows(imputed_df.select("person", "income"))
    )

    fallback_requests = run_statement_as_pandas("scoring_features", messy_dir).query(
        "route == 'fallback'"
    )
    is_scorable = (
        fallback_requests.set_index("row_id")[["reward", "days_registered"]]
        .notna()
        .all(axis=1)
    )
    scored = predictions.score_with_imputation(spark, messy_dir).collect()
    assert {
        row.row_id: row.responded is not None for row in scored
    } == is_scorable.to_dict()


def test_imputation_beats_constant_baseline_on_holdout_customers(spark, sample_dir):
    errors = modelling.imputation_error(spark, sample_dir).collect()
    error_ratios = {row.detail: row.error / row.baseline_error for row in errors}
    assert error_ratios["income"] < 0.95
    assert error_ratios["age"] < 1
    # Behaviour does not predict gender in this dataset, so only require near-baseline error.
    assert error_ratios["gender"] < 1.03


def test_imputation_recovers_demographics_correlated_with_behaviour(spark, tmp_path):
    profiles = [
        (f"p{n}", 20 + n // 12, 20200101, "FM"[n > 300], 100.0 * n) for n in range(600)
    ]
    purchases = [
        (n, f"p{n}", "transaction", 0, {"amount": str(n + 1)}) for n in range(600)
    ]
    data_dir = write_data_dir(tmp_path, member_profiles=profiles, transcript=purchases)
    errors = modelling.imputation_error(spark, data_dir).collect()
    assert len(errors) == 3 and all(
        row.error < row.baseline_error / 2 for row in errors
    )


def test_imputation_handles_single_gender_and_all_null_income(spark, tmp_path):
    profiles = [("given", 30, 20200101, "F", None), ("withheld", 118, None, None, None)]
    imputed_df = modelling.impute_demographics(
        spark, write_data_dir(tmp_path, member_profiles=profiles)
    )
    assert to_sorted_rows(imputed_df.select("person", "age", "gender", "income")) == [
        ("withheld", 30, "F", None)
    ]


def test_fit_with_insufficient_rows_preserves_previous_model(
    spark, model, empty_dir, tmp_path
):
    model.save(str(tmp_path))
    training.fit_response_model(spark, *campaign_paths(empty_dir), str(tmp_path))
    assert ResponseModel.load(spark, str(tmp_path)).main.classifier is not None


def test_only_fallback_route_predicts_with_empty_transcript(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, **{**messy.tables(), "transcript": []})
    scored_df = predictions.score_pairs(spark, data_dir).select("route", "responded")
    assert set(to_sorted_rows(scored_df)) == {
        ("fallback", 0),
        ("unscorable", None),
        ("model", None),
    }
    assert predictions.best_offer_per_customer(spark, data_dir).count() == 0


EXPECTED_EMPTY_INPUT_ROWS = {
    "fit_response_model": [(0, 0, 0, *[None] * 5)],
    "holdout_backtest": [(0, 0, 0, 0, *[None] * 6)],
    "retrain_after_delivery": [
        ("current", 0, 0, 0, None, None, True),
        ("retrained", 0, 0, 0, None, None, False),
    ],
    "walk_forward_backtest": [
        (cutoff, 0, 0, 0, None, None) for cutoff in (168, 336, 504)
    ],
}
QUERIES_WITHOUT_SQL = sorted(
    all_queries().keys() - {*statements.names(), "prune_correlated_features"}
)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_produces_no_model_or_estimates(spark, empty_dir, name):
    assert to_sorted_rows(
        all_queries()[name](spark, empty_dir)
    ) == EXPECTED_EMPTY_INPUT_ROWS.get(name, [])
