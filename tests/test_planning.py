"""Test quota-constrained offer allocation and spend uplift."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from offercast.operators import allocation
from offercast.operators.allocation import NO_OPTION, allocate, solve_assignment
from offercast.operators.small_tables import constant_table
from offercast.queries import predictions, reports
from tests import messy
from tests.support import (
    copy_with_overrides,
    reference_probability,
    to_sorted_rows,
    run_statement_as_pandas,
    standardise,
    split_train_validation,
    write_data_dir,
)


def brute_force_optimum(values: np.ndarray, quotas: np.ndarray) -> float:
    """Return the highest total value among the feasible assignments that assign the most rows."""
    outcomes = []
    for options in product(range(NO_OPTION, len(quotas)), repeat=len(values)):
        assigned = [
            (row, option) for row, option in enumerate(options) if option != NO_OPTION
        ]
        if all(options.count(option) <= quota for option, quota in enumerate(quotas)):
            outcomes.append((len(assigned), sum(values[pair] for pair in assigned)))
    return max(outcomes)[1]


def compute_verified_optimum(values: np.ndarray, quotas: np.ndarray) -> float:
    """Return the solver's total, asserting it is feasible and attains the dual bound, so is optimal."""
    options, prices = solve_assignment(values, quotas)
    is_assigned = options != NO_OPTION
    total = values[is_assigned, options[is_assigned]].sum()
    assert (np.bincount(options[is_assigned], minlength=len(quotas)) <= quotas).all()
    assert is_assigned.sum() == min(len(values), quotas.sum()) and (prices >= 0).all()
    surpluses = (values - prices)[:, quotas > 0].max(axis=1, initial=0)
    assert surpluses.sum() + prices @ quotas == pytest.approx(total)
    return total


def test_solve_assignment_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(150):
        values = rng.integers(0, rng.choice([2, 4, 100]), (rng.integers(1, 6), 3)) / 100
        quotas = rng.integers(0, 3, 3)
        assert compute_verified_optimum(values, quotas) == pytest.approx(
            brute_force_optimum(values, quotas)
        )


def shapes() -> dict[str, tuple[np.ndarray, list[int]]]:
    rng = np.random.default_rng(1)
    values = rng.random((900, 4)) * rng.random((900, 1))
    return {
        "too few places": (values, [300, 100, 7, 1]),
        "too few rows": (values, [700, 500, 30, 1]),
        "copies and ties": (
            np.tile(values[:3].round(1), (300, 1)),
            [300, 299, 200, 101],
        ),
        "rare outstanding rows": (
            rng.pareto(1, (900, 4)) * [50, 1, 1, 1],
            [1, 1, 2, 3],
        ),
    }


@pytest.mark.parametrize(("values", "quotas"), shapes().values(), ids=shapes())
def test_blockwise_allocation_is_maximal_and_near_optimal(
    spark, monkeypatch, values, quotas
):
    monkeypatch.setattr(allocation, "BLOCK_ROWS", 130)
    values_df = constant_table(
        spark, enumerate(values.tolist()), "id long, values array<double>"
    )
    result = allocate(values_df, quotas)
    optimum = compute_verified_optimum(values, np.array(quotas))
    ids, options, chosen_values = map(
        np.array, zip(*result.chosen.collect(), strict=True)
    )
    assert len(set(ids)) == len(ids) == min(len(values), sum(quotas))
    assert (np.bincount(options, minlength=4) <= quotas).all()
    assert (
        chosen_values == values[ids, options]
    ).all() and chosen_values.sum() == pytest.approx(result.total)
    assert 0.995 * optimum <= result.total <= optimum + 1e-6 <= result.bound + 2e-6


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_campaign_plan_is_near_optimal(spark, request, tmp_path, monkeypatch, folder):
    monkeypatch.setattr(allocation, "BLOCK_ROWS", 500)
    data_dir = request.getfixturevalue(folder)
    pairs_sql = (
        "SELECT row_number() OVER () AS row_id, m.id AS person, p.id AS offer_id "
    )
    pairs_sql += "FROM member_profiles m, portfolio p"
    pairs = run_statement_as_pandas(
        "scoring_features",
        copy_with_overrides(data_dir, tmp_path, score_requests=pairs_sql),
    )
    history = run_statement_as_pandas("complete_training_rows", data_dir)
    pairs = pairs.query("route == 'model'")
    train, _ = split_train_validation(standardise(history, history))
    pairs = pairs.assign(
        chance=reference_probability(train, standardise(pairs, history))
    )
    probabilities = pairs.pivot(index="person", columns="offer_id", values="chance")
    quotas = Counter(run_statement_as_pandas("export_holdout", data_dir)["offer_id"])
    quota_array = np.array([quotas[offer] for offer in probabilities.columns])

    plan = to_sorted_rows(predictions.plan_campaign(spark, data_dir, f"{tmp_path}/out"))
    send_list = [row for row in plan if row[1:] != (None, None, None)]
    assert [person for person, *_ in plan] == sorted(probabilities.index)
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/out/send_list")) == send_list
    assert (
        len(send_list) == min(len(plan), quota_array.sum())
        and Counter(row[1] for row in send_list) <= quotas
    )
    for person, offer, quota, probability in send_list:
        assert (quota, probability) == pytest.approx(
            (quotas[offer], probabilities[offer][person]), abs=1e-3
        )
    assert sum(row[3] for row in send_list) >= 0.995 * compute_verified_optimum(
        probabilities.to_numpy(), quota_array
    )


def test_no_offers_are_assigned_without_final_wave(spark, tmp_path):
    tables = messy.tables()
    tables["transcript"] = [event for event in tables["transcript"] if event[3] != 576]
    plan = predictions.plan_campaign(
        spark, write_data_dir(tmp_path, **tables)
    ).toArrow()
    assert plan.schema.types == [pa.string(), pa.string(), pa.int64(), pa.float64()]
    assert len(plan) > 50 and {row[1:] for row in to_sorted_rows(plan)} == {
        (None, None, None)
    }


def test_uplift_counts_inactive_customers_as_controls_and_excludes_multi_offer_recipients(
    spark, tmp_path
):
    def make_receipt(person: str, hour: int, offer: str) -> tuple:
        return person, "offer received", hour, {"offer id": offer}

    def make_transaction(person: str, hour: int | None, amount: str) -> tuple:
        return person, "transaction", hour, {"amount": amount}

    events = [
        make_receipt(person, 10, "a") for person in ("p0", "p0", "p1", "p2", "stranger")
    ]
    events += [make_receipt("p2", 10, "unlisted"), make_receipt("p3", 15, "a")]
    events += [make_receipt("p4", 20, "c"), make_receipt("p5", 20, "unlisted")]
    events += [
        make_transaction("p0", 9, "99"),
        make_transaction("p0", 10, "4"),
        make_transaction("p0", 19, "6"),
        make_transaction("p0", None, "99"),
    ]
    events += [
        make_transaction("p1", 12, "NaN"),
        make_transaction("p2", 12, "99"),
        make_transaction("p3", 16, "17"),
        make_transaction("p0", 20, "36"),
    ]
    data_dir = write_data_dir(
        tmp_path,
        portfolio=messy.PORTFOLIO,
        member_profiles=[(f"p{n}", 40, 20200101, "F", 1.0) for n in range(20)],
        transcript=[(seq, *event) for seq, event in enumerate(events)],
    )
    first_wave, second_wave = to_sorted_rows(
        reports.offer_spend_uplift(spark, data_dir)
    )
    assert first_wave == pytest.approx(
        (10, "demographics", "a", 2, 17, 5, 1, 4, (25 + 1) ** 0.5)
    )
    assert second_wave == pytest.approx(
        (20, "demographics", "c", 1, 18, 0, 2, -2, None)
    )
