"""Tests that concurrent model fits stay within a shared budget, even in nested thread pools."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.ml import Estimator

from offercast.models import experiments, forest, logistic
from offercast.models.scaled import FAMILIES
from offercast.operators.concurrency import CONCURRENT_ACTIONS_CONF
from offercast.operators.fit_budget import FIT_ROWS_CONF, FifoSemaphore
from offercast.queries import modelling
from offercast.queries.folder import load_campaign
from tests.support import configured


class ConcurrentUsageTracker:
    """Records a snapshot of all amounts in use at each acquisition."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._running = []
        self.seen = []

    @contextmanager
    def using(self, amount: int = 1):
        with self._lock:
            self._running.append(amount)
            self.seen.append(list(self._running))
        yield
        with self._lock:
            self._running.remove(amount)


@pytest.fixture
def running_fits(monkeypatch) -> ConcurrentUsageTracker:
    """Track actual MLlib fit calls rather than their budget reservations."""
    tracker = ConcurrentUsageTracker()
    monkeypatch.setattr(Estimator, "fit", tracker.using()(Estimator.fit))
    return tracker


def test_nested_pools_share_row_budget_and_oversized_claim_runs_exclusively():
    semaphore = FifoSemaphore()
    tracker = ConcurrentUsageTracker()

    def run_task(amount: int) -> None:
        with semaphore.claim(amount, max_total=100, max_claims=4), tracker.using(
            amount
        ):
            time.sleep(0.005)

    def run_inner_pool(_: int) -> None:
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(run_task, [60, 10, 10, 250, 40, 10, 10, 10]))

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_inner_pool, range(6)))
    assert len(tracker.seen) == 48 and 1 < max(map(len, tracker.seen)) <= 4
    assert all(sum(snapshot) <= 100 or snapshot == [250] for snapshot in tracker.seen)


def test_failed_fit_releases_its_reservation():
    semaphore = FifoSemaphore()
    for _ in range(2):
        with pytest.raises(ZeroDivisionError), semaphore.claim(
            100, max_total=100, max_claims=1
        ):
            raise ZeroDivisionError


def test_compare_families_respects_concurrency_limit(
    spark, small_dir, monkeypatch, running_fits
):
    params = {
        "rfc": forest.ForestCandidate(2, 2),
        "log_reg": logistic.LogisticCandidate(),
    }
    families = {
        name: FAMILIES[name]._replace(
            tune=lambda data, n=name: FAMILIES[n].tune(data, [params[n]])
        )
        for name in params
    }
    monkeypatch.setattr(experiments, "FAMILIES", families)
    with configured(spark, {CONCURRENT_ACTIONS_CONF: "4"}):
        experiments.compare_families(load_campaign(spark, small_dir))
    assert len(running_fits.seen) >= 12 and max(map(len, running_fits.seen)) == 4


@pytest.mark.parametrize(
    ("study", "fits"),
    [
        (modelling.feature_ablation, 6),
        (modelling.walk_forward_backtest, 3),
        (modelling.impute_demographics, 3),
    ],
)
def test_fits_that_exhaust_row_budget_run_sequentially(
    spark, small_dir, running_fits, study, fits
):
    with configured(spark, {FIT_ROWS_CONF: "100"}):
        study(spark, small_dir)
    assert running_fits.seen == [[1]] * fits
