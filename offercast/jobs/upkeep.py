"""Keep a saved model in sync with an incrementally updated store.

Both jobs write a new model version, so the previous one remains active if they are interrupted.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from offercast.campaign import Campaign
from offercast.jobs import refresh
from offercast.models import response
from offercast.models.dataset import VALIDATION
from offercast.models.response import ResponseModel
from offercast.models.tuning import measure
from offercast.operators.scratch import materialize
from offercast.operators.small_tables import constant_table
from offercast.plans import labels, prepare, spend
from offercast.plans.lookups import Lookups
from offercast.sources import schemas
from offercast.store import Store


def refresh_lookups(store: Store, model_dir: str) -> None:
    """Refresh the saved model's customer, spend and responder lookups without retraining."""
    model = ResponseModel.load(store.spark, model_dir)
    refresh.refresh_all(store)
    if model.settings.spend_before is None:
        spend_df = spend.with_avg_spent(store.spend.read())
    else:
        spend_df = spend.customer_spend(
            store.events.read(), model.settings.spend_before
        )
    customers = prepare.prepare_customers(store.profiles.read(), model.settings.as_of)
    responders = materialize(labels.responders(store.labels.read()))
    lookups = Lookups.combine(
        model.lookups.offers, customers, materialize(spend_df), responders
    )
    replace(model, lookups=lookups).save(model_dir)


def retrain(store: Store, portfolio: DataFrame, model_dir: str) -> DataFrame:
    """Retrain on the store with the saved hyperparameters, and promote the model if F1 improves.

    Both models are evaluated on the same updated validation set, each with its own scaler. Returns
    one row per model. The one marked ``active`` is saved with the updated lookup tables.
    """
    current = ResponseModel.load(store.spark, model_dir)
    profiles = store.profiles.read().select(*schemas.PROFILES.names)
    campaign = Campaign(portfolio, profiles, store.events.read(), current.settings)
    grid = [current.main.candidate] if current.main.candidate else response.DEFAULT_GRID
    training_result = response.train(campaign, grid)

    validation = training_result.data.unscaled.where(col("split") == VALIDATION)
    n_rows, n_responses = validation.agg(
        count("*"), count_if(col("responded") == 1)
    ).first()
    models = {"current": current.main, "retrained": training_result.model.main}
    scores = {}
    for name, model in models.items():
        metrics = n_rows and model.classifier and measure(model, validation)
        scores[name] = (metrics.accuracy, metrics.f1) if metrics else (None, None)
    active = max(
        models, key=lambda name: -1 if scores[name][1] is None else scores[name][1]
    )

    replace(current, main=models[active], lookups=training_result.model.lookups).save(
        model_dir
    )
    return constant_table(
        store.spark,
        [
            (n, models[n].train_rows, n_rows, n_responses, *scores[n], n == active)
            for n in models
        ],
        "model string, train_rows bigint, validation_rows bigint, validation_responses bigint, "
        "accuracy double, f1 double, active boolean",
    )
