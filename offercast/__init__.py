"""Offer-response analytics on Spark: labelling, profiling, training, scoring and refresh jobs."""

import sys

from pyspark import cloudpickle

from offercast.campaign import Campaign
from offercast.jobs.scoring import evaluate_predictions, score_pairs
from offercast.jobs.training import fit_response_model
from offercast.models.response import ResponseModel, train
from offercast.session import build_session
from offercast.settings import Settings
from offercast.store import Store

__all__ = [
    "Campaign",
    "ResponseModel",
    "Settings",
    "Store",
    "build_session",
    "evaluate_predictions",
    "fit_response_model",
    "score_pairs",
    "train",
]

# Pickle the few functions that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
