"""Batch scoring of delivered flights."""

import logging

from pyspark.sql import DataFrame

from tarmac.ml.features import NUMERIC_FEATURES
from tarmac.ml.linear import score
from tarmac.ml.pipelines import try_load_model
from tarmac.ml.targets import TARGETS
from tarmac.plans.train import model_path
from tarmac.schema import LEG_KEYS
from tarmac.sources.destinations import Publisher

logger = logging.getLogger(__name__)

PREDICTIONS = "flight_batch_predictions"


def publish_predictions(
    flights: DataFrame,
    model_folder: str,
    destination: Publisher,
    name: str = PREDICTIONS,
) -> None:
    """Score clean flights with both saved models and overwrite the predictions table."""
    scored = flights.select(
        *LEG_KEYS, *NUMERIC_FEATURES, *(target.label for target in TARGETS)
    )
    for target in TARGETS:
        model = try_load_model(flights.sparkSession, model_path(model_folder, target))
        scored = score(scored, model, target.margin, target.prediction)
    destination.replace(scored, name)
    logger.info("Published %s", name)
