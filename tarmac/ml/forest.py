"""Random forest alternative to the linear classifier."""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.derived import all_not_null
from tarmac.ml.features import NUMERIC_FEATURES, FeatureCoding, double_array
from tarmac.ml.storage import load_document, save_document

logger = logging.getLogger(__name__)

# Pseudo-count that smooths each carrier's positive rate towards the global rate.
_PRIOR_FLIGHTS = 5


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest and the carrier statistics used to build its features."""

    coding: FeatureCoding
    trees: RandomForestClassificationModel

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its feature encoding, overwriting any existing model."""
        self.trees.write().overwrite().save(f"{folder}/trees")
        save_document(spark, asdict(self.coding), f"{folder}/coding")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ForestModel":
        coding = FeatureCoding.from_dict(load_document(spark, f"{folder}/coding"))
        return cls(coding, RandomForestClassificationModel.load(f"{folder}/trees"))


def fit_forest(
    examples: DataFrame, n_trees: int = 20, max_depth: int = 5, seed: int = 7
) -> ForestModel | None:
    """Fit a random forest. Log a warning and return None if a class is missing."""
    coding = FeatureCoding.learn(examples)
    if coding.obstacle:
        logger.warning("Training skipped: %s", coding.obstacle)
        return None
    estimator = RandomForestClassifier(
        labelCol="LABEL",
        weightCol="FLIGHTS",
        numTrees=n_trees,
        maxDepth=max_depth,
        seed=seed,
    )
    return ForestModel(
        coding,
        estimator.fit(examples.withColumn("features", _assemble_features(coding))),
    )


def score_forest(df: DataFrame, model: ForestModel | None) -> DataFrame:
    """Add PROBABILITY and a binary PREDICTION. Both are null if the model, date or distance is missing."""
    if model is None:
        scored_df = df.withColumn("PROBABILITY", F.lit(None).cast("double"))
    else:
        forest = model.trees
        output_params = {
            forest.probabilityCol: "votes",
            forest.predictionCol: "",
            forest.rawPredictionCol: "",
        }
        # Copying also drops the training summary, which Spark 4.1 cannot serialise to executors once
        # the session has observed metrics.
        transformed_df = forest.copy(output_params).transform(
            df.withColumn("features", _assemble_features(model.coding))
        )
        probability = F.when(
            all_not_null(NUMERIC_FEATURES), vector_to_array(F.col("votes"))[1]
        )
        scored_df = transformed_df.withColumn("PROBABILITY", probability).drop(
            "features", "votes"
        )
    return scored_df.withColumn("PREDICTION", (F.col("PROBABILITY") > 0.5).cast("int"))


def _assemble_features(coding: FeatureCoding) -> Column:
    """Assemble the numeric features and the target-encoded carrier into a vector.

    Target encoding lets a single split separate punctual from late carriers; one-hot encoding would
    need a tree level per carrier. Unseen carriers get the global positive rate.
    """
    global_rate = coding.positives / coding.flights
    rates = [
        (carrier.positives + _PRIOR_FLIGHTS * global_rate)
        / (carrier.flights + _PRIOR_FLIGHTS)
        for carrier in coding.carriers
    ]
    numeric_cols = (F.zeroifnull(name).cast("double") for name in NUMERIC_FEATURES)
    return array_to_vector(
        F.array(
            *numeric_cols, double_array([*rates, global_rate])[coding.carrier_index()]
        )
    )
