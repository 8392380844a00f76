"""Linear classifiers, trained with MLlib and scored with column expressions."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.ml.features import (
    FEATURE_COLUMNS,
    FeatureCoding,
    encode_carrier,
    double_array,
)
from tarmac.ml.storage import load_document, save_document
from tarmac.schema import missing_columns

logger = logging.getLogger(__name__)

Solver = LinearSVC | LogisticRegression

# Features are already scaled, so regularisation applies directly to the weights.
_SOLVER_PARAMS = {"labelCol": "LABEL", "weightCol": "weight", "standardization": False}


@dataclass(frozen=True)
class LinearFormula:
    """A linear model on unscaled features, with ``per_unit`` numeric coefficients and ``per_carrier`` offsets."""

    intercept: float
    per_unit: Mapping[str, float]
    per_carrier: Mapping[str, float]

    def margin(self) -> Column:
        """Return the margin, which is null if the date or distance is null.

        No vector is built. Scoring takes one lookup and four multiplications, in both batch and streaming.
        """
        intercepts = [
            self.intercept + weight for weight in (*self.per_carrier.values(), 0.0)
        ]
        carrier_intercept = double_array(intercepts)[
            encode_carrier(list(self.per_carrier))
        ]
        return sum(
            (
                F.col(name).cast("double") * weight
                for name, weight in self.per_unit.items()
            ),
            start=carrier_intercept,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the formula, overwriting any existing model."""
        save_document(spark, asdict(self), folder)


@dataclass(frozen=True)
class LinearModel:
    """An intercept, one weight per standardised feature, and the encoding that defines those features."""

    coding: FeatureCoding
    weights: tuple[float, ...]
    intercept: float

    def __post_init__(self) -> None:
        if len(self.weights) != len(self.coding.slots):
            raise ValueError(
                f"{len(self.weights)} weights for {len(self.coding.slots)} features"
            )

    @classmethod
    def from_uncentred(
        cls, coding: FeatureCoding, weights: Sequence[float], intercept: float
    ) -> "LinearModel":
        """Build a model from a fit on scaled but uncentred features. Only the intercept needs adjusting."""
        offset = sum(
            weight * slot.standardise(0.0)
            for slot, weight in zip(coding.slots, weights)
        )
        return cls(coding, tuple(weights), intercept - offset)

    @classmethod
    def from_dict(cls, document: dict) -> "LinearModel":
        return cls(
            FeatureCoding.from_dict(document["coding"]),
            tuple(document["weights"]),
            document["intercept"],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        return cls.from_dict(load_document(spark, folder))

    def margin(self) -> Column:
        """Return the margin, computed with the equivalent ``LinearFormula``."""
        coding = self.coding
        weights = dict(zip(self.coding.slots, self.weights))
        return LinearFormula(
            self.intercept
            + sum(weights[slot] * slot.standardise(0.0) for slot in weights),
            {slot.name: weights[slot] * slot.scale for slot in coding.numeric},
            {
                carrier.code: weights[slot] * slot.scale
                for carrier, slot in zip(coding.carriers, coding.carrier_slots)
            },
        ).margin()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its feature encoding, overwriting any existing model."""
        save_document(spark, asdict(self), folder)


def score(
    df: DataFrame,
    model: LinearModel | LinearFormula | None,
    margin: str = "MARGIN",
    prediction: str = "PREDICTION",
) -> DataFrame:
    """Add margin and binary prediction columns to a batch or streaming DataFrame.

    Both are null for a row that cannot be scored, and for all rows if there is no model or a feature
    column is missing. The output schema is the same in every case.
    """
    if missing := missing_columns(df, FEATURE_COLUMNS):
        logger.warning(
            "Predictions will be null, because the input lacks %s", ", ".join(missing)
        )
    margin_expr = (
        F.lit(None).cast("double") if model is None or missing else model.margin()
    )
    return df.withColumn(margin, margin_expr).withColumn(
        prediction, (F.col(margin) > 0).cast("int")
    )


def build_svm_solver(reg_param: float = 0.1, max_iterations: int = 10) -> LinearSVC:
    """Build a ``LinearSVC`` estimator, defaulting to the hyperparameters shared by both models."""
    return LinearSVC(regParam=reg_param, maxIter=max_iterations, **_SOLVER_PARAMS)


def build_training_vectors(
    examples: DataFrame, coding: FeatureCoding, balanced: bool = False
) -> DataFrame:
    """Build the solver's input. Examples are weighted by flight count, divided by class size if ``balanced``.

    Features are scaled but not centred, so vectors stay sparse, with five entries for any number of carriers.
    """
    if coding.obstacle:
        return examples
    weight = F.col("FLIGHTS")
    if balanced:
        weight /= F.when(F.col("LABEL") == 1, coding.positives).otherwise(
            coding.flights - coding.positives
        )
    scales = Vectors.dense([slot.scale for slot in coding.slots])
    scaler = ElementwiseProduct(
        scalingVec=scales, inputCol="FEATURES_UNSCALED", outputCol="features"
    )
    vectors = PipelineModel([*coding.stages(examples.sparkSession), scaler]).transform(
        examples
    )
    return vectors.select("LABEL", weight.alias("weight"), "features")


def fit_vectors(
    vectors: DataFrame, coding: FeatureCoding, solver: Solver
) -> LinearModel | None:
    """Fit a model on ``build_training_vectors`` output. Log a warning and return None if a class is missing."""
    if coding.obstacle:
        logger.warning("Training skipped: %s", coding.obstacle)
        return None
    mllib_model = solver.fit(vectors)
    return LinearModel.from_uncentred(
        coding, mllib_model.coefficients.toArray().tolist(), mllib_model.intercept
    )


def fit_svm(
    examples: DataFrame,
    coding: FeatureCoding | None = None,
    solver: LinearSVC | None = None,
) -> LinearModel | None:
    """Fit a linear SVM. Pass ``coding`` to reuse an encoding already fitted on these examples."""
    coding = coding or FeatureCoding.learn(examples)
    return fit_vectors(
        build_training_vectors(examples, coding), coding, solver or build_svm_solver()
    )


def fit_balanced(
    examples: DataFrame, reg_param: float = 0.01, max_iterations: int = 25
) -> LinearModel | None:
    """Fit a logistic regression with balanced class weights, so the minority class is not ignored."""
    coding = FeatureCoding.learn(examples)
    solver = LogisticRegression(
        regParam=reg_param, maxIter=max_iterations, tol=1e-4, **_SOLVER_PARAMS
    )
    return fit_vectors(
        build_training_vectors(examples, coding, balanced=True), coding, solver
    )
