"""Import and export linear classifiers in MLlib ``PipelineModel`` format, to share with other Spark applications."""

import logging

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVCModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import (
    OneHotEncoderModel,
    StandardScalerModel,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import SparkSession

from tarmac import filesystem
from tarmac.ml.features import NUMERIC_FEATURES
from tarmac.ml.linear import LinearFormula, LinearModel
from tarmac.ml.storage import load_document

logger = logging.getLogger(__name__)

_STAGE_TYPES = [
    StringIndexerModel,
    OneHotEncoderModel,
    VectorAssembler,
    StandardScalerModel,
    LinearSVCModel,
]


class UnusableModelError(ValueError):
    """Raised when a folder does not contain a model that can score flights."""


def export_pipeline(spark: SparkSession, model: LinearModel, folder: str) -> None:
    """Overwrite ``folder`` with the model as five built-in MLlib stages, usable without this library."""
    filesystem.require_safe_to_overwrite(spark, folder, also=("metadata", "stages"))
    slots = model.coding.slots
    jvm_ml = spark._jvm.org.apache.spark.ml
    stddevs, means, weights = (
        _py2java(spark.sparkContext, Vectors.dense(values))
        for values in (
            [slot.deviation for slot in slots],
            [slot.mean for slot in slots],
            model.weights,
        )
    )
    # PySpark cannot build these two models from precomputed parameters, so call the JVM constructors.
    scaler = StandardScalerModel(
        jvm_ml.feature.StandardScalerModel("scaler", stddevs, means)
    )
    scaler.set(scaler.withMean, True)
    classifier = LinearSVCModel(
        jvm_ml.classification.LinearSVCModel(
            "classifier", weights, float(model.intercept)
        )
    )
    stages = [
        *model.coding.stages(spark),
        scaler.setInputCol("FEATURES_UNSCALED").setOutputCol("FEATURES"),
        classifier.setFeaturesCol("FEATURES"),
    ]
    PipelineModel(stages).write().overwrite().save(folder)


def load_model(spark: SparkSession, folder: str) -> LinearModel | LinearFormula:
    """Load a model saved either in this library's JSON format or as an MLlib pipeline."""
    try:
        if filesystem.exists(spark, f"{folder}/metadata"):
            return _pipeline_to_formula(PipelineModel.load(folder))
        document = load_document(spark, folder)
        return (
            LinearModel.from_dict(document)
            if "coding" in document
            else LinearFormula(**document)
        )
    except (
        PySparkException,
        Py4JJavaError,
        AttributeError,
        ImportError,
        LookupError,
        TypeError,
        ValueError,
    ) as error:
        reason = str(error).partition("\n\t")[0].replace("\n", " ")
        raise UnusableModelError(f"No usable model in {folder}: {reason}") from error


def try_load_model(
    spark: SparkSession, folder: str
) -> LinearModel | LinearFormula | None:
    """Load a model. Log a warning and return None if it is missing, corrupt or unsupported."""
    try:
        return load_model(spark, folder)
    except UnusableModelError as error:
        logger.warning("%s. Predictions will be null.", error)
        return None


def _get_stage_columns(
    stage: StringIndexerModel | OneHotEncoderModel, prefix: str
) -> list[str]:
    """Return a stage's input or output columns, from either its single-column or multi-column param."""
    return (
        stage.getOrDefault(f"{prefix}Cols")
        if stage.isSet(f"{prefix}Cols")
        else [stage.getOrDefault(f"{prefix}Col")]
    )


def _pipeline_to_formula(pipeline: PipelineModel) -> LinearFormula:
    """Convert a pipeline to a formula, which also handles nulls and unseen carriers that the stages would reject."""
    if [type(stage) for stage in pipeline.stages] != _STAGE_TYPES:
        raise ValueError(
            f"its stages are not {', '.join(stage_type.__name__ for stage_type in _STAGE_TYPES)}"
        )
    indexer, encoder, assembler, scaler, classifier = pipeline.stages
    if _get_stage_columns(indexer, "input") != ["OP_CARRIER"] or _get_stage_columns(
        encoder, "input"
    ) != _get_stage_columns(indexer, "output"):
        raise ValueError("its indicators are not those of OP_CARRIER")

    weights = classifier.coefficients.toArray()
    stddevs = scaler.std.toArray()
    if scaler.getWithStd():
        weights = np.divide(
            weights, stddevs, out=np.zeros(len(weights)), where=stddevs > 0
        )
    intercept = classifier.intercept - classifier.getThreshold()
    if scaler.getWithMean():
        intercept -= weights @ scaler.mean.toArray()

    weight_iter = iter(weights.tolist())
    numeric_weights = dict.fromkeys(NUMERIC_FEATURES, 0.0)
    carrier_weights = {}
    for column in assembler.getInputCols():
        if column in _get_stage_columns(encoder, "output"):
            codes, n_slots = (
                indexer.labelsArray[0],
                len(weights) - len(assembler.getInputCols()) + 1,
            )
            # The last category may have been dropped, and unseen carriers may have a slot of their own.
            one_hot_weights = [next(weight_iter) for _ in range(n_slots)] + [0.0, 0.0]
            intercept += one_hot_weights[len(codes)]
            carrier_weights = {
                code: weight - one_hot_weights[len(codes)]
                for code, weight in zip(codes, one_hot_weights)
            }
        elif column in numeric_weights:
            numeric_weights[column] += next(weight_iter)
        else:
            raise ValueError(f"it needs the feature {column}")
    return LinearFormula(float(intercept), numeric_weights, carrier_weights)
