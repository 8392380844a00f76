"""Test that imported and exported models score the same in this library and in plain Spark ML."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tarmac.ml.features import as_examples
from tarmac.ml.linear import fit_svm, score
from tarmac.ml.pipelines import UnusableModelError, export_pipeline, load_model
from tarmac.ml.targets import DELAY, build_training_set
from tarmac.queries import models
from tarmac.queries.cleaning import CLEAN_FLIGHTS_SQL
from tarmac.sources.dataset import flight_history
from tests.builders import flight, flights
from tests.comparison import connect


@pytest.mark.parametrize(("unseen", "centred"), [("keep", True), ("skip", False)])
def test_imported_pipeline_scores_match_spark_ml(
    spark, small_data_dir, tmp_path, unseen, centred
):
    training_df = build_training_set(flight_history(spark, small_data_dir), DELAY)
    stages = [
        StringIndexer(inputCol="OP_CARRIER", outputCol="number", handleInvalid=unseen),
        OneHotEncoder(inputCols=["number"], outputCols=["slots"]),
        VectorAssembler(inputCols=["DISTANCE", "slots", "MONTH"], outputCol="plain"),
        StandardScaler(inputCol="plain", outputCol="features", withMean=centred),
        LinearSVC(labelCol="IS_DELAY", maxIter=2),
    ]
    Pipeline(stages=stages).fit(training_df).save(model_path := f"{tmp_path}/foreign")
    scored_df = score(
        PipelineModel.load(model_path).transform(training_df),
        load_model(spark, model_path),
        prediction="ours",
    )
    expected_margins, actual_margins = zip(
        *scored_df.select(
            vector_to_array(F.col("rawPrediction"))[1], "MARGIN"
        ).collect()
    )
    np.testing.assert_allclose(actual_margins, expected_margins, atol=1e-9)


def test_rejects_unsupported_pipeline_with_reason(spark, tmp_path):
    PipelineModel([VectorAssembler(inputCols=["MONTH"], outputCol="features")]).save(
        f"{tmp_path}/other"
    )
    with pytest.raises(UnusableModelError, match="its stages are not"):
        load_model(spark, f"{tmp_path}/other")


def test_export_overwrites_only_previous_exports(spark, tmp_path):
    model = fit_svm(
        as_examples(
            flights(spark, flight(), flight(ARR_DELAY=5.0, DISTANCE=9.0)), "IS_DELAY"
        )
    )
    for _ in range(2):
        export_pipeline(spark, model, f"{tmp_path}/exported")
    with pytest.raises(FileExistsError):
        export_pipeline(spark, model, str(tmp_path))


def test_trained_exported_and_imported_margins_agree(spark, small_data_dir):
    result = models.model_exchange_job(spark, small_data_dir).toPandas()
    assert len(result) == 2 * len(connect(small_data_dir).sql(CLEAN_FLIGHTS_SQL))
    assert (result.MARGIN.isna() == result.DISTANCE.isna()).all()
    for margins in (result.EXPORTED_MARGIN, result.IMPORTED_MARGIN):
        np.testing.assert_allclose(margins, result.MARGIN, atol=1e-9)
