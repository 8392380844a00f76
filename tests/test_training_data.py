import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import functions as F

from tarmac.ml import targets
from tarmac.ml.convergence import fit_to_convergence
from tarmac.ml.features import (
    NUMERIC_FEATURES,
    FeatureCoding,
    as_examples,
    aggregate_examples,
    index_carriers,
)
from tarmac.ml.linear import (
    LinearModel,
    fit_svm,
    score,
    build_svm_solver,
    build_training_vectors,
)
from tarmac.ml.targets import DELAY, TARGETS
from tarmac.queries import models
from tarmac.schema import LEG_KEYS
from tarmac.sources.dataset import flight_history
from tests.builders import flight, flights, collect_sorted_tuples
from tests.comparison import assert_same_rows


def assert_sample_size_within_tolerance(sample_size, total, fraction):
    assert abs(sample_size - total * fraction) <= 5 * math.sqrt(
        total * fraction * (1 - fraction)
    )


def test_samples_match_expected_fraction_per_carrier(spark, data_dir):
    samples_pdf = models.sample_rows(spark, data_dir).toPandas()
    for target in TARGETS:
        target_sample_pdf = samples_pdf[samples_pdf.MODEL == target.name]
        carrier_counts = (
            targets.build_training_set(flight_history(spark, data_dir), target)
            .toPandas()
            .OP_CARRIER.value_counts()
        )
        assert_sample_size_within_tolerance(
            len(target_sample_pdf), carrier_counts.sum(), target.sample_fraction
        )
        for carrier, total in carrier_counts[
            carrier_counts * target.sample_fraction >= 30
        ].items():
            assert_sample_size_within_tolerance(
                (target_sample_pdf.OP_CARRIER == carrier).sum(),
                total,
                target.sample_fraction,
            )


def test_split_preserves_rows_and_holds_out_20_percent_per_group(spark, data_dir, duck):
    split_df = models.train_test_split(spark, data_dir)
    assert_same_rows(split_df.drop("SPLIT"), duck.sql(models.DELAY_TRAINING_SET_SQL))
    split_pdf = split_df.toPandas()
    for key in ("OP_CARRIER", "MONTH", "IS_DELAY"):
        for _, group in split_pdf.groupby(key):
            if len(group) >= 150:
                assert_sample_size_within_tolerance(
                    (group.SPLIT == "test").sum(), len(group), 0.2
                )


def test_sampling_is_independent_of_partitioning(spark, small_data_dir):
    history_df = flight_history(spark, small_data_dir)
    original_sample_df, repartitioned_sample_df = (
        targets.sample_for_targets(df).select(*LEG_KEYS, "MODEL", "SAMPLED", "SPLIT")
        for df in (history_df, history_df.repartition(5))
    )
    assert_same_rows(original_sample_df, repartitioned_sample_df)


def test_records_of_same_leg_are_split_independently(spark):
    flights_df = flights(spark, *(flight(TAXI_IN=minutes) for minutes in range(1000)))
    assert_sample_size_within_tolerance(
        targets.split_training_set(flights_df, DELAY).where("SPLIT = 'test'").count(),
        1000,
        0.2,
    )


def test_label_counts_treat_flag_value_two_as_a_class(spark):
    flights_df = flights(
        spark,
        flight(),
        flight(CANCELLED=2),
        flight(ARR_DELAY=9.0, CANCELLED=1, DEST=None),
    )
    assert collect_sorted_tuples(targets.label_counts(flights_df)) == [
        ("cancellation", 2, 2, 0, True),
        ("delay", 2, 1, 0, False),
    ]


def test_carriers_are_indexed_by_frequency_then_code_and_unknowns_encode_as_zeros(
    spark,
):
    encoder = FeatureCoding.learn(
        as_examples(
            flights(spark, *(flight(OP_CARRIER=code) for code in "aZmm")), "IS_DELAY"
        )
    )
    new_flights_df = flights(
        spark,
        *(flight("2024-02-17", OP_CARRIER=code) for code in (None, "M", "Z", "a", "m")),
    )
    assert collect_sorted_tuples(
        new_flights_df.select("OP_CARRIER", encoder.carrier_index(), encoder.unscaled())
    ) == [
        (None, 3, [2, 17, 7, 0, 0, 0, 100]),
        ("M", 3, [2, 17, 7, 0, 0, 0, 100]),
        ("Z", 1, [2, 17, 7, 0, 1, 0, 100]),
        ("a", 2, [2, 17, 7, 0, 0, 1, 100]),
        ("m", 0, [2, 17, 7, 1, 0, 0, 100]),
    ]


def test_indexing_and_fitting_handle_twenty_thousand_carrier_codes(spark):
    training_df = spark.range(60_000).selectExpr(
        "concat('c', id % 20000) AS OP_CARRIER",
        "int(id % 2) AS IS_DELAY",
        *(
            f"int(id % {7 + 2 * n}) AS {name}"
            for n, name in enumerate(NUMERIC_FEATURES)
        ),
    )
    examples_df = aggregate_examples(training_df, "IS_DELAY")
    encoder = FeatureCoding.learn(examples_df)
    carrier_index_df = index_carriers(training_df)
    assert (
        carrier_index_df.where(
            F.col("INDEX_CARRIER") == encoder.carrier_index()
        ).count()
        == 20_000
    )
    assert (
        build_training_vectors(examples_df, encoder).first().features.numNonzeros() <= 5
    )
    for model in (
        fit_svm(examples_df, encoder),
        fit_to_convergence(examples_df, tolerance=0.5),
    ):
        assert score(training_df, model).where("PREDICTION != IS_DELAY").count() == 0


@pytest.mark.parametrize("copies", [1, 7])
def test_constant_features_standardise_to_zero(spark, copies):
    flights_df = flights(spark, *[flight(DISTANCE=0.1)] * copies)
    encoder = FeatureCoding.learn(as_examples(flights_df, "IS_DELAY"))
    assert flights_df.select(encoder.standardised()).first()[0] == [0.0] * 5


def test_features_and_margins_match_mllib_pipeline(spark, small_data_dir):
    training_df = targets.build_training_set(
        flight_history(spark, small_data_dir), DELAY
    )
    mllib_model = Pipeline(
        stages=[
            StringIndexer(inputCol="OP_CARRIER", outputCol="number"),
            OneHotEncoder(inputCol="number", outputCol="slots", dropLast=False),
            VectorAssembler(
                inputCols=["MONTH", "DAYOFMONTH", "DAYOFWEEK", "slots", "DISTANCE"],
                outputCol="plain",
            ),
            StandardScaler(inputCol="plain", outputCol="features", withMean=True),
            LinearSVC(labelCol="IS_DELAY", regParam=0.1, maxIter=10),
        ]
    ).fit(training_df)
    model = fit_svm(as_examples(training_df, "IS_DELAY"))

    # Copy the model to drop its training summary, which Spark 4.1 cannot serialise once a session has observed metrics.
    scored_df = mllib_model.copy().transform(training_df)
    comparison_df = scored_df.select(
        "features", model.coding.standardised(), "rawPrediction", model.margin()
    )
    mllib_features, features, mllib_scores, margins = (
        np.array(values) for values in zip(*comparison_df.collect())
    )
    np.testing.assert_allclose(features, mllib_features, atol=1e-9)
    np.testing.assert_allclose(margins, mllib_scores[:, 1], atol=1e-6)


def test_aggregated_examples_give_same_objective_as_individual_flights(
    spark, small_data_dir
):
    copies_col = F.explode(
        F.array_repeat(F.lit(0), F.when(F.col("MONTH") == 1, 20).otherwise(1))
    )
    training_df = targets.build_training_set(
        flight_history(spark, small_data_dir), DELAY
    ).withColumn("copy", copies_col)
    aggregated_df = aggregate_examples(training_df, "IS_DELAY")
    encoder = FeatureCoding.learn(aggregated_df)
    assert encoder == FeatureCoding.learn(as_examples(training_df, "IS_DELAY"))

    svm_model = build_svm_solver().fit(build_training_vectors(aggregated_df, encoder))
    model = LinearModel.from_uncentred(
        encoder, svm_model.coefficients.toArray().tolist(), svm_model.intercept
    )
    hinge_loss = F.greatest(
        1 - (2 * F.col("IS_DELAY") - 1) * model.margin(), F.lit(0.0)
    )
    expected_objective = training_df.agg(F.avg(hinge_loss)).first()[0] + 0.05 * sum(
        weight**2 for weight in model.weights
    )
    assert svm_model.summary().objectiveHistory[-1] == pytest.approx(
        expected_objective, rel=1e-9
    )
