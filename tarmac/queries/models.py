"""Queries for training data, feature engineering, model training and prediction monitoring."""

from dataclasses import replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.ml import evaluation, experiments, ranking, targets
from tarmac.ml.features import (
    NUMERIC_FEATURES,
    FeatureCoding,
    as_examples,
    index_carriers,
)
from tarmac.ml.linear import score
from tarmac.ml.pipelines import export_pipeline, try_load_model, load_model
from tarmac.ml.targets import CANCELLATION, DELAY, TARGETS, Target
from tarmac.operators.cleaning import clean_flights, cast_fields
from tarmac.plans import train
from tarmac.plans.score import PREDICTIONS, publish_predictions
from tarmac.queries.cleaning import CLEAN_FLIGHTS_SQL
from tarmac.runtime import reliable_checkpoint, run_concurrently, create_temp_folder
from tarmac.schema import LEG_KEYS, get_fields
from tarmac.sources.dataset import flight_history, raw_flights, read_table
from tarmac.sources.destinations import ParquetFolder

_NON_NULL_FEATURES_SQL = "OP_CARRIER IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL AND DISTANCE IS NOT NULL"


def delay_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the flights and columns eligible for training the delay model."""
    return targets.build_training_set(flight_history(spark, data_dir), DELAY)


DELAY_TRAINING_SET_SQL = f"""
    SELECT MONTH, DAYOFMONTH, DAYOFWEEK, OP_CARRIER, ORIGIN, DEST, ARR_DELAY, DISTANCE, IS_DELAY
    FROM flight_history WHERE ARR_DELAY IS NOT NULL AND {_NON_NULL_FEATURES_SQL}"""


def cancellation_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the flights and columns eligible for training the cancellation model."""
    return targets.build_training_set(flight_history(spark, data_dir), CANCELLATION)


CANCELLATION_TRAINING_SET_SQL = f"""
    SELECT MONTH, DAYOFMONTH, DAYOFWEEK, OP_CARRIER, ORIGIN, DEST, DISTANCE, CANCELLED
    FROM flight_history WHERE CANCELLED IS NOT NULL AND {_NON_NULL_FEATURES_SQL}"""


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reproducible random samples used to train the two models."""
    samples_df = targets.sample_for_targets(flight_history(spark, data_dir))
    return samples_df.filter("SAMPLED").select("MODEL", *LEG_KEYS, "DISTANCE", "LABEL")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delay training set deterministically into 80% train and 20% test."""
    return targets.split_training_set(flight_history(spark, data_dir), DELAY)


def training_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model's training set is non-empty and has at least two classes."""
    return targets.label_counts(flight_history(spark, data_dir))


TRAINING_GUARD_SQL = " UNION ALL ".join(f"""
    SELECT '{target.name}' AS model, count({target.label}) AS n_rows, count(DISTINCT {target.label}) AS n_classes,
           count(*) FILTER ({target.label} = 1) AS n_positive, n_classes >= 2 AS trainable
    FROM flight_history WHERE {_NON_NULL_FEATURES_SQL}""" for target in TARGETS)


def _fit_delay_encoding(spark: SparkSession, data_dir: str) -> FeatureCoding:
    return FeatureCoding.learn(
        as_examples(delay_training_set(spark, data_dir), DELAY.label)
    )


def index_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the carriers in the training set by frequency, matching the models' encoding."""
    return index_carriers(delay_training_set(spark, data_dir))


CARRIER_INDEX_SQL = f"""
    SELECT OP_CARRIER, count(*) AS N_ROWS,
           (row_number() OVER (ORDER BY count(*) DESC, OP_CARRIER) - 1)::int AS INDEX_CARRIER
    FROM ({DELAY_TRAINING_SET_SQL}) GROUP BY OP_CARRIER"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feature vectors for new flights using the carrier encoding fitted on the flight history."""
    encoding = _fit_delay_encoding(spark, data_dir)
    return (
        clean_flights(raw_flights(spark, data_dir))
        .filter("DISTANCE IS NOT NULL")
        .select(
            *LEG_KEYS,
            encoding.carrier_index().alias("INDEX_CARRIER"),
            encoding.unscaled().alias("FEATURES_UNSCALED"),
        )
    )


def _vectors_sql(flights_query: str) -> str:
    return f"""
        WITH coding AS ({CARRIER_INDEX_SQL}),
        coded AS (
            SELECT flights.*, coalesce(INDEX_CARRIER, k)::int AS INDEX_CARRIER
            FROM (SELECT *, (SELECT count(*) FROM coding) AS k FROM ({flights_query})) flights
            LEFT JOIN coding USING (OP_CARRIER) WHERE DISTANCE IS NOT NULL)
        SELECT *, [MONTH, DAYOFMONTH, DAYOFWEEK]::double[]
                  || list_transform(range(k), lambda slot: (slot = INDEX_CARRIER)::double)
                  || [DISTANCE::double] AS FEATURES_UNSCALED
        FROM coded"""


ASSEMBLED_FEATURES_SQL = f"""
    SELECT {", ".join(LEG_KEYS)}, INDEX_CARRIER, FEATURES_UNSCALED FROM ({_vectors_sql(CLEAN_FLIGHTS_SQL)})"""


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the delay model's feature vectors using its training set statistics."""
    features_col = _fit_delay_encoding(spark, data_dir).standardised().alias("FEATURES")
    return (
        flight_history(spark, data_dir)
        .filter(DELAY.is_reported())
        .select(*LEG_KEYS, DELAY.label, features_col)
    )


SCALED_FEATURES_SQL = f"""
    WITH vectors AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id
        FROM ({_vectors_sql(f"SELECT * FROM flight_history WHERE ARR_DELAY IS NOT NULL AND {_NON_NULL_FEATURES_SQL}")})),
    cells AS (
        SELECT id, generate_subscripts(FEATURES_UNSCALED, 1) AS slot, unnest(FEATURES_UNSCALED) AS x FROM vectors),
    slots AS (SELECT slot, avg(x) AS mean, nullif(stddev_samp(x), 0) AS deviation FROM cells GROUP BY slot),
    scaled AS (
        SELECT id, list(coalesce((x - mean) / deviation, 0) ORDER BY slot) AS FEATURES
        FROM cells JOIN slots USING (slot) GROUP BY id)
    SELECT {", ".join(LEG_KEYS)}, IS_DELAY, FEATURES FROM vectors JOIN scaled USING (id)"""


def train_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the history, then train, evaluate and save both classifiers. Return one summary row per model."""
    return train.train_models(
        flight_history(spark, data_dir), create_temp_folder(spark, "models")
    )


def _train_and_score(flights_df: DataFrame, target: Target) -> DataFrame:
    """Train without sampling, then score the train and test splits with the saved model."""
    models_dir = create_temp_folder(flights_df.sparkSession, "models")
    train.train_models(flights_df, models_dir, [replace(target, sample_fraction=1.0)])
    split_col = target.split(targets.flight_fingerprint()).alias("SPLIT")
    eligible_df = flights_df.filter(target.is_eligible()).select(
        *LEG_KEYS, *NUMERIC_FEATURES, target.label, split_col
    )
    return score(
        eligible_df,
        try_load_model(flights_df.sparkSession, train.model_path(models_dir, target)),
    )


def train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear delay classifier and score its train and test splits."""
    return _train_and_score(flight_history(spark, data_dir), DELAY)


def train_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear cancellation classifier and score its train and test splits."""
    return _train_and_score(flight_history(spark, data_dir), CANCELLATION)


def train_weighted_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced cancellation classifier on earlier years and score the latest year."""
    scored_df = train.train_balanced(
        flight_history(spark, data_dir), create_temp_folder(spark, "models")
    )
    return scored_df.select(
        *LEG_KEYS, *NUMERIC_FEATURES, CANCELLATION.label, "MARGIN", "PREDICTION"
    )


def train_delay_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest delay classifier on earlier years and score the latest year."""
    scored_df = train.train_forest(
        flight_history(spark, data_dir), create_temp_folder(spark, "models")
    )
    return scored_df.select(
        *LEG_KEYS, *NUMERIC_FEATURES, DELAY.label, "PROBABILITY", "PREDICTION"
    )


def tune_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the delay classifier's regularisation by cross-validation and return the trials."""
    return train.tune_delay_model(
        flight_history(spark, data_dir), create_temp_folder(spark, "models")
    )


def backtest_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the delay model by training on past years and evaluating each month of the following year."""
    return experiments.backtest(flight_history(spark, data_dir))


def converged_delay_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the delay classifier to convergence and return its feature weights."""
    return experiments.compute_converged_weights(flight_history(spark, data_dir))


def score_new_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload both models, then publish and return their predictions for new flights."""
    history_df = flight_history(spark, data_dir)
    destination = ParquetFolder(create_temp_folder(spark, "scoring"))
    models_dir = destination.path("models")
    run_concurrently(
        spark,
        lambda target: train.train_on_full_dataset(history_df, models_dir, target),
        TARGETS,
    )
    publish_predictions(
        clean_flights(raw_flights(spark, data_dir)), models_dir, destination
    )
    return destination.read(spark, PREDICTIONS)


def model_exchange_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's margins on new flights after training, export and import from a Spark-saved copy."""
    history_df = flight_history(spark, data_dir)
    root_dir = create_temp_folder(spark, "exchange")
    flights_df = clean_flights(raw_flights(spark, data_dir))
    flights_df = reliable_checkpoint(
        flights_df.select(
            *LEG_KEYS, *NUMERIC_FEATURES, *(target.label for target in TARGETS)
        )
    )

    def score_round_trip(target: Target) -> DataFrame:
        model = train.train_on_full_dataset(history_df, f"{root_dir}/models", target)
        imported_model = None
        model_col = F.lit(target.name).alias("MODEL")
        label_col = F.col(target.label).alias("LABEL")
        scored_df = score(
            flights_df.select(model_col, *LEG_KEYS, *NUMERIC_FEATURES, label_col), model
        ).drop("PREDICTION")
        comparison_df = scored_df.withColumn(
            "EXPORTED_MARGIN", F.lit(None).cast("double")
        )
        if model:
            export_path, copy_path = (
                f"{root_dir}/{subdir}/{target.name}"
                for subdir in ("exported", "copied")
            )
            export_pipeline(spark, model, export_path)
            pipeline = PipelineModel.load(export_path)
            pipeline.save(copy_path)
            margin_col = F.when(
                F.col("DISTANCE").isNotNull(),
                vector_to_array(F.col("rawPrediction"))[1],
            )
            comparison_df = pipeline.transform(scored_df).select(
                *scored_df.columns, margin_col.alias("EXPORTED_MARGIN")
            )
            imported_model = load_model(spark, copy_path)
        return score(comparison_df, imported_model, margin="IMPORTED_MARGIN")

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, score_round_trip, TARGETS)
    )


def likely_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten new flights with the highest predicted delay risk for each day."""
    model = train.train_on_full_dataset(
        flight_history(spark, data_dir), create_temp_folder(spark, "models"), DELAY
    )
    candidates_df = cast_fields(
        raw_flights(spark, data_dir), get_fields(ranking.CANDIDATE_COLUMNS)
    )
    return ranking.rank_flights_by_risk(candidates_df, model)


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of predicted and actual delays for each carrier."""
    return evaluation.prediction_outcomes(read_table(spark, data_dir, "prediction_log"))


PREDICTION_OUTCOMES_SQL = """
    SELECT OP_CARRIER, IS_DELAY_ACTUAL, PREDICTED_IS_DELAY, count(*) AS TOTAL_FLIGHTS
    FROM prediction_log GROUP BY ALL"""


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed delay model's accuracy and weighted F1, overall and per day."""
    return evaluation.prediction_metrics(read_table(spark, data_dir, "prediction_log"))


PREDICTION_METRICS_SQL = """
    WITH usable AS (
        SELECT FL_DATE_TS, IS_DELAY_ACTUAL AS y, PREDICTED_IS_DELAY AS p
        FROM prediction_log WHERE y IS NOT NULL AND p IS NOT NULL),
    scoped AS (SELECT 'day' AS SCOPE, * FROM usable UNION ALL SELECT 'all', NULL, y, p FROM usable)
    SELECT SCOPE, FL_DATE_TS, count(*) AS N_SCORED, avg((y = p)::int) AS ACCURACY,
           (sum(y) * (2 * sum(y * p) / greatest(sum(y + p), 1))
            + sum(1 - y) * (2 * sum((1 - y) * (1 - p)) / greatest(sum(2 - y - p), 1))) / count(*) AS WEIGHTED_F1,
           greatest(sum(y), sum(1 - y)) / count(*) AS MAJORITY_RATE
    FROM scoped GROUP BY ALL"""
