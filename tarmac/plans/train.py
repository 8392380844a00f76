"""Jobs that train, evaluate and save the classifiers."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.ml import experiments
from tarmac.ml.evaluation import evaluate
from tarmac.ml.features import FEATURE_COLUMNS, FeatureCoding, aggregate_examples
from tarmac.ml.forest import fit_forest, score_forest
from tarmac.ml.linear import LinearModel, fit_balanced, fit_svm, score
from tarmac.ml.targets import CANCELLATION, DELAY, TARGETS, Target, sample_for_targets
from tarmac.runtime import run_concurrently, create_summary_df

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 20

_SUMMARY_SCHEMA = (
    "MODEL string, N_ELIGIBLE bigint, N_SAMPLE bigint, N_TEST bigint, TRAINED boolean, "
    "TP bigint, FP bigint, FN bigint, TN bigint, ACCURACY double, WEIGHTED_F1 double, MAJORITY_RATE double"
)


def model_path(model_folder: str, target: Target, variant: str = "linear") -> str:
    """Return the path where a model is saved, such as ``<model_folder>/delay_linear``."""
    return f"{model_folder.rstrip('/')}/{target.name}_{variant}"


def train_models(
    flights: DataFrame, model_folder: str, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Sample and split the data, then fit, evaluate and save a model per target. Returns one summary row per model.

    Each target defines its sample fraction and seeds. All models share one scan and train concurrently.
    If a model cannot be trained, it is skipped, the reason is logged and any saved version is kept.
    """
    spark = flights.sparkSession
    # Unsampled flights are only counted, so null out their columns to aggregate them into one row per label.
    masked_columns = {
        name: F.when(F.col("SAMPLED"), F.col(name))
        for name in (*FEATURE_COLUMNS, "SPLIT")
    }
    eligible = (
        sample_for_targets(flights, targets)
        .filter(F.col("LABEL").isin(0, 1))
        .withColumns(masked_columns)
    )
    examples = aggregate_examples(eligible, "LABEL", by=["MODEL", "SPLIT"])

    def train_for_target(target: Target) -> dict:
        return _train_and_test(
            examples.filter(F.col("MODEL") == target.name), target, model_folder
        )

    return create_summary_df(
        spark, run_concurrently(spark, train_for_target, targets), _SUMMARY_SCHEMA
    )


def _train_and_test(examples: DataFrame, target: Target, model_folder: str) -> dict:
    split_counts = dict(examples.groupBy("SPLIT").agg(F.sum("FLIGHTS")).collect())
    train_df, test_df = (
        examples.filter(F.col("SPLIT") == split) for split in ("train", "test")
    )
    encoding = FeatureCoding.learn(train_df)
    summary = {
        "MODEL": target.name,
        "N_ELIGIBLE": sum(split_counts.values()),
        "N_SAMPLE": split_counts.get("train", 0) + split_counts.get("test", 0),
        "N_TEST": split_counts.get("test", 0),
        "TRAINED": encoding.obstacle is None,
    }
    if encoding.obstacle:
        logger.warning("Skipped the %s model: %s", target.name, encoding.obstacle)
        return summary

    model = fit_svm(train_df, encoding)
    model.save(examples.sparkSession, model_path(model_folder, target))
    logger.info(
        "Saved the %s model, trained on %d flights", target.name, encoding.flights
    )
    scored = score(test_df, model)
    for row in scored.select("PREDICTION", "LABEL", "MARGIN").take(PREVIEW_ROWS):
        logger.info("%s model: prediction %d, label %d, margin %.4f", target.name, *row)
    return {**evaluate(scored, target.name), **summary}


def train_on_full_dataset(
    flights: DataFrame, model_folder: str, target: Target
) -> LinearModel | None:
    """Fit and save a model for deployment, without a holdout set."""
    model = fit_svm(target.examples(flights))
    if model:
        model.save(flights.sparkSession, model_path(model_folder, target))
        logger.info(
            "Saved the %s model, trained on %d flights",
            target.name,
            model.coding.flights,
        )
    return model


def _in_latest_year(examples: DataFrame) -> Column:
    return F.col("YEAR") == F.lit(examples.agg(F.max("YEAR")).first()[0])


def train_balanced(
    flights: DataFrame, model_folder: str, target: Target = CANCELLATION
) -> DataFrame:
    """Fit, evaluate and save a class-balanced model. Returns the scored holdout set (the latest year)."""
    examples = target.examples(flights, by=["YEAR"])
    is_holdout = _in_latest_year(examples)
    model = fit_balanced(examples.filter(~is_holdout))
    if model:
        evaluate(score(examples.filter(is_holdout), model), f"balanced {target.name}")
        model.save(flights.sparkSession, model_path(model_folder, target, "balanced"))
    return score(flights.filter(target.is_eligible() & is_holdout), model)


def train_forest(
    flights: DataFrame, model_folder: str, target: Target = DELAY
) -> DataFrame:
    """Fit, evaluate and save a random forest. Returns the scored holdout set (the latest year)."""
    examples = target.examples(flights, by=["YEAR"])
    is_holdout = _in_latest_year(examples)
    model = fit_forest(examples.filter(~is_holdout))
    if model:
        evaluate(
            score_forest(examples.filter(is_holdout), model), f"{target.name} forest"
        )
        model.save(flights.sparkSession, model_path(model_folder, target, "forest"))
    return score_forest(flights.filter(target.is_eligible() & is_holdout), model)


def tune_delay_model(flights: DataFrame, model_folder: str) -> DataFrame:
    """Cross-validate the delay model's regularisation and save the best model. Returns the trial results."""
    trials, model = experiments.cross_validate(flights)
    if model:
        model.save(flights.sparkSession, model_path(model_folder, DELAY))
    return trials
