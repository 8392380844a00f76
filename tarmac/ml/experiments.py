"""Linear classifier experiments. Each scans the flights once and then reuses the aggregated examples."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.ml.convergence import fit_to_convergence
from tarmac.ml.evaluation import compute_confusion_matrix, with_metrics
from tarmac.ml.features import FeatureCoding
from tarmac.ml.linear import (
    LinearModel,
    fit_svm,
    fit_vectors,
    score,
    build_svm_solver,
    build_training_vectors,
)
from tarmac.ml.targets import DELAY
from tarmac.runtime import cached, run_concurrently, create_summary_df

REGULARISATION_GRID = (0.001, 0.01, 0.1, 1.0)

_TRIAL_SCHEMA = (
    "REG_PARAM double, FOLD int, N_TRAIN bigint, N_TEST bigint, N_DELAYED bigint, N_CORRECT bigint, "
    "ACCURACY double, IS_BEST boolean"
)
_BACKTEST_SCHEMA = "YEAR int, MONTH int, N_TRAIN bigint, N_TEST bigint, N_DELAYED bigint, TP bigint, FP bigint, ACCURACY double"
_WEIGHT_SCHEMA = (
    "FEATURE string, FEATURE_MEAN double, FEATURE_STD double, WEIGHT double"
)


def cross_validate(
    flights: DataFrame, grid: tuple[float, ...] = REGULARISATION_GRID, n_folds: int = 3
) -> tuple[DataFrame, LinearModel | None]:
    """Return the delay model's results per regularisation value and fold, and the best model refitted on all data.

    Folds are assigned by day of month to avoid data leakage, since flights on the same day share
    weather conditions. Ties are broken in favour of the strongest regularisation.
    """
    spark = flights.sparkSession
    examples = DELAY.examples(
        flights, by=[(F.col("DAYOFMONTH") % n_folds).alias("FOLD")]
    )
    fold_results = run_concurrently(
        spark,
        lambda fold: _evaluate_fold(examples, fold, grid),
        _collect_distinct_values(examples, "FOLD"),
    )
    trials = list(chain.from_iterable(fold_results))
    n_correct = {
        value: sum(
            trial["N_CORRECT"] for trial in trials if trial["REG_PARAM"] == value
        )
        for value in grid
    }
    best_reg_param = max(grid, key=lambda value: (n_correct[value], value))
    results = [
        {**trial, "IS_BEST": trial["REG_PARAM"] == best_reg_param} for trial in trials
    ]
    return create_summary_df(spark, results, _TRIAL_SCHEMA), fit_svm(
        examples, solver=build_svm_solver(best_reg_param)
    )


def _evaluate_fold(
    examples: DataFrame, fold: int, grid: tuple[float, ...]
) -> list[dict]:
    """Evaluate each grid value on one held-out fold. Predictions default to 0 if no model can be trained."""
    train_df = examples.filter(F.col("FOLD") != fold)
    test_df = examples.filter(F.col("FOLD") == fold)
    coding = FeatureCoding.learn(train_df)
    with cached(build_training_vectors(train_df, coding)) as vectors:

        def run_trial(reg_param: float) -> dict:
            model = fit_vectors(vectors, coding, build_svm_solver(reg_param))
            confusion = compute_confusion_matrix(
                score(test_df, model).fillna(0, "PREDICTION")
            ).first()
            return {
                "REG_PARAM": reg_param,
                "FOLD": fold,
                "N_TRAIN": coding.flights,
                "N_TEST": confusion.N_TEST,
                "N_DELAYED": confusion.N_POSITIVE,
                "N_CORRECT": confusion.TP + confusion.TN,
                "ACCURACY": (confusion.TP + confusion.TN) / confusion.N_TEST,
            }

        return run_concurrently(examples.sparkSession, run_trial, grid)


def backtest(flights: DataFrame) -> DataFrame:
    """Evaluate the delay model on each year after training on all prior years, and return monthly metrics."""
    examples = DELAY.examples(flights, by=["YEAR"])

    def evaluate_year(year: int) -> list[dict]:
        train_df = examples.filter(F.col("YEAR") < year)
        coding = FeatureCoding.learn(train_df)
        scored_df = score(
            examples.filter(F.col("YEAR") == year), fit_svm(train_df, coding)
        )
        monthly_metrics = with_metrics(
            compute_confusion_matrix(scored_df, by=["YEAR", "MONTH"])
        ).collect()
        return [
            {**row.asDict(), "N_TRAIN": coding.flights, "N_DELAYED": row.N_POSITIVE}
            for row in monthly_metrics
        ]

    yearly_results = run_concurrently(
        flights.sparkSession,
        evaluate_year,
        _collect_distinct_values(examples, "YEAR")[1:],
    )
    return create_summary_df(
        flights.sparkSession,
        list(chain.from_iterable(yearly_results)),
        _BACKTEST_SCHEMA,
    )


def compute_converged_weights(flights: DataFrame) -> DataFrame:
    """Fit the delay model to convergence and return each standardised feature's weight and the intercept."""
    model = fit_to_convergence(DELAY.examples(flights))
    records = []
    if model:
        records = [
            {
                "FEATURE": slot.name,
                "FEATURE_MEAN": slot.mean,
                "FEATURE_STD": slot.deviation,
                "WEIGHT": weight,
            }
            for slot, weight in zip(model.coding.slots, model.weights)
        ]
        records.append({"FEATURE": "INTERCEPT", "WEIGHT": model.intercept})
    return create_summary_df(flights.sparkSession, records, _WEIGHT_SCHEMA)


def _collect_distinct_values(examples: DataFrame, calendar_column: str) -> list[int]:
    return sorted(
        row[0] for row in examples.select(calendar_column).distinct().collect()
    )
