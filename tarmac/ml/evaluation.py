"""Binary classification metrics, derived from a confusion matrix computed in a single pass."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.derived import all_not_null

logger = logging.getLogger(__name__)

# (label, prediction) for each cell.
_CONFUSION_MATRIX_CELLS = {"TP": (1, 1), "FP": (0, 1), "FN": (1, 0), "TN": (0, 0)}
_METRIC_EXPRESSIONS = {
    "ACCURACY": "try_divide(TP + TN, N_SCORED)",
    "WEIGHTED_F1": """
        try_divide(
            (TP + FN) * zeroifnull(try_divide(2 * TP, 2 * TP + FP + FN))
            + (TN + FP) * zeroifnull(try_divide(2 * TN, 2 * TN + FP + FN)),
            N_SCORED)""",
    "MAJORITY_RATE": "try_divide(greatest(TP + FN, TN + FP), N_SCORED)",
    "PRECISION": "try_divide(TP, TP + FP)",
    "RECALL": "try_divide(TP, TP + FN)",
}


def compute_confusion_matrix(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute N_TEST, N_POSITIVE, TP, FP, FN and TN from LABEL and PREDICTION, weighted by FLIGHTS.

    The last four are null for a group with no predictions.
    """
    cell_counts = (
        F.expr(
            f"sum(FLIGHTS * int(LABEL = {label}) * int(PREDICTION = {prediction})) AS {name}"
        )
        for name, (label, prediction) in _CONFUSION_MATRIX_CELLS.items()
    )
    totals = F.expr("sum(FLIGHTS) AS N_TEST"), F.expr(
        "sum(FLIGHTS * LABEL) AS N_POSITIVE"
    )
    return scored_df.groupBy(*by).agg(*totals, *cell_counts)


def with_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy, F1 weighted over both classes, and precision and recall of the positive class.

    MAJORITY_RATE is the baseline accuracy of always predicting the majority class.
    """
    counts_df = confusion_df.withColumn(
        "N_SCORED", F.expr(" + ".join(_CONFUSION_MATRIX_CELLS))
    )
    return counts_df.withColumns(
        {name: F.expr(formula) for name, formula in _METRIC_EXPRESSIONS.items()}
    )


def evaluate(scored_df: DataFrame, model_name: str) -> dict[str, float | int | None]:
    """Log the metrics for scored test examples and return them with the confusion matrix."""
    result = with_metrics(compute_confusion_matrix(scored_df)).first().asDict()
    summary = ", ".join(
        f"{name.lower()} {result[name]:.4f}"
        for name in _METRIC_EXPRESSIONS
        if result[name] is not None
    )
    logger.info(
        "%s model on %d test flights: %s",
        model_name,
        result["N_TEST"] or 0,
        summary or "no predictions",
    )
    return result


def prediction_outcomes(prediction_log: DataFrame) -> DataFrame:
    """Count scored events by carrier, actual label and prediction. Nulls in any key form their own group."""
    return prediction_log.groupBy(
        "OP_CARRIER", "IS_DELAY_ACTUAL", "PREDICTED_IS_DELAY"
    ).agg(F.count("*").alias("TOTAL_FLIGHTS"))


def prediction_metrics(prediction_log: DataFrame) -> DataFrame:
    """Compute the deployed delay model's metrics per flight date (SCOPE ``day``) and overall (``all``)."""
    scored_df = prediction_log.filter(
        all_not_null(["IS_DELAY_ACTUAL", "PREDICTED_IS_DELAY"])
    ).selectExpr(
        "FL_DATE_TS",
        "IS_DELAY_ACTUAL AS LABEL",
        "PREDICTED_IS_DELAY AS PREDICTION",
        "1 AS FLIGHTS",
    )
    scope = F.when(F.grouping("FL_DATE_TS") == 1, "all").otherwise("day")
    confusion_df = (
        compute_confusion_matrix(scored_df, by=["FL_DATE_TS"])
        .rollup("FL_DATE_TS")
        .agg(
            scope.alias("SCOPE"),
            *(F.sum(name).alias(name) for name in _CONFUSION_MATRIX_CELLS),
        )
    )
    return (
        with_metrics(confusion_df)
        .filter(F.col("N_SCORED") > 0)
        .select(
            "SCOPE",
            "FL_DATE_TS",
            "N_SCORED",
            "ACCURACY",
            "WEIGHTED_F1",
            "MAJORITY_RATE",
        )
    )
