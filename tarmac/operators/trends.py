"""Aggregations for the delay trend charts.

All window functions run over daily or monthly aggregates rather than individual flights, so window
size is bounded by the date range or the number of carriers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.derived import all_not_null
from tarmac.operators import metrics
from tarmac.schema import CARRIER_MONTH_KEYS


def delay_trend(flights: DataFrame) -> DataFrame:
    """Compute flight counts and mean delays across all carriers at GRAIN ``day`` and ``month``."""
    metric_names = ("TOTAL_FLIGHTS", *metrics.DELAY)
    daily_totals = metrics.aggregate_totals(
        flights, ["FL_DATE"], metric_names
    ).withColumn("month_start", F.trunc("FL_DATE", "month"))
    period_metrics = metrics.roll_up_grains(
        daily_totals, {"day": ["FL_DATE"], "month": ["month_start"]}, metric_names
    )
    return period_metrics.select(
        "GRAIN", F.coalesce("FL_DATE", "month_start").alias("PERIOD"), *metric_names
    )


def rolling_delay(flights: DataFrame, days: int = 7) -> DataFrame:
    """Compute each carrier's flight count and mean arrival delay over a trailing window of calendar days."""
    metric_names = ("TOTAL_FLIGHTS", "AVG_ARR_DELAY")
    rolling_window = (
        Window.partitionBy("OP_CARRIER")
        .orderBy(F.unix_date("FL_DATE"))
        .rangeBetween(1 - days, 0)
    )
    return (
        metrics.aggregate_totals(flights, ("OP_CARRIER", "FL_DATE"), metric_names)
        .withColumns(
            {
                total: F.sum(total).over(rolling_window)
                for total in metrics.get_required_totals(metric_names)
            }
        )
        .select(
            "OP_CARRIER",
            "FL_DATE",
            metrics.from_totals("TOTAL_FLIGHTS").alias(f"FLIGHTS_{days}D"),
            metrics.from_totals("AVG_ARR_DELAY").alias(f"AVG_ARR_DELAY_{days}D"),
        )
    )


def year_over_year(flights: DataFrame) -> DataFrame:
    """Compare each carrier's monthly metrics with the same month exactly one year earlier."""
    metric_names = ("AVG_ARR_DELAY", "CANC_PERC", "TOTAL_DISTANCE")
    prev_year_window = (
        Window.partitionBy("OP_CARRIER", "MONTH").orderBy("YEAR").rangeBetween(-1, -1)
    )
    return metrics.aggregate_metrics(
        flights, CARRIER_MONTH_KEYS, metric_names
    ).withColumns(
        {
            f"PREV_{metric}": F.first(metric).over(prev_year_window)
            for metric in metric_names
        }
    )


def monthly_ranking(flights: DataFrame) -> DataFrame:
    """Rank carriers within each month by ascending mean arrival delay."""
    metric_names = ("N_ARRIVALS", "AVG_ARR_DELAY")
    month_window = Window.partitionBy("YEAR", "MONTH")
    return (
        metrics.aggregate_totals(
            flights.filter(all_not_null(["OP_CARRIER", "ARR_DELAY"])),
            CARRIER_MONTH_KEYS,
            metric_names,
        )
        .select("*", *map(metrics.from_totals, metric_names))
        .withColumns(
            {
                total: F.sum(total).over(month_window)
                for total in metrics.get_required_totals(metric_names)
            }
        )
        .select(
            *CARRIER_MONTH_KEYS,
            *metric_names,
            F.rank().over(month_window.orderBy("AVG_ARR_DELAY")).alias("DELAY_RANK"),
            metrics.from_totals("AVG_ARR_DELAY").alias("MONTH_AVG_ARR_DELAY"),
        )
    )
