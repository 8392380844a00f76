"""Delay hotspots by airport, route and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.derived import all_not_null
from tarmac.functions.parsing import clock_hour
from tarmac.operators import metrics
from tarmac.schema import ROUTE_KEYS


def delay_hotspots(flights: DataFrame, keys: Sequence[str] = ("ORIGIN",)) -> DataFrame:
    """Return the flight count, mean delays and percentage of delayed arrivals per airport, route or other key."""
    return metrics.aggregate_metrics(
        flights, keys, ("TOTAL_FLIGHTS", *metrics.DELAY, "DELAY_PERC")
    )


def route_reports(flights: DataFrame) -> DataFrame:
    """Compute all report metrics per route at the four time grains.

    Grouping sets replicate each input row once per grain, so flights are pre-aggregated first.
    """
    metric_names = (
        *metrics.DELAY,
        "DELAY_PERC",
        *metrics.DISRUPTION,
        *metrics.DISTANCE,
    )
    totals = metrics.aggregate_totals(
        flights, (*ROUTE_KEYS, "YEAR", "MONTH", "DAYOFWEEK"), metric_names
    )
    grains = {
        grain: (*ROUTE_KEYS, *time_keys)
        for grain, time_keys in metrics.TIME_GRAINS.items()
    }
    return metrics.roll_up_grains(totals, grains, metric_names)


def hourly_heatmap(flights: DataFrame) -> DataFrame:
    """Aggregate departure delay and taxi-out time by airport, weekday and scheduled hour."""
    return metrics.aggregate_metrics(
        flights.withColumn("DEP_HOUR", clock_hour(F.col("CRSDepTime"))),
        ("ORIGIN", "DAYOFWEEK", "DEP_HOUR"),
        ("TOTAL_FLIGHTS", "AVG_DEP_DELAY", "AVG_TAXI_OUT"),
    )


def worst_routes(flights: DataFrame, top: int = 10) -> DataFrame:
    """Return the top routes by total arrival delay per carrier and year. Early arrivals do not offset delays."""
    rank_window = Window.partitionBy("OP_CARRIER", "YEAR").orderBy(
        F.desc("DELAY_MINUTES"), *ROUTE_KEYS
    )
    return (
        flights.filter(
            (F.col("ARR_DELAY") > 0) & all_not_null(["OP_CARRIER", *ROUTE_KEYS])
        )
        .groupBy("OP_CARRIER", "YEAR", *ROUTE_KEYS)
        .agg(
            F.count("*").alias("DELAYED_FLIGHTS"),
            F.sum("ARR_DELAY").alias("DELAY_MINUTES"),
        )
        .withColumn("ROUTE_RANK", F.row_number().over(rank_window))
        .filter(F.col("ROUTE_RANK") <= top)
        .select(
            "OP_CARRIER",
            "YEAR",
            "ROUTE_RANK",
            *ROUTE_KEYS,
            "DELAYED_FLIGHTS",
            "DELAY_MINUTES"
        )
    )
