"""Streaks of consecutive delayed days.

A day is delayed if its mean arrival delay is above zero. A streak ends on any other day, including
one without flights, and at the year boundary. Flights are aggregated by day before any window is applied,
so a window partition holds at most 366 rows regardless of carrier or route volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators import metrics
from tarmac.schema import ROUTE_KEYS

CARRIER = ("OP_CARRIER",)


def daily_arrival_delay(flights: DataFrame, keys: Sequence[str] = CARRIER) -> DataFrame:
    """Compute the mean arrival delay per key and date, omitting days whose arrival delays are all null."""
    arrivals = flights.filter(F.col("ARR_DELAY").isNotNull())
    return to_daily_delay(
        metrics.aggregate_metrics(arrivals, (*keys, "FL_DATE"), ["AVG_ARR_DELAY"]), keys
    )


def to_daily_delay(daily_means: DataFrame, keys: Sequence[str] = CARRIER) -> DataFrame:
    """Convert AVG_ARR_DELAY per key and date to the schema expected by the streak functions."""
    mean_delay = F.col("AVG_ARR_DELAY").alias("AVG_DAILY_ARR_DELAY")
    return daily_means.select(
        *keys, F.year("FL_DATE").alias("YEAR"), "FL_DATE", mean_delay
    )


def _assign_streak_ids(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign streak IDs to delayed days using gaps and islands: date minus row number is constant within a streak."""
    date_window = Window.partitionBy(*keys, "YEAR").orderBy("FL_DATE")
    return (
        daily.filter(F.col("AVG_DAILY_ARR_DELAY") > 0)
        .withColumn("DELAYED_DAY_NUMBER", F.row_number().over(date_window))
        .withColumn("streak", F.unix_date("FL_DATE") - F.col("DELAYED_DAY_NUMBER"))
    )


def _aggregate_streaks(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        _assign_streak_ids(daily, keys)
        .groupBy(*keys, "YEAR", "streak")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.min("FL_DATE").alias("first_day"),
            F.max("FL_DATE").alias("last_day"),
        )
    )


def streak_days(daily: DataFrame, keys: Sequence[str] = CARRIER) -> DataFrame:
    """Return each delayed day with its streak's start date and length, and its position in the streak."""
    streak_window = Window.partitionBy(*keys, "YEAR", "streak")
    start_date = F.min("FL_DATE").over(streak_window)
    return _assign_streak_ids(daily, keys).select(
        *daily.columns,
        "DELAYED_DAY_NUMBER",
        start_date.alias("STREAK_START"),
        (F.datediff("FL_DATE", start_date) + 1).alias("DAYS_IN_CONSEC_DELAY"),
        F.count("*").over(streak_window).cast("int").alias("STREAK_DAYS"),
    )


def longest_streak(daily: DataFrame, keys: Sequence[str] = CARRIER) -> DataFrame:
    """Return the longest streak length per key and year, omitting years without a delayed day."""
    return (
        _aggregate_streaks(daily, keys)
        .groupBy(*keys, "YEAR")
        .agg(F.max("days").alias("MAX_CONSEC_DELAY_DAYS"))
    )


def longest_route_streak(flights: DataFrame) -> DataFrame:
    """Return the delayed day count, longest streak and its start date (earliest on ties) per route and year."""
    longest_then_earliest = F.struct(F.negate("days"), "first_day")
    return (
        _aggregate_streaks(daily_arrival_delay(flights, ROUTE_KEYS), ROUTE_KEYS)
        .groupBy(*ROUTE_KEYS, "YEAR")
        .agg(
            F.sum("days").cast("int").alias("DELAYED_DAYS"),
            F.max("days").alias("MAX_CONSEC_DELAY_DAYS"),
            F.min(longest_then_earliest)["first_day"].alias("STREAK_START"),
        )
    )


def longest_and_current_streak(
    daily: DataFrame, keys: Sequence[str] = CARRIER
) -> DataFrame:
    """Return ``longest_streak`` plus the latest date with data and the streak length as of that date (0 if none)."""
    with_last_date = daily.withColumn(
        "LAST_DATE", F.max("FL_DATE").over(Window.partitionBy(*keys, "YEAR"))
    )
    current_streak_days = F.when(
        F.col("last_day") == F.col("LAST_DATE"), F.col("days")
    ).otherwise(0)
    return (
        _aggregate_streaks(with_last_date, (*keys, "LAST_DATE"))
        .groupBy(*keys, "YEAR")
        .agg(
            F.max("days").alias("MAX_CONSEC_DELAY_DAYS"),
            F.max("LAST_DATE").alias("LAST_DATE"),
            F.max(current_streak_days).alias("CURRENT_STREAK_DAYS"),
        )
    )
