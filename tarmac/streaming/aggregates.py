"""Streaming aggregations over decoded events.

No watermarks are used: flight reports and corrections can arrive more than a year late and must still
be counted. Only built-in aggregate functions are used, so partial aggregation before the shuffle
keeps high-volume carriers and airports from skewing the state partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.derived import all_non_empty, all_not_null
from tarmac.operators.joins import join_lookup_table
from tarmac.operators.streaks import daily_arrival_delay
from tarmac.schema import LEG_KEYS, MESSAGE_ID_COLUMNS, ROUTE_KEYS

EVENT_LEG_KEYS = ("FL_DATE_TS", *LEG_KEYS[1:])
ROUTE_MONTH_KEYS = (*ROUTE_KEYS, "YEAR", "MONTH")


def latest_per_leg(events: DataFrame) -> DataFrame:
    """Return the message count and latest metrics for each flight leg, even if messages arrive out of order."""
    metric_columns = ("DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED")
    latest = F.max(
        F.struct("timestamp", "offset", "partition", "topic", *metric_columns)
    )
    return (
        events.filter(
            F.col("FL_DATE_TS").isNotNull() & all_non_empty(EVENT_LEG_KEYS[1:])
        )
        .groupBy(*EVENT_LEG_KEYS)
        .agg(
            F.count("*").alias("N_MESSAGES"),
            latest["timestamp"].alias("LAST_SENT"),
            *(latest[name].alias(name) for name in metric_columns),
        )
    )


def hourly_by_airport(events: DataFrame) -> DataFrame:
    """Aggregate events, delays and cancellations by origin airport and UTC hour of the message timestamp."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return events.groupBy(hour.alias("HOUR_START"), "ORIGIN").agg(
        F.count("*").alias("N_EVENTS"),
        F.count_if(F.col("ARR_DELAY") > 0).alias("N_DELAYED"),
        F.count_if(F.col("CANCELLED") == 1).alias("N_CANCELLED"),
        F.avg("DEP_DELAY").alias("AVG_DEP_DELAY"),
    )


def route_baseline(flights: DataFrame) -> DataFrame:
    """Compute the historical mean arrival delay per route and month of the year."""
    return (
        flights.filter(all_not_null([*ROUTE_KEYS, "ARR_DELAY"]))
        .groupBy(*ROUTE_KEYS, "MONTH")
        .agg(F.avg("ARR_DELAY").alias("HIST_AVG_ARR_DELAY"))
    )


def compare_to_baseline(events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare live arrival delays per route and month with the ``route_baseline``.

    Cancelled and diverted flights are excluded because their zero delays are placeholders.
    """
    is_completed = ~F.col("CANCELLED").eqNullSafe(1) & ~F.col("DIVERTED").eqNullSafe(1)
    valid_events = events.filter(
        all_not_null(["FL_DATE_TS", *ROUTE_KEYS, "ARR_DELAY"]) & is_completed
    )
    return (
        join_lookup_table(
            valid_events, baseline, (*ROUTE_KEYS, "MONTH"), row_id=MESSAGE_ID_COLUMNS
        )
        .groupBy(*ROUTE_MONTH_KEYS)
        .agg(
            F.count("*").alias("N_EVENTS"),
            F.avg("ARR_DELAY").alias("LIVE_AVG_ARR_DELAY"),
            F.max("HIST_AVG_ARR_DELAY").alias("HIST_AVG_ARR_DELAY"),
            F.count_if(F.col("ARR_DELAY") > F.col("HIST_AVG_ARR_DELAY")).alias(
                "N_ABOVE_HISTORY"
            ),
        )
    )


def daily_carrier_delay(events: DataFrame) -> DataFrame:
    """Compute the mean arrival delay per carrier and flight date, the only state needed for live streaks."""
    dated_events = events.filter(F.col("FL_DATE_TS").isNotNull()).withColumn(
        "FL_DATE", F.col("FL_DATE_TS")
    )
    return daily_arrival_delay(dated_events)
