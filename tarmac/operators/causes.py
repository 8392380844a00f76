"""Delay causes and cancellation reasons per carrier and month."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.derived import percentage
from tarmac.schema import CARRIER_MONTH_KEYS

# Columns holding delay minutes by cause, and the mapping from cancellation code to reason.
DELAY_CAUSES = (
    "CARRIER_DELAY",
    "WEATHER_DELAY",
    "NAS_DELAY",
    "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
)
CANCELLATION_REASONS = {"A": "carrier", "B": "weather", "C": "nas", "D": "security"}


def summarise_delay_causes(flights: DataFrame) -> DataFrame:
    """Return the flight count, delay minutes and share of minutes per cause, aggregating before unpivoting."""
    totals = flights.groupBy(*CARRIER_MONTH_KEYS).agg(
        *(
            F.count_if(F.col(cause) > 0).alias(f"{cause}_flights")
            for cause in DELAY_CAUSES
        ),
        *(F.sum(F.greatest(cause, F.lit(0.0))).alias(cause) for cause in DELAY_CAUSES),
    )
    total_minutes = reduce(operator.add, map(F.col, DELAY_CAUSES))
    cause_structs = [
        F.struct(
            F.lit(cause).alias("CAUSE"),
            F.col(f"{cause}_flights").alias("N_FLIGHTS"),
            F.col(cause).alias("DELAY_MINUTES"),
            percentage(F.col(cause), total_minutes).alias("SHARE_PERC"),
        )
        for cause in DELAY_CAUSES
    ]
    return totals.select(*CARRIER_MONTH_KEYS, F.inline(F.array(*cause_structs)))


def summarise_cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Return the count and share of cancellations by reason. Null and unrecognised codes map to ``unknown``."""
    reason_map = F.create_map(
        *(F.lit(text) for pair in CANCELLATION_REASONS.items() for text in pair)
    )
    reason = F.coalesce(
        F.try_element_at(reason_map, "CANCELLATION_CODE"), F.lit("unknown")
    )
    monthly_total = F.sum("CANC_COUNT").over(Window.partitionBy(*CARRIER_MONTH_KEYS))
    return (
        flights.filter(F.col("CANCELLED") == 1)
        .groupBy(*CARRIER_MONTH_KEYS, reason.alias("REASON"))
        .agg(F.count("*").alias("CANC_COUNT"))
        .withColumn("SHARE_PERC", percentage(F.col("CANC_COUNT"), monthly_total))
    )
