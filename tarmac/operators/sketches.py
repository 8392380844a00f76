"""Approximate aggregations using mergeable sketches, whose size does not scale with group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.derived import all_not_null
from tarmac.schema import CARRIER_MONTH_KEYS, ROUTE_KEYS

PERCENTILES = {"P50": 0.5, "P90": 0.9, "P99": 0.99}


def delay_percentiles(flights: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate the median and tail percentiles of arrival delay per carrier and month.

    Each is an observed delay with a relative rank error of at most about ``1 / accuracy``.
    """
    quantiles = F.percentile_approx("ARR_DELAY", list(PERCENTILES.values()), accuracy)
    return (
        flights.filter(F.col("ARR_DELAY").isNotNull())
        .groupBy(*CARRIER_MONTH_KEYS)
        .agg(
            F.count("*").alias("N_ARRIVALS"),
            *(quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
            F.max("ARR_DELAY").alias("MAX_ARR_DELAY"),
        )
    )


def estimate_distinct_flights(
    flights: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Estimate distinct routes, flight numbers and legs per carrier and year using HyperLogLog.

    The standard error is ``1.04 / sqrt(2 ** precision_bits)``, 0.6% by default.
    """

    def estimate_cardinality(*columns: str) -> Column:
        key_hash = F.when(all_not_null(columns), F.xxhash64(*columns))
        return F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, precision_bits))

    return flights.groupBy("OP_CARRIER", "YEAR").agg(
        F.count("*").alias("TOTAL_FLIGHTS"),
        estimate_cardinality(*ROUTE_KEYS).alias("N_ROUTES"),
        estimate_cardinality("OP_CARRIER_FL_NUM").alias("N_FLIGHT_NUMBERS"),
        estimate_cardinality("FL_DATE", "OP_CARRIER_FL_NUM", *ROUTE_KEYS).alias(
            "N_LEGS"
        ),
    )
