"""Merge historical and recent data for the serving layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.derived import flight_month_index
from tarmac.operators import metrics
from tarmac.schema import CARRIER_MONTH_KEYS


def monthly_stats(df: DataFrame) -> DataFrame:
    """Aggregate flights or live events into mean delays, flag totals and total distance per carrier and month."""
    return metrics.aggregate_metrics(df, CARRIER_MONTH_KEYS, metrics.MONTHLY_STATS)


def merge_layers(batch_stats: DataFrame, speed_stats: DataFrame) -> DataFrame:
    """Union the batch layer's ``monthly_stats`` with speed layer rows after the latest batch month."""
    cutoff = batch_stats.agg(
        F.coalesce(F.max(flight_month_index()), F.lit(-1))
    ).scalar()
    recent_stats = speed_stats.filter(flight_month_index() > cutoff)
    return batch_stats.withColumn("LAYER", F.lit("batch")).unionByName(
        recent_stats.withColumn("LAYER", F.lit("speed"))
    )


def monthly_delay_changes(existing: DataFrame, new_flights: DataFrame) -> DataFrame:
    """Return the monthly delay report rows to upsert for new flights, with ACTION ``inserted`` or ``updated``.

    ``existing`` only needs to cover the months in ``new_flights``.
    """
    return (
        new_flights.withColumn("is_new", F.lit(True))
        .unionByName(existing.withColumn("is_new", F.lit(False)))
        .groupBy(*CARRIER_MONTH_KEYS)
        .agg(
            F.avg("DEP_DELAY").alias("AVG_DEP_DELAY"),
            F.avg("ARR_DELAY").alias("AVG_ARR_DELAY"),
            F.when(F.bool_and("is_new"), "inserted")
            .when(F.bool_or("is_new"), "updated")
            .alias("ACTION"),
        )
        .filter(F.col("ACTION").isNotNull())
    )
