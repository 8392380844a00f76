"""Data quality checks for the flight table and reconciliation with the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.derived import (
    all_non_empty,
    all_not_null,
    calendar_parts,
    month_index,
    year_and_month,
)
from tarmac.functions.parsing import loose_date
from tarmac.runtime import reliable_checkpoint
from tarmac.schema import CARRIER_MONTH_KEYS, LEG_KEYS
from tarmac.streaming.events import prepare_events, fill_with_default


def find_conflicting_legs(flights: DataFrame) -> DataFrame:
    """Return legs with multiple stored versions, which every report counts more than once."""
    return (
        flights.filter(all_not_null(LEG_KEYS))
        .groupBy(*LEG_KEYS)
        .agg(
            F.count("*").alias("N_VERSIONS"),
            F.min("ARR_DELAY").alias("MIN_ARR_DELAY"),
            F.max("ARR_DELAY").alias("MAX_ARR_DELAY"),
        )
        .filter(F.col("N_VERSIONS") > 1)
    )


def find_carrier_missing_months(flights: DataFrame) -> DataFrame:
    """Return the months within the table's date range in which a carrier has no rows.

    Flights are reduced to distinct carrier-months first, so each collected list has at most one entry per month.
    """
    month_idx = month_index(F.year("FL_DATE"), F.month("FL_DATE")).alias("number")
    carrier_months = reliable_checkpoint(
        flights.select("OP_CARRIER", month_idx).distinct()
    )
    all_months = carrier_months.agg(
        F.sequence(F.min("number"), F.max("number"))
    ).scalar()
    year, month = year_and_month(F.col("number"))
    return (
        carrier_months.filter(F.col("OP_CARRIER").isNotNull())
        .groupBy("OP_CARRIER")
        .agg(F.array_except(all_months, F.collect_list("number")).alias("missing"))
        .select("OP_CARRIER", F.explode("missing").alias("number"))
        .select("OP_CARRIER", year.alias("YEAR"), month.alias("MONTH"))
    )


def reconcile_with_feed(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Count matched, batch-only and live-only legs, and delay mismatches, per carrier and month.

    Each side uses the leg's maximum delay, or 0 if it has none, because the feed sends 0 for missing numbers.
    Both sides are unioned and grouped once, which also deduplicates them and avoids a join.
    """
    batch = flights.select(*LEG_KEYS, "ARR_DELAY", F.lit(False).alias("live"))
    feed = events.select(
        F.col("FL_DATE_TS").alias("FL_DATE"),
        *LEG_KEYS[1:],
        "ARR_DELAY",
        F.lit(True).alias("live"),
    )
    is_live = F.col("live")
    batch_delay, live_delay = (
        F.zeroifnull(F.max(F.when(side, F.col("ARR_DELAY"))))
        for side in (~is_live, is_live)
    )
    legs = (
        batch.unionByName(feed)
        .filter(F.col("FL_DATE").isNotNull() & all_non_empty(LEG_KEYS[1:]))
        .groupBy(*LEG_KEYS)
        .agg(
            F.bool_or(~is_live).alias("in_batch"),
            F.bool_or(is_live).alias("in_feed"),
            (batch_delay != live_delay).alias("differs"),
        )
    )
    in_both = F.col("in_batch") & F.col("in_feed")
    return legs.groupBy(
        "OP_CARRIER", F.year("FL_DATE").alias("YEAR"), F.month("FL_DATE").alias("MONTH")
    ).agg(
        F.count_if(in_both).alias("N_BOTH"),
        F.count_if(~F.col("in_feed")).alias("N_BATCH_ONLY"),
        F.count_if(~F.col("in_batch")).alias("N_LIVE_ONLY"),
        F.count_if(in_both & F.col("differs")).alias("N_DELAY_DIFFERS"),
    )


def zero_fill_bias(raw: DataFrame) -> DataFrame:
    """Measure how zero-filling biases the monthly mean delays of events built from raw records.

    The feed sends 0 for a missing delay, so cancelled and diverted flights count as on time in live
    means but not in the reports, and served trends jump at the batch/speed layer boundary. For departure and
    arrival delay, return the number of filled values, the mean before and after filling, and the bias in minutes.
    """
    agg_exprs = [F.count("*").alias("N_EVENTS")]
    for column in ("DEP_DELAY", "ARR_DELAY"):
        true_mean = F.avg(column)
        zero_filled_mean = F.avg(fill_with_default(column))
        agg_exprs += [
            F.count_if(F.col(column).isNull()).alias(f"N_FILLED_{column}"),
            true_mean.alias(f"AVG_{column}"),
            zero_filled_mean.alias(f"LIVE_AVG_{column}"),
            (zero_filled_mean - true_mean).alias(f"{column}_BIAS"),
        ]
    return (
        prepare_events(raw, fill_missing=False)
        .filter("sendable")
        .withColumns(
            {
                "OP_CARRIER": fill_with_default("OP_CARRIER"),
                **calendar_parts(loose_date(F.col("FL_DATE"))),
            }
        )
        .groupBy(*CARRIER_MONTH_KEYS)
        .agg(*agg_exprs)
    )
