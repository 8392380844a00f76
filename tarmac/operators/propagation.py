"""Track delay propagation across each aircraft's flights within a day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.derived import all_non_empty
from tarmac.functions.parsing import decimal_number, strict_date
from tarmac.schema import require_columns

_RAW_COLUMNS = (
    "Tail_Number",
    "FlightDate",
    "CRSDepTime",
    "Origin",
    "Dest",
    "ArrDelay",
    "LateAircraftDelay",
)
_AIRCRAFT_DAY_KEYS = ("TAIL_NUMBER", "FL_DATE")
_FLIGHT_ORDER = ("CRSDepTime", "ORIGIN", "DEST")


def aircraft_flights(raw: DataFrame) -> DataFrame:
    """Return one row per flight that has a tail number, with its maximum arrival and late-aircraft delays.

    This reads raw records because the clean table does not keep the tail number.
    """
    require_columns(raw, _RAW_COLUMNS)

    def max_or_zero(column: str) -> Column:
        return F.zeroifnull(F.max(decimal_number(F.col(column), "double")))

    return (
        raw.select(*_RAW_COLUMNS, strict_date(F.col("FlightDate")).alias("FL_DATE"))
        .withColumnsRenamed(
            {"Tail_Number": "TAIL_NUMBER", "Origin": "ORIGIN", "Dest": "DEST"}
        )
        .filter(all_non_empty(["TAIL_NUMBER", "ORIGIN", "DEST"]))
        .filter(F.col("FL_DATE").isNotNull() & F.col("CRSDepTime").rlike(r"^\d{4}\z"))
        .groupBy(*_AIRCRAFT_DAY_KEYS, *_FLIGHT_ORDER)
        .agg(
            max_or_zero("ArrDelay").alias("arrival_delay"),
            max_or_zero("LateAircraftDelay").alias("inherited_delay"),
        )
    )


def find_delay_chains(raw: DataFrame) -> DataFrame:
    """Return each chain of two or more flights that propagates a delay, identified by its first flight.

    A flight continues a chain if it reports late-aircraft delay and departs from the airport at which
    the aircraft's previous flight arrived late.

    A placeholder tail number can cover any number of aircraft and cause skew, so chains are first built
    per hour. Only each hour's first and last chains are then considered for merging across the day.
    """
    flights = aircraft_flights(raw).select(
        *_AIRCRAFT_DAY_KEYS,
        F.substring("CRSDepTime", 1, 2).alias("hour"),
        F.struct(*_FLIGHT_ORDER, "arrival_delay", "inherited_delay").alias("first"),
        F.struct(*_FLIGHT_ORDER, "arrival_delay").alias("last"),
        F.lit(1).alias("flights"),
        F.lit(0.0).alias("inherited"),
        F.lit(True).alias("opens"),
    )
    hourly_chains = _merge_adjacent_segments(flights).filter(
        "opens OR closes OR flights > 1"
    )
    interior_chain_hour = F.when(~F.col("opens") & ~F.col("closes"), F.col("hour"))
    return (
        _merge_adjacent_segments(hourly_chains.withColumn("hour", interior_chain_hour))
        .filter("flights > 1")
        .select(
            *_AIRCRAFT_DAY_KEYS,
            *(f"first.{column}" for column in _FLIGHT_ORDER),
            F.col("first.arrival_delay").alias("ROOT_ARR_DELAY"),
            F.col("flights").cast("int").alias("N_FLIGHTS"),
            F.col("last.DEST").alias("LAST_DEST"),
            F.col("inherited").alias("INHERITED_MINUTES"),
        )
    )


def _merge_adjacent_segments(segments: DataFrame) -> DataFrame:
    """Merge each segment flagged ``opens`` into the previous segment if it continues that delay chain.

    Segments are grouped by aircraft, date and ``hour``. In the result, ``opens`` and ``closes`` mark
    each group's first and last chain.
    """
    group_keys = (*_AIRCRAFT_DAY_KEYS, "hour")
    rotation_window = Window.partitionBy(*group_keys).orderBy("first")
    first = F.col("first")
    previous = F.lag("last").over(rotation_window)
    extends_chain = (
        (first["inherited_delay"] > 0)
        & (previous["arrival_delay"] > 0)
        & (first["ORIGIN"] == previous["DEST"])
    )
    boundary_flags = {
        "is_root": ~(F.col("opens") & extends_chain).eqNullSafe(True),
        "is_first": previous.isNull(),
        "is_last": F.lead("flights").over(rotation_window).isNull(),
    }
    propagated_delay = F.when(F.col("is_root"), 0.0).otherwise(first["inherited_delay"])
    return (
        segments.withColumns(boundary_flags)
        .withColumn(
            "chain",
            F.count_if("is_root").over(
                rotation_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*group_keys, "chain")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("flights").alias("flights"),
            F.sum(F.col("inherited") + propagated_delay).alias("inherited"),
            F.bool_or("is_first").alias("opens"),
            F.bool_or("is_last").alias("closes"),
        )
    )
