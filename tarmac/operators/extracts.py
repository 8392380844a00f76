"""Enrich the download form's 27-column extracts to match the full flight table schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.cleaning import add_calendar_and_label, cast_fields
from tarmac.operators.joins import join_lookup_table
from tarmac.runtime import reliable_checkpoint
from tarmac.schema import (
    DELAY_DETAIL_COLUMNS,
    FLIGHT_COLUMNS,
    FORM_FIELDS,
    LEG_KEYS,
    LOCATION_NAME_COLUMNS,
)

_DELAY_THRESHOLD_MINUTES = 15


def build_airport_lookup(flights: DataFrame) -> DataFrame:
    """Map each origin or destination code to its most frequent (city, state), breaking ties in ascending order."""
    endpoints = (
        F.struct(
            F.col(code).alias("code"),
            F.col(city).alias("city"),
            F.col(state).alias("state"),
        )
        for code, (city, state) in LOCATION_NAME_COLUMNS.items()
    )
    return (
        flights.select(F.inline(F.array(*endpoints)))
        .dropna()
        .groupBy("code", "city", "state")
        .count()
        .groupBy("code")
        .agg(F.min(F.struct(-F.col("count"), "city", "state")).alias("best"))
        .select("code", "best.city", "best.state")
    )


def clean_extracts(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Parse and deduplicate extracts, derive the delay detail columns and look up location names in ``history``."""
    flights = add_calendar_and_label(cast_fields(raw, FORM_FIELDS).distinct())
    for delay_column, (minutes_column, flag_column) in DELAY_DETAIL_COLUMNS.items():
        delay = F.col(delay_column)
        flights = flights.withColumns(
            {
                minutes_column: F.when(delay < 0, F.lit(0).cast("float")).otherwise(
                    delay
                ),
                flag_column: (delay >= _DELAY_THRESHOLD_MINUTES).cast("float"),
            }
        )
    airport_lookup = reliable_checkpoint(build_airport_lookup(history))
    for join_key, name_columns in LOCATION_NAME_COLUMNS.items():
        flights = join_lookup_table(
            flights,
            airport_lookup.toDF(join_key, *name_columns),
            [join_key],
            row_id=LEG_KEYS,
        )
    return flights.select(*FLIGHT_COLUMNS)
