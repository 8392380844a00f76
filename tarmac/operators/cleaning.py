"""Cast, label and deduplicate raw text records to build the flight table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.derived import calendar_parts, delay_label
from tarmac.functions.parsing import decimal_number, flag, is_null_or_empty, strict_date
from tarmac.operators.joins import can_broadcast
from tarmac.schema import (
    FIELDS_BY_NAME,
    FLIGHT_COLUMNS,
    LEG_KEYS,
    REPORTED_FIELDS,
    Field,
    require_columns,
)


def cast_fields(
    raw: DataFrame, fields: Sequence[Field] = REPORTED_FIELDS, *extra_columns: Column
) -> DataFrame:
    """Select ``fields`` cast from their raw columns, followed by ``extra_columns``. No rows are dropped.

    Float columns are parsed as one array. Parsing them individually generates a method too large
    for the JVM to JIT-compile, which then runs at about half the speed.
    """
    require_columns(raw, [field.raw for field in fields])
    float_columns = [field.raw for field in fields if field.type == "float"]

    def cast_field(field: Field) -> Column:
        if field.type == "float":
            return F.expr(f"measures[{float_columns.index(field.raw)}] AS {field.name}")
        if field.type == "string":
            return F.expr(f"{field.raw} AS {field.name}")
        return {"date": strict_date, "int": flag}[field.type](F.col(field.raw)).alias(
            field.name
        )

    raw_values = F.expr(f"array({', '.join(float_columns)})")
    parsed = raw.select(
        "*",
        F.transform(raw_values, lambda value: decimal_number(value)).alias("measures"),
    )
    return parsed.select(*map(cast_field, fields), *extra_columns)


def add_calendar_and_label(flights: DataFrame, delay_threshold: float = 0) -> DataFrame:
    """Add calendar columns and the delay label to typed flights, dropping rows with a null date."""
    derived_columns = {
        **calendar_parts("FL_DATE"),
        "IS_DELAY": delay_label(F.col("ARR_DELAY"), delay_threshold),
    }
    return flights.filter(F.col("FL_DATE").isNotNull()).withColumns(derived_columns)


def parse_flights(raw: DataFrame, delay_threshold: float = 0) -> DataFrame:
    """Parse records with a valid date into all 40 clean columns, without deduplicating."""
    return add_calendar_and_label(cast_fields(raw), delay_threshold)


def clean_flights(raw: DataFrame, delay_threshold: float = 0) -> DataFrame:
    """Parse and deduplicate raw flight records.

    Records are compared after casting, so those that differ only in a dropped column or in number
    formatting are duplicates, while conflicting versions of a leg are all kept. Each task deduplicates
    before the shuffle, so a heavily duplicated record does not cause partition skew.
    """
    return add_calendar_and_label(cast_fields(raw).distinct(), delay_threshold)


def not_yet_stored(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct incoming flights that are not in ``existing``, using null-safe equality.

    A single aggregation handles both deduplication and comparison. For a small batch, its leg key hashes
    are broadcast to prefilter ``existing``, so flights of unrelated legs are never shuffled.
    """
    leg_hashes = incoming.select(F.xxhash64(*LEG_KEYS).alias("leg"))
    if can_broadcast(leg_hashes):
        existing = existing.join(
            F.broadcast(leg_hashes), F.xxhash64(*LEG_KEYS) == F.col("leg"), "left_semi"
        )
    combined = incoming.withColumn("is_new", F.lit(True)).unionByName(
        existing.withColumn("is_new", F.lit(False))
    )
    return (
        combined.groupBy(*FLIGHT_COLUMNS)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def count_cleaning_stages(raw: DataFrame) -> DataFrame:
    """Count the rows kept and dropped at the ``read``, ``dated`` and ``distinct`` stages in one scan."""
    has_date = F.col("FL_DATE").isNotNull()
    record_counts = (
        cast_fields(raw).groupBy(*FIELDS_BY_NAME).agg(F.count("*").alias("copies"))
    )
    totals = record_counts.agg(
        F.zeroifnull(F.sum("copies")).alias("read"),
        F.zeroifnull(F.sum(F.when(has_date, F.col("copies")))).alias("dated"),
        F.count_if(has_date).alias("distinct"),
    )
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.col(stage).alias("n_rows"),
            (F.col(previous_stage) - F.col(stage)).alias("n_dropped"),
        )
        for previous_stage, stage in (
            ("read", "read"),
            ("read", "dated"),
            ("dated", "distinct"),
        )
    ]
    return totals.select(F.inline(F.array(*stage_structs)))


def cast_failure_profile(raw: DataFrame) -> DataFrame:
    """Count missing values, successful casts and silent cast failures for each non-string column."""
    fields = [field for field in REPORTED_FIELDS if field.type != "string"]
    blank_flags = (
        is_null_or_empty(F.col(field.raw)).alias(f"{field.name}_blank")
        for field in fields
    )
    profiles = (
        F.expr(
            f"""
            struct('{field.raw}' AS RAW_COLUMN,
                   count_if({field.name}_blank) AS N_MISSING,
                   count({field.name}) AS N_READABLE,
                   count(*) - count_if({field.name}_blank) - count({field.name}) AS N_UNREADABLE)"""
        )
        for field in fields
    )
    return (
        cast_fields(raw, fields, *blank_flags)
        .agg(F.array(*profiles).alias("profiles"))
        .select(F.inline("profiles"))
    )
