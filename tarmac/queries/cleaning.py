"""Queries that clean raw records, profile dropped rows and cast failures, and load the flight table."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import cleaning
from tarmac.plans import clean
from tarmac.plans.deliveries import clean_deliveries
from tarmac.runtime import create_temp_folder
from tarmac.schema import LEG_KEYS, RAW_SCHEMA, REPORTED_FIELDS
from tarmac.sources.dataset import flight_history, raw_flights, table_path
from tarmac.sources.parquet_table import ParquetTable, flight_table
from tarmac.sources.topics import stream_parquet
from tarmac.streaming.runner import StreamSettings


def cast_sql(column: str, sql_type: str) -> str:
    """Build a DuckDB expression that casts a raw string column to ``sql_type``."""
    if sql_type == "string":
        return column
    if sql_type == "date":
        is_iso_date = (
            rf"regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') AND {column} >= '0001'"
        )
        return f"CASE WHEN {is_iso_date} THEN try_cast({column} AS date) END"
    is_numeric = (
        rf"regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    if sql_type == "int":
        return f"CASE WHEN {is_numeric} THEN try_cast(trunc(try_cast({column} AS double)) AS int) END"
    cast_expr = f"try_cast({column} AS {sql_type})"
    return f"CASE WHEN {is_numeric} AND isfinite({cast_expr}) THEN {cast_expr} END"


def calendar_sql(date_expr: str) -> str:
    """Build DuckDB expressions for the calendar columns. DuckDB numbers weekdays from Sunday = 0."""
    return (
        f"year({date_expr})::int AS YEAR, month({date_expr})::int AS MONTH, "
        f"day({date_expr})::int AS DAYOFMONTH, (dayofweek({date_expr}) + 1)::int AS DAYOFWEEK"
    )


def cleaned_sql(raw_table: str) -> str:
    """Build a DuckDB query that cleans a table of raw records."""
    select_list = ", ".join(
        f"{cast_sql('raw.' + field.raw, field.type)} AS {field.name}"
        for field in REPORTED_FIELDS
    )
    return f"""
        SELECT DISTINCT *, {calendar_sql("FL_DATE")}, (ARR_DELAY > 0)::int AS IS_DELAY
        FROM (SELECT {select_list} FROM {raw_table} raw) WHERE FL_DATE IS NOT NULL"""


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, rename and cast the raw columns, then label and deduplicate the records."""
    return cleaning.clean_flights(raw_flights(spark, data_dir))


CLEAN_FLIGHTS_SQL = cleaned_sql("raw_flights")


def clean_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records kept and dropped at each cleaning stage."""
    return cleaning.count_cleaning_stages(raw_flights(spark, data_dir))


CLEAN_ROW_COUNTS_SQL = f"""
    WITH stages(position, stage, n_rows) AS (
        SELECT 1, 'read', count(*) FROM raw_flights
        UNION ALL SELECT 2, 'dated', count({cast_sql("FlightDate", "date")}) FROM raw_flights
        UNION ALL SELECT 3, 'distinct', count(*) FROM ({CLEAN_FLIGHTS_SQL}))
    SELECT stage, n_rows, coalesce(lag(n_rows) OVER (ORDER BY position) - n_rows, 0) AS n_dropped FROM stages"""


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, parseable and unparseable raw values for each non-string column."""
    return cleaning.cast_failure_profile(raw_flights(spark, data_dir))


CAST_FAILURE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{field.raw}' AS RAW_COLUMN,
           count(*) FILTER (coalesce(text, '') = '') AS N_MISSING,
           count(typed) AS N_READABLE,
           count(*) FILTER (text <> '' AND typed IS NULL) AS N_UNREADABLE
    FROM (SELECT {field.raw} AS text, {cast_sql(field.raw, field.type)} AS typed FROM raw_flights)"""
    for field in REPORTED_FIELDS
    if field.type != "string"
)


def _create_history_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    table = flight_table(spark, f"{create_temp_folder(spark, 'history')}/flights")
    table.replace(flight_history(spark, data_dir), rebalance=False)
    return table


def reload_months(
    spark: SparkSession, data_dir: str, first_year: int = 2023, first_month: int = 12
) -> DataFrame:
    """Overwrite the newly delivered month partitions in a copy of the history table and return the result."""
    table = _create_history_table(spark, data_dir)
    clean.reload_months(raw_flights(spark, data_dir), table, first_year, first_month)
    return table.read()


RELOADED_FLIGHTS_SQL = f"""
    WITH issued AS (SELECT * FROM ({CLEAN_FLIGHTS_SQL}) WHERE FL_DATE >= DATE '2023-12-01')
    SELECT * FROM flight_history ANTI JOIN issued USING (YEAR, MONTH) UNION ALL SELECT * FROM issued"""


def upsert_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected flights by leg key into a copy of the history table and return the result."""
    table = _create_history_table(spark, data_dir)
    clean.upsert_legs(raw_flights(spark, data_dir), table)
    return table.read()


UPSERTED_FLIGHTS_SQL = f"""
    WITH issued AS ({CLEAN_FLIGHTS_SQL})
    SELECT * FROM flight_history held
    ANTI JOIN issued ON {" AND ".join(f"held.{name} IS NOT DISTINCT FROM issued.{name}" for name in LEG_KEYS)}
    UNION ALL SELECT * FROM issued"""


def stream_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records as a stream of deliveries and return the resulting flight table."""
    folder = create_temp_folder(spark, "deliveries")
    deliveries = stream_parquet(spark, table_path(data_dir, "raw_flights"), RAW_SCHEMA)
    clean_deliveries(
        deliveries,
        f"{folder}/flights",
        StreamSettings(f"{folder}/checkpoints", catch_up=True),
    )
    return flight_table(spark, f"{folder}/flights").read()
