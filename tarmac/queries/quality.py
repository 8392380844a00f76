"""Data quality checks for the flight history and the live feed."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import offsets, quality
from tarmac.operators.cleaning import cast_fields
from tarmac.queries.cleaning import CLEAN_FLIGHTS_SQL
from tarmac.queries.streams import DECODED_EVENTS_SQL, enriched_sql, sent_events_sql
from tarmac.schema import LEG_KEYS, get_fields
from tarmac.sources.dataset import flight_history, live_messages, raw_flights
from tarmac.streaming.events import decode_events


def conflicting_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight legs with multiple stored versions, which reports count more than once."""
    return quality.find_conflicting_legs(flight_history(spark, data_dir))


CONFLICTING_LEGS_SQL = """
    SELECT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, count(*) AS N_VERSIONS,
           min(ARR_DELAY) AS MIN_ARR_DELAY, max(ARR_DELAY) AS MAX_ARR_DELAY
    FROM flight_history WHERE FL_DATE || OP_CARRIER || OP_CARRIER_FL_NUM || ORIGIN || DEST IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1"""


def carrier_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months missing from each carrier's flight history."""
    return quality.find_carrier_missing_months(flight_history(spark, data_dir))


CARRIER_MISSING_MONTHS_SQL = """
    WITH span AS (
        SELECT generate_series(date_trunc('month', min(FL_DATE)), max(FL_DATE), INTERVAL 1 MONTH)
        FROM flight_history),
    expected AS (
        SELECT OP_CARRIER, unnest((SELECT * FROM span)) AS first_day
        FROM (SELECT DISTINCT OP_CARRIER FROM flight_history WHERE OP_CARRIER IS NOT NULL))
    SELECT OP_CARRIER, year(first_day)::int AS YEAR, month(first_day)::int AS MONTH FROM expected
    EXCEPT SELECT OP_CARRIER, YEAR, MONTH FROM flight_history"""


def batch_speed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile leg coverage and arrival delays between the live feed and the raw records that arrive later."""
    batch_df = cast_fields(
        raw_flights(spark, data_dir), get_fields([*LEG_KEYS, "ARR_DELAY"])
    )
    return quality.reconcile_with_feed(
        batch_df, decode_events(live_messages(spark, data_dir))
    )


RECONCILIATION_SQL = f"""
    WITH batch AS (
        SELECT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, coalesce(max(ARR_DELAY), 0) AS late
        FROM ({CLEAN_FLIGHTS_SQL}) GROUP BY ALL),
    live AS (
        SELECT FL_DATE_TS AS FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST,
               coalesce(max(ARR_DELAY), 0) AS late
        FROM ({DECODED_EVENTS_SQL}) GROUP BY ALL)
    SELECT OP_CARRIER, year(FL_DATE)::int AS YEAR, month(FL_DATE)::int AS MONTH,
           count(batch.late + live.late) AS N_BOTH,
           count(*) FILTER (live.late IS NULL) AS N_BATCH_ONLY,
           count(*) FILTER (batch.late IS NULL) AS N_LIVE_ONLY,
           count(*) FILTER (batch.late <> live.late) AS N_DELAY_DIFFERS
    FROM batch FULL JOIN live USING (FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST)
    WHERE FL_DATE IS NOT NULL AND OP_CARRIER <> '' AND OP_CARRIER_FL_NUM <> '' AND ORIGIN <> '' AND DEST <> ''
    GROUP BY ALL"""


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the feed's zero-filling of missing delays biases live monthly means relative to the reports."""
    return quality.zero_fill_bias(raw_flights(spark, data_dir))


_BIAS_SQL = """
    count(*) FILTER (NOT has_{0}) AS N_FILLED_{0}, avg({0}) FILTER (has_{0}) AS AVG_{0}, avg({0}) AS LIVE_AVG_{0},
    LIVE_AVG_{0} - AVG_{0} AS {0}_BIAS"""
_HAS_DELAY_FLAGS_SQL = (
    "coalesce(DepDelay, '') <> '' AS has_DEP_DELAY",
    "coalesce(ArrDelay, '') <> '' AS has_ARR_DELAY",
)
ZERO_FILL_BIAS_SQL = f"""
    SELECT OP_CARRIER, YEAR, MONTH, count(*) AS N_EVENTS,
           {_BIAS_SQL.format("DEP_DELAY")}, {_BIAS_SQL.format("ARR_DELAY")}
    FROM ({enriched_sql(sent_events_sql(*_HAS_DELAY_FLAGS_SQL))}) GROUP BY OP_CARRIER, YEAR, MONTH"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic, which a consumer skips silently."""
    return offsets.find_offset_gaps(live_messages(spark, data_dir))


TOPIC_OFFSET_GAPS_SQL = """
    WITH pairs AS (
        SELECT topic, partition, "offset" AS this,
               lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS previous
        FROM live_messages)
    SELECT topic, partition, previous + 1 AS FIRST_MISSING, this - 1 AS LAST_MISSING,
           this - previous - 1 AS N_MISSING
    FROM pairs WHERE this > previous + 1"""
