"""Per-carrier report queries and the jobs that publish them as tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import metrics, reports, streaks
from tarmac.operators.joins import null_safe_join
from tarmac.plans import report
from tarmac.plans.batch_layer import run_batch_layer
from tarmac.queries.cleaning import CLEAN_FLIGHTS_SQL
from tarmac.runtime import create_temp_folder
from tarmac.schema import CARRIER_MONTH_KEYS
from tarmac.sources.dataset import flight_history, raw_flights, table_path
from tarmac.sources.destinations import ParquetFolder, SearchBulkFiles
from tarmac.sources.parquet_table import flight_table

DELAY_METRICS_SQL = "avg(DEP_DELAY) AS AVG_DEP_DELAY, avg(ARR_DELAY) AS AVG_ARR_DELAY"
DISRUPTION_METRICS_SQL = """
    count(*) FILTER (CANCELLED = 1) / count(*) * 100 AS CANC_PERC, count(*) FILTER (CANCELLED = 1) AS CANC_COUNT,
    count(*) FILTER (DIVERTED = 1) / count(*) * 100 AS DIV_PERC, count(*) FILTER (DIVERTED = 1) AS DIV_COUNT,
    count(*) AS TOTAL_FLIGHTS"""
DISTANCE_METRIC_SQL = "sum(DISTANCE) AS TOTAL_DISTANCE"

_DELAY_SQL_TEMPLATE = (
    f"SELECT {{}}, {DELAY_METRICS_SQL} FROM flight_history GROUP BY ALL"
)
_DISRUPTION_SQL_TEMPLATE = (
    f"SELECT {{}}, {DISRUPTION_METRICS_SQL} FROM flight_history GROUP BY ALL"
)
_DISTANCE_SQL_TEMPLATE = f"SELECT {{}}, {DISTANCE_METRIC_SQL} FROM flight_history WHERE DISTANCE IS NOT NULL GROUP BY ALL"


def delay_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's mean departure and arrival delay over all time."""
    return reports.build_carrier_report(
        flight_history(spark, data_dir), "delay", "total"
    )


def delay_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's mean departure and arrival delay per year."""
    return reports.build_carrier_report(
        flight_history(spark, data_dir), "delay", "year"
    )


def delay_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's mean departure and arrival delay per month."""
    return reports.build_carrier_report(
        flight_history(spark, data_dir), "delay", "year_month"
    )


def delay_dayofweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's mean departure and arrival delay per weekday."""
    return reports.build_carrier_report(
        flight_history(spark, data_dir), "delay", "dayofweek"
    )


DELAY_TOTAL_SQL = _DELAY_SQL_TEMPLATE.format("OP_CARRIER")
DELAY_YEAR_SQL = _DELAY_SQL_TEMPLATE.format("OP_CARRIER, YEAR")
DELAY_YEAR_MONTH_SQL = _DELAY_SQL_TEMPLATE.format("OP_CARRIER, YEAR, MONTH")
DELAY_DAYOFWEEK_SQL = _DELAY_SQL_TEMPLATE.format("OP_CARRIER, DAYOFWEEK")


def disruption_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's cancellation and diversion counts and rates over all time."""
    return reports.build_carrier_report(
        flight_history(spark, data_dir), "canc_div", "total"
    )


def disruption_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's cancellation and diversion counts and rates per year."""
    return reports.build_carrier_report(
        flight_history(spark, data_dir), "canc_div", "year"
    )


def disruption_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's cancellation and diversion counts and rates per month."""
    return reports.build_carrier_report(
        flight_history(spark, data_dir), "canc_div", "year_month"
    )


def disruption_dayofweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's cancellation and diversion counts and rates per weekday."""
    return reports.build_carrier_report(
        flight_history(spark, data_dir), "canc_div", "dayofweek"
    )


DISRUPTION_TOTAL_SQL = _DISRUPTION_SQL_TEMPLATE.format("OP_CARRIER")
DISRUPTION_YEAR_SQL = _DISRUPTION_SQL_TEMPLATE.format("OP_CARRIER, YEAR")
DISRUPTION_YEAR_MONTH_SQL = _DISRUPTION_SQL_TEMPLATE.format("OP_CARRIER, YEAR, MONTH")
DISRUPTION_DAYOFWEEK_SQL = _DISRUPTION_SQL_TEMPLATE.format("OP_CARRIER, DAYOFWEEK")


def distance_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's scheduled miles over all time."""
    return reports.build_carrier_report(
        flight_history(spark, data_dir), "dist", "total"
    )


def distance_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's scheduled miles per year."""
    return reports.build_carrier_report(flight_history(spark, data_dir), "dist", "year")


def distance_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's scheduled miles per month."""
    return reports.build_carrier_report(
        flight_history(spark, data_dir), "dist", "year_month"
    )


def distance_dayofweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's scheduled miles per weekday."""
    return reports.build_carrier_report(
        flight_history(spark, data_dir), "dist", "dayofweek"
    )


DISTANCE_TOTAL_SQL = _DISTANCE_SQL_TEMPLATE.format("OP_CARRIER")
DISTANCE_YEAR_SQL = _DISTANCE_SQL_TEMPLATE.format("OP_CARRIER, YEAR")
DISTANCE_YEAR_MONTH_SQL = _DISTANCE_SQL_TEMPLATE.format("OP_CARRIER, YEAR, MONTH")
DISTANCE_DAYOFWEEK_SQL = _DISTANCE_SQL_TEMPLATE.format("OP_CARRIER, DAYOFWEEK")


def daily_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's mean arrival delay per day."""
    return streaks.daily_arrival_delay(flight_history(spark, data_dir))


_DAILY_DELAY_SQL_TEMPLATE = """
    SELECT {}, YEAR, FL_DATE, avg(ARR_DELAY) AS AVG_DAILY_ARR_DELAY
    FROM flight_history WHERE ARR_DELAY IS NOT NULL GROUP BY ALL"""
DAILY_ARRIVAL_DELAY_SQL = _DAILY_DELAY_SQL_TEMPLATE.format("OP_CARRIER")


def streak_days_sql(daily_delay_query: str, keys: str) -> str:
    """Build a DuckDB query for delay streaks, starting one on each delayed day that does not follow another."""
    return f"""
        WITH marked AS (
            SELECT *, (row_number() OVER by_date)::int AS DELAYED_DAY_NUMBER,
                   lag(FL_DATE) OVER by_date IS DISTINCT FROM FL_DATE - 1 AS starts
            FROM ({daily_delay_query}) WHERE AVG_DAILY_ARR_DELAY > 0
            WINDOW by_date AS (PARTITION BY {keys}, YEAR ORDER BY FL_DATE)),
        started AS (
            SELECT * EXCLUDE (starts),
                   max(FL_DATE) FILTER (starts) OVER (PARTITION BY {keys}, YEAR ORDER BY FL_DATE) AS STREAK_START
            FROM marked)
        SELECT *, (FL_DATE - STREAK_START + 1)::int AS DAYS_IN_CONSEC_DELAY,
               (count(*) OVER (PARTITION BY {keys}, STREAK_START))::int AS STREAK_DAYS
        FROM started"""


def delay_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delayed carrier-day with its streak and its position in that streak."""
    return streaks.streak_days(daily_arrival_delay(spark, data_dir))


DELAY_STREAKS_SQL = streak_days_sql(DAILY_ARRIVAL_DELAY_SQL, "OP_CARRIER")


def max_delay_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's longest streak of delayed days per year."""
    return streaks.longest_streak(daily_arrival_delay(spark, data_dir))


MAX_DELAY_STREAK_SQL = f"""
    SELECT OP_CARRIER, YEAR, max(STREAK_DAYS) AS MAX_CONSEC_DELAY_DAYS FROM ({DELAY_STREAKS_SQL}) GROUP BY ALL"""


def route_max_delay_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's longest streak of delayed days per year, with its start date."""
    return streaks.longest_route_streak(flight_history(spark, data_dir))


ROUTE_MAX_DELAY_STREAK_SQL = f"""
    SELECT ORIGIN, DEST, YEAR, count(*)::int AS DELAYED_DAYS, max(STREAK_DAYS) AS MAX_CONSEC_DELAY_DAYS,
           first(STREAK_START ORDER BY STREAK_DAYS DESC, STREAK_START) AS STREAK_START
    FROM ({streak_days_sql(_DAILY_DELAY_SQL_TEMPLATE.format("ORIGIN, DEST"), "ORIGIN, DEST")}) GROUP BY ALL"""


def carrier_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 13 carrier reports and return all their rows, labelled by REPORT."""
    destination = ParquetFolder(create_temp_folder(spark, "reports"))
    report_schemas = report.publish_carrier_reports(
        flight_history(spark, data_dir), destination
    )
    report_dfs = (
        destination.read(spark, report.REPORT_PREFIX + name, schema).withColumn(
            "REPORT", F.lit(name)
        )
        for name, schema in report_schemas.items()
    )
    metric_columns = (
        *metrics.DELAY,
        *metrics.DISRUPTION,
        *metrics.DISTANCE,
        "MAX_CONSEC_DELAY_DAYS",
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return union_df.select("REPORT", *CARRIER_MONTH_KEYS, "DAYOFWEEK", *metric_columns)


_SQL_BY_REPORT = {
    f"s_{family}_{grain}_carrier": template.format(
        ", ".join(["OP_CARRIER", *time_keys])
    )
    for family, template in {
        "delay": _DELAY_SQL_TEMPLATE,
        "canc_div": _DISRUPTION_SQL_TEMPLATE,
        "dist": _DISTANCE_SQL_TEMPLATE,
    }.items()
    for grain, time_keys in metrics.TIME_GRAINS.items()
} | {"s_max_consec_delay_year_carrier": MAX_DELAY_STREAK_SQL}
_REPORTS_UNION_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS REPORT, * FROM ({query})"
    for name, query in _SQL_BY_REPORT.items()
)
CARRIER_REPORTS_SQL = f"""
    SELECT REPORT, OP_CARRIER, YEAR, MONTH, DAYOFWEEK, AVG_DEP_DELAY, AVG_ARR_DELAY, CANC_PERC, CANC_COUNT,
           DIV_PERC, DIV_COUNT, TOTAL_FLIGHTS, TOTAL_DISTANCE, MAX_CONSEC_DELAY_DAYS
    FROM ({_REPORTS_UNION_SQL})"""


def search_index_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 13 reports as bulk requests for a search cluster and return the documents in them.

    With a ``SearchCluster`` as its destination, the same job replaces the indices directly.
    """
    bulk_files = SearchBulkFiles(create_temp_folder(spark, "search"))
    report.publish_carrier_reports(flight_history(spark, data_dir), bulk_files)
    return bulk_files.read_documents(spark)


def refresh_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the published monthly delay report from new raw records and return it with each row's ACTION."""
    destination = ParquetFolder(create_temp_folder(spark, "refresh"))
    history_table = flight_table(spark, table_path(data_dir, "flight_history"))
    report.publish_monthly_delay(history_table.read(), destination)
    changes_df = report.refresh_monthly_delay(
        raw_flights(spark, data_dir), history_table, destination, store=False
    )
    published_df = destination.read(
        spark, report.REPORT_PREFIX + report.MONTHLY_DELAY_REPORT
    )
    actions_df = changes_df.select(*CARRIER_MONTH_KEYS, "ACTION")
    return null_safe_join(published_df, actions_df, CARRIER_MONTH_KEYS, "left").fillna(
        "kept", "ACTION"
    )


REFRESHED_MONTHLY_REPORT_SQL = f"""
    WITH flights AS (
        SELECT *, false AS is_new FROM flight_history
        UNION ALL SELECT *, true FROM ({CLEAN_FLIGHTS_SQL} EXCEPT SELECT * FROM flight_history))
    SELECT OP_CARRIER, YEAR, MONTH, {DELAY_METRICS_SQL},
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS ACTION
    FROM flights GROUP BY ALL"""


def batch_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleaning, reporting and training on the raw records and return the join of the three monthly reports."""
    root_dir = create_temp_folder(spark, "batch")
    destination = ParquetFolder(f"{root_dir}/reports")
    run_batch_layer(
        raw_flights(spark, data_dir),
        flight_table(spark, f"{root_dir}/flights"),
        destination,
        f"{root_dir}/models",
    )
    table_names = (
        report.REPORT_PREFIX + reports.report_name(family, "year_month")
        for family in reports.METRIC_FAMILIES
    )
    return reduce(
        partial(null_safe_join, keys=CARRIER_MONTH_KEYS, how="left"),
        (destination.read(spark, name) for name in table_names),
    )


MONTHLY_REPORTS_OF_RAW_SQL = f"""
    SELECT OP_CARRIER, YEAR, MONTH, {DELAY_METRICS_SQL}, {DISRUPTION_METRICS_SQL}, {DISTANCE_METRIC_SQL}
    FROM ({CLEAN_FLIGHTS_SQL}) GROUP BY ALL"""
