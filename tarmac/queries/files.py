"""Download validation queries: CSV headers, archives, file names and missing months."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import inventory
from tarmac.operators.cleaning import clean_flights
from tarmac.plans.intake import audit_delivery
from tarmac.schema import RAW_COLUMNS, REQUIRED_RAW_COLUMNS
from tarmac.sources.archives import unpack_archives
from tarmac.sources.csv_files import Delivery
from tarmac.sources.dataset import read_table


def csv_fields_sql(line_expr: str) -> str:
    """Build a DuckDB expression that splits a CSV line into a list of unquoted fields."""
    return f"""list_transform(regexp_extract_all({line_expr} || ',', '("[^"]*"|[^,]*),', 1), lambda f: trim(f, '"'))"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw file for the standard header and list any missing required columns."""
    return inventory.check_csv_lines(read_table(spark, data_dir, "csv_lines"))


CSV_HEADER_CHECK_SQL = f"""
    WITH numbered AS (SELECT *, line_no = min(line_no) OVER (PARTITION BY path) AS is_header FROM csv_lines),
    files AS (
        SELECT path, regexp_replace(lower(max(line) FILTER (is_header)), '^' || chr(65279), '') AS header,
               count(*) FILTER (NOT is_header AND trim(line) <> '') AS N_RECORDS,
               sum(strlen(line) + 1)::bigint AS N_BYTES
        FROM numbered GROUP BY path),
    split AS (SELECT *, {csv_fields_sql("header")} AS fields FROM files),
    named AS (SELECT *, if(fields[-1] = '', fields[:-2], fields) AS found FROM split),
    judged AS (
        SELECT *, list_filter({list(REQUIRED_RAW_COLUMNS)}, lambda c: NOT list_contains(found, lower(c))) AS missing
        FROM named)
    SELECT path,
           CASE WHEN found = {[name.lower() for name in RAW_COLUMNS]} THEN 'ok'
                WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'other_layout' END AS STATUS,
           coalesce(array_to_string(missing, ','), '') AS MISSING_COLUMNS, N_RECORDS, N_BYTES
    FROM judged"""


def archive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each download as a valid archive, an error page or a corrupt payload."""
    checked_df = inventory.check_downloads(
        read_table(spark, data_dir, "archive_downloads")
    )
    return checked_df.select("path", "STATUS", "N_CSV_MEMBERS", "CSV_BYTES")


def archive_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that do not yet have a downloaded archive with readable flights."""
    return inventory.find_months_to_refetch(
        inventory.check_downloads(read_table(spark, data_dir, "archive_downloads"))
    )


def _unpacked_downloads(spark: SparkSession, data_dir: str) -> Delivery:
    return unpack_archives(
        inventory.filter_valid_downloads(
            read_table(spark, data_dir, "archive_downloads")
        )
    )


def archive_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the flights in the valid archives without extracting them to disk."""
    return clean_flights(audit_delivery(_unpacked_downloads(spark, data_dir)))


def archive_skipped_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skipped archives and CSV members with their rejection reasons."""
    return _unpacked_downloads(spark, data_dir).rejected


def file_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year, month and short name of each file that still has its original download name."""
    return inventory.parse_file_periods(read_table(spark, data_dir, "landing_files"))


FILE_PERIOD_SQL = r"""
    WITH named AS (SELECT path, lower(split_part(path, '/', -1)) AS name FROM landing_files)
    SELECT path, split_part(name, '_', -2)::int AS year, split_part(name, '_', -1)[:-5]::int AS month,
           split_part(name, '_', -2) || '_' || split_part(name, '_', -1) AS short_name
    FROM named
    WHERE starts_with(name, 'on_time_reporting_carrier_on_time_performance_')
      AND regexp_matches(name, '_\d{4}_\d{1,2}\.csv$')"""


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly archives that are not present in any download folder."""
    return inventory.missing_months(read_table(spark, data_dir, "landing_files"))


MISSING_MONTHS_SQL = """
    SELECT year(first_day)::int AS year, month(first_day)::int AS month,
           strftime(first_day, 'bts_ontime_%Y_%m.zip') AS archive_name
    FROM range(DATE '2015-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) months(first_day)
    WHERE archive_name NOT IN (SELECT split_part(path, '/', -1) FROM landing_files)"""
