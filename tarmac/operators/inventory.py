"""Inventory and validate downloaded files, and find missing monthly archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.derived import month_index, year_and_month
from tarmac.functions.filenames import DOWNLOAD_NAME_PATTERN, archive_name, file_name
from tarmac.functions.headers import BY_NAME_LAYOUT, STANDARD_LAYOUT, parse_header_names
from tarmac.functions.zip_members import csv_members

# Inclusive range of years for which monthly archives are collected.
FIRST_YEAR = 2015
LAST_YEAR = 2024


def parse_file_periods(files: DataFrame) -> DataFrame:
    """Return the year, month and short name of each file that still has its original download name."""
    name = file_name("path")
    year, month = (
        F.regexp_extract(name, DOWNLOAD_NAME_PATTERN, group) for group in (1, 2)
    )
    return files.filter(name.rlike(DOWNLOAD_NAME_PATTERN)).select(
        "path",
        year.try_cast("int").alias("year"),
        month.try_cast("int").alias("month"),
        F.concat(year, F.lit("_"), month, F.lit(".csv")).alias("short_name"),
    )


def expected_archives(
    spark: SparkSession, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return every month in the inclusive year range with its expected archive name."""
    year, month = year_and_month(F.col("id"))
    return spark.range(
        month_index(first_year, 1), month_index(last_year + 1, 1), numPartitions=1
    ).select(
        year.alias("year"),
        month.alias("month"),
        archive_name(year, month).alias("archive_name"),
    )


def missing_months(
    files: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return the months whose archive does not appear in any directory of the file listing.

    The expected archives (twelve rows per year) are broadcast to filter the listing, so each task
    shuffles at most one row per month.
    """
    expected = expected_archives(files.sparkSession, first_year, last_year)
    existing = (
        files.select(file_name("path").alias("archive_name"))
        .join(F.broadcast(expected), "archive_name", "left_semi")
        .distinct()
    )
    return expected.join(F.broadcast(existing), "archive_name", "left_anti").select(
        *expected.columns
    )


def check_csv_lines(lines: DataFrame) -> DataFrame:
    """Return each file's header validation result, record count and size from (path, line_no, line) rows."""
    file_stats = lines.groupBy("path").agg(
        F.min_by("line", "line_no").alias("header"),
        F.count_if(F.trim("line") != "").alias("filled_lines"),
        F.sum(F.octet_length("line").cast("long") + 1).alias("N_BYTES"),
    )
    record_count = F.col("filled_lines") - (F.trim("header") != "").cast("long")
    return (
        file_stats.withColumn("names", parse_header_names(F.col("header")))
        .withColumns(STANDARD_LAYOUT.verdict(F.col("names")))
        .select(
            "path",
            "STATUS",
            "MISSING_COLUMNS",
            record_count.alias("N_RECORDS"),
            "N_BYTES",
        )
    )


def validate_download_responses(downloads: DataFrame) -> DataFrame:
    """Validate downloads using only their HTTP status and headers.

    ``refusal`` is ``http_error``, ``not_zip`` or null. The ``content`` of rejected downloads is set to
    null so that it is never passed downstream for extraction.
    """
    is_zip_response = F.lower("content_type").contains("zip") | F.col(
        "content_disposition"
    ).contains("zip")
    error_code = F.when(~F.col("http_status").eqNullSafe(200), "http_error").when(
        ~is_zip_response.eqNullSafe(True), "not_zip"
    )
    return downloads.withColumns(
        {
            "refusal": error_code,
            "content": F.when(error_code.isNull(), F.col("content")),
        }
    )


def filter_valid_downloads(downloads: DataFrame) -> DataFrame:
    """Return the path and content of downloads that pass ``validate_download_responses``."""
    return (
        validate_download_responses(downloads)
        .filter(F.col("refusal").isNull())
        .select("path", "content")
    )


def check_downloads(downloads: DataFrame) -> DataFrame:
    """Replace each download's content with its STATUS and, if ``ok``, the count and size of its CSV files.

    IS_USABLE indicates whether at least one CSV file has the columns required for cleaning.
    """
    members = F.col("members")
    return (
        validate_download_responses(downloads)
        .withColumn("members", csv_members(F.col("content")))
        .withColumns(
            {
                "STATUS": F.coalesce(
                    "refusal", F.when(members.isNull(), "corrupt").otherwise("ok")
                ),
                "N_CSV_MEMBERS": F.array_size(members),
                "CSV_BYTES": F.aggregate(
                    members["size"],
                    F.lit(0).cast("long"),
                    lambda total, size: total + size,
                ),
                "IS_USABLE": F.exists(
                    members["header"],
                    lambda header: BY_NAME_LAYOUT.accepts(parse_header_names(header)),
                ),
            }
        )
        .drop("content", "refusal", "members")
    )


def find_months_to_refetch(
    results: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return months with no usable archive in the ``check_downloads`` results, with their latest attempt's status."""
    status = (
        F.when(F.col("STATUS") == "ok", "no_usable_member")
        .otherwise(F.col("STATUS"))
        .alias("STATUS")
    )
    attempts = results.groupBy(file_name("path").alias("archive_name")).agg(
        F.bool_or("IS_USABLE").alias("usable"),
        F.count("*").alias("attempts"),
        F.max(F.struct("fetched_at", "path", status)).alias("latest"),
    )
    return (
        expected_archives(results.sparkSession, first_year, last_year)
        .join(attempts, "archive_name", "left")
        .filter(~F.col("usable").eqNullSafe(True))
        .select(
            "year",
            "month",
            "archive_name",
            F.zeroifnull("attempts").alias("N_ATTEMPTS"),
            F.col("latest.fetched_at").alias("LAST_ATTEMPT"),
            F.col("latest.STATUS").alias("LAST_STATUS"),
        )
    )
