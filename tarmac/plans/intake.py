"""Delivery ingestion with an audit trail of input and rejected files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.runtime import cached
from tarmac.sources.csv_files import (
    Delivery,
    get_base_folder,
    list_files,
    read_csv_files,
)
from tarmac.sources.destinations import ParquetFolder

logger = logging.getLogger(__name__)

# Audit table names.
RAW_FILES = "raw_files"
REJECTED_FILES = "rejected_files"

_MAX_LOGGED_REJECTIONS = 20


def audit_folder(table_path: str) -> ParquetFolder:
    """Return the audit folder where jobs that write the table record their input files."""
    return ParquetFolder(f"{table_path.rstrip('/')}.audit")


def audit_delivery(delivery: Delivery, audit: ParquetFolder | None = None) -> DataFrame:
    """Return the delivery's records. List all rejected files in ``audit``, if given, and log the first few."""
    with cached(delivery.rejected) as rejected:
        if audit:
            audit.replace(rejected, REJECTED_FILES)
        if rejected_count := rejected.count():
            logger.warning(
                "Left out %d files%s",
                rejected_count,
                f", listed in {audit.path(REJECTED_FILES)}" if audit else "",
            )
            for file in rejected.orderBy("path").take(_MAX_LOGGED_REJECTIONS):
                reason = (
                    f"missing {file.MISSING_COLUMNS}"
                    if file.MISSING_COLUMNS
                    else file.STATUS
                )
                logger.warning("Rejected %s: %s", file.path, reason)
    return delivery.records


def read_validated_csv(
    spark: SparkSession, pattern: str, audit: ParquetFolder | None = None
) -> DataFrame:
    """Read matching files that have the standard header. Write a listing of their folder to ``audit``, if given."""
    if audit:
        listing = list_files(spark, get_base_folder(pattern))
        audit.replace(listing.hint("rebalance"), RAW_FILES)
        file_count, total_bytes = (
            audit.read(spark, RAW_FILES, listing.schema)
            .agg(F.count("*"), F.sum("length"))
            .first()
        )
        logger.info(
            "Found %d files of %d bytes, listed in %s",
            file_count,
            total_bytes or 0,
            audit.path(RAW_FILES),
        )
    return audit_delivery(read_csv_files(spark, pattern), audit)
