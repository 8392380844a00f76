"""Full and incremental loads of the clean flight table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.derived import flight_month_index, month_index
from tarmac.functions.headers import FORM_EXTRACT_LAYOUT
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.extracts import clean_extracts
from tarmac.plans.intake import audit_delivery, audit_folder, read_validated_csv
from tarmac.runtime import RowCounter, in_tasks_sized_for
from tarmac.schema import LEG_KEYS
from tarmac.sources.archives import unpack_archives
from tarmac.sources.csv_files import Delivery, read_csv_files
from tarmac.sources.parquet_table import ParquetTable, flight_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningSummary:
    """Row counts before and after dropping duplicates and records without a valid date."""

    rows_read: int
    rows_kept: int


def store_clean(
    raw: DataFrame, table: ParquetTable, delay_threshold: float = 0
) -> CleaningSummary:
    """Overwrite the flight table with the cleaned records, or leave it unchanged if there are none."""
    input_counter = RowCounter(raw)
    with in_tasks_sized_for(raw):
        return _replace_flights(
            table, input_counter, clean_flights(input_counter.rows, delay_threshold)
        )


def clean_csv_files(spark: SparkSession, pattern: str, output: str) -> CleaningSummary:
    """Clean the CSV files matching ``pattern`` and write the flight table to ``output``."""
    return store_clean(
        read_validated_csv(spark, pattern, audit_folder(output)),
        flight_table(spark, output),
    )


def load_form_extracts(
    csv_pattern: str, archives: DataFrame, history: ParquetTable, output: str
) -> CleaningSummary:
    """Load form extracts from CSV files and ZIP archives into a separate flight table at ``output``."""
    if output.rstrip("/") == history.path.rstrip("/"):
        raise ValueError(
            "the extracts must not replace the flight table that completes them"
        )
    csv_delivery = read_csv_files(history.spark, csv_pattern, FORM_EXTRACT_LAYOUT)
    zip_delivery = unpack_archives(archives, FORM_EXTRACT_LAYOUT)
    combined = Delivery(
        csv_delivery.records.unionByName(zip_delivery.records),
        csv_delivery.rejected.unionByName(zip_delivery.rejected),
    )
    raw = audit_delivery(combined, audit_folder(output))
    input_counter = RowCounter(raw)
    flights = clean_extracts(input_counter.rows, history.read())
    with in_tasks_sized_for(raw):
        return _replace_flights(
            flight_table(history.spark, output), input_counter, flights
        )


def _replace_flights(
    table: ParquetTable, input_counter: RowCounter, flights: DataFrame
) -> CleaningSummary:
    """Overwrite the table directly from the deduplication shuffle, writing one file per task and month."""
    output_counter = RowCounter(flights)
    if not table.replace(output_counter.rows, rebalance=False, allow_empty=False):
        logger.warning("The delivery holds no flight, so %s stays as it is", table.path)
    logger.info(
        "Read %d records and kept %d flights in %s",
        input_counter.total,
        output_counter.total,
        table.path,
    )
    return CleaningSummary(input_counter.total, output_counter.total)


def reload_months(
    raw: DataFrame, table: ParquetTable, first_year: int, first_month: int
) -> int:
    """Overwrite the month partitions present in the delivery, from the given month onwards.

    Earlier flights are skipped so that a few late corrections cannot overwrite an entire partition.
    Returns the number of skipped flights.
    """
    is_before_cutoff = flight_month_index() < month_index(first_year, first_month)
    flight_counter = RowCounter(clean_flights(raw), is_before_cutoff)
    with in_tasks_sized_for(raw):
        table.replace_partitions(flight_counter.rows.filter(~is_before_cutoff))
    logger.info(
        "Set aside %d flights dated before %04d-%02d",
        flight_counter.matching,
        first_year,
        first_month,
    )
    return flight_counter.matching


def upsert_legs(raw: DataFrame, table: ParquetTable) -> None:
    """Upsert a delivery by leg key, replacing all existing rows for each incoming leg."""
    with in_tasks_sized_for(raw):
        table.upsert(clean_flights(raw), LEG_KEYS)
    logger.info("Merged the delivery into %s", table.path)
