"""Streaming ingestion and cleaning of raw deliveries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tarmac import filesystem
from tarmac.operators.cleaning import parse_flights, not_yet_stored
from tarmac.plans.intake import audit_delivery, audit_folder
from tarmac.runtime import RowCounter, cached, limit_partition_size, in_tasks_sized_for
from tarmac.schema import FLIGHT_COLUMNS, REQUIRED_RAW_COLUMNS
from tarmac.sources.csv_files import read_csv_files
from tarmac.sources.destinations import ParquetFolder
from tarmac.sources.live_tables import LiveTable
from tarmac.sources.parquet_table import ParquetTable, flight_table
from tarmac.sources.topics import FILES_PER_BATCH
from tarmac.streaming.runner import StreamGroup, StreamSettings

logger = logging.getLogger(__name__)

_CLEAN_FLIGHTS = LiveTable(
    "clean_flights", FLIGHT_COLUMNS, "append", trigger_seconds=60
)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def clean_deliveries(
    deliveries: DataFrame, output: str, settings: StreamSettings
) -> None:
    """Clean a stream of raw records and append each distinct flight to the flight table once.

    Each batch is deduplicated against the table itself. Streaming deduplication would keep a second
    copy of the table in state indefinitely and would miss flights loaded by batch jobs.
    Replaying a batch is idempotent because its rows are already in the table.
    """
    with limit_partition_size(deliveries), StreamGroup(settings) as streams:
        streams.start(
            parse_flights(deliveries),
            _CLEAN_FLIGHTS,
            lambda batch, _: append_new_flights(batch, output),
        )


def watch_csv_folder(
    spark: SparkSession,
    folder: str,
    name_pattern: str,
    output: str,
    settings: StreamSettings,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Like ``clean_deliveries``, but for CSV files that arrive atomically anywhere under a folder.

    The stream tracks only file paths. Each batch of files is validated and read like any other delivery,
    so a large file is split across tasks. Rejected files are reported without failing the stream.
    """
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": name_pattern,
        "maxFilesPerTrigger": files_per_batch,
    }
    file_stream = spark.readStream.load(
        folder, format="binaryFile", schema=_FILE_SCHEMA, **options
    ).select("path")

    def load_batch(files: DataFrame, batch_id: int) -> int:
        delivery = read_csv_files(
            spark, [filesystem.escape_glob(file.path) for file in files.collect()]
        )
        audit = ParquetFolder(audit_folder(output).path(f"batch={batch_id}"))
        with cached(
            audit_delivery(delivery, audit).select(*REQUIRED_RAW_COLUMNS)
        ) as raw:
            logger.info(
                "%s: read %d rows in batch %d",
                _CLEAN_FLIGHTS.name,
                raw.count(),
                batch_id,
            )
            return append_new_flights(parse_flights(raw), output)

    flight_table(spark, output).prepare_change()
    with StreamGroup(settings) as streams:
        streams.start(file_stream, _CLEAN_FLIGHTS, load_batch)


def read_flights_for_dates(flights: DataFrame, table: ParquetTable) -> DataFrame:
    """Read stored flights for the dates in ``flights``. Files are sorted by date, enabling Parquet data skipping."""
    date_literals = [
        f"DATE '{day}'" for (day,) in flights.select("FL_DATE").distinct().collect()
    ]
    return table.read_partitions_of(flights).filter(
        f"FL_DATE IN ({', '.join(date_literals) or 'NULL'})"
    )


def append_new_flights(flights: DataFrame, output: str) -> int:
    """Append distinct flights that are not already in the table and return the number appended."""
    table = flight_table(flights.sparkSession, output)

    def append_and_count(df: DataFrame) -> int:
        output_counter = RowCounter(df)
        table.append(output_counter.rows)
        return output_counter.total

    table.prepare_change()
    if not table.partition_folders():
        with in_tasks_sized_for(flights):
            return append_and_count(flights.distinct())
    with cached(flights):
        existing_flights = read_flights_for_dates(flights, table)
        with in_tasks_sized_for(flights, existing_flights):
            return append_and_count(not_yet_stored(flights, existing_flights))
