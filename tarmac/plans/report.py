"""Jobs that publish and refresh the dashboard tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.operators import reports, serving
from tarmac.operators.cleaning import parse_flights, not_yet_stored
from tarmac.runtime import (
    cached,
    reliable_checkpoint,
    limit_partition_size,
    in_tasks_sized_for,
    run_concurrently,
)
from tarmac.schema import CARRIER_MONTH_KEYS
from tarmac.sources.destinations import Destination, Publisher
from tarmac.sources.parquet_table import ParquetTable

logger = logging.getLogger(__name__)

# Published table names.
REPORT_PREFIX = "flight_batch_analysis_"
MONTHLY_DELAY_REPORT = reports.report_name("delay", "year_month") + "_keyed"
MERGED_STATS = "flight_serving_monthly_stats"


def publish_carrier_reports(
    flights: DataFrame,
    destination: Publisher,
    prefix: str = REPORT_PREFIX,
    ordered: bool = False,
) -> dict[str, StructType]:
    """Overwrite all 13 carrier reports from a single scan of the flights. Returns their schemas by report name."""
    daily_totals = reliable_checkpoint(reports.aggregate_daily_carrier_totals(flights))
    logger.info(
        "Read %d flights", daily_totals.agg(F.zeroifnull(F.sum("flights"))).first()[0]
    )

    def publish_report(report: reports.Report) -> tuple[str, StructType]:
        destination.replace(report.rows, prefix + report.name, report.id_columns)
        logger.info("Published %s%s", prefix, report.name)
        return report.name, report.rows.schema

    return dict(
        run_concurrently(
            flights.sparkSession,
            publish_report,
            reports.build_all_reports(daily_totals, ordered),
        )
    )


def publish_monthly_delay(
    flights: DataFrame, destination: Publisher, prefix: str = REPORT_PREFIX
) -> None:
    """Overwrite the refreshable monthly delay report. It uses a separate table name because its rows are keyed."""
    report_df = reports.build_carrier_report(flights, "delay", "year_month")
    destination.replace(report_df, prefix + MONTHLY_DELAY_REPORT, CARRIER_MONTH_KEYS)


def refresh_monthly_delay(
    raw: DataFrame,
    table: ParquetTable,
    destination: Destination,
    prefix: str = REPORT_PREFIX,
    store: bool = True,
) -> DataFrame:
    """Upsert and return the ``publish_monthly_delay`` rows affected by a delivery, and store its new flights.

    Only the month partitions present in the delivery are read. Their means are fully recomputed and
    the new flights are appended last, so the job is safe to rerun after an interruption at any point.
    Disable ``store`` only if the table is read-only; the next refresh will then omit this delivery.
    """
    if store:
        table.prepare_change()
    with limit_partition_size(raw), cached(parse_flights(raw)) as incoming_flights:
        existing_flights = table.read_partitions_of(incoming_flights)
        with in_tasks_sized_for(incoming_flights, existing_flights):
            new_flights = reliable_checkpoint(
                not_yet_stored(incoming_flights, existing_flights)
            )
    changes = reliable_checkpoint(
        serving.monthly_delay_changes(existing_flights, new_flights)
    )
    destination.upsert(
        changes.drop("ACTION"), prefix + MONTHLY_DELAY_REPORT, CARRIER_MONTH_KEYS
    )
    if store:
        table.append(new_flights)
    logger.info(
        "Refreshed %d rows of %s%s", changes.count(), prefix, MONTHLY_DELAY_REPORT
    )
    return changes


def publish_merged_stats(
    flights: DataFrame,
    speed_stats: DataFrame,
    destination: Publisher,
    name: str = MERGED_STATS,
) -> None:
    """Overwrite the serving table with the merged monthly statistics of the batch and speed layers."""
    batch_stats = reliable_checkpoint(serving.monthly_stats(flights))
    destination.replace(
        serving.merge_layers(batch_stats, speed_stats), name, CARRIER_MONTH_KEYS
    )
    logger.info("Published %s", name)
