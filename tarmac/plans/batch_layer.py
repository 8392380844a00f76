"""End-to-end batch layer job."""

from pyspark.sql import DataFrame

from tarmac.plans.clean import store_clean
from tarmac.plans.report import REPORT_PREFIX, publish_carrier_reports
from tarmac.plans.train import train_models
from tarmac.sources.destinations import Publisher
from tarmac.sources.parquet_table import ParquetTable


def run_batch_layer(
    raw: DataFrame,
    table: ParquetTable,
    destination: Publisher,
    model_folder: str,
    prefix: str = REPORT_PREFIX,
) -> DataFrame:
    """Clean raw records into the flight table, then publish the reports and train the models.

    Every stage overwrites its output, so the job is safe to rerun after an interruption. If raw columns
    are missing, it fails before writing anything. Returns the training summary.
    """
    store_clean(raw, table)
    flights = table.read()
    publish_carrier_reports(flights, destination, prefix)
    return train_models(flights, model_folder)
