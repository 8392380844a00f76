"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.schema import FLIGHT_SCHEMA, MESSAGE_SCHEMA

# Tables whose schemas this library defines. An explicit schema avoids a schema inference job.
_DECLARED_SCHEMAS = {"flight_history": FLIGHT_SCHEMA, "live_messages": MESSAGE_SCHEMA}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.load(
        table_path(data_dir, table_name),
        format="parquet",
        schema=_DECLARED_SCHEMAS.get(table_name),
    )


def flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean flights from previous loads."""
    return read_table(spark, data_dir, "flight_history")


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read newly delivered raw records, in which every column is a string."""
    return read_table(spark, data_dir, "raw_flights")


def live_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot of the live topic, including the Kafka metadata columns."""
    return read_table(spark, data_dir, "live_messages")
