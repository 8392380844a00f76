"""Builders for small test datasets. All flights, codes and messages are synthetic."""

import io
import json
import zipfile
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tarmac.runtime import create_summary_df
from tarmac.schema import FLIGHT_SCHEMA, MESSAGE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

SENT_AT = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
HEADER = ",".join(f'"{name}"' for name in RAW_COLUMNS) + ","


def flight(day: str | date = "2023-03-01", **overrides) -> dict:
    """Build a cleaned flight row, deriving its calendar columns and label from its date and delay."""
    flight_date = date.fromisoformat(day) if isinstance(day, str) else day
    row = {
        "FL_DATE": flight_date,
        "OP_CARRIER": "AA",
        "OP_CARRIER_FL_NUM": "1",
        "ORIGIN": "AAA",
        "DEST": "BBB",
        "DEP_DELAY": 0.0,
        "ARR_DELAY": 0.0,
        "CANCELLED": 0,
        "DIVERTED": 0,
        "DISTANCE": 100.0,
        "YEAR": flight_date.year,
        "MONTH": flight_date.month,
        "DAYOFMONTH": flight_date.day,
        "DAYOFWEEK": flight_date.isoweekday() % 7 + 1,
        **overrides,
    }
    return {
        "IS_DELAY": None if row["ARR_DELAY"] is None else int(row["ARR_DELAY"] > 0),
        **row,
    }


def record(day: str | None = "2023-03-01", **overrides) -> dict:
    """Build a raw record. Cleaning the default record produces the default ``flight``."""
    return {
        "FlightDate": day,
        "IATA_CODE_Reporting_Airline": "AA",
        "Flight_Number_Reporting_Airline": "1",
        "Origin": "AAA",
        "Dest": "BBB",
        "DepDelay": "0.00",
        "ArrDelay": "0.00",
        "Cancelled": "0.00",
        "Diverted": "0.00",
        "Distance": "100.00",
        **overrides,
    }


def event(day: str | None = "2024-05-01", **overrides) -> bytes:
    payload = {
        "FL_DATE": day,
        "OP_CARRIER": "AA",
        "OP_CARRIER_FL_NUM": "1",
        "ORIGIN": "AAA",
        "DEST": "BBB",
        "DEP_DELAY": 0.0,
        "ARR_DELAY": 0.0,
        "CANCELLED": 0,
        "DIVERTED": 0,
        "DISTANCE": 100.0,
        **overrides,
    }
    return json.dumps(payload).encode()


def flights(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_summary_df(spark, rows, FLIGHT_SCHEMA)


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_summary_df(spark, rows, RAW_SCHEMA)


def messages(
    spark: SparkSession, *values: bytes | dict | None, first_offset: int = 0
) -> DataFrame:
    """Build topic records with timestamps one second apart. Pass a dict instead of a value to set other columns too."""
    rows = [
        {
            "topic": "live-data",
            "partition": 0,
            "offset": offset,
            "timestampType": 0,
            "timestamp": SENT_AT + timedelta(seconds=offset),
            **(value if isinstance(value, dict) else {"value": value}),
        }
        for offset, value in enumerate(values, first_offset)
    ]
    return create_summary_df(spark, rows, MESSAGE_SCHEMA)


def csv_line(row: dict) -> str:
    return ",".join(f'"{row.get(name) or ""}"' for name in RAW_COLUMNS) + ","


def csv_text(*rows: dict, header: str = HEADER, line_end: str = "\n") -> str:
    return line_end.join([header, *map(csv_line, rows), ""])


def zip_bytes(
    members: dict[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, sorted with nulls first."""
    return [value for (value,) in collect_sorted_tuples(df, name)]
