"""Jobs that sort or group full flight rows must scale with input size by using more tasks, not larger ones."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tarmac import runtime
from tarmac.operators.cleaning import not_yet_stored
from tarmac.plans import clean, deliveries, report
from tarmac.queries import cleaning, reports
from tarmac.schema import RAW_SCHEMA
from tarmac.sources.parquet_table import flight_table
from tarmac.sources.topics import stream_parquet
from tarmac.streaming.runner import StreamSettings
from tests.builders import (
    column,
    flight,
    flights,
    record,
    records,
    collect_sorted_tuples,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Spark adds a 4 MB open cost per file, so these tiny files are partitioned like a 96 MB table.
FILES, ROWS_PER_FILE = 24, 20
TOTAL_ROWS = FILES * ROWS_PER_FILE


@pytest.fixture
def session(spark):
    """Return a session that by default processes the test table in a single task, before and after a shuffle."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def write_files(df, output_dir):
    output_dir.mkdir(parents=True)
    table = df.toArrow()
    for file_index in range(FILES):
        pq.write_table(
            table.slice(file_index * ROWS_PER_FILE, ROWS_PER_FILE),
            output_dir / f"part-{file_index}.parquet",
        )


def make_numbered_flights(spark, flight_date):
    return flights(
        spark,
        *(
            flight(flight_date, OP_CARRIER_FL_NUM=str(number))
            for number in range(TOTAL_ROWS)
        ),
    )


def make_half_revised_records(spark, flight_date):
    """Build raw records matching ``make_numbered_flights``, with a different arrival delay in every second row."""
    rows = (
        record(
            flight_date, Flight_Number_Reporting_Airline=str(n), ArrDelay=str(n % 2 * 9)
        )
        for n in range(TOTAL_ROWS)
    )
    return records(spark, *rows)


def count_rows_in_largest_file(stored_df):
    """Return the maximum rows per file. With one month per input, each file holds the rows sorted by one task."""
    return max(column(stored_df.groupBy(F.input_file_name()).count(), "count"))


@pytest.fixture
def largest_compared_tasks(monkeypatch):
    """Record the maximum rows per task for the incoming, stored and new flights when a job compares them."""
    max_row_counts = []

    def record_task_sizes(incoming_df, stored_df):
        new_df = not_yet_stored(incoming_df, stored_df)
        for df in (incoming_df, stored_df, new_df):
            max_row_counts.append(
                max(column(df.groupBy(F.spark_partition_id()).count(), "count"))
            )
        return new_df

    for job_module in (report, deliveries):
        monkeypatch.setattr(job_module, "not_yet_stored", record_task_sizes)
    return max_row_counts


def test_report_refresh_compares_flights_in_small_tasks(
    session, tmp_path, largest_compared_tasks, either_join
):
    write_files(
        make_numbered_flights(session, "2023-03-01"),
        tmp_path / "flight_history.parquet",
    )
    write_files(
        make_half_revised_records(session, "2023-03-01"),
        tmp_path / "raw_flights.parquet",
    )
    original_conf = session.conf.getAll

    assert collect_sorted_tuples(
        reports.refresh_monthly_report(session, str(tmp_path))
    ) == [("AA", 2023, 3, 0.0, 3.0, "updated")]
    assert max(largest_compared_tasks) <= TOTAL_ROWS / 4
    assert session.conf.getAll == original_conf


def test_stream_compares_flights_in_small_tasks(
    session, tmp_path, largest_compared_tasks
):
    write_files(
        make_numbered_flights(session, "2023-03-01").drop("YEAR", "MONTH"),
        tmp_path / "flights/YEAR=2023/MONTH=3",
    )
    write_files(make_half_revised_records(session, "2023-03-01"), tmp_path / "raw")
    table = flight_table(session, f"{tmp_path}/flights")
    stream_df = stream_parquet(session, f"{tmp_path}/raw", RAW_SCHEMA)

    deliveries.clean_deliveries(
        stream_df, table.path, StreamSettings(f"{tmp_path}/checkpoints", catch_up=True)
    )

    assert column(table.read(), "ARR_DELAY") == [0] * TOTAL_ROWS + [9] * (
        TOTAL_ROWS // 2
    )
    assert max(largest_compared_tasks) <= TOTAL_ROWS / 4


@pytest.mark.parametrize(
    "load",
    [cleaning.reload_months, cleaning.upsert_flight_legs],
    ids=lambda load: load.__name__,
)
def test_history_is_written_in_small_tasks(session, tmp_path, load):
    write_files(
        make_numbered_flights(session, "2023-03-01"),
        tmp_path / "flight_history.parquet",
    )
    records(session, record("2024-01-01")).write.parquet(
        f"{tmp_path}/raw_flights.parquet"
    )

    stored_df = load(session, str(tmp_path))

    assert column(stored_df, "MONTH") == [1] + [3] * TOTAL_ROWS
    assert count_rows_in_largest_file(stored_df) <= TOTAL_ROWS / 4


@pytest.mark.parametrize(
    "load",
    [
        clean.store_clean,
        lambda raw_df, table: clean.reload_months(raw_df, table, 2023, 12),
    ],
    ids=["clean", "reload"],
)
def test_incoming_batch_is_written_in_small_tasks(session, tmp_path, monkeypatch, load):
    write_files(make_half_revised_records(session, "2024-01-01"), tmp_path / "raw")
    table = flight_table(session, f"{tmp_path}/flights")
    advisory_sizes = []
    original_save = DataFrameWriter.save

    def record_and_save(writer, *args):
        advisory_sizes.append(session.conf.get(ADVISORY_PARTITION_SIZE_KEY))
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", record_and_save)
    load(session.read.parquet(f"{tmp_path}/raw"), table)

    assert column(table.read(), "ARR_DELAY") == [0] * (TOTAL_ROWS // 2) + [9] * (
        TOTAL_ROWS // 2
    )
    assert count_rows_in_largest_file(table.read()) <= TOTAL_ROWS / 4
    assert advisory_sizes == ["32m"]


@pytest.mark.parametrize(
    ("name", "own_size", "size"),
    [("a.csv.bz2", "1GB", "16m"), ("a.csv.bz2", "8192", "8192"), ("a.CSV", "1g", "1g")],
)
def test_split_size_never_increases_and_is_unchanged_for_plain_text(
    session, tmp_path, name, own_size, size
):
    (tmp_path / name).touch()
    session.conf.set(MAX_PARTITION_BYTES_KEY, own_size)
    with runtime.limit_partition_size(session.read.text(str(tmp_path))):
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == size
