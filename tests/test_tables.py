"""Tables must stay consistent when a write is interrupted or retried."""

from datetime import date
from itertools import count

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarmac import filesystem
from tarmac.runtime import create_summary_df
from tarmac.schema import LEG_KEYS
from tarmac.sources.live_tables import (
    SENT_DATE,
    AppendOnlyTable,
    BatchCommitLog,
    LiveTable,
    UpsertTable,
)
from tarmac.sources.parquet_table import ParquetTable, flight_table
from tests.builders import column, flight, flights, collect_sorted_tuples


def make_key_value_df(spark, *rows):
    return create_summary_df(
        spark,
        [{"key": key, "value": value} for key, value in rows],
        "key string, value int",
    )


def make_sent_date_df(spark, *days):
    rows = [{"day": day, SENT_DATE: day and date(2024, 5, day)} for day in days]
    return create_summary_df(spark, rows, f"day int, {SENT_DATE} date")


def inject_file_operation_failure(patch, operation, call_index):
    """Make a file operation fail on the given zero-based call, before that call has any effect."""
    original_operation = getattr(filesystem, operation)
    call_counter = count()

    def failing_operation(*args):
        if next(call_counter) == call_index:
            raise InterruptedError
        original_operation(*args)

    patch.setattr(filesystem, operation, failing_operation)


@pytest.fixture(
    params=range(3), ids=["before the move", "old month gone", "new month in place"]
)
def stopped_upsert(request, spark, tmp_path, monkeypatch):
    table = flight_table(spark, f"{tmp_path}/flights")
    table.replace(
        flights(spark, flight(ARR_DELAY=1.0), flight(OP_CARRIER="BB", ARR_DELAY=2.0))
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_file_operation_failure(patch, "rename", request.param)
        table.upsert(flights(spark, flight(ARR_DELAY=3.0)), LEG_KEYS)
    return table


def test_failed_write_preserves_existing_table(spark, tmp_path):
    table = flight_table(spark, f"{tmp_path}/flights")
    table.replace(flights(spark, flight(ARR_DELAY=1.0)))
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        table.replace(
            table.read().withColumn(
                "ORIGIN", F.raise_error("disk full").cast("string")
            ),
            rebalance=False,
        )
    assert column(table.read(), "ARR_DELAY") == [1]


def test_upsert_writes_partition_once_and_keeps_backup(spark, tmp_path, monkeypatch):
    table = flight_table(spark, f"{tmp_path}/flights")
    write_counter = count()
    original_save = ParquetTable._save
    table.replace(flights(spark, flight(ARR_DELAY=1.0)))
    monkeypatch.setattr(
        ParquetTable, "_save", lambda *args: (next(write_counter), original_save(*args))
    )
    table.upsert(flights(spark, flight(ARR_DELAY=2.0)), LEG_KEYS)
    assert next(write_counter) == 1 and column(table.read(), "ARR_DELAY") == [2]
    assert column(
        spark.read.parquet(f"{table.path}.staging/*/replaced"), "ARR_DELAY"
    ) == [1]


def test_retrying_interrupted_upsert_loses_no_rows(spark, stopped_upsert):
    stopped_upsert.upsert(flights(spark, flight(ARR_DELAY=3.0)), LEG_KEYS)
    assert column(stopped_upsert.read(), "ARR_DELAY") == [2, 3]


def test_interrupted_upsert_does_not_overwrite_later_load(spark, stopped_upsert):
    stopped_upsert.replace(flights(spark, flight(ARR_DELAY=7.0)))
    stopped_upsert.append(flights(spark, flight(ARR_DELAY=8.0)))
    assert column(stopped_upsert.read(), "ARR_DELAY") == [7, 8]


def test_append_ignores_task_output_from_interrupted_append(spark, tmp_path):
    make_key_value_df(spark, ("stale", 1)).write.parquet(
        f"{tmp_path}/_temporary/0/task_202401010000_0001_m_000000"
    )
    table = ParquetTable(spark, str(tmp_path))
    table.append(make_key_value_df(spark, ("fresh", 2)))
    assert collect_sorted_tuples(table.read()) == [("fresh", 2)]


def test_unpartitioned_flight_table_is_readable_but_rejects_partition_overwrite(
    spark, tmp_path
):
    flights(spark, flight()).write.parquet(f"{tmp_path}/flat")
    table = flight_table(spark, f"{tmp_path}/flat")
    with pytest.raises(ValueError, match="not partitioned"):
        table.replace_partitions(flights(spark, flight()))
    assert table.read().count() == 1


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("update", [(None, 3), ("a", 1), ("b", 0), ("c", 2)]), ("complete", [(None, 3)])],
)
def test_batch_writes_are_idempotent(spark, tmp_path, mode, expected):
    table = UpsertTable(
        BatchCommitLog(spark, str(tmp_path)),
        LiveTable("t", ("key",), mode, 1),
        snapshot_every=2,
    )
    for batch_id, rows in enumerate(
        [[("a", 0), ("b", 0), (None, 0)], [("a", 1)], [("c", 2)], [(None, 3)]]
    ):
        table.write(make_key_value_df(spark, *rows), batch_id)
        table.write(make_key_value_df(spark, *rows), batch_id)
    assert collect_sorted_tuples(table.read()) == expected
    assert not any("batch=0000000001" in path for path in table.read().inputFiles())


@pytest.fixture
def events(spark, tmp_path):
    return AppendOnlyTable(BatchCommitLog(spark, f"{tmp_path}/events"))


def test_readers_skip_uncommitted_batch(spark, events):
    events.write(make_sent_date_df(spark, 1), 0)
    make_sent_date_df(spark, 2).write.parquet(events.log.folder(1))
    assert column(events.read(), "day") == [1]


def test_compaction_merges_closed_date_partitions_and_preserves_rows(
    spark, tmp_path, events
):
    def list_partition_files(day):
        return list(tmp_path.glob(f"events/days/{SENT_DATE}=2024-05-0{day}/*/part-*"))

    assert [events.write(make_sent_date_df(spark, 1, 1), 0) for _ in range(2)] == [2, 0]
    assert events.compact() == 0
    events.write(make_sent_date_df(spark, 1, 2, 3, None), 1)
    assert events.compact() == 4
    assert len(first_day_files := list_partition_files(1)) == 1 and not list(
        tmp_path.glob("events/batch=*")
    )

    assert events.write(make_sent_date_df(spark, 1, 2, 3, None), 1) == 0
    events.write(make_sent_date_df(spark, 2), 2)
    for days_compacted in (1, 0):
        assert column(events.read(), "day") == [None, 1, 1, 1, 2, 2, 3]
        assert events.compact() == days_compacted
    assert (
        list_partition_files(1) == first_day_files and len(list_partition_files(2)) == 1
    )

    # Corrupt another day's file, so that the read fails unless that partition is pruned.
    list_partition_files(3)[0].write_bytes(b"spoilt")
    assert column(events.read().filter(f"{SENT_DATE} = '2024-05-02'"), "day") == [2, 2]


@pytest.mark.parametrize(
    ("operation", "call"), [("touch", 0), ("retire", 0), ("retire", 1)]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, events, monkeypatch, operation, call
):
    for batch_id in range(2):
        events.write(make_sent_date_df(spark, 1, 2), batch_id)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_file_operation_failure(patch, operation, call)
        events.compact()
    for _ in range(2):
        assert column(events.read(), "day") == [1, 1, 2, 2]
        events.compact()
    assert len(events.read().inputFiles()) == 2


def test_compaction_backs_up_files_from_another_run_outside_table(spark, events):
    make_sent_date_df(spark, 1, 2).write.parquet(events.log.folder(0))
    events.log.commit(0)
    events.compact()
    assert (
        events.log.last() == -1
        and spark.read.parquet(f"{events.log.path}.replaced/*/*/*").count() == 2
    )
