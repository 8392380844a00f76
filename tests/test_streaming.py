"""Streaming output must be the same regardless of micro-batch boundaries, failures and restarts."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tarmac.operators.joins import join_lookup_table
from tarmac.plans import feed, speed_layer
from tarmac.plans.deliveries import (
    append_new_flights,
    clean_deliveries,
    watch_csv_folder,
)
from tarmac.plans.speed_layer import LiveOutputs
from tarmac.queries import streams
from tarmac.queries.cleaning import CLEAN_FLIGHTS_SQL
from tarmac.runtime import session_settings
from tarmac.schema import MESSAGE_ID_COLUMNS, RAW_SCHEMA
from tarmac.sources import topics
from tarmac.sources.dataset import flight_history
from tarmac.sources.destinations import ParquetFolder
from tarmac.sources.parquet_table import flight_table
from tarmac.sources.topics import FolderTopic, stream_parquet
from tarmac.streaming import aggregates
from tarmac.streaming.events import decode_events
from tarmac.streaming.runner import StreamSettings
from tests.builders import (
    SENT_AT,
    column,
    csv_text,
    event,
    flight,
    flights,
    messages,
    record,
    records,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows, connect


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "topic").mkdir()
    return FolderTopic(f"{tmp_path}/topic", options={"maxFilesPerTrigger": "1"})


@pytest.fixture
def sink(tmp_path):
    return ParquetFolder(f"{tmp_path}/tables")


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(f"{tmp_path}/checkpoints", catch_up=True)


def send(topic, batch_df):
    batch_df.coalesce(1).write.parquet(topic.path, mode="append")


def deliver_every_third_row(source_path, output_dir, start_row):
    """Write every third row, so that each file spans all months and many rows arrive late."""
    table = pq.read_table(source_path)
    pq.write_table(
        table.take(list(range(start_row, table.num_rows, 3))),
        f"{output_dir}/third-{start_row}.parquet",
    )


def test_live_tables_are_independent_of_batching_and_restarts(
    spark, data_dir, duck, topic, sink, settings
):
    for start_rows in ([2], [0, 1]):
        for start_row in start_rows:
            deliver_every_third_row(
                f"{data_dir}/live_messages.parquet", topic.path, start_row
            )
        with LiveOutputs(spark, topic, sink, settings) as outputs:
            outputs.events()
            outputs.quarantine()
            outputs.monthly_stats()
            outputs.latest_flights()
            outputs.airport_hours()
            outputs.delay_streaks()
            outputs.route_months(flight_history(spark, data_dir))

    for table, sql in {
        speed_layer.EVENTS: streams.DECODED_EVENTS_SQL,
        speed_layer.QUARANTINE: streams.QUARANTINE_SQL,
        speed_layer.MONTHLY_STATS: streams.LIVE_MONTHLY_STATS_SQL,
        speed_layer.LATEST_FLIGHTS: streams.LATEST_FLIGHTS_SQL,
        speed_layer.AIRPORT_HOURS: streams.AIRPORT_HOURS_SQL,
        speed_layer.DELAY_STREAKS: streams.LIVE_DELAY_STREAKS_SQL,
        speed_layer.ROUTE_MONTHS: streams.ROUTE_MONTHS_SQL,
    }.items():
        assert_same_rows(sink.read_live(spark, table), duck.sql(sql))


class FailAfterWriteSink:
    """A sink that fails after writing a table's second batch, before Spark commits it to the checkpoint."""

    def __init__(self, sink, table):
        self.sink, self.table = sink, table

    def write_batch(self, batch_df, table, batch_id):
        row_count = self.sink.write_batch(batch_df, table, batch_id)
        if (table, batch_id) == (self.table, 1):
            raise ConnectionError("sink unreachable")
        return row_count


@pytest.mark.parametrize(
    "failing",
    [speed_layer.SCORED_EVENTS, speed_layer.MONTHLY_STATS],
    ids=["events", "stats"],
)
def test_sink_failure_stops_job_and_restart_writes_no_duplicates(
    spark, topic, sink, settings, failing, job_log
):
    send(topic, messages(spark, event(), event(OP_CARRIER="BB")))
    send(topic, messages(spark, event(), event("2023-01-01"), first_offset=2))
    missing_models_dir = sink.path("models")
    long_running_settings = StreamSettings(settings.checkpoints, trigger_seconds=1)

    with pytest.raises(StreamingQueryException, match="sink unreachable"):
        speed_layer.run_speed_layer(
            spark,
            topic,
            missing_models_dir,
            FailAfterWriteSink(sink, failing),
            long_running_settings,
        )
    assert not spark.streams.active
    speed_layer.run_speed_layer(spark, topic, missing_models_dir, sink, settings)

    scored_df, stats_df = (
        sink.read_live(spark, table)
        for table in (speed_layer.SCORED_EVENTS, speed_layer.MONTHLY_STATS)
    )
    assert collect_sorted_tuples(scored_df, "offset", "PREDICTED_IS_DELAY") == [
        (offset, None) for offset in range(4)
    ]
    total_distances = collect_sorted_tuples(
        stats_df, "OP_CARRIER", "YEAR", "TOTAL_DISTANCE"
    )
    assert total_distances == [("AA", 2023, 100), ("AA", 2024, 200), ("BB", 2024, 100)]
    rewritten_count = 0 if failing.mode == "append" else 2
    assert (
        "No usable model" in job_log.text
        and f"{failing.name}: wrote {rewritten_count} rows in batch 1" in job_log.text
    )


class FailBeforeWriteSink(FailAfterWriteSink):
    def write_batch(self, batch_df, table, batch_id):
        if (table, batch_id) == (self.table, 1):
            raise ConnectionError("sink unreachable")
        return self.sink.write_batch(batch_df, table, batch_id)


def test_subscription_skips_expired_messages(spark, topic, sink, settings):
    for offset in range(3):
        send(topic, messages(spark, event(), first_offset=offset))
    with pytest.raises(StreamingQueryException):
        feed.copy_topic(
            spark, topic, FailBeforeWriteSink(sink, feed.TOPIC_COPY), settings
        )
    next(
        file
        for file in Path(topic.path).glob("part-*")
        if pq.read_table(file)["offset"].to_pylist() == [1]
    ).unlink()

    feed.copy_topic(spark, topic, sink, settings)
    assert column(sink.read_live(spark, feed.TOPIC_COPY), "offset") == [0, 2]


def test_backlog_is_processed_in_multiple_batches_with_compaction(
    spark, topic, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(topics, "FILES_PER_BATCH", 2)
    for day in range(5):
        send(topic, messages(spark, event(), first_offset=day * 86_400))
    sink = ParquetFolder(f"{tmp_path}/tables", compact_every=2)
    feed.copy_topic(spark, FolderTopic(topic.path), sink, settings)

    assert [folder.name for folder in tmp_path.glob("tables/*/batch=*")] == [
        "batch=0000000002"
    ]
    assert_same_rows(sink.read_live(spark, feed.TOPIC_COPY), topic.read(spark))
    assert column(
        sink.read_live(spark, feed.TOPIC_COPY, sent_on=date(2024, 5, 2)), "offset"
    ) == [86_400]


def test_single_batch_table_rejects_writes_from_new_checkpoint(
    spark, topic, sink, settings, tmp_path
):
    send(topic, messages(spark, event()))
    feed.copy_topic(spark, topic, sink, settings)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        feed.copy_topic(
            spark, topic, sink, StreamSettings(f"{tmp_path}/other", catch_up=True)
        )


def test_replay_rejects_reused_topic_or_checkpoint(
    spark, topic, sink, settings, tmp_path
):
    raw_df = records(spark, record())
    speed_layer.replay_to_stats(raw_df, topic, sink, settings.checkpoints)
    for replay_args in (
        (topic, sink, f"{tmp_path}/new"),
        (FolderTopic(f"{tmp_path}/new"), sink, settings.checkpoints),
    ):
        with pytest.raises(FileExistsError):
            speed_layer.replay_to_stats(raw_df, *replay_args)
    assert column(
        sink.read_live(spark, speed_layer.MONTHLY_STATS), "TOTAL_DISTANCE"
    ) == [100]


def test_small_state_query_uses_configured_partition_count(
    spark, topic, sink, tmp_path
):
    send(topic, messages(spark, event()))
    with LiveOutputs(
        spark,
        topic,
        sink,
        StreamSettings(str(tmp_path), True, small_state_partitions=2),
    ) as outputs:
        outputs.monthly_stats()
    assert (
        len(list(tmp_path.glob(f"{speed_layer.MONTHLY_STATS.name}/state/0/[0-9]*")))
        == 2
    )


def test_csv_stream_validates_and_deduplicates_across_batches_and_restarts(
    spark, tmp_path, settings, job_log
):
    first_csv = csv_text(record("2023-01-01"))
    second_csv = csv_text(record("2023-01-01"), record("1999-01-01"))
    for incoming_files in (
        {
            "a/1.csv": first_csv,
            "b/c/2 [é].csv": second_csv,
            "a/3.csv.tmp": csv_text(record()),
        },
        {
            "a/4.csv": "<html>",
            "b/1.csv": first_csv,
            "b/5.csv": csv_text(record("2024-01-01")),
        },
    ):
        for name, text in incoming_files.items():
            (path := tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text)
        watch_csv_folder(
            spark,
            f"{tmp_path}/raw",
            "*.csv",
            f"{tmp_path}/flights",
            settings,
            files_per_batch=2,
        )
    assert column(flight_table(spark, f"{tmp_path}/flights").read(), "YEAR") == [
        1999,
        2023,
        2024,
    ]
    assert "4.csv: missing FlightDate," in job_log.text
    assert (
        "read 3 rows in batch 0" in job_log.text
        and "wrote 2 rows in batch 0" in job_log.text
    )


def test_late_events_merge_split_and_remove_streaks(spark, topic, sink, settings):
    def get_streaks_after(*daily_delays):
        send(
            topic,
            messages(
                spark,
                *(
                    event(f"2024-05-{day}", ARR_DELAY=delay)
                    for day, delay in daily_delays
                ),
            ),
        )
        with LiveOutputs(spark, topic, sink, settings) as outputs:
            outputs.delay_streaks()
        return [
            row[2:]
            for row in collect_sorted_tuples(
                sink.read_live(spark, speed_layer.DELAY_STREAKS)
            )
        ]

    last_date = date(2024, 5, 3)
    assert get_streaks_after((1, 5), (3, 5)) == [(1, last_date, 1)]
    assert get_streaks_after((2, 5)) == [(3, last_date, 3)]
    assert get_streaks_after((3, -5)) == [(2, last_date, 0)]
    assert get_streaks_after((1, -9), (2, -9)) == []


def test_latest_per_leg_handles_nulls_and_timestamp_ties(spark):
    later_timestamp = SENT_AT + timedelta(hours=1)
    messages_df = messages(
        spark,
        {"value": event(ARR_DELAY=1), "timestamp": later_timestamp, "partition": 7},
        {"value": event(ARR_DELAY=None, CANCELLED=1), "timestamp": later_timestamp},
        event("2024-5-1", ARR_DELAY=3),
        event(DEST=""),
    )
    latest_df = aggregates.latest_per_leg(
        decode_events(messages_df, keep=(*MESSAGE_ID_COLUMNS, "timestamp"))
    )
    assert collect_sorted_tuples(latest_df, "N_MESSAGES", "ARR_DELAY", "CANCELLED") == [
        (3, None, 1)
    ]


def test_hourly_windows_use_utc_regardless_of_session_time_zone(spark):
    events_df = decode_events(
        messages(spark, event(), first_offset=45 * 60), keep=["timestamp"]
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert (
            aggregates.hourly_by_airport(events_df)
            .select(F.unix_seconds("HOUR_START"))
            .first()[0]
            == SENT_AT.timestamp()
        )


def test_lookup_join_matches_left_join(spark, either_join):
    df = spark.range(300).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 10, 9)) AS key"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 2 AS found")
    assert_same_rows(
        join_lookup_table(df, lookup_df, ["key"], ["id"]),
        df.join(lookup_df, "key", "left"),
    )


def test_flights_are_deduplicated_across_batches_and_restarts(
    spark, small_data_dir, tmp_path, settings
):
    source_path = f"{small_data_dir}/raw_flights.parquet"
    output_path = f"{tmp_path}/flights"
    for run, start_rows in enumerate([(0, 1), (1, 2)]):
        (tmp_path / f"landing/{run}").mkdir(parents=True)
        for start_row in start_rows:
            deliver_every_third_row(source_path, tmp_path / f"landing/{run}", start_row)
        stream_df = stream_parquet(
            spark, f"{tmp_path}/landing/*", RAW_SCHEMA, maxFilesPerTrigger="1"
        )
        clean_deliveries(stream_df, output_path, settings)
    assert_same_rows(
        flight_table(spark, output_path).read(),
        connect(small_data_dir).sql(CLEAN_FLIGHTS_SQL),
    )


def test_replayed_batch_appends_only_missing_rows(spark, tmp_path, either_join):
    rows = [flight(DEST=None), flight(DEST=""), flight("2020-01-01")]
    assert append_new_flights(flights(spark, rows[0], rows[0]), str(tmp_path)) == 1
    assert append_new_flights(flights(spark, *rows), str(tmp_path)) == 2
    assert append_new_flights(flights(spark, *rows), str(tmp_path)) == 0


def test_publishing_twice_assigns_unique_message_ids(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    raw_df = records(
        spark, record(), record(), record(), record(Distance="x")
    ).repartition(2)
    for _ in range(2):
        assert feed.publish_events(raw_df, topic) == feed.PublishingSummary(
            sent=3, skipped=1
        )
    assert len(set(collect_sorted_tuples(topic.read(spark), *MESSAGE_ID_COLUMNS))) == 6
