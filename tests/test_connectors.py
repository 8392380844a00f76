"""Test the options and rows passed to the Kafka and Elasticsearch connectors, without a broker or cluster."""

import json
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tarmac.plans import feed, report, speed_layer
from tarmac.queries import reports, streams
from tarmac.sources.destinations import SearchBulkFiles, SearchCluster
from tarmac.sources.topics import KafkaTopic
from tests.builders import flight, flights, record, records
from tests.comparison import replay_search_requests


@pytest.fixture
def saved(monkeypatch):
    """Mock DataFrameWriter.save to capture the options and rows of each write."""
    calls = []

    def mock_save(writer, **options):
        calls.append((options, writer._df.collect()))

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    return calls


def test_reports_overwrite_indices_and_only_totals_use_carrier_ids(spark, saved):
    flights_df = flights(
        spark, flight(), flight(OP_CARRIER=None), flight(OP_CARRIER="")
    )
    report.publish_carrier_reports(
        flights_df, SearchCluster("search.example:9200", {"es.nodes.wan.only": "true"})
    )

    assert len({options["es.resource"] for options, _ in saved}) == 13
    common_options = {
        "mode": "overwrite",
        "es.nodes": "search.example:9200",
        "es.nodes.wan.only": "true",
    }
    assert all(common_options.items() <= options.items() for options, _ in saved)
    ids_by_index = {
        options["es.resource"]: {
            document[options["es.mapping.id"]] for document in documents
        }
        for options, documents in saved
        if "es.mapping.id" in options
    }
    assert ids_by_index == {
        f"flight_batch_analysis_s_{family}_total_carrier": {
            "AA",
            '{"OP_CARRIER":null}',
            '{"OP_CARRIER":""}',
        }
        for family in ("delay", "canc_div", "dist")
    }


def test_updated_stats_are_upserted_by_key(spark, saved):
    SearchCluster("search.example").write_batch(
        flights(spark, flight(OP_CARRIER=None)), speed_layer.MONTHLY_STATS, 3
    )
    [(options, [document])] = saved
    assert (
        options["mode"] == "append"
        and options["es.spark.dataframe.write.null"] == "true"
    )
    assert (
        document[options["es.mapping.id"]]
        == '{"OP_CARRIER":null,"YEAR":2023,"MONTH":3}'
    )


def test_bulk_requests_contain_all_report_rows(spark, data_dir, duck):
    def normalise_document(index_name, document):
        rounded = {
            key: f"{value:.9g}" if isinstance(value, float) else value
            for key, value in document.items()
        }
        return index_name, frozenset(
            (key, value) for key, value in rounded.items() if value is not None
        )

    requests = reports.search_index_publish(spark, data_dir).collect()
    expected = duck.sql(reports.CARRIER_REPORTS_SQL)
    assert Counter(
        normalise_document(row.INDEX_NAME, json.loads(row.DOCUMENT)) for row in requests
    ) == Counter(
        normalise_document(
            report.REPORT_PREFIX + name, dict(zip(expected.columns[1:], values))
        )
        for name, *values in expected.fetchall()
    )
    assert all(
        (row.DOCUMENT_ID is not None) == ("_total_" in row.INDEX_NAME)
        for row in requests
    )


def test_republishing_replaces_all_previous_documents(spark, tmp_path):
    def get_documents_by_index(folder):
        return {
            name: sorted(map(str, index.values()))
            for name, index in replay_search_requests(folder).items()
        }

    first_df = flights(
        spark, flight(), flight("2020-01-01", OP_CARRIER="BB", ARR_DELAY=5.0)
    )
    second_df = flights(spark, flight())
    for folder, df in (("both", first_df), ("both", second_df), ("later", second_df)):
        report.publish_carrier_reports(df, SearchBulkFiles(f"{tmp_path}/{folder}"))
    assert get_documents_by_index(tmp_path / "both") == get_documents_by_index(
        tmp_path / "later"
    )
    assert (
        sorted(map(len, get_documents_by_index(tmp_path / "both").values()))
        == [0] + [1] * 12
    )
    assert SearchBulkFiles(f"{tmp_path}/both").read_documents(spark).count() == 12


def test_publishes_events_to_live_topic_as_bytes(spark, saved):
    feed.publish_events(records(spark, record()), KafkaTopic("broker.example:9092"))
    [(options, [message])] = saved
    assert options == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "live-data",
    }
    assert message.key == b"2023-03-01" and json.loads(message.value)["DISTANCE"] == 100


def test_row_counts_do_not_block_when_connector_reports_no_metrics(spark, monkeypatch):
    monkeypatch.setattr(DataFrameWriter, "save", lambda writer, **options: None)
    raw_df = records(spark, record(), record(Distance="x"))
    assert feed.publish_events(
        raw_df, KafkaTopic("broker.example")
    ) == feed.PublishingSummary(sent=1, skipped=1)
    assert (
        SearchCluster("search.example").write_batch(
            flights(spark, flight()), speed_layer.MONTHLY_STATS, 0
        )
        == 1
    )


def test_subscription_starts_at_latest_offsets_and_tolerates_data_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(DataStreamReader, "load", lambda _, **options: options)
    assert KafkaTopic("broker.example:9092").subscribe(spark) == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "live-data",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "50000000",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
