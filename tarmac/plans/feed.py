"""Jobs that publish events to the live topic and verify that it can be consumed."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.runtime import RowCounter
from tarmac.schema import MESSAGE_ID_COLUMNS
from tarmac.sources.destinations import StreamSink
from tarmac.sources.live_tables import SENT_DATE, LiveTable, sent_date
from tarmac.sources.topics import FolderTopic, Topic
from tarmac.streaming.events import prepare_events, to_messages
from tarmac.streaming.runner import StreamGroup, StreamSettings

logger = logging.getLogger(__name__)

TOPIC_COPY = LiveTable(
    "flight_streaming_topic_copy", MESSAGE_ID_COLUMNS, "append", trigger_seconds=0
)


@dataclass(frozen=True)
class PublishingSummary:
    """Counts of events sent and of records skipped because of an unparseable number."""

    sent: int
    skipped: int


def publish_events(
    raw: DataFrame, topic: Topic, fill_missing: bool = True
) -> PublishingSummary:
    """Publish one keyed JSON event per raw record, skipping records with an unparseable number."""
    event_counter = RowCounter(
        prepare_events(raw, fill_missing),
        F.col("sendable"),
        observe=isinstance(topic, FolderTopic),
    )
    topic.publish(to_messages(event_counter.rows))
    summary = PublishingSummary(
        sent=event_counter.matching,
        skipped=event_counter.total - event_counter.matching,
    )
    logger.info(
        "Sent %d events and skipped %d records with an unreadable number",
        summary.sent,
        summary.skipped,
    )
    return summary


def copy_topic(
    spark: SparkSession, topic: Topic, sink: StreamSink, settings: StreamSettings
) -> None:
    """Copy every record from a topic to a sink, byte for byte."""
    with StreamGroup(settings) as streams:
        streams.publish(
            topic.subscribe(spark).withColumn(SENT_DATE, sent_date()), TOPIC_COPY, sink
        )
