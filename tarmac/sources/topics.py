"""Message topics backed by Kafka or by a Parquet directory with the same schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import filesystem
from tarmac.schema import MESSAGE_SCHEMA
from tarmac.sources.parquet_table import ParquetTable

LIVE_TOPIC = "live-data"

# Default rate limits per micro-batch. Any remaining backlog is processed in later batches.
MESSAGES_PER_BATCH = 50_000_000
FILES_PER_BATCH = 500

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Protocol):
    """Interface for delivering live events from the producer job to streaming queries."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a DataFrame with binary ``key`` and ``value`` columns, in parallel across tasks."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with the seven Kafka source columns."""

    def is_empty(self, spark: SparkSession) -> bool:
        """Return whether the topic has no messages."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. The connector JAR must be on the classpath.

    A new subscription starts at ``starting_offsets``; a restarted one resumes from its checkpoint. Messages
    that expire before being consumed do not fail the query; use ``find_offset_gaps`` to detect the data loss.
    """

    servers: str
    name: str = LIVE_TOPIC
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.select("key", "value").write.save(
            format="kafka", mode="append", **options
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH),
            # Events for the same date share a key and thus a Kafka partition. Split it across tasks to avoid skew.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }
        return spark.readStream.load(format="kafka", **options)

    def is_empty(self, spark: SparkSession) -> bool:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **self.options,
        }
        return spark.read.load(format="kafka", **options).isEmpty()


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    if filesystem.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        parent, separator, filename = path.rpartition("/")
        path = f"{filesystem.escape_glob(parent)}{separator}{{{filesystem.escape_glob(filename)}}}"
    if "maxBytesPerTrigger" not in options:
        options.setdefault("maxFilesPerTrigger", str(FILES_PER_BATCH))
    return spark.readStream.load(path, format="parquet", schema=schema, **options)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for replays and for running without a broker.

    A new subscription starts from the earliest file. ``options`` are passed to the file source, for example
    ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``.
    """

    path: str
    name: str = LIVE_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """Append messages with one new topic partition per task, so offsets are contiguous and unique without a shuffle."""
        spark = messages.sparkSession
        max_partition = (
            self.read(spark).agg(F.max("partition")).first()[0]
            if filesystem.exists(spark, self.path)
            else None
        )
        records = messages.select(
            "key",
            "value",
            F.lit(self.name).alias("topic"),
            (
                F.spark_partition_id()
                + (0 if max_partition is None else max_partition + 1)
            ).alias("partition"),
            F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        ParquetTable(spark, self.path).append(records)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(
            spark,
            self.path,
            MESSAGE_SCHEMA,
            **{"ignoreMissingFiles": "true", **self.options},
        )

    def is_empty(self, spark: SparkSession) -> bool:
        return not filesystem.exists(spark, self.path) or self.read(spark).isEmpty()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published records as a batch DataFrame."""
        return spark.read.load(self.path, format="parquet", schema=MESSAGE_SCHEMA)
