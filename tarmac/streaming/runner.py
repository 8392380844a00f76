"""Start checkpointed streaming queries and await their termination as a group."""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.runtime import session_settings
from tarmac.sources.destinations import StreamSink
from tarmac.sources.live_tables import LiveTable

logger = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config at startup, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    ``checkpoints`` is a directory on shared storage; restarting with the same directory resumes the job.
    With ``catch_up``, the job exits after processing the data available at startup.
    ``trigger_seconds`` overrides the trigger interval of every output.

    Queries whose state is bounded by carriers and dates use ``small_state_partitions`` to avoid writing many
    small state files in every batch; None uses the session's shuffle partition count. A query's partition
    count is fixed on its first run.
    """

    checkpoints: str
    catch_up: bool = False
    trigger_seconds: int | None = None
    small_state_partitions: int | None = 4


class StreamGroup:
    """Context manager for a group of concurrent streaming queries.

    Exiting the ``with`` block waits for all queries to terminate. If one fails or the wait is interrupted,
    the remaining queries are stopped and the exception propagates.
    """

    def __init__(self, settings: StreamSettings):
        self.settings = settings
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamGroup":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            active_queries = self._queries if exc_value is None else []
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in self._queries:
                query.stop()

    def publish(
        self,
        df: DataFrame,
        table: LiveTable,
        sink: StreamSink,
        finish: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> None:
        """Stream ``df`` to ``table`` in ``sink``, applying ``finish`` to each micro-batch before writing it."""
        self.start(
            df,
            table,
            lambda batch_df, batch_id: sink.write_batch(
                finish(batch_df), table, batch_id
            ),
        )

    def start(
        self,
        df: DataFrame,
        table: LiveTable,
        write_batch: Callable[[DataFrame, int], int],
    ) -> None:
        """Pass each micro-batch to ``write_batch``, which must be idempotent and return the number of rows written."""

        def write_and_log(batch_df: DataFrame, batch_id: int) -> None:
            logger.info(
                "%s: wrote %d rows in batch %d",
                table.name,
                write_batch(batch_df, batch_id),
                batch_id,
            )

        interval = f"{self.settings.trigger_seconds or table.trigger_seconds} seconds"
        trigger = (
            {"availableNow": True}
            if self.settings.catch_up
            else {"processingTime": interval}
        )
        writer = df.writeStream.foreachBatch(write_and_log).trigger(**trigger)
        with _QUERY_START_LOCK, session_settings(
            df.sparkSession, _state_settings(df.sparkSession, table, self.settings)
        ):
            checkpoint = f"{self.settings.checkpoints}/{table.name}"
            self._queries.append(
                writer.start(outputMode=table.mode, checkpointLocation=checkpoint)
            )


def _state_settings(
    spark: SparkSession, table: LiveTable, settings: StreamSettings
) -> dict[str, str]:
    """Return the state store config that a query captures on its first run and persists in its checkpoint.

    Unbounded state uses RocksDB, unless the session config overrides it, and is distributed across all
    shuffle partitions.
    """
    if table.growing_state:
        return {
            key: spark.conf.get(key, None) or value
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        }
    if table.mode == "append" or not settings.small_state_partitions:
        return {}
    return {_SHUFFLE_PARTITIONS_KEY: str(settings.small_state_partitions)}
