"""Session-level helpers for checkpointing, caching, partition sizing, row counts and concurrent jobs."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from functools import cached_property
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarmac.filesystem import OwnedFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# In a sort or hash table, flight rows take about 30x their Parquet size and 4x their shuffle size.
_SMALL_FILE_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}
_SMALL_SHUFFLE_READS_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m"}
_PARTITION_COUNT_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_PLAIN_TEXT_EXTENSIONS = (".csv", ".txt")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one. Only a single-machine session may do without: it then works in the
    application's own folder, which Spark clears when it stops.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = f"file:{SparkFiles.getRootDirectory()}/work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` under the checkpoint root so the data survives executor loss."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def first_row_per_partition(rows: DataFrame) -> DataFrame:
    """Return the first row of each partition without scanning the rest.

    Uses the ``LocalLimit`` node of ``limit(1)``, which the DataFrame API does not expose on its own.
    """
    spark = rows.sparkSession
    jvm_sql = spark._jvm.org.apache.spark.sql
    local_limit = rows.limit(1)._jdf.queryExecution().analyzed().child()
    return DataFrame(
        jvm_sql.classic.Dataset.ofRows(spark._jsparkSession, local_limit), spark
    )


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the checkpoint root that is deleted when the application exits."""
    folder = OwnedFolder(spark, checkpoint_root(spark), label)
    folder.remove_on_exit()
    return folder.path


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_partition_size(*input_dfs: DataFrame) -> AbstractContextManager:
    """Cap partition sizes within a ``with`` block that sorts or groups full rows of ``input_dfs``.

    Spark sizes partitions by bytes on disk, which works for plain text but underestimates compressed files.
    Smaller limits already set on the session are preserved. Parquet row groups are never split.
    """
    spark = input_dfs[0].sparkSession
    limits = _SMALL_SHUFFLE_READS_CONF | (
        _SMALL_FILE_SPLITS_CONF if any(map(_may_be_compressed, input_dfs)) else {}
    )
    return session_settings(
        spark,
        {
            key: min(size, spark.conf.get(key), key=_parse_byte_size)
            for key, size in limits.items()
        },
    )


@contextmanager
def in_tasks_sized_for(*scans: DataFrame) -> Iterator[None]:
    """Apply ``limit_partition_size`` and scale the shuffle partition count with the input to keep tasks small.

    Shuffles get at least one partition per input partition of ``scans``, and AQE coalesces the small ones.
    Pass DataFrames that have not been shuffled, so their partitions can be counted without reading any data.
    """
    spark = scans[0].sparkSession
    with limit_partition_size(*scans):
        # A DataFrame caches its physical plan, so use select() to replan with the new settings.
        num_partitions = sum(df.select().rdd.getNumPartitions() for df in scans)
        keys_to_increase = [
            key
            for key in _PARTITION_COUNT_CONF_KEYS
            if (count := spark.conf.get(key)) and int(count) < num_partitions
        ]
        with session_settings(
            spark, dict.fromkeys(keys_to_increase, str(num_partitions))
        ):
            yield


def _may_be_compressed(rows: DataFrame) -> bool:
    return rows.isStreaming or not all(
        path.lower().endswith(_PLAIN_TEXT_EXTENSIONS) for path in rows.inputFiles()
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


class RowCounter:
    """Counts total rows, and rows matching an optional condition, during a write.

    Write from the ``rows`` attribute and read the counts after the write finishes. This avoids a second
    pass just for logging. A retried stage may double-count, so results must not depend on these counts.

    Only Spark's built-in writers report observed metrics. With the Kafka or Elasticsearch connector,
    waiting for them may block forever, so pass ``observe=False`` to count in a separate pass.
    """

    def __init__(
        self, rows: DataFrame, condition: Column | None = None, observe: bool = True
    ):
        self._unobserved = rows
        self._aggregates = [F.count("*").alias("total")]
        if condition is not None:
            self._aggregates.append(F.count_if(condition).alias("matching"))
        self._observation = Observation() if observe else None
        self.rows = (
            rows.observe(self._observation, *self._aggregates) if observe else rows
        )

    @property
    def total(self) -> int:
        return self._counts["total"]

    @property
    def matching(self) -> int:
        return self._counts["matching"]

    @cached_property
    def _counts(self) -> dict[str, int]:
        # AQE prunes empty stages along with their observed metrics, so fall back to a separate aggregation.
        with suppress(Py4JJavaError):
            if self._observation and (metrics := self._observation.get):
                return metrics
        return self._unobserved.agg(*self._aggregates).first().asDict()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a thread pool so that small jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_summary_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small summary DataFrame as a local relation, which can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
