"""Sinks that publish named tables to Parquet folders or Elasticsearch indices."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac import filesystem
from tarmac.runtime import RowCounter, cached
from tarmac.sources.live_tables import (
    SENT_DATE,
    AppendOnlyTable,
    BatchCommitLog,
    LiveTable,
    UpsertTable,
    claim_for_current_stream,
)
from tarmac.sources.parquet_table import ParquetTable

_RESET_FILE = "0-reset.http"


class Publisher(Protocol):
    """A sink that supports full table overwrites."""

    def replace(self, df: DataFrame, name: str, keys: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``. ``keys``, if given, uniquely identify a row."""


class Destination(Publisher, Protocol):
    """A sink that supports full overwrites and upserts. Both are idempotent."""

    def upsert(self, df: DataFrame, name: str, keys: Sequence[str]) -> None:
        """Update or insert rows by ``keys``, leaving other rows unchanged."""


class StreamSink(Protocol):
    """A sink for the output of streaming queries."""

    def write_batch(self, df: DataFrame, table: LiveTable, batch_id: int) -> int:
        """Write one micro-batch and return its row count. The last batch may be replayed after a restart."""


@dataclass(frozen=True)
class ConsoleSink:
    """Prints the first rows of each micro-batch to preview a stream."""

    rows_shown: int = 20

    def write_batch(self, df: DataFrame, table: LiveTable, batch_id: int) -> int:
        # A stateful query commits its state only if the whole batch is consumed.
        with cached(df):
            row_count = df.count()
            print(f"{table.name}, batch {batch_id}: {row_count} rows")
            df.drop(SENT_DATE).show(self.rows_shown)
            return row_count


@dataclass(frozen=True)
class ParquetFolder:
    """Stores each table in ``<root>/<name>``. Append-mode tables are compacted every ``compact_every`` batches."""

    root: str
    compact_every: int | None = 120

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def replace(self, df: DataFrame, name: str, keys: Sequence[str] = ()) -> None:
        ParquetTable(df.sparkSession, self.path(name)).overwrite(df)

    def upsert(self, df: DataFrame, name: str, keys: Sequence[str]) -> None:
        ParquetTable(df.sparkSession, self.path(name), schema=df.schema).upsert(
            df, keys
        )

    def write_batch(self, df: DataFrame, table: LiveTable, batch_id: int) -> int:
        commit_log = BatchCommitLog(df.sparkSession, self.path(table.name))
        claim_for_current_stream(commit_log.spark, commit_log.path)
        if table.mode != "append":
            return UpsertTable(commit_log, table).write(df, batch_id)
        appended_count = AppendOnlyTable(commit_log).write(df, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            AppendOnlyTable(commit_log).compact()
        return appended_count

    def read(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ) -> DataFrame:
        return ParquetTable(spark, self.path(name), schema=schema).read()

    def read_live(
        self,
        spark: SparkSession,
        table: LiveTable,
        schema: StructType | None = None,
        sent_on: date | None = None,
    ) -> DataFrame:
        """Read a live table as of its last committed batch. In append mode, ``sent_on`` selects one UTC date."""
        commit_log = BatchCommitLog(spark, self.path(table.name))
        if table.mode != "append":
            return UpsertTable(commit_log, table).read(schema)
        df = AppendOnlyTable(commit_log).read(schema)
        return (df.filter(F.col(SENT_DATE) == sent_on) if sent_on else df).drop(
            SENT_DATE
        )


def document_id(keys: Sequence[str]) -> Column:
    """Build a document ID: a single key cast to string, or JSON for a composite, null or empty key."""
    keys_json = F.to_json(
        F.struct(*keys), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    if len(keys) > 1:
        return keys_json
    return F.coalesce(F.nullif(F.col(keys[0]).cast("string"), F.lit("")), keys_json)


@dataclass(frozen=True)
class SearchCluster:
    """Stores each table in an Elasticsearch index. The connector JAR must be on the classpath.

    ``options`` holds additional connector settings, such as credentials or ``es.nodes.wan.only``.
    """

    nodes: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def replace(self, df: DataFrame, name: str, keys: Sequence[str] = ()) -> None:
        self._index(df, name, keys, "overwrite")

    def upsert(self, df: DataFrame, name: str, keys: Sequence[str]) -> None:
        self._index(df, name, keys, "append")

    def write_batch(self, df: DataFrame, table: LiveTable, batch_id: int) -> int:
        with cached(df):
            mode = "overwrite" if table.mode == "complete" else "append"
            self._index(df.drop(SENT_DATE), table.name, table.keys, mode)
            return df.count()

    def read_live(
        self, spark: SparkSession, table: LiveTable, schema: StructType
    ) -> DataFrame:
        options = {"es.nodes": self.nodes, "es.resource": table.name, **self.options}
        return spark.read.load(
            format="org.elasticsearch.spark.sql", schema=schema, **options
        )

    def _index(self, df: DataFrame, name: str, keys: Sequence[str], mode: str) -> None:
        options = {
            "es.nodes": self.nodes,
            "es.resource": name,
            "es.spark.dataframe.write.null": "true",
        }
        if keys:
            df = df.withColumn("document_id", document_id(keys))
            options |= {
                "es.mapping.id": "document_id",
                "es.mapping.exclude": "document_id",
            }
        df.write.save(
            format="org.elasticsearch.spark.sql",
            mode=mode,
            **{**options, **self.options},
        )


@dataclass(frozen=True)
class SearchBulkFiles:
    """Writes table changes as Elasticsearch bulk request files under ``<root>/<name>/batch=<id>``.

    Use this when Spark has no connector for the cluster or no network access to it. Apply the batches that
    have a ``_COMMITTED`` marker, and the files within each, in name order. A batch that overwrites the
    index starts with ``0-reset.http``, which lists one request per line with no body; each ``part-`` file is a
    request body for ``POST /_bulk``. It is safe to apply a batch twice in a row.
    """

    root: str
    documents_per_file: int = 10_000

    def replace(self, df: DataFrame, name: str, keys: Sequence[str] = ()) -> None:
        self._write(
            df, name, keys, self._log(df.sparkSession, name).last() + 1, reset=True
        )

    def upsert(self, df: DataFrame, name: str, keys: Sequence[str]) -> None:
        self._write(
            df, name, keys, self._log(df.sparkSession, name).last() + 1, reset=False
        )

    def write_batch(self, df: DataFrame, table: LiveTable, batch_id: int) -> int:
        claim_for_current_stream(
            df.sparkSession, self._log(df.sparkSession, table.name).path
        )
        counter = RowCounter(df.drop(SENT_DATE))
        self._write(
            counter.rows,
            table.name,
            table.keys,
            batch_id,
            reset=table.mode == "complete",
        )
        return counter.total

    def read_documents(self, spark: SparkSession, name: str = "*") -> DataFrame:
        """Return the documents the indices would contain after applying all committed requests.

        The columns are INDEX_NAME, DOCUMENT_ID (null if generated by Elasticsearch) and DOCUMENT.
        """
        folders = []
        for commit_log in (
            BatchCommitLog(spark, path)
            for path in filesystem.matches(spark, self.root, name)
        ):
            folders += map(commit_log.folder, commit_log.since_last(_RESET_FILE))
        bulk_files_df = spark.read.text(
            list(map(filesystem.escape_glob, folders)),
            wholetext=True,
            pathGlobFilter="part-*",
        )
        action, document = (
            F.substring_index("lines", "\n", count) for count in (1, -1)
        )
        line_pairs = F.regexp_extract_all("value", F.lit(r"([^\n]+\n[^\n]+)\n"))
        index_name, doc_id = (
            F.get_json_object(action, f"$.index.{field}") for field in ("_index", "_id")
        )
        request_order = F.struct("file", "number")
        return (
            bulk_files_df.select(
                F.col("_metadata.file_path").alias("file"),
                F.posexplode(line_pairs).alias("number", "lines"),
            )
            .withColumns({"INDEX_NAME": index_name, "DOCUMENT_ID": doc_id})
            .groupBy(
                "INDEX_NAME",
                "DOCUMENT_ID",
                F.when(F.col("DOCUMENT_ID").isNull(), request_order),
            )
            .agg(F.max_by(document, request_order).alias("DOCUMENT"))
            .select("INDEX_NAME", "DOCUMENT_ID", "DOCUMENT")
        )

    def read_live(
        self, spark: SparkSession, table: LiveTable, schema: StructType
    ) -> DataFrame:
        return self.read_documents(spark, table.name).select(
            F.inline(F.array(F.from_json("DOCUMENT", schema)))
        )

    def _log(self, spark: SparkSession, name: str) -> BatchCommitLog:
        return BatchCommitLog(spark, f"{self.root.rstrip('/')}/{name}")

    def _write(
        self, df: DataFrame, name: str, keys: Sequence[str], batch_id: int, reset: bool
    ) -> None:
        commit_log = self._log(df.sparkSession, name)
        action_metadata = [
            F.lit(name).alias("_index"),
            *([document_id(keys).alias("_id")] if keys else []),
        ]
        action = F.to_json(F.struct(F.struct(*action_metadata).alias("index")))
        requests_df = df.select(
            F.concat_ws(
                "\n", action, F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
            )
        )
        requests_df.write.save(
            commit_log.folder(batch_id),
            "text",
            "overwrite",
            maxRecordsPerFile=self.documents_per_file,
        )
        if reset:
            reset_requests = f"DELETE /{name}?ignore_unavailable=true\nPUT /{name}\n"
            filesystem.write_text(
                commit_log.spark,
                f"{commit_log.folder(batch_id)}/{_RESET_FILE}",
                reset_requests,
            )
        commit_log.commit(batch_id)
