"""Tables maintained by streaming queries, and their Parquet storage layout."""

from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac import filesystem
from tarmac.runtime import RowCounter, session_settings

SENT_DATE = "SENT_DATE"
TARGET_FILE_BYTES = 256 << 20

_COMMITTED = "_COMMITTED"
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class LiveTable:
    """Describes the output table of a streaming query.

    ``mode`` is Spark's output mode: each micro-batch appends rows, upserts rows by ``keys``, or replaces
    the entire table. ``growing_state`` marks aggregations whose number of keys grows without bound.
    """

    name: str
    keys: tuple[str, ...]
    mode: Literal["append", "update", "complete"]
    trigger_seconds: int
    growing_state: bool = False


def sent_date() -> Column:
    """Return the UTC date of the message timestamp, used to partition append-only tables."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds("timestamp") / _SECONDS_PER_DAY).cast("int")
    )


def claim_for_current_stream(spark: SparkSession, folder: str) -> None:
    """Tie a folder to the stream that first writes to it. One with another checkpoint would reuse its batch numbers."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id and not filesystem.exists(spark, f"{folder}/_stream/{query_id}"):
        if filesystem.first_and_last_matches(spark, folder, "_stream/*"):
            raise RuntimeError(f"{folder} was written under another checkpoint")
        filesystem.touch(spark, f"{folder}/_stream/{query_id}")


@dataclass(frozen=True)
class BatchCommitLog:
    """Tracks one folder per batch ID. A batch is visible only after its commit marker is written."""

    spark: SparkSession
    path: str

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:010d}"

    def commit(self, batch_id: int) -> None:
        filesystem.touch(self.spark, f"{self.folder(batch_id)}/{_COMMITTED}")

    def is_committed(self, batch_id: int) -> bool:
        return filesystem.exists(self.spark, f"{self.folder(batch_id)}/{_COMMITTED}")

    def committed(self) -> range:
        """Return the IDs of the committed batches that have not expired."""
        markers = filesystem.first_and_last_matches(
            self.spark, self.path, f"batch=*/{_COMMITTED}"
        )
        first_id, last_id = [
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        ] or (0, -1)
        return range(first_id, last_id + 1)

    def last(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        return self.committed().stop - 1

    def since_last(self, file_name: str) -> range:
        """Return committed batch IDs starting at the last batch containing ``file_name``, or all if none does."""
        batch_ids = self.committed()
        matching_ids = (
            n
            for n in reversed(batch_ids)
            if filesystem.exists(self.spark, f"{self.folder(n)}/{file_name}")
        )
        return range(next(matching_ids, batch_ids.start), batch_ids.stop)

    def load(self, batch_ids: range, schema: StructType | None) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        if not batch_ids:
            if schema is None:
                raise FileNotFoundError(f"no batch has been written to {self.path}")
            return self.spark.createDataFrame([], schema).withColumn("batch", F.lit(0))
        folders = [
            filesystem.escape_glob(self.folder(batch_id)) for batch_id in batch_ids
        ]
        return self.spark.read.load(
            folders, format="parquet", schema=schema, basePath=self.path
        )


@dataclass(frozen=True)
class UpsertTable:
    """A live table in update or complete mode, with one folder per micro-batch that is overwritten on replay.

    Updates write only the changed rows, and readers take the latest row per key (merge-on-read). Every
    ``snapshot_every`` batches a full snapshot is written instead, which bounds the number of batches
    to merge and allows all earlier folders to expire.
    """

    log: BatchCommitLog
    table: LiveTable
    snapshot_every: int = 100

    def write(self, df: DataFrame, batch_id: int) -> int:
        """Write a micro-batch and return its row count."""
        if self.log.is_committed(batch_id + 1):
            raise RuntimeError(
                f"{self.log.path} is ahead of its stream; it was written under another checkpoint"
            )
        counter = RowCounter(df)
        df = counter.rows
        if (
            self.table.mode == "update"
            and batch_id > 0
            and batch_id % self.snapshot_every == 0
        ):
            existing_df = self.log.load(self._since_snapshot(batch_id - 1), df.schema)
            df = self._newest(
                df.withColumn("batch", F.lit(batch_id)).unionByName(existing_df)
            )
        df.write.parquet(self.log.folder(batch_id), mode="overwrite")
        self.log.commit(batch_id)
        return counter.total

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table as of its last committed batch. With ``schema``, a table with no batches reads as empty."""
        batch_ids = self._since_snapshot(self.log.last())
        versions_df = self.log.load(batch_ids, schema)
        return (
            self._newest(versions_df)
            if len(batch_ids) > 1
            else versions_df.drop("batch")
        )

    def _since_snapshot(self, last_id: int) -> range:
        snapshot_id = (
            last_id
            if self.table.mode == "complete"
            else last_id - last_id % self.snapshot_every
        )
        return range(max(snapshot_id, 0), last_id + 1)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.table.keys).orderBy(F.desc("batch"))
        )
        return (
            versions_df.withColumn("age", row_number)
            .filter(F.col("age") == 1)
            .drop("age", "batch")
        )


@dataclass(frozen=True)
class AppendOnlyTable:
    """A live table in append mode: one folder per micro-batch, later compacted into ``days/SENT_DATE=<day>``.

    Compaction writes a new ``version`` of each affected date partition. A single marker then atomically
    commits them all and supersedes the batches up to its batch ID, so an interruption never loses or
    duplicates rows. The stream can keep writing during compaction, but only one compaction may run at a time.
    """

    log: BatchCommitLog

    def write(self, df: DataFrame, batch_id: int) -> int:
        """Append a micro-batch unless it is already committed, and return the number of rows added."""
        if self.log.is_committed(batch_id) or batch_id <= _latest_batch_id(
            self._versions()
        ):
            return 0
        counter = RowCounter(df)
        counter.rows.write.parquet(self.log.folder(batch_id), mode="overwrite")
        filesystem.mark_as_owned(self.log.spark, self.log.folder(batch_id))
        self.log.commit(batch_id)
        return counter.total

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all committed rows. Filtering on SENT_DATE prunes the compacted partitions."""
        uncompacted_ids, versions = self._state()
        if not (day_folders := self._day_folders(versions)):
            return self.log.load(uncompacted_ids, schema).drop("batch")
        compacted_df = self._load_days(list(day_folders.values()))
        return (
            compacted_df.unionByName(
                self.log.load(uncompacted_ids, compacted_df.schema).drop("batch")
            )
            if uncompacted_ids
            else compacted_df
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Merge uncompacted batches into their date partitions and return the number of partitions written.

        Runs only if those batches contain rows for a closed day, meaning one before the table's latest date.
        Partitions without new rows are not rewritten.
        """
        spark, (uncompacted_ids, versions) = self.log.spark, self._state()
        affected_days, day_folders = set(), self._day_folders(versions)
        if uncompacted_ids:
            df = self.log.load(uncompacted_ids, None).drop("batch")
            affected_days = {
                day for (day,) in df.select(SENT_DATE).distinct().collect()
            }
        latest_day = max(filter(None, [*affected_days, *day_folders]), default=None)
        if affected_days <= {latest_day}:
            self._retire_replaced()
            return 0

        if existing_folders := [
            day_folders[day] for day in affected_days if day in day_folders
        ]:
            df = df.unionByName(
                self._load_days(existing_folders), allowMissingColumns=True
            )
        version = filesystem.make_owned_folder_name(f"{uncompacted_ids[-1]:010d}")
        with session_settings(
            spark,
            {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes)},
        ):
            merged_df = df.withColumn("version", F.lit(version)).hint(
                "rebalance", SENT_DATE
            )
            merged_df.write.parquet(
                self._days, mode="append", partitionBy=[SENT_DATE, "version"]
            )
        filesystem.touch(spark, f"{self._days}/_versions/{version}")
        self._retire_replaced()
        return len(affected_days)

    @property
    def _days(self) -> str:
        return f"{self.log.path}/days"

    def _state(self) -> tuple[range, set[str]]:
        """Return the uncompacted batch IDs and the committed versions.

        Batches are listed before versions so the result is consistent even during a concurrent compaction.
        """
        batch_ids = self.log.committed()
        versions = self._versions()
        return (
            range(max(batch_ids.start, _latest_batch_id(versions) + 1), batch_ids.stop),
            versions,
        )

    def _versions(self) -> set[str]:
        return {
            marker.rpartition("/")[2]
            for marker in filesystem.matches(self.log.spark, self._days, "_versions/*")
        }

    def _day_folders(self, versions: set[str]) -> dict[date | None, str]:
        """Map each partition date to the folder of its latest committed version."""
        folders = {}
        for folder in filesystem.matches(
            self.log.spark, self._days, f"{SENT_DATE}=*/version=*"
        ):
            day, version = (name.partition("=")[2] for name in folder.split("/")[-2:])
            if version in versions:
                folders[date.fromisoformat(day) if day[0].isdigit() else None] = folder
        return folders

    def _load_days(self, folders: list[str]) -> DataFrame:
        patterns = [filesystem.escape_glob(folder) for folder in folders]
        return self.log.spark.read.load(
            patterns, format="parquet", basePath=self._days
        ).drop("version")

    def _retire_replaced(self) -> None:
        """Remove superseded folders from the table, along with any left by an interrupted compaction."""
        spark, versions = self.log.spark, self._versions()
        active_folders = set(self._day_folders(versions).values())
        last_compacted_id = _latest_batch_id(versions)
        version_folders = filesystem.matches(
            spark, self._days, f"{SENT_DATE}=*/version=*"
        )
        batch_folders = filesystem.matches(spark, self.log.path, "batch=*")
        compacted_batches = [
            folder
            for folder in batch_folders
            if int(folder.rpartition("=")[2]) <= last_compacted_id
        ]
        for folder in [
            *compacted_batches,
            *(folder for folder in version_folders if folder not in active_folders),
        ]:
            filesystem.retire(spark, folder, f"{self.log.path}.replaced")


def _latest_batch_id(versions: set[str]) -> int:
    return max((int(version.partition("-")[0]) for version in versions), default=-1)
