"""Plain Parquet tables, with writes that are safe to retry after an interruption."""

import secrets
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac import filesystem
from tarmac.operators.joins import can_broadcast, null_safe_join
from tarmac.runtime import cached, limit_partition_size, in_tasks_sized_for
from tarmac.schema import FLIGHT_SCHEMA

_READY = "_READY"
_APPLIED = "_APPLIED"
_WHOLE_TABLE = "_WHOLE_TABLE"


@dataclass(frozen=True)
class ParquetTable:
    """A table stored as a directory of plain Parquet files. Concurrent writers are not supported.

    ``partition_by`` is intended for non-null calendar columns, which keep the partition count low. Files
    are sorted by ``sort_by``, so filters on those columns can skip most of them.

    New data is written to a staging directory and then moved into place. A failed write leaves the table
    unchanged, and the next write completes any interrupted commit. Replaced data is retained in
    ``<path>.staging/<change>/replaced`` until it is explicitly expired.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    schema: StructType | None = None
    sort_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        return self._load(self.path, self.schema)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that match the partition values in ``df``, without listing other partitions' files."""
        if not self.partition_by:
            return self.read()
        partition_values = df.select(*self.partition_by).distinct().collect()
        if partition_paths := self.partition_folders():
            names = (
                "/".join(f"{column}={row[column]}" for column in self.partition_by)
                for row in partition_values
            )
            return self._load(
                [partition_paths[name] for name in names if name in partition_paths],
                self.schema,
                basePath=self.path,
            )
        # The data is stored unpartitioned. Per-column filters are pushed down so Parquet can skip row groups.
        existing_df = self.read()
        for column in self.partition_by:
            existing_df = existing_df.filter(
                F.col(column).isin(sorted({row[column] for row in partition_values}))
            )
        return existing_df.filter(
            F.concat_ws("/", *self.partition_by).isin(
                ["/".join(map(str, row)) for row in partition_values]
            )
        )

    def partition_folders(self) -> dict[str, str]:
        """Map each existing partition name, such as ``YEAR=2023/MONTH=7``, to its path."""
        return self._parts(self.path) if self.partition_by else {}

    def replace(
        self, df: DataFrame, rebalance: bool = True, allow_empty: bool = True
    ) -> bool:
        """Replace the entire table with ``df`` and return whether the change was committed.

        With ``rebalance=False``, ``df`` is written with its current partitioning, which avoids a shuffle.
        """
        self._prepare_replacement()
        filesystem.make_folder(self.spark, self.path)
        staging_dir = self._stage(self._clustered(df) if rebalance else df)
        if (
            not allow_empty
            and self._load(
                filesystem.escape_glob(f"{staging_dir.path}/rows"), df.schema
            ).isEmpty()
        ):
            staging_dir.remove()
            return False
        self._commit(staging_dir, _WHOLE_TABLE, _READY)
        return True

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table in place without retaining the previous version. Use for results that can be recomputed."""
        self._prepare_replacement()
        self._save(
            self._clustered(df), self.path, "overwrite", partitionOverwriteMode="static"
        )

    def write_once(self, df: DataFrame) -> DataFrame:
        """Write ``df`` unless a previous call already succeeded, and return the stored data."""
        marker = f"{self.path}/{_READY}"
        if not filesystem.exists(self.spark, marker):
            self.overwrite(df)
            filesystem.touch(self.spark, marker)
        return self._load(self.path, df.schema)

    def prepare_change(self) -> None:
        """Validate the partition layout, create the table if needed and complete any interrupted commit."""
        if self.partition_by and (
            filesystem.is_file(self.spark, self.path)
            or filesystem.first_and_last_matches(self.spark, self.path, "*.parquet")
        ):
            raise ValueError(
                f"{self.path} is not partitioned by {', '.join(self.partition_by)}; replace it first"
            )
        filesystem.make_folder(self.spark, self.path)
        self._finish_stopped_changes()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table.

        Each append uses its own attempt ID. Otherwise it would also commit the completed
        tasks of an earlier, interrupted append and duplicate their rows.
        """
        self.prepare_change()
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))
        }
        self._save(self._clustered(df), self.path, "append", **attempt_options)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, without a shuffle."""
        self.prepare_change()
        self._commit(self._stage(df), _READY)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys. Key comparison is null-safe.

        The keys must determine the partition. Only affected partitions are read, and each is rewritten once.
        """
        self.prepare_change()
        with cached(
            df.select(*dict.fromkeys([*keys, *self.partition_by])).distinct()
        ) as changed_keys_df:
            existing_df = self.read_partitions_of(changed_keys_df)
            if can_broadcast(changed_keys_df):
                # Broadcast the changed keys so existing rows are rewritten without a shuffle.
                unchanged_df = null_safe_join(
                    existing_df, F.broadcast(changed_keys_df), keys, "left_anti"
                )
                merged_df = unchanged_df.unionByName(self._clustered(df))
            else:
                merged_df = self._clustered(
                    null_safe_join(
                        existing_df, changed_keys_df, keys, "left_anti"
                    ).unionByName(df)
                )
            with in_tasks_sized_for(existing_df):
                staging_dir = self._stage(merged_df)
        self._commit(
            staging_dir, *([] if self.partition_by else [_WHOLE_TABLE]), _READY
        )

    @property
    def _staging(self) -> str:
        return f"{self.path.rstrip('/')}.staging"

    def _load(
        self, path: str | list[str], schema: StructType | None, **options: str
    ) -> DataFrame:
        df = self.spark.read.load(path, format="parquet", schema=schema, **options)
        # Restore the schema's column order, since Spark moves partition columns to the end.
        return df.selectExpr(*schema.names) if schema and self.partition_by else df

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to reduce the file count. AQE splits large partitions across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _save(self, df: DataFrame, path: str, mode: str, **options: str) -> None:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        # Limit partition size because each task of a partitioned or sorted write sorts all of its rows.
        with (
            limit_partition_size(df)
            if self.partition_by or self.sort_by
            else nullcontext()
        ):
            df.write.save(path, "parquet", mode, list(self.partition_by), **options)

    def _parts(self, root: str) -> dict[str, str]:
        """Map relative to full paths for the units a commit moves: partition directories, or files if unpartitioned."""
        patterns = [f"{column}=*" for column in self.partition_by] or ["part-*"]
        paths = filesystem.matches(self.spark, root, "/".join(patterns))
        return {"/".join(path.split("/")[-len(patterns) :]): path for path in paths}

    def _prepare_replacement(self) -> None:
        filesystem.require_safe_to_overwrite(
            self.spark, self.path, [f"{name}=*" for name in self.partition_by]
        )
        self._finish_stopped_changes()

    def _stage(self, df: DataFrame) -> filesystem.OwnedFolder:
        staging_dir = filesystem.OwnedFolder(self.spark, self._staging, "change")
        try:
            self._save(df, f"{staging_dir.path}/rows", "error")
        except BaseException:
            staging_dir.remove()
            raise
        return staging_dir

    def _commit(self, staging_dir: filesystem.OwnedFolder, *markers: str) -> None:
        for marker in markers:
            filesystem.touch(self.spark, f"{staging_dir.path}/{marker}")
        self._apply(staging_dir.path)
        if not filesystem.exists(self.spark, f"{staging_dir.path}/replaced"):
            staging_dir.remove()

    def _apply(self, staging_path: str) -> None:
        """Move staged data into the table. Safe to retry after an interruption at any point."""

        def move_to_backup(name: str) -> None:
            if filesystem.exists(self.spark, f"{self.path}/{name}"):
                filesystem.rename(
                    self.spark, f"{self.path}/{name}", f"{staging_path}/replaced/{name}"
                )

        if filesystem.exists(self.spark, f"{staging_path}/{_WHOLE_TABLE}"):
            for path in filesystem.matches(self.spark, self.path, "*"):
                move_to_backup(path.rpartition("/")[2])
            filesystem.rename(
                self.spark,
                f"{staging_path}/{_WHOLE_TABLE}",
                f"{staging_path}/{_WHOLE_TABLE}{_APPLIED}",
            )
        for name, path in self._parts(f"{staging_path}/rows").items():
            move_to_backup(name)
            filesystem.rename(self.spark, path, f"{self.path}/{name}")
        filesystem.rename(
            self.spark, f"{staging_path}/{_READY}", f"{staging_path}/{_APPLIED}"
        )

    def _finish_stopped_changes(self) -> None:
        for marker in filesystem.matches(self.spark, self._staging, f"*/{_READY}"):
            self._apply(marker.removesuffix(f"/{_READY}"))


def flight_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the cleaned flights table, partitioned by month. An unpartitioned copy can also be read."""
    return ParquetTable(
        spark,
        path,
        ("YEAR", "MONTH"),
        StructType.fromDDL(FLIGHT_SCHEMA),
        sort_by=("FL_DATE",),
    )
