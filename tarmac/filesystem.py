"""Hadoop FileSystem helpers for operations with no DataFrame API, on any file system that Spark supports."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

# Identifies the directories created by this process.
_RUN_ID = uuid.uuid4().hex


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(text.encode())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory. The target path must not already exist."""
    (fs, source), (_, target) = _resolve_path(spark, path), _resolve_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, in alphabetical order."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def first_and_last_matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the first and last matching paths, if any, without fetching the others from the JVM."""
    statuses = _glob(spark, folder, pattern)
    return (
        [statuses[index].getPath().toString() for index in (0, len(statuses) - 1)]
        if statuses
        else []
    )


def require_safe_to_overwrite(
    spark: SparkSession, path: str, also: Sequence[str] = ()
) -> None:
    """Raise if ``path`` contains anything other than Spark output, to prevent data loss from a mistyped path.

    ``also`` lists glob patterns for additional names to treat as Spark output.
    """
    allowed_patterns = ",".join(["part-*", "_*", ".*.crc", ".spark-staging-*", *also])
    if is_file(spark, path) or len(_glob(spark, path, "*")) > len(
        _glob(spark, path, f"{{{allowed_patterns}}}")
    ):
        raise FileExistsError(
            f"{path} holds something other than a table, so it is not replaced"
        )


def make_owned_folder_name(label: str) -> str:
    """Generate a unique directory name that ``retire`` recognises as owned by this process."""
    return f"{label}-{uuid.uuid4().hex[:8]}-{_RUN_ID}"


def mark_as_owned(spark: SparkSession, folder: str) -> None:
    """Write an ownership marker for ``retire`` in a directory that this process created but could not name."""
    touch(spark, f"{folder}/_{_RUN_ID}")


def retire(spark: SparkSession, folder: str, attic: str) -> None:
    """Delete a superseded table directory if this process created it; otherwise archive it under ``attic``."""
    parent, name = folder.split("/")[-2:]
    if name.endswith(_RUN_ID) or exists(spark, f"{folder}/_{_RUN_ID}"):
        fs, hadoop_path = _resolve_path(spark, folder)
        fs.delete(hadoop_path, True)
    else:
        rename(spark, folder, f"{attic}/{_RUN_ID}/{parent}/{name}")


class OwnedFolder:
    """A uniquely named directory that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._fs, self._hadoop_path = _resolve_path(spark, self.path)
        self._fs.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
