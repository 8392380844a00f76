"""Read ZIP archives, which Spark does not support natively.

Members are decompressed one block at a time, so memory use does not depend on their size. This module is
pickled by value and imports nothing else from the package, so executors do not need the package installed.
"""

import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_SIZE = 1 << 20

CSV_BLOCK_SCHEMA = (
    "path string, archive long, header string, lines string, fault string"
)
_CSV_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "archive": pa.int64(),
        "header": pa.string(),
        "lines": pa.string(),
        "fault": pa.string(),
    }
)
_CSV_MEMBERS_ARROW_TYPE = pa.list_(
    pa.struct({"size": pa.int64(), "header": pa.string()})
)


class _CorruptArchiveError(Exception):
    pass


def _iter_csv_blocks(
    content: bytes | None,
) -> Iterator[tuple[zipfile.ZipInfo, str, str]]:
    """Yield ``(member, header, lines)`` for each block of complete lines, at least once per CSV member.

    All members are read to EOF to verify their checksums.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            for member in archive.infolist():
                with io.TextIOWrapper(
                    archive.open(member), encoding="utf-8", errors="replace"
                ) as reader:
                    if member.filename.lower().endswith(".csv"):
                        header = reader.readline().rstrip("\n")
                        yield member, header, reader.read(
                            _BLOCK_SIZE
                        ) + reader.readline()
                        while block := reader.read(_BLOCK_SIZE):
                            yield member, header, block + reader.readline()
                    while reader.buffer.read(_BLOCK_SIZE):
                        pass
    except Exception as error:
        # Corruption can raise almost any exception type, depending on the header or decompressor affected.
        raise _CorruptArchiveError from error


def _read_member_metadata(content: bytes | None) -> list[dict] | None:
    try:
        headers = {member: header for member, header, _ in _iter_csv_blocks(content)}
    except _CorruptArchiveError:
        return None
    return [
        {"size": member.file_size, "header": header}
        for member, header in headers.items()
    ]


def csv_members(content: Column) -> Column:
    """Return the uncompressed size and header of each CSV member, or null if any member cannot be fully read."""

    @F.arrow_udf("array<struct<size: bigint, header: string>>")
    def read_members(archives: pa.Array) -> pa.Array:
        return pa.array(
            [_read_member_metadata(archive.as_py()) for archive in archives],
            _CSV_MEMBERS_ARROW_TYPE,
        )

    return read_members(content)


def _iter_archive_rows(path: str, content: bytes | None) -> Iterator[dict[str, str]]:
    error_code = "no_csv_member"
    try:
        for member, header, lines in _iter_csv_blocks(content):
            error_code = None
            yield {
                "path": f"{path}!{member.filename}",
                "header": header,
                "lines": lines,
            }
    except _CorruptArchiveError:
        error_code = "corrupt"
    if error_code:
        yield {"path": path, "fault": error_code}


def unpack_csv_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract CSV members as blocks of complete lines, for ``mapInArrow`` over path, archive (an id) and content.

    Every block includes its member's header. An invalid archive ends with a row that has the error code in
    ``fault``, and any earlier blocks from that archive must be discarded.
    """
    rows, buffered_chars = [], 0
    for batch in batches:
        for path, archive_id, content in zip(
            batch["path"].to_pylist(), batch["archive"].to_pylist(), batch["content"]
        ):
            for row in _iter_archive_rows(path, content.as_py()):
                rows.append({"archive": archive_id, **row})
                buffered_chars += len(row.get("header", "")) + len(row.get("lines", ""))
                if buffered_chars >= _BLOCK_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, _CSV_BLOCK_ARROW_SCHEMA)
                    rows, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CSV_BLOCK_ARROW_SCHEMA)
