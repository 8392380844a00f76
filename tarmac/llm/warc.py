"""WARC (ISO 28500) reader. Files are split into records in Python, then parsed with SQL expressions."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES = 1 << 23
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_RECORD_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "record": pa.binary(), "fault": pa.string()}
)


def read_warc(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the path and raw ``record`` of every record in the matching files, which may be gzipped.

    A task loads one raw file into memory and decompresses it one record at a time. A corrupt file yields the
    records before the corruption, followed by one row with a null record and the error message in ``fault``.
    """
    files = spark.read.load(pattern, format="binaryFile").select("path", "content")
    return files.mapInArrow(
        _split_into_records, "path string, record binary, fault string"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into record_id, record_type, url, captured_at, profile and truncated, plus the
    HTTP response's status, headers (ordered name-value pairs) and raw payload.

    Missing or malformed fields are null, and no rows are dropped. Other columns are ignored.
    """
    warc_head = F.col("warc_head")
    http_head = F.col("http_head")
    status = F.col("status")
    block_size = F.coalesce(
        _extract_header_value(warc_head, "Content-Length").try_cast("int"),
        F.length("record"),
    )
    return (
        records.select(
            "record", _extract_header_block(F.col("record")).alias("warc_head")
        )
        .select(
            warc_head,
            _extract_body(F.col("record"), warc_head, block_size).alias("block"),
        )
        .withColumn("http_head", _extract_header_block(F.col("block")))
        .withColumn(
            "status",
            F.regexp_extract(http_head, r"\AHTTP/[\d.]+ +(\d{3})\b", 1).try_cast("int"),
        )
        .select(
            _extract_header_value(warc_head, "WARC-Record-ID").alias("record_id"),
            F.lower(_extract_header_value(warc_head, "WARC-Type")).alias("record_type"),
            F.btrim(
                _extract_header_value(warc_head, "WARC-Target-URI"), F.lit("<>")
            ).alias("url"),
            _extract_header_value(warc_head, "WARC-Date")
            .try_cast("timestamp")
            .alias("captured_at"),
            _extract_header_value(warc_head, "WARC-Profile").alias("profile"),
            _extract_header_value(warc_head, "WARC-Truncated")
            .isNotNull()
            .alias("truncated"),
            status,
            F.when(status.isNotNull(), _parse_headers(http_head)).alias("headers"),
            F.when(
                status.isNotNull(),
                _extract_body(F.col("block"), http_head, F.length("block")),
            ).alias("payload"),
        )
    )


def _extract_header_block(message: Column) -> Column:
    """Return the text before the first empty line. The cast preserves the bytes, so offsets stay valid."""
    return F.substring_index(
        F.substring_index(message.cast("string"), "\r\n\r\n", 1), "\n\n", 1
    )


def _extract_body(message: Column, header_block: Column, size: Column) -> Column:
    header_length = F.octet_length(header_block)
    separator_length = F.when(
        F.substring(message, header_length + 1, 2) == F.lit(b"\n\n"), 2
    ).otherwise(4)
    return F.substring(message, header_length + separator_length + 1, size)


def _extract_header_value(header_block: Column, name: str) -> Column:
    return F.nullif(
        F.trim(F.regexp_extract(header_block, rf"\n(?i){name}:[ \t]*([^\r\n]*)", 1)),
        F.lit(""),
    )


def _parse_headers(header_block: Column) -> Column:
    def parse_header(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.substring_index(line, ":", 1).alias("name"), value.alias("value")
        )

    unfolded = F.regexp_replace(header_block, r"\r?\n[ \t]+", " ")
    return F.transform(
        F.regexp_extract_all(unfolded, F.lit(r"\n([^:\r\n]+:[^\r\n]*)"), 1),
        parse_header,
    )


def _split_into_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record, error in _iter_records_or_error(content.as_buffer()):
                rows.append({"path": path, "record": record, "fault": error})
                buffered_bytes += len(record or error)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)


def _iter_records_or_error(
    content: pa.Buffer,
) -> Iterator[tuple[bytes | None, str | None]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    try:
        for record in _iter_records(
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        ):
            yield record, None
    except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        yield None, str(error)


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its WARC version")
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header_block = b"".join(lines)
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(header_block)):
            raise ValueError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise EOFError("the file ends inside a record")
        yield header_block + block
