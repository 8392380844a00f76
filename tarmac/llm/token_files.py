"""Per-document token counts for flat, unindexed token files delimited by an end-of-document id.

Files are scanned in blocks, so even a single large file is processed in parallel. A prefix scan then
computes, for each block, the number of preceding separators and the position of the last one.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.prefix_scan import exclusive_prefix_aggregates
from tarmac.llm.relations import materialise

_BLOCKS_PER_TASK = 32
_BLOCKS_PER_SCAN_SPAN = 1024
_SCANNED_SCHEMA = (
    "path string, block long, is_last boolean, file_tokens long, separators array<long>"
)


@dataclass(frozen=True)
class TokenFormat:
    """Token file layout: a fixed-size header followed by token ids stored as a NumPy integer ``dtype``."""

    end_of_document: int
    dtype: str = "<u2"
    header_bytes: int = 0


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the path and length of each non-empty matching file without reading its content."""
    return spark.read.load(pattern, format="binaryFile").select(
        F.col("_metadata.file_path").alias("path"), "length"
    )


def count_document_tokens(
    files: DataFrame, layout: TokenFormat, block_tokens: int = 1 << 22
) -> DataFrame:
    """Return each document's path, document_no, first_token (both zero-based), n_tokens and ``terminated`` flag.

    ``files`` must contain each file's URI as ``path`` and its ``length`` in bytes. Spark cannot read a byte range,
    so tasks open the files through Arrow, which supports shared mounts, HDFS, S3, GCS and Azure using credentials
    from the executor environment.

    Separators are not counted, and two consecutive separators delimit a document of 0 tokens. Tokens after a file's
    last separator form an unterminated document. Trailing partial tokens, other columns and rows with a null path
    or length are ignored. Files are deduplicated by path, keeping the maximum length. A document
    may span any number of blocks, and empty input returns no rows.
    """
    blocks = materialise(
        _split_into_blocks(files, layout, block_tokens), "token-blocks"
    )
    n_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    scanned_blocks = blocks.repartition(n_partitions).mapInArrow(
        lambda batches: _find_separators(batches, layout, block_tokens), _SCANNED_SCHEMA
    )
    return _assemble_documents(materialise(scanned_blocks, "token-separators"))


def _split_into_blocks(
    files: DataFrame, layout: TokenFormat, block_tokens: int
) -> DataFrame:
    file_tokens = F.expr(
        f"(max(length) - {layout.header_bytes}) div {np.dtype(layout.dtype).itemsize}"
    )
    last_block = F.expr(f"(file_tokens - 1) div {block_tokens}")
    return (
        files.groupBy("path")
        .agg(file_tokens.alias("file_tokens"))
        .filter("path IS NOT NULL AND file_tokens > 0")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
        .select(
            "path",
            "block",
            (F.col("block") == last_block).alias("is_last"),
            "file_tokens",
        )
    )


def _find_separators(
    batches: Iterator[pa.RecordBatch], layout: TokenFormat, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Add a column with each block's separator positions, relative to the file's first token."""
    token_size = np.dtype(layout.dtype).itemsize
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            first_token = block["block"] * block_tokens
            n_tokens = min(block_tokens, block["file_tokens"] - first_token)
            data = _read_range(
                block["path"],
                layout.header_bytes + first_token * token_size,
                n_tokens * token_size,
            )
            separators = first_token + np.flatnonzero(
                np.frombuffer(data, layout.dtype) == layout.end_of_document
            )
            yield batch.slice(row_index, 1).append_column(
                "separators", pa.array([separators], pa.list_(pa.int64()))
            )


def _read_range(uri: str, offset: int, size: int) -> bytes:
    # Arrow accepts s3: but not s3a: or s3n:, and needs the non-ASCII characters Spark leaves in URIs percent-encoded.
    file_system, path = FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe="%/:@")
    )
    with file_system.open_input_file(path) as file:
        data = file.read_at(size, offset)
    if len(data) < size:
        raise EOFError(f"{uri} is shorter than it was listed")
    return data


def _assemble_documents(scanned_blocks: DataFrame) -> DataFrame:
    block_stats = scanned_blocks.withColumns(
        {"n_ended": F.size("separators"), "last_end": F.array_max("separators")}
    )
    prefix_stats = exclusive_prefix_aggregates(
        block_stats,
        "path",
        "block",
        {"n_ended": F.sum, "last_end": F.max},
        _BLOCKS_PER_SCAN_SPAN,
    )
    # Treat EOF as the end of a final document, which is dropped below if it has no tokens.
    ends = F.when(
        F.col("is_last"), F.array_append("separators", F.col("file_tokens"))
    ).otherwise(F.col("separators"))
    documents = F.transform(
        ends,
        lambda end, i: F.struct(
            (F.zeroifnull("n_ended") + i).alias("document_no"),
            F.zeroifnull(F.coalesce(F.get("separators", i - 1), "last_end") + 1).alias(
                "first_token"
            ),
            end.alias("end"),
        ),
    )
    n_tokens = F.col("end") - F.col("first_token")
    is_terminated = F.col("end") < F.col("file_tokens")
    return (
        scanned_blocks.join(prefix_stats, ["path", "block"])
        .select("path", "file_tokens", F.inline(documents))
        .select(
            "path",
            "document_no",
            "first_token",
            n_tokens.alias("n_tokens"),
            is_terminated.alias("terminated"),
        )
        .filter("terminated OR n_tokens > 0")
    )
