"""Read raw flight records from CSV files on any file system."""

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.headers import (
    STANDARD_LAYOUT,
    HeaderLayout,
    split_csv_fields,
    parse_header_names,
)
from tarmac.operators.joins import join_lookup_table
from tarmac.runtime import (
    reliable_checkpoint,
    first_row_per_partition,
    session_settings,
)

_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


@dataclass(frozen=True)
class Delivery:
    """Ingested raw records, plus the path, STATUS and MISSING_COLUMNS of each rejected file."""

    records: DataFrame
    rejected: DataFrame


def get_base_folder(pattern: str) -> str:
    """Return the folder preceding a glob pattern's first wildcard, or the path itself if it has none."""
    literal_prefix = re.match(r"[^*?\[{]*", pattern).group()
    return (
        pattern
        if literal_prefix == pattern
        else literal_prefix.rpartition("/")[0] or "."
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the path, modification time and length of non-empty files without reading them."""
    return spark.read.load(folder, format="binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def read_csv_files(
    spark: SparkSession,
    patterns: str | list[str],
    layout: HeaderLayout = STANDARD_LAYOUT,
) -> Delivery:
    """Read the matching files whose header is valid for ``layout``. A single unmatched pattern yields no records.

    Files are listed only once, so a file that arrives after header validation is never read.
    """
    lines_df = _read_text_files(spark, patterns).selectExpr(
        "_metadata.file_path AS path", "value AS line"
    )
    headers_df = _validate_headers(lines_df, layout)
    accepted_df = headers_df.filter(F.col("STATUS") == "ok").select(
        "path", "positions", "header_hash"
    )
    records_df = parse_lines(
        join_lookup_table(lines_df, accepted_df, ["path"], row_id=["line"]), layout
    )
    return Delivery(
        records_df,
        headers_df.filter(F.col("STATUS") != "ok").select(
            "path", "STATUS", "MISSING_COLUMNS"
        ),
    )


def parse_lines(lines_df: DataFrame, layout: HeaderLayout) -> DataFrame:
    """Parse each ``line`` into the layout's raw columns, using its file's ``positions`` and ``header_hash``.

    Empty or missing fields become null, and extra fields are ignored. Blank lines, header lines (including
    repeats) and lines with a null ``header_hash`` are dropped.
    """
    is_record = (F.xxhash64("line") != F.col("header_hash")) & (F.trim("line") != "")
    column_exprs = (
        f"""replace(nullif(get(fields, coalesce(positions[{index}], {index})), ''), '""', '"') AS {name}"""
        for index, name in enumerate(layout.columns.values())
    )
    # explode() blocks predicate pushdown, so downstream filters do not split each line again.
    fields = F.explode(F.array(split_csv_fields(F.col("line"))))
    return (
        lines_df.filter(is_record)
        .select("positions", fields.alias("fields"))
        .selectExpr(*column_exprs)
    )


def _read_text_files(spark: SparkSession, patterns: str | list[str]) -> DataFrame:
    try:
        return spark.read.text(patterns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or not isinstance(patterns, str):
            raise
        return spark.read.text([])


def _validate_headers(lines_df: DataFrame, layout: HeaderLayout) -> DataFrame:
    """Validate each file's header, using one task per file that reads only the first line."""
    header_names = F.col("names")
    with session_settings(lines_df.sparkSession, _ONE_TASK_PER_FILE_CONF):
        return reliable_checkpoint(
            first_row_per_partition(lines_df)
            .hint("rebalance")
            .select(
                "path",
                F.xxhash64("line").alias("header_hash"),
                parse_header_names(F.col("line")).alias("names"),
            )
            .withColumns(
                {
                    **layout.verdict(header_names),
                    "positions": layout.positions(header_names),
                }
            )
            .drop("names")
        )
