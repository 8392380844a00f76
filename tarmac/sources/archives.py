"""Read raw flight records directly from the monthly ZIP archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.headers import BY_NAME_LAYOUT, HeaderLayout, parse_header_names
from tarmac.functions.zip_members import CSV_BLOCK_SCHEMA, unpack_csv_blocks
from tarmac.operators.joins import join_lookup_table
from tarmac.runtime import reliable_checkpoint
from tarmac.sources.csv_files import Delivery, parse_lines


def read_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return one row per matching file, with its path and binary content."""
    return spark.read.load(pattern, format="binaryFile")


def unpack_archives(
    archives_df: DataFrame, layout: HeaderLayout = BY_NAME_LAYOUT
) -> Delivery:
    """Unzip each archive's ``content`` and parse the CSV members whose header is valid for ``layout``.

    Other CSV members are rejected as ``<path>!<member>``. An entire archive is rejected if it contains no
    CSV (``no_csv_member``) or any part of it is unreadable (``corrupt``), e.g. a downloaded error page.

    ZIP files are not splittable, so each is decompressed once by a single task. Corruption may only be
    detected at the end of an archive, so the text is checkpointed before use. It is also rebalanced across
    the cluster for parsing, which is most of the work.
    """
    header_names = F.col("names")
    is_accepted = F.col("STATUS") == "ok"
    blocks_df = reliable_checkpoint(
        archives_df.select("path", F.xxhash64("content").alias("archive"), "content")
        .mapInArrow(unpack_csv_blocks, CSV_BLOCK_SCHEMA)
        .withColumn("names", parse_header_names(F.col("header")))
        .withColumns(layout.verdict(header_names))
        .select(
            *("path", "archive", "MISSING_COLUMNS"),
            F.coalesce("fault", "STATUS").alias("STATUS"),
            F.xxhash64("header").alias("header_hash"),
            F.when(is_accepted, layout.positions(header_names)).alias("positions"),
            F.when(is_accepted, F.col("lines")).alias("lines"),
        )
        .hint("rebalance")
    )
    corrupt_df = blocks_df.filter(F.col("STATUS") == "corrupt").select(
        "archive", F.lit(True).alias("damaged")
    )
    accepted_df = join_lookup_table(
        blocks_df.filter(is_accepted),
        reliable_checkpoint(corrupt_df.distinct()),
        ["archive"],
        row_id=["lines"],
    )
    lines_df = accepted_df.filter(F.col("damaged").isNull()).withColumn(
        "line", F.explode(F.split("lines", "\n"))
    )
    rejected_df = (
        blocks_df.filter(~is_accepted)
        .select("path", "STATUS", "MISSING_COLUMNS")
        .distinct()
    )
    return Delivery(parse_lines(lines_df, layout), rejected_df)
