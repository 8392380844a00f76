"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.filesystem import escape_glob
from tarmac.operators.joins import can_broadcast
from tarmac.runtime import session_settings, create_temp_folder

_NULL_ID_SORT_KEY = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_key() -> Column:
    """Build a key that identifies a document even when ids are duplicated or null.

    Only rows with the same id and text share a key. Keys sort by id (nulls last), then by a hash of the text.
    """
    sort_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SORT_KEY))
    return F.struct(sort_id.alias("id"), F.xxhash64("text").alias("text_hash"))


def digest(column: str) -> Column:
    """Return a 128-bit hash, as ``low`` and ``high`` halves, to use in place of a value too large to shuffle."""
    return F.struct(
        F.xxhash64(column).alias("low"), F.xxhash64(F.lit(1), column).alias("high")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once by writing it to a Parquet table in the shared work folder and reading it back.

    The table survives executor loss, and the upstream shuffle files are released immediately.
    Spark also gets accurate size statistics and can split skewed keys when joining the table, which it
    cannot do when joining directly to an aggregation.
    """
    spark = df.sparkSession
    path = f"{create_temp_folder(spark, label)}/rows"
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count is small enough, and a sort-merge join otherwise."""
    return (
        F.broadcast(narrow_df) if can_broadcast(narrow_df) else narrow_df.hint("merge")
    )


def filter_by_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep documents whose key is (``left_semi``) or is not (``left_anti``) in ``keys_df.document``."""
    key_col = unique_column_name(docs, "document")
    join_keys = broadcast_if_small(keys_df.select(F.col("document").alias(key_col)))
    return docs.join(join_keys, document_key() == F.col(key_col), how)
