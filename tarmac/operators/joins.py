"""Helpers for null-safe joins and joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000
_SALT_BUCKETS = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality, keeping the join keys from ``left``."""
    right_aliases = {key: f"right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def can_broadcast(df: DataFrame) -> bool:
    """Count rows to check whether ``df`` is small enough to broadcast. Assumes a few short columns."""
    return df.count() <= MAX_BROADCAST_ROWS


def join_lookup_table(
    df: DataFrame, table: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Left-join a batch or streaming DataFrame with a narrow static lookup table.

    Stateful streams get no adaptive skew handling, so the table is broadcast if its row count is small
    enough. Otherwise, join keys are salted with a hash of ``row_id`` to spread each over several tasks.
    """
    if can_broadcast(table):
        return df.join(F.broadcast(table), list(keys), "left")
    salted = df.withColumn("salt", F.pmod(F.hash(*row_id), F.lit(_SALT_BUCKETS)))
    replicated_lookup = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "salt"], "left").drop(
        "salt"
    )
