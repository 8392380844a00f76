"""Deterministic, hash-based random numbers for sampling and splitting.

``rand(seed)`` depends on a row's position, so its samples vary with the file layout and the
cluster size, and can change when a task is retried. These numbers depend only on the row's values.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def fingerprint(key_columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns that identify a row."""
    return F.xxhash64(*key_columns)


def uniform_draw(row_fingerprint: Column, seed: int) -> Column:
    """Return a uniform value in [0, 1), independent across rows and seeds."""
    seeded_hash = F.xxhash64(F.lit(seed).cast("long"), row_fingerprint)
    return F.shiftrightunsigned(seeded_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )
