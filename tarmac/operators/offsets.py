"""Detect missing messages from gaps in topic offsets."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_KEYS = ("topic", "partition")
_WORD_BITS = 6
# Offsets are compared within blocks of 2**21, then 2**42, then all 2**63. Each block is reduced to one
# range for the next level, so no window partition exceeds 2**21 rows, regardless of offset distribution.
_BLOCK_BITS = (21, 42, 63)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each maximal range of missing offsets between two observed offsets, per topic and partition.

    A topic has few partitions, so sorting each in one window would limit parallelism to a few
    tasks. Instead, gaps are found within small blocks of offsets, then between those blocks.
    """
    ranges = _present_offset_ranges(messages)
    gap_candidates = []
    for bits in _BLOCK_BITS:
        blocks = ranges.withColumn("block", F.shiftright("first", bits))
        previous_offset = F.lag("last").over(
            Window.partitionBy(*_PARTITION_KEYS, "block").orderBy("first")
        )
        gap_candidates.append(
            blocks.select(*_PARTITION_KEYS, previous_offset.alias("previous"), "first")
        )
        ranges = blocks.groupBy(*_PARTITION_KEYS, "block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return (
        reduce(DataFrame.unionByName, gap_candidates)
        .select(
            *_PARTITION_KEYS,
            (F.col("previous") + 1).alias("FIRST_MISSING"),
            (F.col("first") - 1).alias("LAST_MISSING"),
            (F.col("first") - F.col("previous") - 1).alias("N_MISSING"),
        )
        .filter(F.col("N_MISSING") > 0)
    )


def _present_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return disjoint (first, last) ranges that cover exactly the observed offsets.

    Each task packs 64 consecutive offsets into one bitmask before the shuffle. A full mask, the
    usual case, becomes one range; a partial mask is exploded into individual offsets.
    """
    bitmasks = messages.groupBy(
        *_PARTITION_KEYS, F.shiftright("offset", _WORD_BITS).alias("word")
    ).agg(F.expr("bit_or(shiftleft(1L, int(offset & 63))) AS mask"))
    is_full = F.col("mask") == -1
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("mask", bit) == 1
    )
    first_offset = F.shiftleft("word", _WORD_BITS) + F.col("bit")
    return bitmasks.withColumn(
        "bit", F.explode(F.when(is_full, F.array(F.lit(0))).otherwise(set_bits))
    ).select(
        *_PARTITION_KEYS,
        first_offset.alias("first"),
        (first_offset + F.when(is_full, 63).otherwise(0)).alias("last"),
    )
