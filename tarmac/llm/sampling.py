"""Size-limited, deterministic sampling of labelled texts for training the classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.relations import broadcast_if_small, materialise

_HASH_RANGE = 1 << 52
# Maximum fraction of a sample's byte limit that a single text may use.
_MAX_SHARE = 1 / 16


def is_held_out(folds: int = 5) -> Column:
    """Flag one in ``folds`` documents as held out, by the CRC-32 of doc_id as a string. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(0)


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the rows and bytes of text collected onto a single machine for training."""

    max_rows: int = 8_000
    max_bytes: int = 64 << 20

    def draw(self, df: DataFrame, by: str) -> DataFrame:
        """Draw a stratified sample, roughly balanced by ``label``, with an inverse-probability ``weight`` per row.

        Sampling hashes the ``by`` column, so the result does not depend on partitioning or task retries.
        """
        label_counts = materialise(
            df.groupBy("label").agg(F.count("*").alias("n_rows")), "label-counts"
        )
        rows_per_label = self.max_rows / max(label_counts.count(), 1)
        weights = label_counts.select(
            "label",
            F.greatest(F.col("n_rows") / rows_per_label, F.lit(1.0)).alias("weight"),
        )
        hash_fraction = F.pmod(F.xxhash64(by), F.lit(_HASH_RANGE)) / _HASH_RANGE
        return df.join(broadcast_if_small(weights), "label").filter(
            hash_fraction * F.col("weight") < 1
        )

    def collect(self, sampled_df: DataFrame) -> pa.Table:
        """Collect distinct (text, label, weight) rows in a fixed pseudorandom order, up to the row and byte limits."""
        eligible = sampled_df.filter(
            F.octet_length("text") <= self.max_bytes * _MAX_SHARE
        )
        examples = eligible.select(
            F.make_valid_utf8("text").alias("text"), "label", "weight"
        ).distinct()
        examples = materialise(
            examples.withColumn("order", F.xxhash64("label", "text")), "training-sample"
        )
        sizes = (
            examples.select("order", F.octet_length("text"))
            .orderBy("order")
            .limit(self.max_rows)
            .toArrow()
        )
        n_rows = int(
            np.searchsorted(
                sizes[1].to_numpy().cumsum(dtype=np.int64), self.max_bytes, side="right"
            )
        )
        within_bounds = (
            F.col("order") <= sizes["order"][n_rows - 1].as_py()
            if n_rows
            else F.lit(False)
        )
        sample = examples.filter(within_bounds).toArrow().sort_by("order")
        pa.default_memory_pool().release_unused()
        return sample
