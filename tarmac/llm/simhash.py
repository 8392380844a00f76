"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

Fingerprints are deduplicated before the search, bucketed by the pigeonring keys and compared in
*tiles* of bounded size. Each tile emits spanning edges instead of all matching pairs.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.pigeonring import FINGERPRINT_BITS, EDGE_SCHEMA, Pigeonring
from tarmac.llm.relations import (
    broadcast_if_small,
    document_key,
    filter_by_key,
    materialise,
)
from tarmac.llm.slabs import map_batches, iter_word_aligned_chunks

TILE_SIZE = 2048

_HASH_SEED = 42


def simhash_fingerprints(docs: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Return one row per document: document (its key), doc_id, fingerprint and n_rows (its input row count).

    Text is split into words on ASCII whitespace, with A-Z lowercased. A fingerprint bit is 1 if it is set in
    the XXH64 of more than half the shingles, counting duplicates. A text with fewer than ``shingle_size``
    words is a single shingle, and a null or blank text gets fingerprint 0.
    """
    if shingle_size < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text or b"", shingle_size) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint = map_batches(F.col("text").cast("binary"), fingerprint_batch, "long")
    return (
        docs.select(
            document_key().alias("document"), "doc_id", fingerprint.alias("fingerprint")
        )
        .groupBy("document", "doc_id", "fingerprint")
        .agg(F.count("*").alias("n_rows"))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 4,
    ring: Pigeonring = Pigeonring(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``simhash_fingerprints`` with a ``component_id`` and ``is_first``, true for a component's first document.

    Documents are connected if their fingerprints differ in at most ``ring.max_distance`` bits, and the
    component id is the smallest doc_id in the connected component. All null and blank texts therefore share a
    component. Long texts are not truncated. Rows with the same id and text count as one document,
    and null ids sort last. Other columns are ignored, and empty input returns no rows.
    ``tile_size`` limits how many fingerprints a task compares at once and does not affect the result.
    """
    fingerprints = materialise(
        simhash_fingerprints(docs, shingle_size), "simhash-fingerprints"
    )
    roots = fingerprint_components(fingerprints.select("fingerprint"), ring, tile_size)
    members = materialise(_with_group(fingerprints, roots), "simhash-members")
    representatives = members.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.min("document").alias("first")
    )
    return members.join(materialise(representatives, "simhash-groups"), "group").select(
        *fingerprints.columns,
        "component_id",
        (F.col("document") == F.col("first")).alias("is_first")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    ring: Pigeonring = Pigeonring(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep the first document of each group from ``find_near_duplicate_groups``, with all its columns.

    If a document has several rows, keep the one whose JSON representation sorts first.
    """
    groups = find_near_duplicate_groups(docs, shingle_size, ring, tile_size)
    duplicate_keys = materialise(
        groups.filter("NOT is_first OR n_rows > 1").select("document", "is_first"),
        "near-duplicates",
    )
    unique_docs = filter_by_key(docs, duplicate_keys, "left_anti")
    multi_row_keys = duplicate_keys.filter("is_first")
    if multi_row_keys.isEmpty():
        return unique_docs
    duplicate_rows = filter_by_key(docs, multi_row_keys, "left_semi").select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        duplicate_rows.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def fingerprint_components(
    fingerprints: DataFrame, ring: Pigeonring, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute the ``connected_components`` of the ``fingerprint`` values, linking those within ``ring.max_distance``.

    A bucket larger than a tile is first searched slice by slice, which already connects most of a
    dense cluster of near-duplicates. A second pass makes the result exact by comparing each fingerprint
    outside the bucket's largest component with every slice.
    """
    bucketed = _assign_buckets(
        materialise(fingerprints.distinct(), "distinct-fingerprints"), ring
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size"))
    oversized_buckets = broadcast_if_small(
        materialise(bucket_sizes.filter(F.col("size") > tile_size), "crowded-buckets")
    )
    tile = F.xxhash64("bucket", F.zeroifnull(_assign_slice("size", tile_size)))
    slices = bucketed.join(oversized_buckets, "bucket", "left").withColumns(
        {"tile": tile, "probe": F.lit(True), "group": F.col("fingerprint")}
    )
    roots = connected_components(_find_edges(slices, ring))
    if oversized_buckets.isEmpty():
        return roots
    members = materialise(
        _with_group(bucketed.join(oversized_buckets, "bucket"), roots),
        "crowded-members",
    )
    return connected_components(
        _find_edges(_build_cross_slice_tiles(members, tile_size), ring).union(roots)
    )


def _simhash(text: bytes, shingle_size: int) -> int:
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    n_words = 0
    words = []
    for chunk in iter_word_aligned_chunks(text):
        new_words = chunk.lower().split()
        n_words += len(new_words)
        # Carry over the previous chunk's last words for shingles that span the chunk boundary.
        words = words[max(len(words) - shingle_size + 1, 0) :] + new_words
        votes += _bit_votes(words, shingle_size)
    if n_words < shingle_size:
        votes = _bit_votes(words, n_words)
    return int.from_bytes(np.packbits(votes > 0), "big", signed=True)


def _bit_votes(words: list[bytes], shingle_size: int) -> np.ndarray:
    """For each bit, return the number of shingle hashes with it set minus the number with it unset."""
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    set_bits = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return 2 * set_bits - len(hashes)


def _assign_buckets(fingerprints: DataFrame, ring: Pigeonring) -> DataFrame:
    keys = (
        F.struct(
            F.lit(start).alias("start"),
            F.lit(int(np.uint64(mask).view(np.int64))).cast("long").alias("mask"),
        )
        for start, mask in ring.key_masks()
    )
    bucket = F.xxhash64("start", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return fingerprints.select("fingerprint", F.inline(F.array(*keys))).select(
        "fingerprint", "start", bucket.alias("bucket")
    )


def _assign_slice(size_col: str, tile_size: int) -> Column:
    return F.pmod(
        F.xxhash64("bucket", "fingerprint"), F.ceil(F.col(size_col) / tile_size)
    )


def _explode_slices(size_col: str, tile_size: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size_col) / tile_size) - 1)
    )


def _build_cross_slice_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that pair each slice of a bucket with each slice of the members outside its largest group."""
    unresolved_buckets = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("group", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("outside"),
        )
        .filter("outside > 0")
    )
    members = members.join(
        materialise(unresolved_buckets, "unsettled-buckets"), "bucket"
    )
    probes = members.filter("group != largest").select(
        "*",
        _assign_slice("outside", tile_size).alias("row"),
        _explode_slices("size", tile_size).alias("column"),
    )
    targets = members.select(
        "*",
        _explode_slices("outside", tile_size).alias("row"),
        _assign_slice("size", tile_size).alias("column"),
    )
    tile_members = probes.withColumn("probe", F.lit(True)).unionByName(
        targets.withColumn("probe", F.lit(False))
    )
    return tile_members.withColumn("tile", F.xxhash64("bucket", "row", "column"))


def _find_edges(tiles: DataFrame, ring: Pigeonring) -> DataFrame:
    return (
        tiles.select("tile", "probe", "start", "fingerprint", "group")
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("probe"))
        .mapInArrow(ring.link_tiles, EDGE_SCHEMA)
    )


def _with_group(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("group", F.coalesce("root", "fingerprint")).drop("root")
