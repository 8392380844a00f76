"""Detect benchmark passages in training documents by joining on winnowed fingerprints.

A *window* is ``span`` consecutive words of a benchmark item; a shorter item is a single window. The k-gram
length and winnowing width are chosen so that each window has exactly one fingerprint, which also appears in
every document containing that window. Each fingerprint hit is extended to its full window and verified word
for word, so there are no false negatives or false positives.

Thousands of items may share a window, such as common instructions, and millions of documents may contain it.
To limit join fan-out, documents are joined against deduplicated windows. Item IDs are looked up afterwards,
once per group of documents that match the same items.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.relations import digest, document_key, filter_by_key, materialise
from tarmac.llm.text import bind_once, words
from tarmac.llm.winnowing import winnow
from tarmac.operators.joins import can_broadcast

# This much benchmark text yields roughly 200,000 windows, enough for one task and one file.
_BENCHMARK_BYTES_PER_FILE = 1 << 20


@dataclass(frozen=True)
class _BenchmarkTables:
    """Benchmark lookup tables: per-item ``windows``, deduplicated ``passages`` and their fingerprint ``index``."""

    windows: DataFrame
    passages: DataFrame
    index: DataFrame
    guarantees: list[int]


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, span: int = 13, percent: int = 5
) -> DataFrame:
    """Return doc_id, n_words, n_hit, spans, item_ids and contaminated for each row of ``docs``.

    ``benchmark`` must have item_id and text columns. ``spans`` holds the maximal runs of matched words as
    half-open ``(start, end)`` ranges. A document is contaminated if it has at least one match and the matched
    words make up at least ``percent`` percent of its words.

    Each row is evaluated on its own full text, even if its ID is null or duplicated. Null and empty texts have
    no words in either input. Duplicate items count once, and items with a null ID produce matches but are left
    out of item_ids. Other columns are ignored. An empty benchmark produces no matches, and an empty ``docs``
    produces no rows.
    """
    tables = _build_benchmark_tables(benchmark, span)
    overlaps = materialise(
        _overlaps(_find_passage_matches(docs, tables)).drop("n_words"),
        "benchmark-overlaps",
    )
    item_lookup = (
        tables.windows.join(tables.passages, "passage")
        .select("owners", "item_id")
        .distinct()
    )
    word_counts = docs.select(
        "doc_id",
        document_key().alias("document"),
        F.size(words(F.col("text"))).alias("n_words"),
    )
    return (
        word_counts.join(_with_item_ids(overlaps, item_lookup), "document", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("spans", "item_ids")
            ),
        )
        .withColumn("contaminated", _is_contaminated(percent))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, span: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that ``build_contamination_report`` flags as contaminated, keeping all columns."""
    contaminated = _overlaps(
        _find_passage_matches(docs, _build_benchmark_tables(benchmark, span))
    ).filter(_is_contaminated(percent))
    return filter_by_key(
        docs, materialise(contaminated.select("document"), "contaminated"), "left_anti"
    )


def _is_contaminated(percent: int) -> Column:
    n_hit = F.col("n_hit").cast("long")
    n_words = F.col("n_words").cast("long")
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)


def _fingerprints(tokens: Column, guarantee: int) -> Column:
    """Compute winnowed fingerprints that detect every shared run of at least ``guarantee`` words."""
    width = (guarantee + 1) // 2
    return winnow(tokens, guarantee - width + 1, width)


def _build_benchmark_tables(benchmark: DataFrame, span: int) -> _BenchmarkTables:
    """Materialise the benchmark lookup tables.

    The session's partition count is tuned for the corpus, so the tables are coalesced based on benchmark size.
    """
    n_bytes = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_files = n_bytes // _BENCHMARK_BYTES_PER_FILE + 1
    windows = materialise(
        _build_item_windows(benchmark, span).coalesce(n_files), "benchmark-windows"
    )
    passages = materialise(
        _deduplicate_passages(windows).coalesce(n_files), "benchmark-passages"
    )
    guarantees = [
        row.guarantee for row in passages.select("guarantee").distinct().collect()
    ] or [span]
    index = materialise(
        _build_fingerprint_index(passages, guarantees).coalesce(n_files),
        "benchmark-index",
    )
    return _BenchmarkTables(windows, passages, index, guarantees)


def _build_item_windows(benchmark: DataFrame, span: int) -> DataFrame:
    """Split benchmark items into sliding windows, each with its winnowing guarantee threshold.

    Short items need denser fingerprints. Their length is rounded down to a power of two to limit the number
    of distinct thresholds.
    """

    def build_windows(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - span + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.slice(tokens, start, span))

    length = F.size("window")
    guarantees = F.array(
        F.lit(span), *(F.lit(1 << power) for power in range(span.bit_length()))
    )
    return (
        benchmark.select(
            "item_id",
            F.explode(bind_once(words(F.col("text")), build_windows)).alias("window"),
        )
        .filter(length > 0)
        .select(
            "item_id",
            F.array_join("window", " ").alias("passage"),
            length.alias("length"),
        )
        .distinct()
        .withColumn(
            "guarantee",
            F.array_max(
                F.filter(guarantees, lambda guarantee: guarantee <= F.col("length"))
            ),
        )
    )


def _deduplicate_passages(windows: DataFrame) -> DataFrame:
    """Deduplicate windows and add ``owners``, an XOR digest of their item IDs that avoids collecting the IDs."""
    item_digest = digest("item_id")
    item_set_digest = F.struct(
        *(F.bit_xor(item_digest[field]).alias(field) for field in ("low", "high"))
    )
    return windows.groupBy("passage", "length", "guarantee").agg(
        item_set_digest.alias("owners")
    )


def _find_passage_matches(docs: DataFrame, tables: _BenchmarkTables) -> DataFrame:
    """Return one row per passage match: document (the key), n_words, start (zero-based), length and owners."""
    start = F.col("position") - F.col("offset")
    passage = F.when(
        start >= 0, F.array_join(F.slice("words", start + 1, F.col("length")), " ")
    )
    candidates = _find_fingerprint_hits(docs, tables.index, tables.guarantees).select(
        "document",
        F.size("words").alias("n_words"),
        start.alias("start"),
        "length",
        passage.alias("passage"),
    )
    return candidates.join(tables.passages, ["passage", "length"]).drop(
        "passage", "guarantee"
    )


def _build_fingerprint_index(passages: DataFrame, guarantees: list[int]) -> DataFrame:
    """Index the distinct (length, offset) pairs per fingerprint. These stay few even if many items share it."""
    fingerprint_dfs = (
        passages.filter(F.col("guarantee") == guarantee).select(
            "length",
            F.inline(_fingerprints(F.split("passage", " "), guarantee)).alias(
                "offset", "hash"
            ),
        )
        for guarantee in guarantees
    )
    return reduce(DataFrame.unionByName, fingerprint_dfs).distinct()


def _find_fingerprint_hits(
    docs: DataFrame, index: DataFrame, guarantees: list[int]
) -> DataFrame:
    """Return document, words, position, offset and length for each document fingerprint found in the index."""
    texts = docs.select(document_key().alias("document"), "text")
    fingerprints = F.concat(
        *(_fingerprints(F.col("words"), guarantee) for guarantee in guarantees)
    )
    # Use inline_outer: with inline, Spark adds a filter that computes the fingerprints a second time.
    doc_fingerprints = (
        texts.withColumn("words", words(F.col("text")))
        .withColumn("fingerprints", fingerprints)
        .select("document", "words", F.inline_outer("fingerprints"))
    )
    if can_broadcast(index):
        return doc_fingerprints.join(F.broadcast(index), "hash")
    # The index is too large to broadcast. Shuffle only the hashes, then re-read the matching documents.
    hits = (
        doc_fingerprints.drop("words")
        .join(index.hint("merge"), "hash")
        .groupBy("document")
        .agg(F.collect_set(F.struct("position", "offset", "length")).alias("hits"))
    )
    return (
        texts.join(materialise(hits, "fingerprint-hits"), "document")
        .withColumn("words", words(F.col("text")))
        .select("document", "words", F.inline("hits"))
    )


def _overlaps(occurrences: DataFrame) -> DataFrame:
    """Aggregate matches per document into n_words, quoted (sorted ``owners``), spans and n_hit (matched words)."""
    doc_matches = occurrences.groupBy("document", "n_words").agg(
        F.collect_set(F.struct("start", "length")).alias("windows"),
        F.sort_array(F.collect_set("owners")).alias("quoted"),
    )
    covered = F.transform(
        "windows",
        lambda window: F.sequence(
            window["start"], window["start"] + window["length"] - 1
        ),
    )
    hit_positions = F.col("hit")
    next_positions = F.transform("hit", lambda position: position + 1)
    spans = F.zip_with(
        F.array_except(hit_positions, next_positions),
        F.array_except(next_positions, hit_positions),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return doc_matches.withColumn(
        "hit", F.sort_array(F.array_distinct(F.flatten(covered)))
    ).select(
        "document",
        "n_words",
        "quoted",
        spans.alias("spans"),
        F.size(hit_positions).alias("n_hit"),
    )


def _with_item_ids(overlaps: DataFrame, item_lookup: DataFrame) -> DataFrame:
    """Resolve each document's ``owners`` digests to sorted item_ids, building each distinct list only once."""
    overlaps = overlaps.withColumn("list", digest("quoted"))
    keys = materialise(
        overlaps.select("list", F.explode("quoted").alias("owners")).distinct(),
        "quoted-owners",
    )
    id_lists = (
        keys.join(item_lookup, "owners")
        .groupBy("list")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    return overlaps.join(
        materialise(
            id_lists.withColumn("item_ids", F.sort_array("item_ids")), "quoted-items"
        ),
        "list",
    )
