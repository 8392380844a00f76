"""Exact and near-duplicate line removal using a deletion-neighbourhood join, built with DataFrame operations.

A *variant* of a line has ``max_edits`` *holes*: edit positions that each delete zero or one character.
Its key is a hash of the remaining text and the hole positions. Two lines share a key if and only if
they are within ``max_edits`` edits of each other, so each line is compared only with the earliest line
for that key rather than pairwise.

A line has one or two variants per character, which is too many to shuffle, so keys are generated
coarse to fine. A coarse key excludes a range around each hole and represents every variant whose holes
fall in those ranges. If no other line has that key, none of those variants can match and they are pruned.
Otherwise the ranges are subdivided down to single positions. Pruning never loses a match.

Exact duplicates are identified first, using a 128-bit digest. Texts are shuffled twice: once to fetch the
lines with a shared key and once to be rewritten. The other side of each join grows with the corpus, so it
is never broadcast.
"""

from collections.abc import Callable, Mapping
from itertools import accumulate, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.relations import digest, document_key, unique_column_name, materialise
from tarmac.llm.text import bind_once, is_blank

# A struct column, or a mapping of the same fields to columns. A variant has a key, its holes, and the size of
# the line after deletions. A hole has an offset range (``low`` to ``high``) in the remaining text, a ``deleted``
# count of 0 or 1, and the ``open`` text of its range, which has not been hashed into the key yet.
Fields = Column | Mapping[str, Column]


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line of ``text`` that is within ``max_edits`` character edits of an earlier line.

    Lines are split on line feeds and ordered by doc_id (nulls last), then by line number. An earlier
    line counts even if it is itself removed. Blank lines are always kept. The number of variants grows
    with the line length to the power of ``max_edits``, so keep ``max_edits`` small.

    Every row is returned with ``n_lines`` (original line count), ``n_exact`` (exact duplicates removed) and
    ``n_near`` (near duplicates removed). These overwrite columns of the same name; other columns pass through.
    A null text stays null and has no lines, an empty text is one blank line, and lines are compared in full
    regardless of length. Rows with the same id and text are treated as one document and get the same result.
    Empty input returns no rows.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    lines = _explode_lines(docs)
    distinct_lines = materialise(_distinct_lines(lines, max_edits), "distinct-lines")
    exact_duplicates = lines.join(distinct_lines.filter("copies > 1"), "digest").filter(
        "place != first"
    )
    duplicates = exact_duplicates.select("place", F.lit(False).alias("near"))
    if max_edits:
        duplicates = duplicates.unionByName(
            _find_near_duplicates(docs, distinct_lines, max_edits).withColumn(
                "near", F.lit(True)
            )
        )
    removals = duplicates.groupBy(F.col("place.document").alias("document")).agg(
        F.collect_set("place.line_no").alias("line_nos"),
        F.count_if("near").cast("int").alias("n_near"),
    )
    return _apply_line_removals(
        docs, materialise(removals, "removed-lines").hint("merge")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position and a 128-bit digest."""
    return (
        docs.select(document_key().alias("document"), "text")
        .select(
            "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(~is_blank(F.col("line")))
        .select(
            F.struct("document", "line_no").alias("place"),
            "line",
            digest("line").alias("digest"),
        )
    )


def _distinct_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each distinct line's first position, occurrence count and coarsest keys, without shuffling text."""
    return (
        lines.withColumn("length", F.length("line"))
        .withColumn(
            "keys",
            F.array(*(variant["key"] for variant in _coarse_variants(max_edits))),
        )
        .groupBy("digest")
        .agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.first("keys").alias("keys"),
        )
    )


def _find_near_duplicates(
    docs: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the first position of each line that is within ``max_edits`` edits of a different, earlier line."""
    candidates = materialise(
        _find_candidate_lines(docs, distinct_lines), "suspect-lines"
    )
    variants = (
        candidates.withColumn("length", F.length("line"))
        .select("place", "keys", F.inline(F.array(*_coarse_variants(max_edits))))
        .filter(F.array_contains("keys", F.col("key")))
    )
    variants = materialise(
        _filter_shared_keys(
            _refine_variants(variants, max_edits, lambda n: F.ceil(F.sqrt(n)))
        ),
        "line-variants",
    )
    variants = _refine_variants(variants, max_edits, lambda n: n)

    earliest_by_key = variants.groupBy("key").agg(
        F.min("place").alias("earlier"), F.count("*").alias("lines")
    )
    prefix_len = F.col("holes")[0]["low"]
    suffix_len = F.col("size") - F.col("holes")[max_edits - 1]["high"]
    pairs = (
        variants.join(
            materialise(earliest_by_key.filter("lines > 1"), "earliest-lines"), "key"
        )
        .filter("place != earlier")
        .groupBy("place", "earlier")
        .agg(
            F.max_by(
                F.struct(prefix_len.alias("head"), suffix_len.alias("tail")),
                prefix_len + suffix_len,
            ).alias("common")
        )
    )
    earlier_lines = candidates.select(
        F.col("place").alias("earlier"), F.col("line").alias("earlier_line")
    )
    return (
        pairs.join(candidates.select("place", "line"), "place")
        .join(earlier_lines, "earlier")
        .filter(
            _within_edit_distance(
                F.col("line"), F.col("earlier_line"), F.col("common"), max_edits
            )
        )
        .select("place")
        .distinct()
    )


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the position, text and shared keys of each line that shares a coarse key with another line."""
    shared_keys = _filter_shared_keys(
        distinct_lines.select(
            F.col("first").alias("place"), F.explode("keys").alias("key")
        )
    )
    candidates_by_doc = (
        shared_keys.groupBy("place")
        .agg(F.collect_set("key").alias("keys"))
        .groupBy(F.col("place.document").alias("document"))
        .agg(F.collect_list(F.struct("place", "keys")).alias("wanted"))
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda candidate: candidate.withField(
                "line", lines[candidate["place"]["line_no"]]
            ),
        )

    return (
        docs.select(document_key().alias("document"), "text")
        .join(materialise(candidates_by_doc, "wanted-lines").hint("merge"), "document")
        .select(F.inline(bind_once(F.split("text", "\n"), attach_line_text)))
        .distinct()
    )


def _filter_shared_keys(variants: DataFrame) -> DataFrame:
    """Keep only the variants whose key occurs more than once."""
    shared_keys = (
        variants.groupBy("key")
        .count()
        .filter("key IS NOT NULL AND count > 1")
        .select("key")
    )
    return variants.join(materialise(shared_keys, "shared-keys"), "key", "left_semi")


def _coarse_variants(max_edits: int) -> list[Column]:
    """Build the coarsest variants from the ``line`` and ``length`` columns. The key is null if the line is too short.

    There is one more range than there are holes, so at least one full range is always hashed into the key.
    These keys are computed for every line in the corpus, so they avoid lambdas, which Spark's code generation
    does not support.
    """
    variants = []
    for deletions in product((0, 1), repeat=max_edits):
        size = F.col("length") - sum(deletions)
        width = F.expr(f"int((length - {sum(deletions)}) div {max_edits + 1}) + 1")
        holes = []
        for deleted, prior_deletions in zip(
            deletions, accumulate(deletions, initial=0)
        ):
            text = (
                F.substr("line", F.lit(prior_deletions + 1))
                if prior_deletions
                else F.col("line")
            )
            holes.append(
                {"low": F.lit(0), "high": size, "deleted": F.lit(deleted), "open": text}
            )
        for parts in combinations_with_replacement(range(max_edits + 1), max_edits):
            ranges = [
                {"low": part * width, "high": F.least((part + 1) * width - 1, size)}
                for part in parts
            ]
            in_bounds = (size >= 0) & (max(parts, default=0) * width <= size)
            variants.append(
                _restrict_holes(
                    {"key": F.xxhash64(size), "size": size}, holes, ranges, in_bounds
                )
            )
    return variants


def _refine_variants(
    variants: DataFrame, max_edits: int, n_splits: Callable[[Column], Column]
) -> DataFrame:
    return variants.select(
        "place",
        F.inline(_split_variant(F.struct("key", "size", "holes"), max_edits, n_splits)),
    )


def _split_variant(
    variant: Column, max_edits: int, n_splits: Callable[[Column], Column]
) -> Column:
    """Return the variants produced by splitting each hole's range of n positions into ``n_splits(n)`` subranges."""
    holes = [variant["holes"][i] for i in range(max_edits)]

    def expand_combinations(selected_ranges: list[Column]) -> Column:
        if len(selected_ranges) == max_edits:
            return F.array(_restrict_holes(variant, holes, selected_ranges))
        ranges = _split_hole_range(holes[len(selected_ranges)], n_splits)
        if selected_ranges:
            ranges = F.filter(
                ranges, lambda subrange: subrange["low"] >= selected_ranges[-1]["low"]
            )
        return F.flatten(
            F.transform(
                ranges,
                lambda subrange: expand_combinations([*selected_ranges, subrange]),
            )
        )

    return expand_combinations([])


def _split_hole_range(hole: Column, n_splits: Callable[[Column], Column]) -> Column:
    n_positions = hole["high"] - hole["low"] + 1

    def build_ranges(width: Column) -> Column:
        lower_bounds = F.sequence(hole["low"], hole["high"], width)
        return F.transform(
            lower_bounds,
            lambda low: _struct(low=low, high=F.least(low + width - 1, hole["high"])),
        )

    return bind_once(
        F.ceil(n_positions / n_splits(n_positions)).cast("int"), build_ranges
    )


def _restrict_holes(
    variant: Fields,
    holes: list[Fields],
    ranges: list[Fields],
    in_bounds: Column | bool = True,
) -> Column:
    """Narrow each hole to the given range and hash the text that now falls outside the ranges into the key."""
    hash_inputs = [variant["key"]]
    restricted_holes = []
    for i, (hole, subrange) in enumerate(zip(holes, ranges)):
        low = subrange["low"]
        high = subrange["high"]
        deleted = hole["deleted"]
        left = F.greatest(hole["low"], ranges[i - 1]["high"]) if i else hole["low"]
        right = (
            F.least(hole["high"], ranges[i + 1]["low"])
            if i + 1 < len(holes)
            else hole["high"]
        )
        hash_inputs += [
            low,
            _hole_substring(hole, left, low),
            _hole_substring(hole, high + deleted, right + deleted),
        ]
        restricted_holes.append(
            _struct(
                low=low,
                high=high,
                deleted=deleted,
                open=_hole_substring(hole, low, high + deleted),
            )
        )
    return _struct(
        key=F.when(F.lit(in_bounds), F.xxhash64(*hash_inputs)),
        size=variant["size"],
        holes=F.array(*restricted_holes),
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _hole_substring(hole: Fields, start: Column, end: Column) -> Column:
    return F.substring(hole["open"], start - hole["low"] + 1, end - start)


def _within_edit_distance(
    line: Column, other: Column, affix_lengths: Column, max_edits: int
) -> Column:
    """Check the edit distance. The common prefix and suffix are compared directly, as ``levenshtein`` is quadratic."""
    prefix_len = affix_lengths["head"]
    suffix_len = affix_lengths["tail"]
    middles = (
        F.substring(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
        for text in (line, other)
    )
    return (
        (F.left(line, prefix_len) == F.left(other, prefix_len))
        & (F.right(line, suffix_len) == F.right(other, suffix_len))
        & (F.levenshtein(*middles, max_edits) >= 0)
    )


def _apply_line_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    removal_col = unique_column_name(docs, "removal")
    removal = F.col(removal_col)
    lines = F.split("text", "\n")

    def rebuild_text(all_lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), removal["line_nos"]
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    output_columns = {
        "text": F.when(removal.isNull(), F.col("text")).otherwise(
            bind_once(lines, rebuild_text)
        ),
        "n_lines": F.zeroifnull(F.array_size(lines)),
        "n_exact": F.zeroifnull(F.array_size(removal["line_nos"]) - removal["n_near"]),
        "n_near": F.zeroifnull(removal["n_near"]),
    }
    removal_structs = removals.select(F.struct(*removals.columns).alias(removal_col))
    return (
        docs.join(removal_structs, document_key() == removal["document"], "left")
        .withColumns(output_columns)
        .drop(removal_col)
    )
