"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), implemented with SQL expressions.

Each k-gram of tokens is hashed, and the minimum of every ``window`` consecutive hashes is selected along
with its position. The selection depends only on the window, so two texts that share a run of
``k + window - 1`` tokens share a fingerprint within it, and the positions locate the match.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import bind_once, words

# Appending to an array copies it, so the rolling hash restarts after this many steps.
_RUN_LENGTH = 32


def fingerprint_documents(
    docs: DataFrame,
    text_col: str = "text",
    output: str = "fingerprints",
    k: int = 5,
    window: int = 8,
    tokenize: Callable[[Column], Column] = words,
) -> DataFrame:
    """Add a column with the ``winnow`` fingerprints of each full text, without a shuffle.

    Null and empty texts get an empty array, and runtime is linear in text length. Duplicate
    rows get identical fingerprints, and empty input returns no rows. Other columns are preserved, but an
    existing ``output`` column is overwritten.
    """
    return docs.withColumn(output, winnow(tokenize(F.col(text_col)), k, window))


def winnow(tokens: Column, k: int, window: int) -> Column:
    """Return the selected k-grams of a token array as ``(position, hash)``, ordered by zero-based position.

    Ties within a window resolve to the rightmost hash. Fewer than ``k`` tokens form one k-gram, and
    fewer than ``window`` k-grams form one window.
    """
    if not 1 <= k < 64 or window < 1:
        raise ValueError("k must lie between 1 and 63, and window must be positive")

    def select_fingerprints(hashes: Column) -> Column:
        positions = F.array_distinct(_window_minima(hashes, window))
        return F.transform(
            positions,
            lambda pos: F.struct(pos.alias("position"), hashes[pos].alias("hash")),
        )

    def winnow_token_hashes(token_hashes: Column) -> Column:
        return F.when(
            F.size(token_hashes) > 0,
            bind_once(_rolling_hashes(token_hashes, k), select_fingerprints),
        ).otherwise(F.array())

    return bind_once(
        F.transform(tokens, lambda token: F.xxhash64(token)), winnow_token_hashes
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of the hashes in two fingerprint arrays, or 1.0 if both are empty."""
    left, right = left["hash"], right["hash"]
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _update_rolling_hash(state: Column, change: Column) -> Column:
    return _rotate_left(state, 1).bitwiseXOR(change)


def _rolling_hashes(token_hashes: Column, k: int) -> Column:
    """Compute each k-gram's cyclic polynomial hash. Each step rotates it, adds a token and removes the oldest."""
    incoming_hashes = F.slice(token_hashes, k + 1, F.size(token_hashes))
    updates = F.transform(
        incoming_hashes,
        lambda token_hash, i: token_hash.bitwiseXOR(_rotate_left(token_hashes[i], k)),
    )
    run_starts = F.sequence(
        F.lit(1), F.greatest(F.size(token_hashes) - k + 1, F.lit(1)), F.lit(_RUN_LENGTH)
    )

    def hash_run(changes: Column, start: Column) -> Column:
        initial_hash = F.aggregate(
            F.slice(token_hashes, start, k), F.lit(0).cast("long"), _update_rolling_hash
        )
        return F.aggregate(
            F.slice(changes, start, _RUN_LENGTH - 1),
            F.array(initial_hash),
            lambda hashes, change: F.array_append(
                hashes, _update_rolling_hash(F.element_at(hashes, -1), change)
            ),
        )

    return bind_once(
        updates,
        lambda changes: F.flatten(
            F.transform(run_starts, lambda start: hash_run(changes, start))
        ),
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Return the position of each sliding window's rightmost minimum, doubling the covered width on each pass."""

    def merge_windows(step: int, minima: Column) -> Column:
        return F.zip_with(
            minima,
            F.slice(minima, step + 1, F.size(minima)),
            lambda left, right: F.when(hashes[right] <= hashes[left], right).otherwise(
                left
            ),
        )

    minima, width = F.sequence(F.lit(0), F.size(hashes) - 1), 1
    while width < window:
        step = min(width, window - width)
        minima, width = bind_once(minima, partial(merge_windows, step)), width + step
    return F.slice(minima, 1, F.greatest(F.size(hashes) - window + 1, F.lit(1)))
