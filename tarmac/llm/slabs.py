"""Helpers for running NumPy kernels on *batches*: a few whole texts concatenated into one array.

A kernel's memory use therefore scales with the batch size, not the partition size. A text much longer
than a batch is processed in *chunks* whose partial results combine exactly, so it needs only a few times
its own size in memory.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_SIZE = 1 << 17
PART_SIZE = 1 << 18

_WHITESPACE_PATTERN = re.compile(rb"\s")


def iter_batches(values: pa.Array, batch_size: int = BATCH_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``batch_size`` bytes or list elements."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // batch_size).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def iter_word_aligned_chunks(data: bytes | memoryview) -> Iterator[bytes | memoryview]:
    """Yield consecutive chunks of about ``PART_SIZE`` bytes, split before ASCII whitespace to keep words intact."""
    start = 0
    while boundary := _WHITESPACE_PATTERN.search(data, start + PART_SIZE):
        yield data[start : boundary.start()]
        start = boundary.start()
    yield data[start:]


def iter_overlapping_chunks(
    values: np.ndarray, overlap: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start, chunk)`` for each chunk of ``PART_SIZE`` values, extended by the next ``overlap`` values."""
    for start in range(0, len(values) - overlap, PART_SIZE):
        yield start, values[start : start + PART_SIZE + overlap]


def map_batches(
    values: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_size: int = BATCH_SIZE,
) -> Column:
    """Apply a kernel to a column of texts or arrays in batches. It must return one result per input value."""

    @F.arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_batches(batch, batch_size))
        # Release memory that Arrow would otherwise retain while this worker idles during other stages.
        pa.default_memory_pool().release_unused()

    return apply_kernel(values)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte offsets of the texts. Texts must not be null."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pad_texts(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Prepend ``before`` and append ``after`` to each text, treating null as an empty string."""
    return pc.binary_join_element_wise(
        before, texts.cast(pa.string()), after, "", null_handling="replace"
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_utf8_buffers``, but return Unicode code points and character offsets."""
    return _decode_utf8(to_utf8_buffers(texts)[0].data), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def iter_code_point_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the code points of each word-aligned chunk, with all text offsets relative to the chunk start."""
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    for code_points in map(
        _decode_utf8, iter_word_aligned_chunks(to_utf8_buffers(texts)[0].data)
    ):
        yield code_points, offsets
        offsets = offsets - len(code_points)


def normalise_code_points(code_points: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase the code points, replacing those outside the given major Unicode categories with 0."""
    lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup).tolist():
        character = chr(code_point)
        lookup[code_point] = (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
    return lookup.take(code_points)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def _decode_utf8(data: memoryview) -> np.ndarray:
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
