"""The pigeonring filter for 64-bit fingerprints (Qin and Xiao, 2018).

A fingerprint is split into m segments arranged in a ring. If two fingerprints differ in at most t
bits, then some segment starts a *viable chain*: for every l, the first l segments from there differ in
at most l * t / m bits. Bucket keys enforce the first links of a chain, and the later links are checked on
candidate pairs. Only the remaining candidates get the full Hamming distance check.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from tarmac.llm.slabs import sizes_to_offsets, concat_ranges, find_run_starts

FINGERPRINT_BITS = 64
EDGE_SCHEMA = "node long, neighbour long"

_CANDIDATE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Pigeonring:
    """A ring of ``max_distance + 1`` segments, bucketed on the first ``keyed_links`` segments of each chain.

    ``keyed_links`` affects performance only, not the result. At distance 4, two links give 10 keys of about
    19 bits per fingerprint, three give 25 keys of 26 bits, and four give 70 keys of 32 bits.
    """

    max_distance: int = 4
    keyed_links: int = 3

    def __post_init__(self):
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2 or self.keyed_links < 1:
            raise ValueError(
                "max_distance must lie between 0 and 31, and keyed_links must be positive"
            )

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, chain_length: int) -> int:
        """Return the maximum number of differing bits in a viable chain of ``chain_length`` segments."""
        return chain_length * self.max_distance // self.segments

    def key_masks(self) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` tuples used to build bucket keys.

        A pair with a viable chain from ``start`` agrees on all bits of at least one of that start's masks.
        A differing bit affects only one half of a segment, so there is one mask for each way of excluding as
        many half-segments as the budgets allow.
        """
        chain_length = min(self.keyed_links, self.segments)
        return [
            (
                start,
                self._chain(start, chain_length)
                - sum(self._half(2 * start + half) for half in excluded_halves),
            )
            for start in range(self.segments)
            for excluded_halves in combinations(
                range(2 * chain_length), self.budget(chain_length)
            )
            if all(
                count <= self.budget(half // 2 + 1)
                for count, half in enumerate(excluded_halves, 1)
            )
        ]

    def within_distance(
        self, differences: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the indices of XORed pairs that have a viable chain from their start and pass the Hamming check."""
        candidates = np.arange(len(differences))
        for chain_length in range(2, self.segments):
            masks = np.array(
                [self._chain(start, chain_length) for start in range(self.segments)],
                np.uint64,
            )
            candidates = candidates[
                np.bitwise_count(differences[candidates] & masks[starts[candidates]])
                <= self.budget(chain_length)
            ]
        return candidates[
            np.bitwise_count(differences[candidates]) <= self.max_distance
        ]

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges connecting the groups of all near-duplicate fingerprints in each tile, for ``mapInArrow``.

        Input rows have tile, probe, start, fingerprint and group, and must be sorted by tile with probes first.
        Each probe is compared with the later rows of its tile. Rows already connected to it are skipped,
        so there is at most one edge per row, however dense the tile is.
        """
        for table in _rebatch_by_tile(batches):
            tile = table["tile"].to_numpy()
            start = table["start"].to_numpy()
            fingerprint = table["fingerprint"].to_numpy().view(np.uint64)
            group_ids, group_indices = np.unique(
                table["group"].to_numpy(), return_inverse=True
            )
            roots = np.arange(len(group_ids))
            row_indices = np.arange(len(tile))
            n_candidates = (
                np.searchsorted(tile, tile, side="right") - row_indices - 1
            ) * table["probe"].to_numpy()
            for probes in np.split(
                row_indices,
                find_run_starts(
                    sizes_to_offsets(n_candidates)[:-1] // _CANDIDATE_BATCH_SIZE
                )[1:],
            ):
                left = np.repeat(probes, n_candidates[probes])
                right = concat_ranges(probes + 1, n_candidates[probes])
                row_roots = roots[group_indices]
                disconnected = row_roots[left] != row_roots[right]
                left = left[disconnected]
                right = right[disconnected]
                matches = self.within_distance(
                    fingerprint[left] ^ fingerprint[right], start[left]
                )
                roots = _union_pairs(
                    roots, group_indices[left[matches]], group_indices[right[matches]]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"node": group_ids[non_roots], "neighbour": group_ids[roots[non_roots]]}
            )

    def _half(self, index: int) -> int:
        n_halves = 2 * self.segments
        index %= n_halves
        return (1 << FINGERPRINT_BITS * (index + 1) // n_halves) - (
            1 << FINGERPRINT_BITS * index // n_halves
        )

    def _chain(self, start: int, chain_length: int) -> int:
        return sum(self._half(2 * start + half) for half in range(2 * chain_length))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        tile = table["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile, tile[-1]))
        pending = table.slice(last_tile_start).to_batches()
        if last_tile_start:
            yield table.slice(0, last_tile_start)
    if pending:
        yield pa.Table.from_batches(pending)


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: attach larger roots to smaller ones and compress paths until all pairs are merged."""
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
