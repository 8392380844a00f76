"""A double-array trie (Aoe, 1989) with vectorised prefix search from every position in a text."""

from collections import Counter, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

NO_VALUE = -1
_ROOT = 0


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie in which state s transitions to ``t = base[s] + c`` on symbol c if ``check[t] == s``.

    ``symbols`` maps the keys' code points to symbol IDs starting at 1. All other code points map to 0, with
    out-of-range ones clipped to the last entry.
    """

    symbols: np.ndarray
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[str, int]) -> "DoubleArrayTrie":
        """Build a trie using first-fit placement of each state's children. Frequent characters get low symbol IDs."""
        symbol_ids = {
            char: rank
            for rank, (char, _) in enumerate(Counter("".join(values)).most_common(), 1)
        }
        occupied, first_free = bytearray([1]), 1
        base, check, value = {}, {}, {}
        queue = deque([(_ROOT, 0, sorted(values))])
        while queue:
            state, depth, keys = queue.popleft()
            branches = {
                char: list(group)
                for char, group in groupby(keys, lambda key: key[depth : depth + 1])
            }
            if terminal_keys := branches.pop("", None):
                value[state] = values[terminal_keys[0]]
            if branches:
                base[state] = _find_free_base(
                    occupied, sorted(symbol_ids[char] for char in branches), first_free
                )
                for char, group in branches.items():
                    child = base[state] + symbol_ids[char]
                    occupied[child], check[child] = 1, state
                    queue.append((child, depth + 1, group))
                first_free = occupied.find(0, first_free)

        size = max(base.values(), default=0) + len(symbol_ids) + 1
        symbols = {ord(char): rank for char, rank in symbol_ids.items()}
        return cls(
            _to_dense_array(symbols, max(symbols, default=0) + 2, 0),
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, NO_VALUE),
            _to_dense_array(value, size, NO_VALUE),
        )

    def matches(
        self, code_points: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and values of matching keys for each key length, starting at 1.

        A key that starts at position i must end at or before ``limits[i]``.
        """
        symbols = self.symbols.take(code_points, mode="clip")
        starts = np.arange(len(code_points))
        states = np.full(len(code_points), _ROOT, np.int32)
        length = 0
        while len(starts):
            next_states = self.base.take(states) + symbols[length:].take(starts)
            active = np.flatnonzero(self.check.take(next_states) == states)
            starts = starts[active]
            states = next_states[active]
            length = length + 1
            values = self.value.take(states)
            matched = np.flatnonzero(values != NO_VALUE)
            yield starts[matched], values[matched]
            active = np.flatnonzero(starts + length < limits[starts])
            starts, states = starts[active], states[active]


def _find_free_base(occupied: bytearray, symbols: list[int], first_free: int) -> int:
    """Return the smallest base that maps every symbol to a free slot, extending ``occupied`` so that one exists."""
    padding = bytes(symbols[-1] + 2)
    if not occupied.endswith(padding):
        occupied.extend(padding)
    slot = occupied.find(0, max(first_free, symbols[0]))
    while any(occupied[slot - symbols[0] + symbol] for symbol in symbols[1:]):
        slot = occupied.find(0, slot + 1)
    return slot - symbols[0]


def _to_dense_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
