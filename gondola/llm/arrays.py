"""The few NumPy building blocks that tasks use to work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where the runs of equal neighbours start, and where the last one ends."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def delta_encode(values: np.ndarray) -> np.ndarray:
    """The steps between unsigned values, in a row per byte. Of mostly rising values, these compress far better."""
    return (
        np.diff(values, prepend=values.dtype.type(0))
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.copy()
    )


def delta_decode(gaps: np.ndarray) -> np.ndarray:
    """The values that :func:`to_gaps` was given."""
    steps = np.column_stack(gaps).ravel().view(f"u{len(gaps)}")
    return steps.cumsum(dtype=steps.dtype)


@dataclass(frozen=True)
class RaggedArray:
    """One list of values per row, stored end to end."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> RaggedArray:
        """The given rows, of which there must be at least one."""
        return cls(np.concatenate(rows), sizes_to_offsets([len(row) for row in rows]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, keep: np.ndarray) -> RaggedArray:
        """The same rows with only the marked values."""
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.bounds))

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Each row's values combined by ``operation``; zero for an empty row."""
        result = np.zeros(len(self), self.values.dtype)
        filled = self.sizes > 0
        result[filled] = operation.reduceat(self.values, self.bounds[:-1][filled])
        return result

    def to_arrow(self) -> pa.ListArray:
        """The rows of 64-bit values as an ``array<bigint>`` column."""
        return pa.ListArray.from_arrays(self.bounds, self.values.view(np.int64))


class KeyIndex:
    """A read-only hash table from distinct unsigned 64-bit keys to their positions."""

    def __init__(self, keys: np.ndarray):
        scattered = keys * GOLDEN_GAMMA
        order = np.argsort(scattered)
        bits = max(len(keys).bit_length() + 1, 14)
        self._keys = np.append(scattered[order], ~np.uint64(0))
        self._positions = np.append(order, -1).astype(np.int32)
        self._shift = 64 - bits
        self._first = np.searchsorted(
            self._keys, np.arange(1 << bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        wanted = keys * GOLDEN_GAMMA
        at = self._first.take((wanted >> self._shift).view(np.int64)).astype(np.int64)
        behind = np.flatnonzero(self._keys.take(at) < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self._keys.take(at[behind]) < wanted[behind]]
        return np.where(self._keys.take(at) == wanted, self._positions.take(at), -1)
