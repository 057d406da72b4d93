"""Numpy helpers for the batches that a task works on."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths, held end to end; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """A view of non-null Arrow strings or binaries as rows of numbers."""
        _, offsets, data = (array := array.cast(pa.large_binary())).buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def concatenate(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        values = np.concatenate([part.values for part in parts])
        return cls.from_lengths(
            values, np.concatenate([part.lengths for part in parts])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return RaggedArray.from_lengths(self.values[spans(starts, lengths)], lengths)

    def where(self, kept: np.ndarray) -> RaggedArray:
        """The same rows with only the values that a mask keeps."""
        return RaggedArray(
            self.values[kept],
            self.offsets - np.searchsorted(np.flatnonzero(~kept), self.offsets),
        )

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Rows of the same lengths with other values."""
        return RaggedArray(values, self.offsets)

    def ended_by(self, value: int) -> RaggedArray:
        return RaggedArray.from_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def sums(self) -> np.ndarray:
        """Each row's total, in 64 bits; zero for an empty row."""
        totals = np.zeros(
            len(self), np.float64 if self.values.dtype.kind == "f" else np.int64
        )
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(
            self.values, self.offsets[:-1][filled], dtype=totals.dtype
        )
        return totals

    def to_arrow(self, kind: pa.DataType | None = None) -> pa.Array:
        """The bytes of each row, as Arrow binaries or as strings."""
        offsets = (
            pa.array(self.offsets * self.values.itemsize).cast(pa.int32()).buffers()[1]
        )
        return pa.Array.from_buffers(
            kind or pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length`` one after the other."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal neighbours starts, and its length."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For integers a sort is several times faster than the hashing of ``np.unique``."""
    ordered = np.sort(values)
    return ordered[find_runs(ordered)[0]]


def find_in_sorted(
    ordered: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted values occur in a sorted array, and the places of those that do."""
    places = np.searchsorted(ordered, wanted)
    found = places < len(ordered)
    found[found] = ordered[places[found]] == wanted[found]
    return found, places[found]


def drop_overlapping_matches(positions: np.ndarray) -> np.ndarray:
    """Thin sorted starts of two-symbol matches as a left-to-right scan would: of ``aaaa`` the first and third."""
    index = np.arange(len(positions))
    starts, lengths = find_runs(positions - index)
    return positions[(index - np.repeat(starts, lengths)) & 1 == 0]


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that cover all items and weigh at most ``limit``, unless one item alone weighs more."""
    reached = np.cumsum(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    reached, reached[start] - weights[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 step: a bijection of 64-bit integers whose output looks random."""
    values = values.astype(np.uint64, copy=False) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def label_connected_components(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the edges connect it to."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots
