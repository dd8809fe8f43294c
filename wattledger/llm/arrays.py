"""NumPy helpers for vectorized processing of Arrow batches within tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 20
_ROW_BYTES = 256


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows; row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> Self:
        """Build an array whose row i is ``range(starts[i], starts[i] + sizes[i])``."""
        shifts = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return cls.of_sizes(np.arange(len(shifts)) + shifts, sizes)

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        """Convert an Arrow list array. Null lists become empty rows, and null elements become NaN."""
        values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
        return cls.of_sizes(values, pc.list_value_length(lists).fill_null(0).to_numpy())

    def to_arrow(self, dtype: type) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.astype(dtype)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> Self:
        """Return an array with the same offsets and the given values."""
        return type(self)(values, self.offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> Self:
        indices = self.of_ranges(
            self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )
        return indices.holding(self.values[indices.values])

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.where(sorted_rows.changes())

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        changed = np.ones(len(self.values) + 1, bool)
        changed[1:-1] = self.values[1:] != self.values[:-1]
        changed[self.offsets] = True
        return changed[:-1]

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        sums = np.zeros(len(self), dtype)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64)
    hashes += 0x9E3779B97F4A7C15
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``keys``, or -1 if it is absent."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def slices_by_size(row_bytes: np.ndarray) -> Iterator[slice]:
    """Split rows of the given byte sizes into slices of about 1 MB, to keep intermediate arrays small."""
    sizes = row_bytes.astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_column(column: pa.Array) -> Iterator[slice]:
    """Apply ``slices_by_size`` to a string or binary column."""
    return slices_by_size(pc.binary_length(column).fill_null(0).to_numpy())


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones by applying ``slice_column`` to the given column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_column(batch[column])
    )
