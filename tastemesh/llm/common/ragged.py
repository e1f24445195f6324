"""Ragged arrays stored as flat values and offsets, matching Arrow's list layout."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def split_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last item, fits ``budget``."""
    starts = np.flatnonzero(run_starts(lengths_to_offsets(weights)[:-1] // budget))
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows.

    Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Every value belongs to a row.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_sets(cls, row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> Self:
        """Group values by row index, sorted and deduplicated. Values must be below 2**32."""
        keys = np.sort(row_indices << 32 | values)
        keys = keys[run_starts(keys)]
        return cls(
            keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(n_rows + 1) << 32)
        )

    @classmethod
    def of_bytes(cls, rows: Sequence[bytes], dtype: DTypeLike = np.uint8) -> Self:
        lengths = (
            np.fromiter(map(len, rows), np.int64, len(rows)) // np.dtype(dtype).itemsize
        )
        return cls.of_lengths(np.frombuffer(b"".join(rows), dtype), lengths)

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> Self:
        """Read the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> Self:
        """Convert a numeric list column. Nulls become empty rows."""
        values = column.flatten().to_numpy(zero_copy_only=False)
        return cls.of_lengths(values, column.value_lengths().fill_null(0).to_numpy())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each item of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def sum(self, per_value: np.ndarray, dtype: DTypeLike = None) -> np.ndarray:
        """Sum ``per_value``, which is aligned with ``values``, within each row."""
        is_nonempty = self.lengths > 0
        nonempty_sums = np.add.reduceat(
            per_value, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        totals = np.zeros((len(self), *nonempty_sums.shape[1:]), nonempty_sums.dtype)
        totals[is_nonempty] = nonempty_sums
        return totals

    def take(self, row_indices: np.ndarray) -> Self:
        lengths = self.lengths[row_indices]
        return self.of_lengths(
            self.values[spans(self.offsets[row_indices], lengths)], lengths
        )

    def heads(self, lengths: np.ndarray) -> Self:
        """Return the first ``lengths[i]`` values of each row ``i``."""
        return self.of_lengths(self.values[spans(self.offsets[:-1], lengths)], lengths)

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        return type(self)(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def merge(self, row_offsets: np.ndarray) -> Self:
        """Concatenate the rows between each consecutive pair of ``row_offsets``."""
        return type(self)(self.values, self.offsets[row_offsets])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
