"""Ragged arrays: variable-length lists stored as flat values and offsets, for vectorised processing of text batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the total size."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of entries with equal ``keys``, followed by the number of entries."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists where list ``i`` is ``values[bounds[i]:bounds[i + 1]]``. Every value belongs to a list."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> RaggedArray:
        """View an Arrow string or binary array as lists of ``dtype``. Nulls become empty lists."""
        array = _combine_chunks(array.cast(pa.large_binary()))
        array = array.fill_null(b"") if array.null_count else array
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """View a numeric Arrow list array as a ragged array. Nulls become empty lists."""
        array = _combine_chunks(array)
        return cls(
            array.flatten().to_numpy(),
            sizes_to_bounds(array.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        sizes = self.sizes[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_bounds(sizes),
        )

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean ``mask``, preserving the number of lists."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list. Values may be rows of a matrix."""
        dtype = np.int64 if self.values.dtype == bool else self.values.dtype
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        non_empty = np.flatnonzero(self.sizes)
        totals[non_empty] = np.add.reduceat(
            self.values, self.bounds[non_empty], dtype=dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def make_struct_list_array(
    bounds: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        bounds.astype(np.int32), make_struct_array(**fields)
    )


def _combine_chunks(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
