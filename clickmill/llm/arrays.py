"""NumPy helpers for hashing and ragged arrays."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Shifts and multipliers of the MurmurHash3 (4 bytes) and SplitMix64 (8 bytes) finalisers.
_FINALISERS = {
    4: (16, 0x85EBCA6B, 13, 0xC2B2AE35, 16),
    8: (30, 0xBF58476D1CE4E5B9, 27, 0x94D049BB133111EB, 31),
}


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash finaliser to unsigned 32-bit or 64-bit values."""
    shift, factor, next_shift, next_factor, last_shift = _FINALISERS[values.itemsize]
    mixed = values ^ (values >> shift)
    mixed *= factor
    mixed ^= mixed >> next_shift
    mixed *= next_factor
    mixed ^= mixed >> last_shift
    return mixed


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)


def spans(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``sizes``."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from the previous row in any column. The first is always flagged."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal rows."""
    starts = np.flatnonzero(change_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


class Ragged(NamedTuple):
    """Variable-length rows, stored as a flat array of values and the size of each row."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        return cls(
            np.concatenate(rows), np.fromiter(map(len, rows), np.int64, len(rows))
        )

    @classmethod
    def stack(cls, parts: Sequence["Ragged"]) -> "Ragged":
        return cls(*map(np.concatenate, zip(*parts)))

    @classmethod
    def side_by_side(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate horizontally, so that output row i joins row i of every part."""
        row_order = (
            np.arange(len(parts) * len(parts[0].sizes))
            .reshape(len(parts), -1)
            .T.ravel()
        )
        return cls(
            cls.stack(parts).take(row_order).values, sum(part.sizes for part in parts)
        )

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype: type) -> "Ragged":
        """Deserialize a column produced by ``to_binary``."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
        return cls(values, np.diff(offsets) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Serialize each row to raw bytes, which Spark transfers far faster than numeric arrays."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.sizes), [None, offsets, data]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    @property
    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.sizes)])

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return spans(0, self.sizes)

    def rows(self) -> list[np.ndarray]:
        offsets = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row sizes and the given values."""
        return Ragged(values, self.sizes)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        sizes = self.sizes[row_indices]
        return Ragged(self.values[spans(self.starts[row_indices], sizes)], sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(
            self.values[indices], np.diff(np.searchsorted(indices, self.offsets))
        )

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``ufunc``. Empty rows reduce to 0."""
        non_empty = self.sizes > 0
        reduced = ufunc.reduceat(self.values, self.starts[non_empty])
        result = np.zeros((len(non_empty), *reduced.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def sorted(self) -> "Ragged":
        result = self.holding(self.values.copy())
        for row in result.rows():
            row.sort()
        return result

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        sorted_rows = self.sorted()
        is_first = change_mask(sorted_rows.values)
        is_first[self.starts[self.sizes > 0]] = True
        return sorted_rows.where(is_first)
