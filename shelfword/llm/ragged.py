"""Ragged arrays: variable-length lists stored contiguously for vectorised NumPy operations."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


def counts_to_offsets(counts: ArrayLike) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> Self:
        combined = lists.combine_chunks()
        return cls(
            combined.flatten().to_numpy(),
            counts_to_offsets(combined.value_lengths().to_numpy()),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.counts)

    def places(self) -> np.ndarray:
        """Return each value's position within its list."""
        return concat_ranges(np.zeros(len(self), np.int64), self.counts)

    def with_values(self, values: np.ndarray) -> Self:
        return type(self)(values, self.offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter each list to the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> Self:
        """Select the lists at ``indices``, in the given order."""
        counts = self.counts[indices]
        return type(self)(
            self.values[concat_ranges(self.offsets[indices], counts)],
            counts_to_offsets(counts),
        )

    def reduce(self, operation: np.ufunc, dtype: type) -> np.ndarray:
        """Reduce each list with ``operation``, returning 0 for empty lists."""
        results = np.zeros(len(self), dtype)
        non_empty = self.counts > 0
        values = self.values[: self.offsets[-1]]
        results[non_empty] = operation.reduceat(
            values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return results

    def sums(self) -> np.ndarray:
        return self.reduce(
            np.add, np.float64 if self.values.dtype.kind == "f" else np.int64
        )
