"""Variable-length rows stored in one flat array, for vectorized NumPy operations on a batch."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        """Split ``values`` into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Self:
        """Build from the rows of a matrix."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        """Build from an Arrow list array, which must not contain nulls."""
        return cls.of_sizes(lists.flatten().to_numpy(), np.diff(lists.offsets))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Build from the UTF-8 bytes of an Arrow string array, which must not contain nulls."""
        binary = texts.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def with_values(self, values: np.ndarray) -> Self:
        """Return an array with the same offsets and the given values."""
        return type(self)(values, self.offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def append(self, value: int) -> Self:
        """Return a copy with ``value`` appended to every row."""
        return self.of_sizes(
            np.insert(self.values, self.offsets[1:], value), self.sizes + 1
        )

    def reduce(self, ufunc: np.ufunc, dtype: type | None = None) -> np.ndarray:
        """Reduce each row with a ufunc such as ``np.add``. Empty rows reduce to 0."""
        result = np.zeros(len(self), dtype or self.values.dtype)
        non_empty = self.sizes > 0
        result[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return result

    def distinct(self) -> Self:
        """Return a copy with each row sorted in ascending order and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return self.with_values(values).where(is_first)

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing each row's raw bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)
