"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a self-indexed sequence of ids.

Plane 0 stores the most significant bit of every id. The ids are then stably partitioned by that
bit, zeros first, and plane 1 stores their next bit, and so on. This uses no more bits than the ids
themselves, yet rank and select can access, count or locate an id without decoding the others.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

_WORD_BITS = 64
_WORD_DTYPE = np.dtype("<u8")

# Ids are processed in blocks that fit in the CPU cache.
_BLOCK_SIZE = 1 << 15


@dataclass(frozen=True)
class BitPlane:
    """A vector of ``length`` bits in 64-bit words, LSB first, with at least one zero padding bit."""

    words: np.ndarray
    length: int

    @cached_property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before_word[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return (
            np.unpackbits(
                self.words.view(np.uint8), count=self.length, bitorder="little"
            )
            > 0
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        word_idx, bit_idx = np.divmod(positions, _WORD_BITS)
        return (
            self.words[word_idx] >> bit_idx.astype(np.uint64) & np.uint64(1)
        ).astype(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx, bit_idx = np.divmod(positions, _WORD_BITS)
        low_mask = (np.uint64(1) << bit_idx.astype(np.uint64)) - np.uint64(1)
        return self._ones_before_word[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_mask
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each 0-based k in ``ranks``."""
        prefix_counts = self._ones_before_word
        if not bit:
            prefix_counts = np.arange(len(prefix_counts)) * _WORD_BITS - prefix_counts
        word_idx = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self.words[word_idx] if bit else ~self.words[word_idx]
        ranks_in_word = ranks - prefix_counts[word_idx]
        bit_idx = np.zeros(len(ranks), np.uint64)
        for stride in np.array([32, 16, 8, 4, 2, 1], np.uint64):
            low_mask = (np.uint64(1) << bit_idx + stride) - np.uint64(1)
            bit_idx += stride * (np.bitwise_count(words & low_mask) <= ranks_in_word)
        return word_idx * _WORD_BITS + bit_idx.astype(np.int64)

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions in this plane to the next plane, following the given bit values."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    @cached_property
    def _ones_before_word(self) -> np.ndarray:
        return np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]
        )


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of unsigned ids of up to 32 bits."""

    planes: tuple[BitPlane, ...]

    @classmethod
    def build(cls, ids: np.ndarray) -> Self:
        """Build the matrix, with one plane per bit of the largest id."""
        depth = max(1, int(ids.max(initial=0)).bit_length())
        current = ids.astype(_id_dtype(depth))
        packed = np.zeros(
            (depth, (len(ids) // _WORD_BITS + 1) * _WORD_DTYPE.itemsize), np.uint8
        )
        for plane, bit_idx in zip(packed, reversed(range(depth))):
            zeros, ones = [current[:0]], []
            for start in range(0, len(ids), _BLOCK_SIZE):
                block = current[start : start + _BLOCK_SIZE]
                bits = block & (1 << bit_idx) > 0
                block_bytes = np.packbits(bits, bitorder="little")
                plane[start // 8 : start // 8 + len(block_bytes)] = block_bytes
                zeros.append(block.take(np.flatnonzero(~bits)))
                ones.append(block.take(np.flatnonzero(bits)))
            current = np.concatenate(zeros + ones)
        return cls(
            tuple(BitPlane(plane.view(_WORD_DTYPE), len(ids)) for plane in packed)
        )

    @classmethod
    def from_planes(cls, planes: list[bytes], length: int) -> Self:
        """Deserialize the output of ``to_planes``. Rank directories are built lazily."""
        return cls(
            tuple(
                BitPlane(np.frombuffer(plane, _WORD_DTYPE), length) for plane in planes
            )
        )

    def to_planes(self) -> list[bytes]:
        """Serialize the planes as little-endian words."""
        return [plane.words.tobytes() for plane in self.planes]

    def __len__(self) -> int:
        return self.planes[0].length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ids = ids << 1 | bits
            positions = plane.descend(positions, bits)
        return ids

    def count(self, token_id: int) -> int:
        """Count the occurrences of an id."""
        start, end = self._final_span(token_id)
        return int(end - start)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of an id in ascending order."""
        positions = np.arange(*self._final_span(token_id))
        for bit_idx, plane in enumerate(reversed(self.planes)):
            bit = token_id >> bit_idx & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting the partitioning, from the last plane to the first."""
        ids = np.zeros(len(self), _id_dtype(len(self.planes)))
        for bit_idx, plane in enumerate(reversed(self.planes)):
            zeros = ids[: plane.zeros]
            ones = ids[plane.zeros :] | 1 << bit_idx
            bits, ids = plane.bits(), np.empty_like(ids)
            for start in range(0, len(self), _BLOCK_SIZE):
                block = ids[start : start + _BLOCK_SIZE]
                mask = bits[start : start + _BLOCK_SIZE]
                zero_idx = np.flatnonzero(~mask)
                one_idx = np.flatnonzero(mask)
                block[zero_idx], zeros = zeros[: len(zero_idx)], zeros[len(zero_idx) :]
                block[one_idx], ones = ones[: len(one_idx)], ones[len(one_idx) :]
        return ids

    def _final_span(self, token_id: int) -> np.ndarray:
        """Return the contiguous range that an id occupies after partitioning by every plane."""
        span = np.array([0, len(self) if 0 <= token_id < 1 << len(self.planes) else 0])
        for plane, bit_idx in zip(self.planes, reversed(range(len(self.planes)))):
            span = plane.descend(span, token_id >> bit_idx & 1)
        return span


def _id_dtype(depth: int) -> type:
    return np.uint16 if depth <= 16 else np.uint32
