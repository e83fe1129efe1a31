"""Word splitting, shingle hashing and exact Jaccard matching for batches of text."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.ragged import RaggedArray

# The odd multiplier used in Fibonacci hashing: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_CELLS_PER_PRODUCT = 2_000_000


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: a vocabulary of distinct words and each text's indices into it."""

    vocabulary: pa.Array
    codes: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split on ASCII whitespace (U+0020 and U+0009 to U+000D) and encode the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = RaggedArray.of_sizes(
            encoded.indices.to_numpy(), np.diff(word_lists.offsets)
        )
        empty_code = pc.index(encoded.dictionary, "").as_py()
        if empty_code >= 0:
            codes = codes.where(codes.values != empty_code)
        return cls(encoded.dictionary, codes)

    def hashes(self) -> RaggedArray:
        """Return the 64-bit word hashes of each text. Each distinct word is hashed only once."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return self.codes.with_values(vocab_hashes[self.codes.values])


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text, in order, after ASCII lowercasing."""
    return EncodedWords.of(pc.ascii_lower(texts)).hashes()


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words. A shorter text yields one shingle, or none if empty."""
    if width == 1:
        return words
    remaining = np.repeat(words.sizes, words.sizes) - words.places
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    hashes = words.values
    for offset in range(1, width):
        hashes = mix_hashes(hashes) + padded[offset : offset + len(hashes)] * (
            offset < remaining
        )
    return words.with_values(hashes).where((remaining >= width) | (words.places == 0))


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text."""
    return hash_shingles(hash_words(texts), width).distinct()


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix that breaks additive relationships between the inputs."""
    multiplied = hashes * _GOLDEN_RATIO_64
    return multiplied ^ (multiplied >> np.uint64(29))


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold such as 0.8 to a fraction, so float rounding cannot exclude a tie."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10_000)


def jaccard_match_matrix(
    sets: RaggedArray, is_left: np.ndarray, is_right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean (left, right) matrix of the set pairs that meet the Jaccard threshold."""
    intersection = _intersection_sizes(sets, is_left, is_right)
    union = np.add.outer(sets.sizes[is_left], sets.sizes[is_right]) - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def _intersection_sizes(
    sets: RaggedArray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared values.

    Values that occur in only one set are skipped, so a set's result against itself is not valid.
    """
    order = np.argsort(sets.values)
    values = sets.values[order]
    rows = sets.rows[order]
    adjacent_equal = values[1:] == values[:-1]
    equals_prev = np.append(False, adjacent_equal)
    equals_next = np.append(adjacent_equal, False)
    is_shared = (equals_prev | equals_next)[: len(values)]
    rows = rows[is_shared]
    columns = np.cumsum(~equals_prev[: len(values)][is_shared]) - 1

    overlaps = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    column_count = int(columns[-1]) + 1 if len(columns) else 0
    chunk_size = max(1, _CELLS_PER_PRODUCT // len(sets))
    for start in range(0, column_count, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, column_count - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[is_left] @ incidence[is_right].T).astype(np.int64)
    return overlaps
