"""Text quality features, vectorized over a batch of full documents."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.ragged import RaggedArray
from millrace.llm.words import EncodedWords, hash_shingles

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()[]-",
    "symbols": b"#$%&*+/<=>@\\^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
    "controls": bytes([*range(9), *range(14, 32), 127]),
}
_CLASS_OF_BYTE = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members)] = _number

_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_SHORT_LINE_BYTES = 30
_SENTENCE_ENDS = list(b".!?\"'")


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return byte, word and line counts and ratios by feature name. Empty text yields zeros."""
    return (
        _compute_byte_statistics(texts)
        | _compute_word_statistics(texts)
        | _compute_line_statistics(texts)
    )


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes = RaggedArray.of_bytes(texts)
    classes = _CLASS_OF_BYTE[text_bytes.values]
    ratios = {
        name: _row_means(text_bytes, classes == idx)
        for idx, name in enumerate(_BYTE_CLASSES)
    }
    return {"bytes": text_bytes.sizes, **ratios}


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = EncodedWords.of(texts)
    codes = words.codes
    lengths = pc.binary_length(words.vocabulary).to_numpy()[codes.values]
    is_uppercase = pc.ascii_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)[
        codes.values
    ]
    return {
        "words": codes.sizes,
        "word_length": _row_means(codes, lengths),
        "short_words": _row_means(codes, lengths <= _SHORT_WORD_BYTES),
        "long_words": _row_means(codes, lengths >= _LONG_WORD_BYTES),
        "shouted_words": _row_means(codes, is_uppercase),
        "repeated_words": _duplicate_ratio(codes),
        "repeated_phrases": _duplicate_ratio(hash_shingles(words.hashes(), 3)),
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    raw_lines = pc.split_pattern(texts, "\n")
    line_bytes = RaggedArray.of_bytes(raw_lines.flatten())
    codes = raw_lines.flatten().dictionary_encode().indices.to_numpy()
    non_empty = line_bytes.sizes > 0
    lines = RaggedArray.of_sizes(codes, np.diff(raw_lines.offsets)).where(non_empty)
    last_bytes = line_bytes.values[line_bytes.offsets[1:][non_empty] - 1]
    return {
        "lines": lines.sizes,
        "line_length": _row_means(lines, line_bytes.sizes[non_empty]),
        "short_lines": _row_means(
            lines, line_bytes.sizes[non_empty] < _SHORT_LINE_BYTES
        ),
        "finished_lines": _row_means(lines, np.isin(last_bytes, _SENTENCE_ENDS)),
        "repeated_lines": _duplicate_ratio(lines),
    }


def _row_means(rows: RaggedArray, values: np.ndarray) -> np.ndarray:
    return rows.with_values(values).reduce(np.add, np.uint32) / np.maximum(
        rows.sizes, 1
    )


def _duplicate_ratio(rows: RaggedArray) -> np.ndarray:
    return (rows.sizes - rows.distinct().sizes) / np.maximum(rows.sizes, 1)
