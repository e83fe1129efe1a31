"""Brute-force reference implementations that compute the operators' expected results."""

import re
import string
import struct
from collections.abc import Iterable, Mapping
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from millrace.llm.encoding import tokenizer_path

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def build_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Return the ``width``-word shingles, or one shingle of all words if there are fewer."""
    words = split_words(text)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def is_similar(left: set, right: set, threshold: float = 0.8) -> bool:
    """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    overlap = len(left & right)
    ratio = _to_fraction(threshold)
    union = len(left) + len(right) - overlap
    return overlap > 0 and overlap * ratio.denominator >= union * ratio.numerator


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def near_duplicate_rows(texts: Mapping[int, str | None], width: int) -> list[tuple]:
    """Compare all document pairs and return (id, shingle count, component id, kept) rows."""
    sets = {doc_id: build_shingles(text, width) for doc_id, text in texts.items()}
    edges = [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]
    roots = components(sets, edges)
    return [(node, len(sets[node]), root, node == root) for node, root in roots.items()]


def deduplicated_line_rows(
    texts: Mapping[int, str | None], threshold: float = 0.8
) -> list[tuple]:
    """Compare all line pairs and return (id, deduped text, line count, removed count, kept) rows."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        retained = []
        for line in lines:
            words = frozenset(split_words(line))
            if not any(is_similar(words, other, threshold) for other in seen):
                retained.append(line)
            seen.add(words)
        removed = len(lines) - len(retained)
        deduped = None if text is None else "\n".join(retained)
        rows.append(
            (
                doc_id,
                deduped,
                len(lines),
                removed,
                not removed or bool(split_words(deduped)),
            )
        )
    return rows


def reference_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    """Encode the full text with the ``tokenizers`` library, without adding special tokens."""
    return _tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def _to_fraction(threshold: float) -> Fraction:
    return Fraction(str(threshold))
