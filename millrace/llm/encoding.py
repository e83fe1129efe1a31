"""Encode text as token ids inside Spark tasks, using a ``tokenizers`` JSON file."""

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from millrace.llm.ragged import RaggedArray
from millrace.llm.words import EncodedWords
from millrace.sources import files

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 20 * 1024 * 1024
_TEXTS_PER_CALL = 256

# Tokenizer pipeline steps that never cross whitespace, so each word is processed independently.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``$TOKENIZER_DIR``."""
    return f"{os.environ[TOKENIZER_FOLDER_VARIABLE].rstrip('/')}/{name}"


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer definition that is read once and broadcast, so tasks need no file access."""

    digest: str
    definition: Broadcast = field(compare=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read a JSON tokenizer from the local file system, falling back to Spark's file systems."""
        location = f"file://{os.path.abspath(path)}" if os.path.isfile(path) else path
        content = files.read_bytes(spark, location)
        digest = hashlib.sha256(content).hexdigest()
        return cls(digest, spark.sparkContext.broadcast(content.decode()))

    def settings(self) -> dict:
        """Return the parsed tokenizer definition."""
        return json.loads(self.definition.value)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids, without added special tokens, truncation or padding."""
        return _get_encoder(self).encode(texts)

    def count(self, texts: pa.Array) -> list[int]:
        """Return the token count of each text."""
        return [len(encoding) for encoding in _get_encoder(self).encodings(texts)]


def encodes_words_independently(settings: dict) -> bool:
    """Return whether encoding a text is known to equal concatenating its words' token ids."""
    normalizers = _steps(settings["normalizer"], "normalizers")
    splitter, *remaining_steps = _steps(settings["pre_tokenizer"], "pretokenizers") or [
        None
    ]
    return (
        all(step in _WORD_LEVEL_NORMALIZERS for step in normalizers)
        and splitter in _WORD_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and has_plain_added_tokens(settings)
    )


def has_plain_added_tokens(settings: dict) -> bool:
    """Return True if no added token contains whitespace or strips adjacent whitespace."""
    return not any(
        token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in settings["added_tokens"]
    )


class _Encoder:
    """A Python worker's tokenizer. Caches token ids per word when that gives identical results."""

    def __init__(self, definition: str):
        # Spark gives a task one core, so the library must not start a thread for every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = encodes_words_independently(json.loads(definition))
        id_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab().values(), default=0)
        )
        self._words = _RaggedBuffer(np.dtype(np.uint8))
        self._ids = _RaggedBuffer(id_type)

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._by_word:
            return RaggedArray.of_lists(self._library_ids(texts))
        words = EncodedWords.of(texts)
        ids_by_word = RaggedArray.of_lists(
            self._word_ids(words.vocabulary).take(words.codes.values)
        )
        return RaggedArray(ids_by_word.values, ids_by_word.offsets[words.codes.offsets])

    def encodings(self, texts: pa.Array) -> Iterator[Encoding]:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL]
            yield from self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )

    def _library_ids(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [encoding.ids for encoding in self.encodings(texts)], _TOKEN_IDS_TYPE
        )

    def _word_ids(self, unique_words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, using a cache that is cleared when it fills up."""
        cached_words = self._words.rows().to_binary()
        input_idx = pc.index_in(
            cached_words, value_set=unique_words.cast(cached_words.type)
        )
        cache_idx = pc.indices_nonzero(input_idx.is_valid())
        hit_idx = input_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(unique_words)), hit_idx)
        new_words = unique_words.take(miss_idx)
        new_ids = self._library_ids(new_words)
        ids = pa.concat_arrays(
            [self._ids.rows().to_lists().take(cache_idx).cast(_TOKEN_IDS_TYPE), new_ids]
        )

        words_added = self._words.add(RaggedArray.of_bytes(new_words))
        if not (words_added and self._ids.add(RaggedArray.of_lists(new_ids))):
            self._words.count = self._ids.count = 0
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))


class _RaggedBuffer:
    """A fixed-capacity buffer of variable-length rows. Memory is committed only as it fills."""

    def __init__(self, dtype: np.dtype):
        self._values = np.empty(_REMEMBERED_BYTES // dtype.itemsize, dtype)
        self._offsets = np.empty(len(self._values) + 1, np.int32)
        self._offsets[0] = self.count = 0

    def rows(self) -> RaggedArray:
        return RaggedArray(
            self._values[: self._offsets[self.count]], self._offsets[: self.count + 1]
        )

    def add(self, rows: RaggedArray) -> bool:
        """Append the rows if they all fit, and return whether they were appended."""
        start = int(self._offsets[self.count])
        count = self.count + len(rows)
        if max(start + len(rows.values), count) > len(self._values):
            return False
        self._values[start : start + len(rows.values)] = rows.values
        self._offsets[self.count : count + 1], self.count = start + rows.offsets, count
        return True


@lru_cache(maxsize=1)
def _get_encoder(shared: BroadcastTokenizer) -> _Encoder:
    return _Encoder(shared.definition.value)


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else step.get(sequence_key, [step])
