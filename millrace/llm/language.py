"""Compression-based language identification.

Each language gets a Zstandard raw-content dictionary of its most frequent words. A text compresses
best with the dictionary of its own language, which contains many of its words and substrings.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    lower,
    min_by,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from millrace.llm.batches import Columns, map_partitions, split_text_batches
from millrace.llm.ragged import RaggedArray
from millrace.llm.tables import deduplicate_by_key, get_document_texts
from millrace.operators.fitted import FittedArtifact
from millrace.operators.joins import sparse_join
from millrace.operators.layout import repartition_small_scan
from millrace.workspace import ScratchSpace

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 1024
DICTIONARY_BYTES = 128 * 1024
MODEL_BYTES = 32 * 1024 * 1024

# Matches the letters retained by ``_normalize_texts``. Scripts without spaces are split into
# 32-character words.
_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}]{1,32}"
_VOCABULARY_BUCKETS = 64

# Compress in independent blocks, or a long text would match itself more than the dictionary.
_BLOCK_BYTES = 4096
_LEVEL, _SHORTEST_MATCH = 5, 4

# Zstandard stores a block raw unless compression saves several bytes, which would hide the small
# differences that identify a short text's language. Padding makes every block worth compressing.
_PADDING = bytes(32)
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.uint8(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)]
)


@dataclass(frozen=True)
class LanguageModel(FittedArtifact):
    """One compression dictionary per language, ordered by descending document count."""

    dictionaries: dict[str, str]

    @classmethod
    def fit(
        cls, documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
    ) -> Self:
        """Fit on documents with a non-null ``lang`` and at least one letter in ``text``.

        Up to ``sample_documents`` distinct texts are sampled per language and read in full.
        Sampling is by text hash, so duplicates carry no extra weight. With many languages, the
        dictionary size is reduced to keep the total within ``MODEL_BYTES``.
        """
        deduplicated = deduplicate_by_key(
            documents.select("doc_id", "text", col("lang").cast("string"))
        )
        labelled = deduplicated.where(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        text_hash = xxhash64("text")
        with ScratchSpace(deduplicated.sparkSession, "languages") as scratch:
            sampled_ids = scratch.table(
                labelled.groupBy(
                    "lang", pmod(text_hash, lit(sample_documents)).alias("slot")
                ).agg(
                    min_by("doc_id", text_hash).alias("doc_id"),
                    count("*").alias("documents"),
                )
            )
            doc_counts = dict(
                sampled_ids.groupBy("lang").agg(F.sum("documents")).collect()
            )
            max_bytes = min(DICTIONARY_BYTES, MODEL_BYTES // max(len(doc_counts), 1))
            sample = sparse_join(labelled, sampled_ids.select("doc_id"), "doc_id")
            dictionaries = dict(_build_dictionaries(sample, max_bytes).collect())
        languages_by_frequency = sorted(
            doc_counts, key=lambda lang: (-doc_counts[lang], lang)
        )
        return cls(
            {lang: dictionaries.get(lang, "") for lang in languages_by_frequency}
        )

    def predict(self, documents: DataFrame, min_margin: float = 0.01) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``margin`` and ``rejected`` per document.

        ``lang_pred`` is the language whose dictionary compresses the full text best, with ties
        going to the more frequent language. ``margin`` is the fraction of bytes saved over the
        runner-up, and predictions below ``min_margin`` are ``rejected``. ``score`` maps the margin
        to the range 0 to 1, with 0.5 at ``min_margin``.

        Null texts and texts without letters are rejected as ``und`` with score 0, as are all texts
        if the model has no languages. With a single language the margin is 1. Ids, duplicate rows
        and other columns follow the package conventions.
        """
        broadcast_dictionaries = documents.sparkSession.sparkContext.broadcast(
            self.dictionaries
        )
        schema = "doc_id bigint, lang_pred string, margin double"
        predictions = map_partitions(
            repartition_small_scan(get_document_texts(documents)),
            partial(_classify, broadcast_dictionaries),
            schema,
        )
        margin = zeroifnull("margin")
        return predictions.select(
            "doc_id",
            coalesce("lang_pred", lit(UNDETERMINED)).alias("lang_pred"),
            zeroifnull(try_divide(margin, margin + min_margin)).alias("score"),
            margin.alias("margin"),
            (col("lang_pred").isNull() | (margin < min_margin)).alias("rejected"),
        )


def _build_dictionaries(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Build each language's dictionary from the words with the highest document frequency.

    The most frequent words come last, where back-references are cheapest. Words are first ranked
    within hash buckets, so that no task sorts a language's entire vocabulary.
    """
    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    counts = (
        sample.select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    ranked = counts.withColumn("order", struct("count", xxhash64("word"), "word"))
    candidates = _select_top_words(
        ranked, max_bytes, pmod(F.hash("word"), lit(_VOCABULARY_BUCKETS))
    )
    dictionary_text = array_join(sort_array(collect_list("order"))["word"], " ")
    return (
        _select_top_words(candidates, max_bytes)
        .groupBy("lang")
        .agg(concat(dictionary_text, lit(" ")))
    )


def _select_top_words(
    words: DataFrame, max_bytes: int, *partition_cols: Column
) -> DataFrame:
    """Return the top-ranked words that fit in ``max_bytes``, per language and ``partition_cols``."""
    frequency_window = Window.partitionBy("lang", *partition_cols).orderBy(
        desc("order")
    )
    with_cumulative_bytes = words.withColumn(
        "filled", F.sum(octet_length("word") + 1).over(frequency_window)
    )
    return with_cumulative_bytes.where(col("filled") <= max_bytes)


def _classify(
    dictionaries: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    languages = pa.array(list(dictionaries.value), pa.string())
    compressors = [_build_compressor(words) for words in dictionaries.value.values()]
    for batch in split_text_batches(batches):
        texts = [
            b"%b %b%b" % (_PADDING, text, _PADDING)
            for text in _normalize_texts(batch["text"])
        ]
        sizes = np.full((max(len(compressors), 2), len(texts)), np.inf)
        for row, compressor in zip(sizes, compressors):
            row[:] = [_compressed_size(compressor, text) for text in texts]

        has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(compressors)
        best_size, second_best_size = np.sort(sizes, axis=0)[:2]
        yield {
            "doc_id": batch["doc_id"],
            "lang_pred": languages.take(
                pa.array(sizes.argmin(axis=0), mask=~is_classifiable)
            ),
            "margin": 1
            - np.divide(
                best_size,
                second_best_size,
                out=np.ones(len(texts)),
                where=is_classifiable,
            ),
        }


def _build_compressor(words: str) -> zstandard.ZstdCompressor:
    content = words.encode().rjust(8)
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=DICTIONARY_BYTES,
        min_match=_SHORTEST_MATCH,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    starts = range(0, len(text), _BLOCK_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _BLOCK_BYTES])) for start in starts
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and collapse every run of non-letter ASCII characters to one space."""
    content = RaggedArray.of_bytes(pc.utf8_lower(texts))
    mapped = _LETTER_OR_SPACE[content.values]
    is_letter = mapped != _SPACE
    follows_letter = np.append(False, is_letter)
    follows_letter[content.offsets] = False
    normalized = content.with_values(mapped).where(is_letter | follows_letter[:-1])
    return normalized.to_binary().to_pylist()
