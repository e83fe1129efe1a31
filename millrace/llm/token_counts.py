"""Per-document token counts, computed without materializing token ids.

A tokenizer splits text into pre-tokens (roughly words) and then encodes each one independently.
Each distinct pre-token in the corpus therefore only needs to be encoded once, and a document's
token count is the sum of frequency times token count over its pre-tokens.
"""

from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode_outer,
    floor,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    split,
    when,
)

from millrace.llm.batches import Columns, map_text_batches
from millrace.llm.encoding import (
    BroadcastTokenizer,
    has_plain_added_tokens,
    encodes_words_independently,
)
from millrace.llm.tables import get_document_texts
from millrace.operators.joins import left_join_lookup
from millrace.operators.layout import repartition_small_scan
from millrace.workspace import ScratchSpace, materialize

BROADCAST_VOCABULARY_BYTES = 32 * 1024 * 1024
_ENTRY_OVERHEAD_BYTES = 64

# Unicode whitespace, and the byte-level pre-tokenizer regex written with that explicit class.
_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
_BYTE_LEVEL_PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_END_OF_WORD = rf"(?= )(?<![{_SPACE}])"


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    max_broadcast_bytes: int = BROADCAST_VOCABULARY_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    Counts match encoding the full text with the ``tokenizers`` library without adding special
    tokens; a special token that appears in the text counts as one token. The tokenizer must be
    byte-level or discard whitespace. Null text has a count of 0. Ids, duplicate rows and extra
    columns are handled according to the package conventions.

    The most frequent pre-tokens, up to ``max_broadcast_bytes``, use a broadcast join. They cover
    most of the corpus and all of its hot keys, so only rare pre-tokens are shuffled.
    """
    texts = repartition_small_scan(get_document_texts(documents))
    tokenizer = BroadcastTokenizer.read(texts.sparkSession, tokenizer_file)
    occurrences = texts.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        _pre_tokenize(col("text"), tokenizer.settings()).alias("pre_tokens"),
    ).select("doc_id", "n_bytes", explode_outer("pre_tokens").alias("text"))

    with ScratchSpace(texts.sparkSession, "token-counts") as scratch:
        pre_token_counts = occurrences.groupBy("text").count().dropna()
        schema = "text string, count bigint, pieces int"
        vocabulary = scratch.table(
            map_text_batches(
                pre_token_counts, partial(_add_token_counts, tokenizer), schema
            )
        )
        frequent_pre_tokens = broadcast(
            _select_frequent_pre_tokens(vocabulary, max_broadcast_bytes)
        )

        rare_pre_token = when(col("pieces").isNull(), col("text")).alias("text")
        frequencies = (
            occurrences.join(frequent_pre_tokens, "text", "left")
            .groupBy("doc_id", "n_bytes", rare_pre_token)
            .agg(count("*").alias("frequency"), F.sum("pieces").alias("common_tokens"))
        )
        # The full vocabulary grows with the corpus, so it is never broadcast.
        lookup = vocabulary.drop("count")
        joined = left_join_lookup(
            scratch.table(frequencies), lookup, "text", broadcast_limit=0
        )
        token_count = coalesce(
            "common_tokens", col("frequency") * col("pieces"), lit(0)
        )
        totals = joined.groupBy("doc_id", "n_bytes").agg(
            F.sum(token_count).alias("n_tokens")
        )
        return materialize(totals, "token-counts")


def _pre_tokenize(text: Column, settings: dict) -> Column:
    """Split text into segments that can be encoded independently without changing the tokens.

    Java may not recognize a character that ``tokenizers`` classifies as a letter, and the library
    extracts special tokens before splitting. Texts containing either are split only at a space
    that follows a word, which is always a pre-token boundary; the library does the remaining splits.
    """
    word_segments = split(text, _END_OF_WORD)
    if encodes_words_independently(settings):
        return word_segments
    if not _is_byte_level(settings):
        raise ValueError(
            "counting by pre-token needs a byte-level or word-splitting tokenizer"
        )
    special_token_checks = (
        text.contains(token["content"]) for token in settings["added_tokens"]
    )
    needs_fallback = reduce(or_, special_token_checks, text.rlike(r"\p{Cn}"))
    pre_tokens = regexp_extract_all(text, lit(_BYTE_LEVEL_PRE_TOKEN), 0)
    return when(needs_fallback, word_segments).otherwise(pre_tokens)


def _is_byte_level(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and has_plain_added_tokens(settings)
    )


def _add_token_counts(tokenizer: BroadcastTokenizer, batch: pa.RecordBatch) -> Columns:
    token_counts = tokenizer.count(batch["text"])
    return {"text": batch["text"], "count": batch["count"], "pieces": token_counts}


def _select_frequent_pre_tokens(vocabulary: DataFrame, byte_budget: int) -> DataFrame:
    """Return the pre-tokens in the highest frequency buckets that together fit ``byte_budget``."""
    frequency_bucket = floor(log2("count") * 4).alias("class")
    entry_bytes = F.sum(octet_length("text") + _ENTRY_OVERHEAD_BYTES)
    cutoff_bucket = -1
    bucket_sizes = vocabulary.groupBy(frequency_bucket).agg(entry_bytes).collect()
    for bucket, size in sorted(bucket_sizes, reverse=True):
        byte_budget -= size
        if byte_budget < 0:
            cutoff_bucket = bucket
            break
    return vocabulary.where(frequency_bucket > cutoff_bucket).select("text", "pieces")
