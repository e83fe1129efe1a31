"""Packing of documents into fixed-length training sequences, with little padding and few splits.

A document is split into chunks only if it is longer than a sequence. The packing plan is computed
from the histogram of chunk lengths, see ``cutting_stock``. Chunks are then ranked within each
length class, and a chunk's rank determines its sequence.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.llm.batches import Columns, map_text_batches
from millrace.llm.cutting_stock import Pattern, plan_patterns
from millrace.llm.encoding import BroadcastTokenizer
from millrace.llm.ragged import RaggedArray
from millrace.llm.tables import get_document_texts
from millrace.operators.joins import broadcast_if_small
from millrace.operators.layout import create_local_dataframe, repartition_small_scan
from millrace.workspace import materialize

SEQUENCE_TOKENS = 4096
LENGTH_CLASSES = 256
_ID_BYTES = 4
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``sequence_tokens`` tokens.

    Each chunk has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, and its token ``ids`` as little-endian unsigned 32-bit integers. A null or empty text
    yields only ``end_id``. Document ids, duplicate rows and other columns follow the package
    conventions.
    """
    tokenizer = BroadcastTokenizer.read(documents.sparkSession, tokenizer_file)
    chunk_fn = partial(_chunk_batch, tokenizer, end_id, sequence_tokens)
    return map_text_batches(
        repartition_small_scan(get_document_texts(documents)), chunk_fn, _CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    length_classes: int = LENGTH_CLASSES,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Chunks are keyed by ``doc_id`` and ``start``, and must have a ``length`` of 1 to
    ``sequence_tokens``. Other columns are passed through. Lengths are rounded up to one of
    ``length_classes`` steps, which wastes half a step per chunk on average. Ties are broken by
    hash, so packing is deterministic.
    """
    step = -(-sequence_tokens // length_classes)
    capacity = sequence_tokens // step
    width = least(ceil(col("length") / step), lit(capacity)).cast("int").alias("width")
    with_width = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("piece"), width
    )
    materialized = materialize(with_width, "pieces")

    histogram = (
        materialized.groupBy("width").agg(F.count("*"), F.max("piece.length")).collect()
    )
    if not all(
        0 < (max_length or 0) <= sequence_tokens for _, _, max_length in histogram
    ):
        raise ValueError(f"every piece must have 1 to {sequence_tokens} tokens")
    demand = {width: count for width, count, _ in histogram}
    schema = "width int, first_rank bigint, end_rank bigint, per_bin int, first_sequence bigint"
    rank_ranges = create_local_dataframe(
        chunks.sparkSession, _iter_rank_ranges(plan_patterns(demand, capacity)), schema
    )

    assigned = (
        _rank_chunks(materialized, demand, capacity)
        .join(broadcast(rank_ranges), "width")
        .where("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_bin")
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("width"), "rank")
    offset = F.sum("piece.length").over(sequence_window) - col("piece.length")
    return assigned.select("piece.*", "sequence_id", offset.alias("offset"))


def build_sequences(
    packed: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``.

    The ids are padded to ``sequence_tokens``, unless the token count is already a power of two.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("used")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_tokens: concat(acc, chunk_tokens)
    )
    padded_length = when(bit_count("used") == 1, col("used")).otherwise(sequence_tokens)
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        rpad(ids, (padded_length * _ID_BYTES).cast("int"), padding).alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def _chunk_batch(
    tokenizer: BroadcastTokenizer, end_id: int, limit: int, batch: pa.RecordBatch
) -> Columns:
    ids = tokenizer.encode(batch["text"]).append(end_id)
    chunk_counts = -(-ids.sizes // limit)
    doc_tokens = RaggedArray.of_sizes(np.repeat(ids.sizes, chunk_counts), chunk_counts)
    starts = doc_tokens.places * limit
    lengths = np.minimum(doc_tokens.values - starts, limit)
    return {
        "doc_id": batch["doc_id"].take(doc_tokens.rows),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens.values,
        "ids": RaggedArray.of_sizes(
            ids.values.astype("<u4", copy=False), lengths
        ).to_binary(),
    }


def _iter_rank_ranges(plan: dict[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk ranks assigned to each width in each packing pattern.

    There are at most a few patterns per length class, so the output size is bounded.
    """
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, bin_count in plan.items():
        for width, per_bin in Counter(pattern).items():
            first_rank = next_rank[width]
            next_rank[width] += per_bin * bin_count
            yield width, first_rank, next_rank[width], per_bin, first_sequence
        first_sequence += bin_count


def _rank_chunks(chunks: DataFrame, demand: dict[int, int], capacity: int) -> DataFrame:
    """Rank the n chunks of each width from 0, spreading them over about sqrt(n) hash buckets."""
    bucket_counts = lit(
        [int(demand.get(width, 1) ** 0.5) for width in range(capacity + 1)]
    )
    chunk_hash = xxhash64("piece.doc_id", "piece.start")
    bucketed = chunks.withColumn("lane", pmod(chunk_hash, bucket_counts[col("width")]))

    width_window = Window.partitionBy("width").orderBy("lane")
    rank_offset = (F.sum("count").over(width_window) - col("count")).alias("before")
    bucket_offsets = (
        bucketed.groupBy("width", "lane").count().select("width", "lane", rank_offset)
    )
    bucket_window = Window.partitionBy("width", "lane").orderBy(
        chunk_hash, "piece.doc_id", "piece.start"
    )
    with_offsets = bucketed.join(
        broadcast_if_small(materialize(bucket_offsets, "lanes")), ["width", "lane"]
    )
    return with_offsets.withColumn(
        "rank", col("before") + row_number().over(bucket_window) - 1
    )
