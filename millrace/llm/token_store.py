"""Storage for a corpus's token ids in ``doc_id`` order, with one wavelet matrix per shard.

A store is a directory. ``shards/`` contains one zstd-compressed Parquet file per shard, whose
single row holds the bit planes, document ids and document end offsets. The files are written by
Spark's native writer, so task retries leave no orphaned files. ``manifest.json`` is written last
and records the corpus offset at which each partition's shards start.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from millrace.llm.batches import Columns, map_partitions, split_text_batches
from millrace.llm.encoding import BroadcastTokenizer
from millrace.llm.ragged import RaggedArray
from millrace.llm.tables import get_document_texts
from millrace.llm.wavelet import WaveletMatrix
from millrace.operators.layout import create_local_dataframe
from millrace.sources import files

SHARD_TOKENS = 4_000_000
_FORMAT = "wavelet-matrix/1"
_SHARD_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, "
    "doc_ids array<bigint>, doc_ends array<bigint>, planes array<binary>"
)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    tokens: WaveletMatrix


@dataclass(frozen=True)
class TokenStore:
    """An open token store. Each query is a Spark job that processes shards independently."""

    shards: DataFrame
    part_starts: list[int]

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Encode each document, append ``end_id``, and write the token ids to a new directory.

        A shard is closed after the document that brings it to ``shard_tokens``, or at the end of
        its partition. Null or empty text encodes to ``end_id`` alone. Ids, duplicate rows and
        extra columns are handled according to the package conventions.
        """
        spark = documents.sparkSession
        tokenizer = BroadcastTokenizer.read(spark, tokenizer_file)
        sorted_texts = (
            get_document_texts(documents)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        build_fn = partial(_build_shards, tokenizer, end_id, shard_tokens)
        writer = map_partitions(sorted_texts, build_fn, _SHARD_SCHEMA).write.option(
            "maxRecordsPerFile", 1
        )
        writer.parquet(f"{path}/shards", compression="zstd")

        part_sizes = dict(
            _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens")).collect()
        )
        ordered_sizes = (
            part_sizes.get(part, 0) for part in range(max(part_sizes, default=-1) + 1)
        )
        *part_starts, total_tokens = accumulate(ordered_sizes, initial=0)
        manifest = {
            "format": _FORMAT,
            "tokenizer_sha256": tokenizer.digest,
            "end_id": end_id,
            "n_tokens": total_tokens,
            "part_starts": part_starts,
        }
        files.commit_json(spark, f"{path}/manifest.json", manifest)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open a fully written store."""
        manifest = files.read_json(spark, f"{path}/manifest.json")
        if manifest["format"] != _FORMAT:
            raise ValueError(
                f"{path} has the format {manifest['format']}, not {_FORMAT}"
            )
        part_offsets = create_local_dataframe(
            spark, enumerate(manifest["part_starts"]), "part int, start bigint"
        )
        shards = _read_shards(spark, path).join(broadcast(part_offsets), "part")
        shards_with_offsets = shards.withColumn(
            "start", col("start") + col("start_in_part")
        )
        return cls(shards_with_offsets, manifest["part_starts"])

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids`` for each document.

        The ids are packed as little-endian unsigned 32-bit integers, and the last is ``end_id``.
        """
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return _query_shards(self.shards, _get_shard_documents, schema)

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in ``[start, end)``."""
        first_part, last_part = (
            bisect_right(self.part_starts, position) - 1 for position in (start, end)
        )
        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        shard_filter = col("part").between(first_part, last_part) & overlaps
        query_fn = partial(_get_shard_tokens, start, end)
        return _query_shards(
            self.shards.where(shard_filter),
            query_fn,
            "position bigint, token_id bigint",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token_id`` across the corpus."""
        query_fn = partial(_count_shard_tokens, sorted(set(token_ids)))
        counts = _query_shards(
            self.shards, query_fn, "token_id bigint, occurrences bigint"
        )
        return counts.groupBy("token_id").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""
        query_fn = partial(_find_shard_occurrences, token_id)
        return _query_shards(
            self.shards, query_fn, "position bigint, doc_id bigint, offset bigint"
        )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _build_shards(
    tokenizer: BroadcastTokenizer,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    start = 0
    for shard in _iter_shard_batches(tokenizer, end_id, shard_tokens, batches):
        ids = RaggedArray.of_lists(shard["ids"])
        yield {
            "part": [TaskContext.get().partitionId()],
            "start_in_part": [start],
            "n_tokens": [len(ids.values)],
            "doc_ids": [shard["doc_id"].to_numpy()],
            "doc_ends": [ids.offsets[1:]],
            "planes": [WaveletMatrix.build(ids.values).to_planes()],
        }
        start += len(ids.values)


def _iter_shard_batches(
    tokenizer: BroadcastTokenizer,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's documents and yield one record batch per shard."""
    pending, capacity = [], shard_tokens
    for batch in split_text_batches(batches):
        ids = tokenizer.encode(batch["text"]).append(end_id)
        rows = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids.to_lists()})
        sizes = ids.sizes
        while sizes.sum() >= capacity:
            split_idx = int(np.searchsorted(np.cumsum(sizes), capacity)) + 1
            shard = pa.concat_batches([*pending, rows[:split_idx]])
            pending = []
            capacity = shard_tokens
            rows = rows[split_idx:]
            sizes = sizes[split_idx:]
            yield shard
        pending.append(rows)
        capacity -= sizes.sum()
    if capacity < shard_tokens:
        yield pa.concat_batches(pending)


def _query_shards(
    shards: DataFrame, query_fn: Callable[[_Shard], Columns], schema: str
) -> DataFrame:
    return map_partitions(
        shards, lambda batches: map(query_fn, _open_shards(batches)), schema
    )


def _open_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield _Shard(
                row["start"].as_py(),
                row["doc_ids"].values.to_numpy(),
                np.append(0, row["doc_ends"].values),
                WaveletMatrix.from_planes(
                    row["planes"].as_py(), row["n_tokens"].as_py()
                ),
            )


def _get_shard_documents(shard: _Shard) -> Columns:
    ids = RaggedArray(shard.tokens.decode().astype("<u4"), shard.doc_offsets)
    return {
        "doc_id": shard.doc_ids,
        "start": shard.start + ids.offsets[:-1],
        "n_tokens": ids.sizes,
        "ids": ids.to_binary(),
    }


def _get_shard_tokens(start: int, end: int, shard: _Shard) -> Columns:
    positions = np.arange(
        max(start - shard.start, 0), min(end - shard.start, len(shard.tokens))
    )
    return {
        "position": shard.start + positions,
        "token_id": shard.tokens.access(positions),
    }


def _count_shard_tokens(token_ids: list[int], shard: _Shard) -> Columns:
    return {
        "token_id": token_ids,
        "occurrences": list(map(shard.tokens.count, token_ids)),
    }


def _find_shard_occurrences(token_id: int, shard: _Shard) -> Columns:
    positions = shard.tokens.occurrences(token_id)
    doc_indices = np.searchsorted(shard.doc_offsets, positions, side="right") - 1
    return {
        "position": shard.start + positions,
        "doc_id": shard.doc_ids[doc_indices],
        "offset": positions - shard.doc_offsets[doc_indices],
    }
