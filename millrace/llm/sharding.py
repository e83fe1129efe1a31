"""Byte-balanced sharding in shuffled order, using histogram sort (Kalé and Krishnan, 1993).

Documents are sorted by (text hash, ``doc_id``), which interleaves sources and keeps identical
texts adjacent. Each pass over a narrow key table counts the exact bytes between probe keys, and
the next pass refines only the ranges with an unresolved shard boundary. Once all boundaries are
within tolerance, the full documents are shuffled a single time.
"""

from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from millrace.llm.tables import deduplicate_by_key, text_or_empty
from millrace.workspace import ScratchSpace, ship_package

RECORD_OVERHEAD_BYTES = 16

SortKey = tuple[int, int]
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_PROBES_PER_RANGE = 64
_RANGES_PER_PARTITION = 4
_SMALL_RANGE_BYTES = 64 * 1024


@dataclass(frozen=True)
class _KeyRange:
    """Sizes and min/max keys of the documents between the probe ``first`` and the next probe."""

    first: SortKey
    rows: int
    size: int
    largest: int
    hashes: tuple[int, int]
    doc_ids: tuple[int, int]

    @property
    def is_one_text(self) -> bool:
        return self.hashes[0] == self.hashes[1]

    def probes(self, num_parts: int = _PROBES_PER_RANGE) -> list[SortKey]:
        """Return keys that split the range by text hash, or by id if it has only one hash."""
        if self.is_one_text:
            return [
                (self.hashes[0], point)
                for point in _split_points(*self.doc_ids, num_parts)
            ]
        return [(point, _LOWEST) for point in _split_points(*self.hashes, num_parts)]


def assign_shards(
    documents: DataFrame, num_shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and a ``slot`` (consecutive from 0 within each shard).

    ``size`` is the text's UTF-8 byte length (0 for null) plus 16. Each shard boundary is within
    ``tolerance`` times the shard size of its ideal offset, or else within half the largest
    document. Identical texts share a shard unless that bound forces a split. With fewer documents
    than shards, some are empty. Ids, duplicate rows and extra columns follow package conventions.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    df = deduplicate_by_key(documents).drop("size", "shard", "slot")
    size = octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES
    text_hash = xxhash64(text_or_empty())
    doc_id = col("doc_id").cast("bigint")
    with ScratchSpace(df.sparkSession, "sharding") as scratch:
        keys = scratch.table(
            df.select(text_hash, doc_id, size).toDF("hash", "doc_id", "size")
        )
        ranges, boundaries = _find_splitters(keys, num_shards, tolerance)
        ranges = _split_large_ranges(keys, ranges)

    # Number slots per key range so that sorting a large shard is spread across many tasks.
    start = _make_range_start_lookup(df, ranges, boundaries)(text_hash, doc_id)
    sharded = df.withColumns(
        {"size": size, "shard": start["shard"], "slot": start["slot"]}
    )
    range_window = Window.partitionBy("shard", "slot").orderBy(text_hash, doc_id)
    return sharded.withColumn("slot", col("slot") + row_number().over(range_window) - 1)


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded = assign_shards(documents, num_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def _find_splitters(
    keys: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[_KeyRange], list]:
    """Return the key ranges and the end byte offset of every shard except the last."""
    ranges = _compute_histogram(keys, _uniform_probes(num_shards * _PROBES_PER_RANGE))
    max_doc_size = max((r.largest for r in ranges), default=0)
    while ranges:
        offsets = list(accumulate((r.size for r in ranges), initial=0))
        boundaries, probes = [], set()
        for target in (
            offsets[-1] * shard / num_shards for shard in range(1, num_shards)
        ):
            idx = bisect_right(offsets, target) - 1
            boundaries.append(
                min(offsets[idx : idx + 2], key=lambda offset: abs(offset - target))
            )
            max_error = max(
                tolerance * offsets[-1] / num_shards,
                ranges[idx].is_one_text * max_doc_size / 2,
            )
            if abs(boundaries[-1] - target) > max_error:
                probes.update(ranges[idx].probes())
        if not probes:
            return ranges, boundaries
        ranges = _refine_ranges(keys, ranges, sorted(probes))
    return [], []


def _split_large_ranges(keys: DataFrame, ranges: list[_KeyRange]) -> list[_KeyRange]:
    """Split ranges, even those of identical texts, until each is small relative to a sort task."""
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_bytes = sum(r.size for r in ranges)
    target_bytes = max(
        _SMALL_RANGE_BYTES, total_bytes // (_RANGES_PER_PARTITION * num_partitions)
    )
    while oversized := [r for r in ranges if r.size > 2 * max(target_bytes, r.largest)]:
        probes = [
            probe for r in oversized for probe in r.probes(2 * r.size // target_bytes)
        ]
        ranges = _refine_ranges(keys, ranges, probes)
    return ranges


def _refine_ranges(
    keys: DataFrame, ranges: list[_KeyRange], probes: list[SortKey]
) -> list[_KeyRange]:
    return _compute_histogram(keys, sorted({*(r.first for r in ranges), *probes}))


def _compute_histogram(keys: DataFrame, probes: list[SortKey]) -> list[_KeyRange]:
    """Run one histogram pass and return the non-empty ranges between probes, in key order."""
    histogram = keys.groupBy(
        _make_range_index_lookup(keys, probes)("hash", "doc_id")
    ).agg(
        F.count("*"),
        F.sum("size"),
        F.max("size"),
        struct(F.min("hash"), F.max("hash")),
        struct(F.min("doc_id"), F.max("doc_id")),
    )
    return [
        _KeyRange(probes[idx], *stats) for idx, *stats in sorted(histogram.collect())
    ]


def _make_range_index_lookup(df: DataFrame, probes: list[SortKey]) -> Callable:
    """Build a UDF that maps (hash, id) to the index of the last probe at or below that key."""
    return _make_range_lookup(
        df, probes, pa.array(range(len(probes)), pa.int32()), "int"
    )


def _make_range_start_lookup(
    df: DataFrame, ranges: list[_KeyRange], boundaries: list[int]
) -> Callable:
    """Build a UDF that maps (hash, id) to the ``shard`` and first ``slot`` of its key range."""
    starts = []
    offset = 0
    row_counts = [0] * (len(boundaries) + 1)
    for key_range in ranges:
        shard = bisect_right(boundaries, offset)
        starts.append((shard, row_counts[shard]))
        offset, row_counts[shard] = (
            offset + key_range.size,
            row_counts[shard] + key_range.rows,
        )
    values = pa.array(starts, pa.struct({"shard": pa.int32(), "slot": pa.int64()}))
    return _make_range_lookup(
        df, [r.first for r in ranges], values, "shard int, slot bigint"
    )


def _make_range_lookup(
    df: DataFrame, probes: list[SortKey], values: pa.Array, value_type: str
) -> Callable:
    """Build a lookup UDF. It holds a few dozen probes per shard and partition at any data size."""
    ship_package(df.sparkSession)
    bounds = _encode_sort_keys(*np.array(probes, np.int64).reshape(-1, 2).T)

    @arrow_udf(value_type)
    def lookup_range_value(hashes: pa.Array, doc_ids: pa.Array) -> pa.Array:
        keys = _encode_sort_keys(hashes.to_numpy(), doc_ids.to_numpy())
        return values.take(np.searchsorted(bounds, keys, side="right") - 1)

    return lookup_range_value


def _encode_sort_keys(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Encode pairs of signed integers as order-preserving 16-byte strings."""
    unsigned = np.stack([hashes, doc_ids], axis=1).view(np.uint64) ^ np.uint64(1 << 63)
    return unsigned.astype(">u8").view("S16").ravel()


def _uniform_probes(count: int) -> list[SortKey]:
    return [
        (point, _LOWEST)
        for point in [_LOWEST, *_split_points(_LOWEST, _HIGHEST, count)]
    ]


def _split_points(low: int, high: int, num_parts: int) -> list[int]:
    """Return evenly spaced split points in the interval ``(low, high]``."""
    return sorted(
        {low + 1 + (high - low) * i // num_parts for i in range(1, num_parts)}
        - {high + 1}
    )
