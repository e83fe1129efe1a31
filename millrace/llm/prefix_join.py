"""Candidate generation for the line similarity join, using prefix filtering and lossless pruning.

Two sets with a Jaccard similarity of ``t`` overlap by at least ``t / (1 + t)`` of their total size.
This gives five necessary conditions, none of which requires the original text:

- prefix: under a global word ordering (rarest first), the sets' prefixes share a word;
- length: the smaller set is at least ``t`` times the size of the larger;
- position: enough words remain in both sets after the shared word;
- parity: the Hamming distance of their 64-bit parity bitmaps is at most the allowed set difference;
- count: large sets, where the parity filter is weak, share several words in extended prefixes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, desc

from millrace.llm import batches, tiles
from millrace.llm.batches import Columns
from millrace.llm.ragged import RaggedArray
from millrace.llm.words import mix_hashes, hash_words
from millrace.workspace import ScratchSpace

# Word frequencies are estimated with a fixed-size sketch, regardless of corpus size. Hash
# collisions overestimate frequencies, which affects the word ordering but never the result.
_SKETCH_SIZE = 1 << 21
_RARITY_SHIFT = np.uint64(55)
_RARITY_STEPS_PER_DOUBLING = 4

_WORDS_PER_WITNESS, _MOST_WITNESSES = 48, 3
_SAMPLED_PER_BUCKET = 100
_MOST_HOT_WORDS = 1_000_000

# Counts and postings are small and numerous, so each batch shuffles them as one packed row per bin.
_PACKET_SCHEMA = "bin int, packet binary"
_COUNT_BINS = 1024
_WORDS_PER_BIN = 1_000_000
_LEAST_BINS_PER_PARTITION = 4
_POSTING_DTYPE = np.dtype(
    [
        ("bucket", "i8"),
        ("parity", "u8"),
        ("doc_id", "i8"),
        ("slice_no", "i4"),
        ("line_no", "i4"),
        ("size", "i4"),
        ("place", "i4"),
    ]
)
_CANDIDATE_SCHEMA = (
    "doc_id bigint, line_no int, earlier_doc_id bigint, earlier_line_no int, witnesses int, "
    "word bigint, in_doubt boolean"
)


@dataclass(frozen=True)
class SearchLimits:
    """Work limits for the search. Lines that exceed them fall back to tiled comparison."""

    bucket_rows: int = 50_000
    partners_tried: int = 1024
    pairs_listed: int = 8
    tile_rows: int = tiles.TILE_ROWS


def find_candidates(
    lines: DataFrame, threshold: Fraction, limits: SearchLimits, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs and groups for lines with ``doc_id``, ``line_no`` and ``text``.

    A pair is a line with an ``earlier_doc_id`` and ``earlier_line_no``. A group contains all lines
    with a given ``word`` in their prefix. If a line is similar to an earlier one, the two either
    form a pair or share a group in which the later line is flagged ``in_doubt``.
    """
    spark = lines.sparkSession
    counts = _count_words(lines)
    min_bins = _LEAST_BINS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    bins = max(min_bins, int(counts.sum()) // _WORDS_PER_BIN)
    broadcast_counts = spark.sparkContext.broadcast(counts)
    postings = partial(_build_postings, broadcast_counts, threshold)
    hot = spark.sparkContext.broadcast(
        _find_hot_words(lines, postings, limits.bucket_rows)
    )
    packets = batches.map_text_batches(
        lines, partial(_partition_postings, postings, hot, bins), _PACKET_SCHEMA
    )
    search = partial(_search_bin, threshold, limits)
    candidates = scratch.table(
        batches.map_groups(packets, ["bin"], search, _CANDIDATE_SCHEMA)
    )
    broadcast_counts.unpersist()

    pair_cols = ["doc_id", "line_no", "earlier_doc_id", "earlier_line_no"]
    has_min_overlap = (count("*") >= F.min("witnesses")).alias("witnessed")
    pairs = (
        candidates.where("word IS NULL")
        .groupBy(pair_cols)
        .agg(has_min_overlap)
        .where("witnessed")
    )
    groups = candidates.where("word IS NOT NULL").select(
        "word", "doc_id", "line_no", "in_doubt"
    )
    return scratch.table(pairs.select(pair_cols)), groups


def _count_words(lines: DataFrame) -> np.ndarray:
    """Build the word frequency sketch over all lines."""
    parts = batches.map_partitions(
        lines.select("text"), _count_partition, _PACKET_SCHEMA
    )
    counts = np.zeros(_SKETCH_SIZE, np.float32)
    totals = batches.map_partitions(
        parts.repartition("bin"), _merge_counts, _PACKET_SCHEMA
    )
    for bin_id, packet in totals.collect():
        counts.reshape(_COUNT_BINS, -1)[bin_id] = np.frombuffer(packet, np.float64)
    return counts


def _count_partition(lines: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(_SKETCH_SIZE, np.uint32)
    for batch in batches.split_text_batches(lines):
        np.add.at(
            counts, _sketch_indices(hash_words(batch["text"]).values), np.uint32(1)
        )
    packets = RaggedArray.of_matrix(counts.reshape(_COUNT_BINS, -1)).to_binary()
    yield {"bin": np.arange(_COUNT_BINS), "packet": packets}


def _merge_counts(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(partial(np.zeros, _SKETCH_SIZE // _COUNT_BINS))
    for batch in parts:
        for bin_id, packet in zip(*batches.to_numpy_columns(batch, "bin", "packet")):
            totals[bin_id] += np.frombuffer(packet, np.uint32)
    yield {
        "bin": list(totals),
        "packet": [total.tobytes() for total in totals.values()],
    }


def _sketch_indices(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes.view(np.int64) & (_SKETCH_SIZE - 1)


def _find_hot_words(
    lines: DataFrame, postings: Callable, bucket_rows: int
) -> list[np.ndarray]:
    """Return the sorted prefix words that overflow one bucket, and the bucket count each needs.

    Hot words are estimated from a sample, which affects only the partitioning, never the result.
    """
    fraction = min(1.0, _SAMPLED_PER_BUCKET / bucket_rows)
    words = batches.map_text_batches(
        lines.sample(fraction, 0),
        lambda batch: {"word": postings(batch)["bucket"]},
        "word bigint",
    )
    num_slices = ceil(count("*") / (fraction * bucket_rows)).alias("slices")
    hot = words.groupBy("word").agg(num_slices).where("slices > 1")
    table = hot.orderBy(desc("slices")).limit(_MOST_HOT_WORDS).toArrow().sort_by("word")
    return [column.to_numpy() for column in table.columns]


def _partition_postings(
    postings: Callable, hot: Broadcast, bins: int, lines: pa.RecordBatch
) -> Columns:
    """Partition a batch's postings into bins, salting hot words across several buckets."""
    records, (hot_words, num_slices) = postings(lines), hot.value
    hot_idx = np.flatnonzero(np.isin(records["bucket"], hot_words))
    doc_ids, line_nos = (
        records[name][hot_idx].astype(np.uint64) for name in ("doc_id", "line_no")
    )
    salts = mix_hashes(mix_hashes(doc_ids) + line_nos).view(np.int64)
    records["slice_no"][hot_idx] = (
        1 + salts % num_slices[hot_words.searchsorted(records["bucket"][hot_idx])]
    )
    records["bucket"] += records["slice_no"]

    bin_ids = records["bucket"] % bins
    non_empty_bins, sizes = np.unique(bin_ids, return_counts=True)
    packets = RaggedArray.of_sizes(records.take(np.argsort(bin_ids)), sizes)
    return {"bin": non_empty_bins, "packet": packets.to_binary()}


def _build_postings(
    counts: Broadcast, threshold: Fraction, lines: pa.RecordBatch
) -> np.ndarray:
    """Build one posting per line and prefix word, using the word as the bucket key."""
    hashes = hash_words(lines["text"])
    log_freq = (
        np.log2(counts.value[_sketch_indices(hashes.values)])
        * _RARITY_STEPS_PER_DOUBLING
    )
    low_bits = hashes.values & ((np.uint64(1) << _RARITY_SHIFT) - np.uint64(1))
    sets = hashes.with_values(
        log_freq.astype(np.uint64) << _RARITY_SHIFT | low_bits
    ).distinct()

    bit_positions = (sets.values >> np.uint64(32)) & np.uint64(63)
    parity = sets.with_values(np.uint64(1) << bit_positions).reduce(np.bitwise_xor)
    lengths = (
        sets.sizes
        - _ceil_fraction(threshold, sets.sizes)
        + _min_prefix_overlap(sets.sizes, threshold)
    )
    prefixes = sets.where(sets.places < np.repeat(lengths, sets.sizes))

    doc_ids, line_nos = batches.to_numpy_columns(lines, "doc_id", "line_no")
    rows = prefixes.rows
    buckets = prefixes.values.view(np.int64)
    slice_nos = np.zeros(len(rows))
    line_fields = [line_nos[rows], sets.sizes[rows], prefixes.places]
    return np.rec.fromarrays(
        [buckets, parity[rows], doc_ids[rows], slice_nos, *line_fields], _POSTING_DTYPE
    )


def _search_bin(
    threshold: Fraction, limits: SearchLimits, packets: pa.RecordBatch
) -> Columns:
    postings = RaggedArray.of_bytes(packets["packet"]).values.view(_POSTING_DTYPE)
    return _PostingBuckets(postings, threshold, limits).findings()


class _PostingBuckets:
    """Postings for a set of complete buckets, sorted by bucket, set size and corpus position."""

    def __init__(self, postings: np.ndarray, threshold: Fraction, limits: SearchLimits):
        self.threshold, self.limits = threshold, limits
        corpus_order = np.lexsort([postings["line_no"], postings["doc_id"]])
        keys = (
            np.unique(postings["bucket"], return_inverse=True)[1] << 32
            | postings["size"]
        )
        self.age = np.argsort(keys[corpus_order], kind="stable")
        self.rows, self.keys = (
            postings.take(corpus_order[self.age]),
            keys[corpus_order[self.age]],
        )
        self.bucket_no, self.size = np.divmod(self.keys, 1 << 32)
        self.remaining = self.size - self.rows["place"] - 1
        self.parity = self.rows["parity"].copy()

    def findings(self) -> Columns:
        """Return the candidate pairs, then all members of buckets with an unresolved line."""
        min_keys = self.bucket_no << 32 | _ceil_fraction(self.threshold, self.size)
        window_sizes = np.arange(len(self.keys)) - np.searchsorted(self.keys, min_keys)
        later, earlier, pair_counts, best_match = self._candidates(window_sizes)
        is_partial = (self.rows["slice_no"] > 0) | (
            window_sizes > self.limits.partners_tried
        )
        is_unresolved = self._in_bucket_of(is_partial) | (
            pair_counts > self.limits.pairs_listed
        )

        later, earlier = later[~is_unresolved[later]], earlier[~is_unresolved[later]]
        min_overlap = _min_prefix_overlap(
            np.minimum(self.size[later], self.size[earlier]), self.threshold
        )
        unresolved_with_match = np.flatnonzero(is_unresolved & (pair_counts > 0))
        members = np.flatnonzero(self._in_bucket_of(is_unresolved))
        output_idx = np.concatenate([later, unresolved_with_match, members])
        rows = self.rows.take(output_idx)
        earlier_rows = self.rows.take(
            np.concatenate([earlier, best_match[unresolved_with_match], members])
        )
        is_pair = np.arange(len(output_idx)) < len(output_idx) - len(members)
        return {
            "doc_id": rows["doc_id"],
            "line_no": rows["line_no"],
            "earlier_doc_id": pa.array(earlier_rows["doc_id"], mask=~is_pair),
            "earlier_line_no": pa.array(earlier_rows["line_no"], mask=~is_pair),
            "witnesses": np.append(
                min_overlap, np.ones(len(output_idx) - len(later), int)
            ),
            "word": pa.array(rows["bucket"] - rows["slice_no"], mask=is_pair),
            "in_doubt": is_unresolved[output_idx],
        }

    def _candidates(self, window_sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each posting's first ``pairs_listed`` pairs, pair count and closest match."""
        pair_counts, best_match = np.zeros((2, len(window_sizes)), np.int64)
        min_distance = np.full(len(window_sizes), 65)
        pairs = [np.zeros((2, 0), np.int64)]
        active = np.flatnonzero(window_sizes)
        for offset in range(1, min(window_sizes.max(), self.limits.partners_tried) + 1):
            active = active[window_sizes[active] >= offset]
            later, earlier, distance = self._passing(active, active - offset)
            np.add.at(pair_counts, later, 1)
            is_closer = distance < min_distance[later]
            min_distance[later[is_closer]] = distance[is_closer]
            best_match[later[is_closer]] = earlier[is_closer]
            pairs.append(
                np.stack([later, earlier])[
                    :, pair_counts[later] <= self.limits.pairs_listed
                ]
            )
        return *np.concatenate(pairs, axis=1), pair_counts, best_match

    def _passing(
        self, larger: np.ndarray, smaller: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return pairs that pass the parity and position filters, with their Hamming distance."""
        total_size = self.size[larger] + self.size[smaller]
        min_overlap = _ceil_fraction(self.threshold / (1 + self.threshold), total_size)
        distance = np.bitwise_count(self.parity[larger] ^ self.parity[smaller])
        close_idx = np.flatnonzero(distance <= total_size - 2 * min_overlap)
        larger = larger[close_idx]
        smaller = smaller[close_idx]
        min_overlap = min_overlap[close_idx]

        remaining = np.minimum(self.remaining[larger], self.remaining[smaller])
        passes = (
            remaining + _min_prefix_overlap(self.size[smaller], self.threshold)
            >= min_overlap
        )
        larger, smaller = larger[passes], smaller[passes]
        later = np.where(self.age[larger] > self.age[smaller], larger, smaller)
        return later, larger + smaller - later, distance[close_idx][passes]

    def _in_bucket_of(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.bucket_no, mask)[self.bucket_no] > 0


def _ceil_fraction(share: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Compute ``ceil(share * size)`` for each size using integer arithmetic."""
    return -(sizes * -share.numerator // share.denominator)


def _min_prefix_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix overlap required with a larger set, capped at a match's minimum overlap."""
    target_overlap = np.minimum(1 + sizes // _WORDS_PER_WITNESS, _MOST_WITNESSES)
    return np.minimum(target_overlap, _ceil_fraction(threshold, sizes))
