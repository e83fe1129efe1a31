"""Near-duplicate detection with min-max hashing (Ji et al., 2013), verified on full shingle sets.

Under a random permutation, the probability that two sets have the same minimum equals their
Jaccard similarity, and the same holds for the maximum. Keeping both gives a signature of 192
values from 96 permutations. Documents whose signatures match on an entire LSH band are candidates.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    xxhash64,
)

from millrace.llm import tiles
from millrace.llm.batches import Columns, map_groups, map_text_batches, to_numpy_columns
from millrace.llm.components import connected_components, find_local_roots
from millrace.llm.ragged import RaggedArray
from millrace.llm.tables import get_document_texts
from millrace.llm.words import (
    to_exact_fraction,
    mix_hashes,
    build_shingle_sets,
    jaccard_match_matrix,
)
from millrace.operators.joins import balanced_join, broadcast_if_small, sparse_join
from millrace.workspace import ScratchSpace, materialize

_SIGNATURE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint string, buckets array<bigint>"
)
_LINK_SCHEMA = "node bigint, root bigint"


@dataclass(frozen=True)
class MinMaxHash:
    """Banded min-max LSH. The defaults miss about 6 in 100,000 pairs at similarity 0.8."""

    bands: int = 32
    permutations_per_band: int = 3
    seed: int = 0

    def recall(self, similarity: float) -> float:
        """Return the probability that two large sets with this similarity share a bucket."""
        return 1 - (1 - similarity ** (2 * self.permutations_per_band)) ** self.bands

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return each set's minimum and maximum per permutation, shaped (permutations, sets, 2)."""
        permutation_count = self.bands * self.permutations_per_band
        masks, factors = np.random.default_rng(self.seed).integers(
            0, 2**32, (2, permutation_count), np.uint32
        )
        elements = (shingle_sets.values >> np.uint64(32)).astype(np.uint32)
        permuted = shingle_sets.with_values(np.empty_like(elements))
        extremes = np.empty((permutation_count, len(shingle_sets), 2), np.uint32)
        for min_max, mask, factor in zip(extremes, masks, factors | 1):
            np.bitwise_xor(elements, mask, out=permuted.values)
            np.multiply(permuted.values, factor, out=permuted.values)
            min_max[:, 0], min_max[:, 1] = permuted.reduce(np.minimum), permuted.reduce(
                np.maximum
            )
        return extremes

    def buckets(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return the LSH bucket keys, shaped (sets, bands)."""
        pairs = (
            self.signatures(shingle_sets)
            .view(np.uint64)
            .reshape(-1, self.bands, len(shingle_sets))
        )
        keys = np.arange(self.bands, dtype=np.uint64)[:, None]
        for pair in pairs:
            keys = mix_hashes(mix_hashes(keys) + pair)
        return keys.T.view(np.int64)


@dataclass(frozen=True)
class _SimilarityMatcher:
    shingle_words: int
    threshold: Fraction

    def list_shingles(self, batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
        signed_hashes = shingle_sets.with_values(shingle_sets.values.view(np.int64))
        return {
            "group": batch["group"],
            "doc_id": batch["doc_id"],
            "shingles": signed_hashes.to_lists(),
        }

    def link_tile(self, tile: pa.RecordBatch) -> Columns:
        """Return at most one link per node, preserving the connectivity of the tile's similar pairs."""
        nodes, is_probe, is_target = to_numpy_columns(
            tile, "node", "is_probe", "is_target"
        )
        shingle_sets = build_shingle_sets(tile["text"], self.shingle_words)
        is_similar = jaccard_match_matrix(
            shingle_sets, is_probe, is_target, self.threshold
        )
        ids, roots = find_local_roots(nodes[is_probe], nodes[is_target], is_similar)
        return {"node": ids[ids != roots], "root": roots[ids != roots]}


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    hashing: MinMaxHash = MinMaxHash(),
    tile_rows: int = tiles.TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Each text is split on ASCII whitespace, with A to Z lowercased, and converted to a set of
    shingles of ``shingle_words`` words. A shorter text forms a single shingle. Two documents are
    linked if the Jaccard similarity of their sets is at least ``threshold``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Null and blank texts are never linked. Ids, duplicate rows and other columns follow the package
    conventions.
    """
    texts = get_document_texts(documents)
    matcher = _SimilarityMatcher(shingle_words, to_exact_fraction(threshold))
    with ScratchSpace(texts.sparkSession, "minhash") as scratch:
        signature_fn = partial(_compute_signatures, shingle_words, hashing)
        signatures = scratch.table(
            map_text_batches(texts, signature_fn, _SIGNATURE_SCHEMA)
        )
        non_empty = signatures.where(col("n_shingles") > 0)
        exact_links = scratch.table(_link_identical_sets(non_empty, scratch))
        representatives = non_empty.join(
            broadcast_if_small(exact_links), "doc_id", "left_anti"
        )

        candidates = sparse_join(texts, _pools(representatives, scratch), "doc_id")
        members = scratch.table(
            candidates.withColumn("load", tiles.text_row_weight(tile_rows))
        )
        links = _find_verified_links(members, matcher, scratch).union(exact_links)
        components = connected_components(links, scratch).withColumnRenamed(
            "member", "doc_id"
        )

        component_id = coalesce("component_id", "doc_id")
        result = signatures.join(
            broadcast_if_small(components), "doc_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def _compute_signatures(
    shingle_words: int, hashing: MinMaxHash, batch: pa.RecordBatch
) -> Columns:
    shingle_sets = build_shingle_sets(batch["text"], shingle_words)
    rows = np.split(shingle_sets.values, shingle_sets.offsets[1:-1])
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": shingle_sets.sizes,
        "fingerprint": [xxhash.xxh3_128_hexdigest(row) for row in rows],
        "buckets": RaggedArray.of_matrix(hashing.buckets(shingle_sets)).to_lists(),
    }


def _link_identical_sets(signatures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Link documents with identical shingle sets to their representative, the smallest ``doc_id``."""
    duplicates = _find_duplicate_groups(
        signatures.select("fingerprint", "doc_id"), "fingerprint", scratch
    )
    return duplicates.where(col("doc_id") != col("first")).select("doc_id", "first")


def _pools(signatures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign documents to candidate groups, so that any two sharing a bucket share a ``group``.

    Near duplicates share many buckets, so buckets are merged to avoid repeating comparisons. Each
    document is labelled with the smallest ``doc_id`` in any of its buckets, and each bucket takes
    its members' smallest label as its group. Labels propagate only one step, so groups do not merge
    transitively and a document may belong to several.
    """
    postings = signatures.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    members = scratch.table(_find_duplicate_groups(postings, "bucket", scratch))
    doc_labels = scratch.table(
        members.groupBy("doc_id").agg(F.min("first").alias("named"))
    )
    labelled = members.join(broadcast_if_small(doc_labels), "doc_id")
    bucket_groups = scratch.table(
        labelled.groupBy("bucket").agg(F.min("named").alias("group"))
    )
    with_group = balanced_join(members, bucket_groups, "bucket")
    return scratch.table(with_group.select("group", "doc_id", "n_shingles").distinct())


def _find_duplicate_groups(
    documents: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Return documents with a non-unique ``key``, adding its smallest ``doc_id`` as ``first``."""
    key_stats = documents.groupBy(key).agg(
        F.min("doc_id").alias("first"), count("*").alias("count")
    )
    return balanced_join(
        documents, scratch.table(key_stats.where("count > 1").drop("count")), key
    )


def _find_verified_links(
    members: DataFrame, matcher: _SimilarityMatcher, scratch: ScratchSpace
) -> DataFrame:
    """Return enough verified links to connect all similar documents in each candidate group.

    A group that fits in one tile is resolved in a single pass. A larger group is hash-partitioned
    into slices twice with different salts, which connects a cluster of near duplicates at linear
    cost. Only documents outside its largest component that could still match are then compared
    with the rest.
    """
    slice_counts = members.groupBy("group").agg(
        tiles.required_slice_count(col("load")).alias("slices")
    )
    slice_counts = scratch.table(slice_counts)
    salts = explode(sequence(lit(1), least("slices", lit(2))))
    tile_input = balanced_join(members, slice_counts, "group").withColumn("deal", salts)
    sliced = tile_input.select(
        "group",
        "deal",
        pmod(xxhash64("doc_id", "deal"), "slices").alias("slice"),
        col("doc_id").alias("node"),
        "text",
        *(lit(True).alias(flag) for flag in ("is_probe", "is_target")),
    )
    links = map_groups(
        sliced, ["group", "deal", "slice"], matcher.link_tile, _LINK_SCHEMA
    )
    large_groups = slice_counts.where("slices > 1").select("group")
    if large_groups.isEmpty():
        return links
    partial_components = connected_components(links, scratch)
    large_group_members = balanced_join(members, large_groups, "group")
    probe_flags = _mark_probes(
        _prune_candidates(large_group_members, matcher, scratch),
        partial_components,
        scratch,
    )
    candidates = large_group_members.drop("n_shingles").join(
        broadcast_if_small(probe_flags), ["group", "doc_id"]
    )
    tile_input = candidates.withColumn("draw", xxhash64("doc_id"))
    return partial_components.union(
        tiles.compare_in_tiles(tile_input, matcher.link_tile, _LINK_SCHEMA, scratch)
    )


def _prune_candidates(
    members: DataFrame, matcher: _SimilarityMatcher, scratch: ScratchSpace
) -> DataFrame:
    """Drop members with too many shingles unique within their group to reach the threshold.

    Documents that only share a long passage can inflate a group without being similar. This
    removes them at linear cost, and never removes a document that has a match.
    """
    member_keys = ["group", "doc_id"]
    schema = "group bigint, doc_id bigint, shingles array<bigint>"
    shingle_counts = (
        map_text_batches(
            members.select(*member_keys, "text"), matcher.list_shingles, schema
        )
        .select(*member_keys, explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .where("holders = 1")
        .select(*member_keys, lit(0).alias("size"), lit(1).alias("own"))
        .union(members.select(*member_keys, "n_shingles", lit(0)))
        .groupBy(member_keys)
        .agg(
            F.sum("size").alias("size"), (F.sum("size") - F.sum("own")).alias("shared")
        )
    )
    size, shared = col("size"), col("shared")
    numerator, denominator = matcher.threshold.as_integer_ratio()
    candidates = scratch.table(
        shingle_counts.where(shared * denominator >= size * numerator)
    )
    min_sizes = scratch.table(
        candidates.groupBy("group").agg(F.min(size).alias("smallest"))
    )
    min_union_size = size + col("smallest") - shared
    with_min_size = balanced_join(candidates, min_sizes, "group")
    return with_min_size.where(
        shared * denominator >= min_union_size * numerator
    ).select(member_keys)


def _mark_probes(
    members: DataFrame, partial_components: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Label members by current component and flag those outside their group's largest as probes."""
    components = broadcast_if_small(partial_components.toDF("doc_id", "node"))
    labelled = members.join(components, "doc_id", "left")
    labelled = labelled.withColumn("node", coalesce("node", "doc_id"))
    component_sizes = labelled.groupBy("group", "node").count()
    largest_components = component_sizes.groupBy("group").agg(
        max_by("node", "count").alias("largest")
    )
    with_largest = balanced_join(labelled, scratch.table(largest_components), "group")
    is_probe = (col("node") != col("largest")).alias("is_probe")
    return scratch.table(with_largest.select("group", "doc_id", "node", is_probe))
