"""Find near-duplicate embeddings: vectors with the same label and high cosine similarity.

Exact duplicates are merged first. A label too large for one task is partitioned into cells (LSH
buckets) by projection signs, using several hash tables. Within each tile of a cell, collisions on
sorted projections are counted and pairs with enough collisions are verified. See ``projections``.

Projections cannot split a dense cluster of nearly identical vectors. Vectors within half the
threshold angle of a chosen centre form a ball, whose members are all near duplicates of each other
and need no pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    first,
    forall,
    lit,
    log2,
    max_by,
    min_by,
    posexplode,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.llm import tiles
from millrace.llm.batches import Columns, map_partitions, to_numpy_columns
from millrace.llm.components import connected_components, find_local_roots
from millrace.llm.projections import CollisionSearch
from millrace.llm.ragged import RaggedArray
from millrace.llm.tables import deduplicate_by_key
from millrace.operators.joins import left_join_lookup, balanced_join
from millrace.workspace import ScratchSpace, materialize

TILE_ROWS = 1024

# A group of n tiles replicates each vector 2n - 1 times, whereas partitioning into single-tile
# cells replicates it a dozen times or more.
_MAX_UNPARTITIONED_TILES = 8


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    search: CollisionSearch = CollisionSearch(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two rows are linked if they share a non-null ``label`` and their ``embedding`` values have the
    same dimension and a double-precision cosine similarity of at least ``search.threshold``.
    ``component_id`` is the smallest id in the connected component, and that vector is ``kept``.
    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Ids,
    duplicate rows and extra columns follow the package conventions.
    """
    selected = embeddings.select(col("vec_id").cast("bigint"), "label", "embedding")
    deduped = deduplicate_by_key(selected, "vec_id", "embedding")
    with ScratchSpace(deduped.sparkSession, "vectors") as scratch:
        valid = _prepare_valid_vectors(deduped)
        distinct = valid.groupBy("fingerprint").agg(
            F.min("vec_id").alias("first"),
            count("*").alias("copies"),
            first("space").alias("space"),
            first("embedding").alias("embedding"),
        )
        vectors = _assign_cells(scratch.table(distinct), search, tile_rows, scratch)
        vectors = _assign_balls(vectors, search.threshold, tile_rows, scratch)
        members = _build_cell_members(vectors, tile_rows, scratch)
        schema = "first bigint, root bigint, links bigint"
        tile_links = tiles.compare_in_tiles(
            members, partial(_link_tile, search), schema, scratch
        )
        link_stats = scratch.table(
            _summarize_links(vectors, scratch.table(tile_links), scratch)
        )

        linked = balanced_join(
            valid.select("vec_id", "fingerprint"), link_stats, "fingerprint"
        )
        component = coalesce("component_id", "vec_id")
        result = deduped.join(linked, "vec_id", "left").select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component.alias("component_id"),
            (component == col("vec_id")).alias("kept"),
        )
        return materialize(result, "near-duplicate-vectors")


def _prepare_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep valid vectors; add a blocking key (``space``) and an exact-duplicate ``fingerprint``."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    key_cols = ["label", "embedding"]
    return df.where(col("label").isNotNull() & is_finite & is_nonzero).withColumns(
        {
            "space": xxhash64("label", size("embedding")),
            "fingerprint": concat_ws(
                ":", xxhash64(*key_cols), xxhash64(lit(1), *key_cols)
            ),
        }
    )


def _assign_cells(
    vectors: DataFrame, search: CollisionSearch, tile_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``cells``, one per hash table. A small label uses one table with a single cell.

    Larger labels get cells averaging at most half a tile, so nearly every cell fits in one tile.
    """
    label_tiles = count("*") / tile_rows
    n_bits = when(label_tiles > _MAX_UNPARTITIONED_TILES, ceil(log2(2 * label_tiles)))
    bits_by_space = vectors.groupBy("space").agg(zeroifnull(n_bits).alias("bits"))
    with_bits = balanced_join(vectors, scratch.table(bits_by_space), "space")
    schema = f"{with_bits.schema.toDDL()}, cells array<bigint>"
    return scratch.table(map_partitions(with_bits, partial(_add_cells, search), schema))


def _add_cells(
    search: CollisionSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in _split_by_dimension(batches):
        for bits in batch["bits"].unique().to_pylist():
            rows = batch.filter(batch["bits"].to_numpy() == bits)
            cells = RaggedArray.of_matrix(
                search.cells(_to_scaled_matrix(rows["embedding"]), bits)
            )
            yield dict(zip(rows.column_names, rows.columns), cells=cells.to_lists())


def _assign_balls(
    vectors: DataFrame, threshold: float, tile_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``ball``: the id of the centre of the vector's ball, or null if it has no ball.

    Each oversized cell in the first hash table gets one centre, chosen from its members by hash.
    """
    keyed = vectors.withColumn("crowd", concat_ws(":", "space", col("cells")[0]))
    centre_ids = keyed.groupBy("crowd").agg(
        count("*").alias("count"), min_by("first", xxhash64("first")).alias("first")
    )
    centre_ids = centre_ids.where(col("count") > tile_rows * _MAX_UNPARTITIONED_TILES)
    if centre_ids.count() == 0:
        return vectors.withColumn("ball", lit(None).cast("bigint"))
    centres = keyed.join(centre_ids, "first", "left_semi").select(
        "crowd", "first", "embedding"
    )
    candidates = left_join_lookup(
        keyed, scratch.table(centres.toDF("crowd", "ball", "centre")), "crowd"
    )
    schema = f"{vectors.schema.toDDL()}, ball bigint"
    return scratch.table(
        map_partitions(candidates, partial(_filter_near_centres, threshold), schema)
    )


def _filter_near_centres(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-12
    for batch in _split_by_dimension(batches):
        centres = _l2_normalize(
            _to_scaled_matrix(batch["centre"].fill_null(batch["embedding"]))
        )
        is_near = (_l2_normalize(_to_scaled_matrix(batch["embedding"])) * centres).sum(
            axis=1
        ) >= min_cosine
        ball_ids = batch["ball"].take(pa.array(np.arange(len(batch)), mask=~is_near))
        yield dict(zip(batch.column_names, batch.columns), ball=ball_ids)


def _build_cell_members(
    vectors: DataFrame, tile_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per vector and hash table. Rows outside a cell's largest ball are probes."""
    members = vectors.select("*", posexplode("cells").alias("table", "cell")).select(
        concat_ws(":", "space", "table", "cell").alias("group"),
        F.slice("cells", 1, col("table")).alias("earlier_cells"),
        xxhash64("first").alias("draw"),
        lit(1 / tile_rows).alias("load"),
        "first",
        "ball",
        "copies",
        "embedding",
    )
    ball_sizes = members.dropna(subset="ball").groupBy("group", "ball").count()
    largest = ball_sizes.groupBy("group").agg(max_by("ball", "count").alias("largest"))
    is_probe = coalesce(col("ball") != col("largest"), lit(True))
    columns = {
        "is_probe": is_probe,
        "ever_probes": is_probe,
        "ball": coalesce("ball", "first"),
    }
    return (
        left_join_lookup(members, scratch.table(largest), "group")
        .withColumns(columns)
        .drop("largest")
    )


def _link_tile(search: CollisionSearch, tile: pa.RecordBatch) -> Columns:
    """Return each linked vector's link count and smallest reachable id within this tile."""
    ids, copies, probes, targets = to_numpy_columns(
        tile, "first", "copies", "is_probe", "is_target"
    )
    # Count each pair once: in its ball, or else in the first hash table where it shares a cell.
    earlier_cells = RaggedArray.of_lists(tile["earlier_cells"]).values.reshape(
        len(tile), -1
    )
    linked = np.ones((probes.sum(), targets.sum()), bool)
    for group_ids in (tile["ball"].to_numpy(), *earlier_cells.T):
        linked &= np.not_equal.outer(group_ids[probes], group_ids[targets])

    if linked.any():
        vectors = _to_scaled_matrix(tile["embedding"])
        left, right = vectors[probes], vectors[targets]
        linked &= (
            search.collisions(_l2_normalize(left), _l2_normalize(right))
            >= search.collisions_needed
        )
        rows = linked.any(axis=1)
        columns = linked.any(axis=0)
        linked[np.ix_(rows, columns)] &= (
            _cosine_similarities(left[rows], right[columns]) >= search.threshold
        )

    nodes, roots = find_local_roots(ids[probes], ids[targets], linked)
    n_links = np.zeros(len(nodes), np.int64)
    n_links[nodes.searchsorted(ids[probes])] = linked @ copies[targets]
    # Links between probes are counted from both ends. Target-only vectors need a separate count.
    target_only = ~tile["ever_probes"].to_numpy(zero_copy_only=False)[targets]
    n_links[nodes.searchsorted(ids[targets][target_only])] = (
        copies[probes] @ linked[:, target_only]
    )
    should_emit = (n_links > 0) | (roots != nodes)
    return {
        "first": nodes[should_emit],
        "root": roots[should_emit],
        "links": n_links[should_emit],
    }


def _summarize_links(
    vectors: DataFrame, tile_links: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``fingerprint`` whose vectors have links."""
    in_balls = vectors.dropna(subset="ball")
    ball_sizes = scratch.table(
        in_balls.groupBy("ball").agg(F.sum("copies").alias("ball_size"))
    )
    edges = tile_links.select("first", "root").union(in_balls.select("first", "ball"))
    joined = (
        left_join_lookup(vectors.drop("embedding", "cells"), ball_sizes, "ball")
        .join(
            tile_links.groupBy("first").agg(F.sum("links").alias("links")),
            "first",
            "left",
        )
        .join(
            connected_components(edges, scratch).toDF("first", "root"), "first", "left"
        )
    )
    return joined.select(
        "fingerprint",
        (zeroifnull("links") + coalesce("ball_size", "copies") - 1).alias("n_links"),
        coalesce("root", "first").alias("component_id"),
    ).where("n_links > 0")


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = np.diff(batch["embedding"].offsets)
        yield from (batch.filter(dims == dim) for dim in np.unique(dims))


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as float64, each scaled by a power of 2 so no square overflows."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
