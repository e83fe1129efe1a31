"""Pairwise comparison within arbitrarily large groups, split into tiles of bounded size.

Input rows need a ``group``, a uniformly distributed hash ``draw`` that selects their slice, and a
``load``: the fraction of a tile's capacity they use. Each task compares a tile's rows with matrix
operations and returns a summary, so pairs are never materialized as rows.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
)

from millrace.llm.batches import Columns, map_groups
from millrace.operators.joins import balanced_join
from millrace.workspace import ScratchSpace

TILE_ROWS = 512
_TILE_BYTES = 2 * 1024 * 1024


def text_row_weight(tile_rows: int) -> Column:
    """Return the ``load`` of a ``text`` row, bounding tiles by both row count and byte size."""
    byte_weight = least(lit(1.0), octet_length("text") / _TILE_BYTES)
    return greatest(lit(1 / tile_rows), byte_weight)


def required_slice_count(load: Column) -> Column:
    """Return an aggregate expression for the number of slices needed to hold the total load."""
    return ceil(F.sum(load))


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch], Columns],
    schema: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compare each ``is_probe`` row with every member of its group, in exactly one tile per pair.

    A tile pairs one slice of a group's probes with one slice of all its members. ``compare``
    receives each row of a tile once, with ``is_probe`` and ``is_target`` marking its roles there.
    Cost scales with probes times members, so a large group with few probes is cheap.
    """
    slice_counts = members.groupBy("group").agg(
        required_slice_count(col("load")).alias("slices"),
        required_slice_count(when(col("is_probe"), col("load"))).alias("probe_slices"),
    )
    joined = balanced_join(members, scratch.table(slice_counts.dropna()), "group")

    slices = col("slices")
    probe_slices = col("probe_slices")
    tile = col("tile")
    target_slice = pmod("draw", slices)
    first_probe_tile = pmod("draw", probe_slices) * slices
    target_tiles = sequence(target_slice, slices * probe_slices - 1, slices)
    probe_tiles = sequence(first_probe_tile, first_probe_tile + slices - 1)
    tiles = when(col("is_probe"), array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    exploded = joined.withColumn("tile", explode(tiles)).withColumns(
        {
            "is_probe": col("is_probe")
            & (tile - pmod(tile, slices) == first_probe_tile),
            "is_target": pmod(tile, slices) == target_slice,
        }
    )
    tile_members = exploded.drop("draw", "load", "slices", "probe_slices")
    return map_groups(tile_members, ["group", "tile"], compare, schema)
