"""Connected components of a distributed edge list or a small task-local adjacency matrix."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from millrace.operators.joins import balanced_join
from millrace.workspace import ScratchSpace


def connected_components(edge_list: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map the nodes of a two-column edge list to the smallest id in their component.

    Returns ``member`` and ``component_id`` for every node except the smallest in each component.
    Uses the alternating large-star/small-star algorithm (Kiveris et al., 2014). The edge count
    never grows, and a path of n edges takes about log n iterations, each of which is materialized.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("neighbour"),
    )
    edges = scratch.table(_drop_self_loops_and_duplicates(edges))
    while not _is_forest_of_stars(edges):
        edges = _small_star_step(_large_star_step(edges, scratch), scratch)
    return edges.toDF("member", "component_id")


def find_local_roots(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct ids from both sides and the smallest id each reaches in ``adjacency``."""
    ids, nodes = np.unique(np.concatenate([left, right]), return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    edges = np.stack([nodes[rows], nodes[len(left) + columns]])
    roots = np.arange(len(ids))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return ids, ids[roots]


def _large_star_step(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    endpoints = edges.select(
        explode(array("node", "neighbour")).alias("centre"), "neighbour"
    )
    min_ids = endpoints.groupBy("centre").agg(F.min("neighbour").alias("lowest"))
    rewired = balanced_join(
        edges.toDF("node", "centre"), scratch.table(min_ids), "centre"
    )
    return scratch.table(rewired.select("node", col("lowest").alias("neighbour")))


def _small_star_step(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_ids = scratch.table(
        edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    )
    rewired = balanced_join(edges, min_ids, "node").select("neighbour", "lowest")
    return scratch.table(
        _drop_self_loops_and_duplicates(
            rewired.union(min_ids).toDF("node", "neighbour")
        )
    )


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.where(col("node") != col("neighbour")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("side", "end")
    )
    nodes = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return nodes.where((col("side") == 0) & (col("degree") > 1)).count() == 0
