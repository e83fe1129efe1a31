"""Scoring with externally trained tree ensembles, stored as one tree per row.

A tree's ``nodes`` are in heap order: node ``i`` branches to ``2i+1`` if the feature is below the
threshold and to ``2i+2`` otherwise. As CASE expressions, a few thousand nodes would exceed the JVM's
compilation limits, so tasks instead traverse flat arrays of the reachable nodes, one Arrow batch at
a time. Trees are distributed as size-bounded bundle files that tasks memory-map one by one, so no
process has to hold a whole model. The scored rows are never shuffled.
"""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, inline, lit, size

from millrace.sources import files
from millrace.workspace import create_scratch_folder, ship_package

BUNDLE_NODES = 1_000_000

_MODELS_PER_SCAN = 256
_NODE_DTYPE = np.dtype(
    [
        ("input", "i4"),
        ("depth", "i4"),
        ("children", "i4", 2),
        ("threshold", "f8"),
        ("leaf", "f8"),
    ]
)


@dataclass(frozen=True)
class SavedModels:
    """Stored trees (``model_id``, ``tree_no``, ``nodes``), with their model ids and node count."""

    trees: DataFrame
    model_ids: list[int]
    node_count: int
    bundle_nodes: int

    @classmethod
    def for_task(
        cls, model_trees: DataFrame, task: str, bundle_nodes: int = BUNDLE_NODES
    ) -> "SavedModels":
        """Select a task's models. A bundle closes after the tree that reaches ``bundle_nodes``."""
        trees = model_trees.where(col("task") == task)
        node_counts = dict(
            trees.groupBy("model_id").agg(F.sum(size("nodes") + 1)).collect()
        )
        return cls(trees, sorted(node_counts), sum(node_counts.values()), bundle_nodes)

    def margin(self, model_id: Column, names: Sequence[str]) -> Column:
        """Return each row's margin (sum of leaf values) from the model selected by ``model_id``.

        Reads the ``features`` column, an array of doubles with one element for each of ``names``.
        Rows with no matching model get 0.
        """
        bundles = self._ship(self.trees, names)

        @arrow_udf("double")
        def tree_margin(features: pa.Array, row_model_ids: pa.Array) -> pa.Array:
            matrix = _to_feature_matrix(features, names)
            margins = np.zeros(len(features))
            current_model_id = None
            for tree_model_id, nodes in _load_bundled_trees(bundles):
                if tree_model_id != current_model_id:
                    row_mask = np.array(
                        pc.equal(row_model_ids, tree_model_id).fill_null(False)
                    )
                    current_model_id = tree_model_id
                    inputs = _build_input_buffer(matrix[row_mask])
                margins[row_mask] += _predict_leaf_values(nodes, inputs)
            return pa.array(margins)

        return tree_margin("features", model_id.cast("bigint"))

    def score(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Score ``features``, returning ``model_id`` and ``margin`` for each model and input row."""
        scans = []
        for ids in map(list, batched(self.model_ids, _MODELS_PER_SCAN)):
            model_margins = arrays_zip(
                lit(ids).cast("array<bigint>"), self._margins(ids, names)
            )
            scans.append(
                df.select("*", inline(model_margins).alias("model_id", "margin"))
            )
        null_scores = df.selectExpr(
            "*", "bigint(NULL) AS model_id", "double(NULL) AS margin"
        )
        return reduce(DataFrame.union, scans, null_scores.where(lit(False))).drop(
            "features"
        )

    def summarize(self, scores: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate scores per model, padding with null rows to retain models with no scores."""
        padded = scores.unionByName(
            self.trees.select("model_id"), allowMissingColumns=True
        )
        return padded.groupBy("model_id").agg(*aggregates)

    def _margins(self, model_ids: list[int], names: Sequence[str]) -> Column:
        bundles = self._ship(self.trees.where(col("model_id").isin(model_ids)), names)

        @arrow_udf("array<double>")
        def tree_margins(features: pa.Array) -> pa.Array:
            inputs = _build_input_buffer(_to_feature_matrix(features, names))
            margins = {model_id: np.zeros(len(features)) for model_id in model_ids}
            for model_id, nodes in _load_bundled_trees(bundles):
                margins[model_id] += _predict_leaf_values(nodes, inputs)
            row_major = np.stack(list(margins.values()), axis=1).ravel()
            return pa.ListArray.from_arrays(
                np.arange(len(features) + 1) * len(margins), row_major
            )

        return tree_margins("features")

    def _ship(self, trees: DataFrame, names: Sequence[str]) -> list[str]:
        """Flatten the trees on executors, distribute them as bundles, and return the file names."""
        spark = trees.sparkSession
        ship_package(spark)

        @arrow_udf("binary")
        def flatten_nodes(heaps: pa.Array) -> pa.Array:
            return pa.array(
                [_flatten_tree(heap.values, names).tobytes() for heap in heaps],
                pa.binary(),
            )

        num_partitions = max(1, math.ceil(self.node_count / self.bundle_nodes))
        sorted_trees = trees.repartitionByRange(num_partitions, "model_id", "tree_no")
        sorted_trees = sorted_trees.sortWithinPartitions("model_id", "tree_no")
        flat_trees = sorted_trees.select(
            "model_id", flatten_nodes("nodes").alias("nodes")
        ).toLocalIterator()

        folder = create_scratch_folder(spark, "trees")
        file_names = []
        for bundle in _bundle_trees(flat_trees, self.bundle_nodes):
            file_names.append(f"trees-{uuid.uuid4().hex}.arrow")
            files.write_bytes(spark, f"{folder}/{file_names[-1]}", _as_file(bundle))
            spark.sparkContext.addFile(
                files.get_qualified_uri(spark, f"{folder}/{file_names[-1]}")
            )
        return file_names


def _bundle_trees(trees: Iterable[Row], target_nodes: int) -> Iterator[list[Row]]:
    bundle, nodes = [], 0
    for tree in trees:
        bundle.append(tree)
        nodes += len(tree.nodes) // _NODE_DTYPE.itemsize
        if nodes >= target_nodes:
            yield bundle
            bundle, nodes = [], 0
    if bundle:
        yield bundle


def _as_file(bundle: list[Row]) -> bytes:
    table = pa.Table.from_pylist([tree.asDict() for tree in bundle])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _load_bundled_trees(file_names: Sequence[str]) -> Iterator[tuple[int, np.ndarray]]:
    for name in file_names:
        with pa.memory_map(SparkFiles.get(name)) as mapped:
            for model_id, nodes in zip(*pa.ipc.open_file(mapped).read_all().columns):
                yield model_id.as_py(), np.frombuffer(nodes.as_buffer(), _NODE_DTYPE)


def _flatten_tree(heap: pa.Array, names: Sequence[str]) -> np.ndarray:
    """Return the tree's reachable nodes in breadth-first order.

    Special cases are encoded as regular traversal steps. A leaf points to itself. A null entry or
    out-of-range index becomes a leaf with value 0. A split that cannot be evaluated has the same
    child on both branches. A node that routes missing values right reads the second copy of the
    inputs; see ``_build_input_buffer``.
    """
    queue, nodes = [0], []
    while len(nodes) < len(queue):
        node_idx, heap_idx = len(nodes), queue[len(nodes)]
        entry = (heap[heap_idx].as_py() if heap_idx < len(heap) else None) or {}
        depth = (heap_idx + 1).bit_length() - 1
        child_idx = len(queue)
        feature = entry.get("feature")
        threshold = entry.get("threshold")
        if feature is None:
            nodes.append(
                (0, depth, (node_idx, node_idx), 0.0, entry.get("leaf_value") or 0.0)
            )
        elif feature in names and threshold is not None and math.isfinite(threshold):
            queue += [2 * heap_idx + 1, 2 * heap_idx + 2]
            input_idx = names.index(feature) + (
                0 if entry["missing_left"] else len(names)
            )
            nodes.append((input_idx, depth, (child_idx, child_idx + 1), threshold, 0.0))
        else:
            queue.append(2 * heap_idx + (1 if entry["missing_left"] else 2))
            nodes.append((0, depth, (child_idx, child_idx), 0.0, 0.0))
    return np.array(nodes, _NODE_DTYPE)


def _to_feature_matrix(features: pa.Array, names: Sequence[str]) -> np.ndarray:
    return (
        features.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(features), len(names))
    )


def _build_input_buffer(matrix: np.ndarray) -> np.ndarray:
    """Stack two copies of the features, with missing values set to -inf and +inf respectively.

    The layout is column-major, so the few features that a tree reads stay in the CPU cache.
    """
    columns = np.ascontiguousarray(matrix.T)
    is_finite = np.isfinite(columns)
    return np.concatenate(
        [np.where(is_finite, columns, -np.inf), np.where(is_finite, columns, np.inf)]
    )


def _predict_leaf_values(nodes: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Traverse one tree and return the leaf value for each row."""
    row_count = inputs.shape[1]
    node_idx = 0
    row_idx = np.arange(row_count)
    column_starts = nodes["input"] * np.intp(row_count)
    thresholds = nodes["threshold"].copy()
    children = nodes["children"].astype(np.intp)
    for _ in range(nodes["depth"][-1]):
        goes_right = inputs.take(
            column_starts.take(node_idx) + row_idx
        ) >= thresholds.take(node_idx)
        node_idx = children.take(2 * node_idx + goes_right)
    return nodes["leaf"].take(node_idx)
