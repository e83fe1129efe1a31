"""Stochastic gradient boosting with squared error loss, for low-cardinality features.

Rows with identical features are grouped into a cell, which stores all their labels. Once per tree,
tasks sample individual rows and aggregate them by cell; this is the only per-row work. Each pass
over these aggregates returns histograms of bounded size and grows several levels of the tree. The
result converts to the same Spark ML model that ``GBTRegressor`` would fit from the same samples.
"""

import json
import math
import operator
import pickle
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    collect_list,
    collect_set,
    pmod,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from millrace.operators.boosting import BoostingSettings
from millrace.operators.layout import create_local_dataframe
from millrace.operators.regression_trees import (
    Block,
    Feature,
    Tally,
    Tree,
    WeightedCompactTrees,
    narrowed,
)
from millrace.operators.short_tasks import wrap_short_task
from millrace.workspace import cached, checkpoint, create_scratch_folder, ship_package

# A pass takes only nanoseconds per row, so a task needs many rows to amortize its startup cost.
_MIN_ROWS_PER_TASK = 400_000
_MOST_ROWS_PER_TASK = 2_000_000
_ROWS_PER_SLICE = 20_000

# Tasks re-evaluate the latest trees for every sample, which is cheaper than caching after each one.
_TREES_PER_CACHE = 8
_TREES_PER_CHECKPOINT = 16 * _TREES_PER_CACHE
_TALLIES_PER_SUM = 32
_UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER

_WEIGHT_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)

WeightedTrees = Sequence[tuple[float, Tree]]


@dataclass(frozen=True)
class BoostedTrees:
    """A trained ensemble, evaluated and saved without a Spark ML model's time and memory cost."""

    features: list[Feature]
    trees: WeightedTrees
    params: dict

    def squared_errors(self, df: DataFrame) -> list[float]:
        """Return the weighted MSE after each tree, from ``features``, ``label`` and ``weight``."""
        inputs_df = df.select(vector_to_array("features"), "label", "weight")
        sum_errors = partial(
            _sum_squared_errors, self.features, _to_compact_trees(self.trees)
        )
        sums_df = inputs_df.mapInArrow(
            sum_errors, "tree_no long, squares double, weight double"
        )
        mse_df = sums_df.groupBy("tree_no").agg(F.sum("squares") / F.sum("weight"))
        return [error for _, error in sorted(mse_df.collect())]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees in ``GBTRegressionModel`` format."""
        _write_model(spark, folder, self.trees, len(self.features), self.params)

    def as_model(self, spark: SparkSession) -> GBTRegressionModel:
        """Convert to a Spark ML model. Spark ML only accepts trained trees as a saved model."""
        folder = create_scratch_folder(spark, "boosted-trees")
        self.save(spark, folder)
        return GBTRegressionModel.load(folder)


@dataclass(frozen=True)
class PackedRows:
    """A training set packed into one block of cells per partition, reusable across models."""

    features: list[Feature]
    blocks: RDD

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label: str,
        cardinalities: Mapping[str, int],
    ) -> "PackedRows":
        """Pack the labelled rows. ``cardinalities`` marks categoricals, as in ``feature_vector``."""
        spark = df.sparkSession
        df = df.dropna(subset=label)
        ship_package(spark)
        with cached(df.groupBy(*columns).count()) as counts_df:
            value_sets = (sort_array(collect_set(name)) for name in columns)
            row_count, *values = counts_df.agg(F.sum("count"), *value_sets).first()
            if not row_count:
                raise ValueError("there are no rows to train on")
            features = [
                Feature(vals, cardinalities.get(col))
                for col, vals in zip(columns, values)
            ]

            cores = spark.sparkContext.defaultParallelism
            usable_cores = min(cores, math.ceil(row_count / _MIN_ROWS_PER_TASK))
            num_tasks = max(usable_cores, math.ceil(row_count / _MOST_ROWS_PER_TASK))
            cells_df = _group_labels_by_cell(df, columns, label, counts_df).repartition(
                num_tasks
            )
            # Rows are sampled by position, so their order must not depend on the shuffle.
            sorted_df = cells_df.sortWithinPartitions(cells_df.columns).select(
                "*", spark_partition_id()
            )
            packed_df = checkpoint(
                sorted_df.mapInArrow(
                    partial(_serialize_blocks, features), "block binary"
                )
            )
        return cls(features, packed_df.rdd.map(lambda row: pickle.loads(row.block)))

    def boost(
        self, spark: SparkSession, settings: BoostingSettings, **params: str
    ) -> GBTRegressionModel:
        """Fit a model and set any extra Spark ML ``params`` on it, such as column names."""
        return self.grow(settings, **params).as_model(spark)

    def grow(self, settings: BoostingSettings, **params: str) -> BoostedTrees:
        """Fit the trees like ``boost``, without converting them to a Spark ML model."""
        params = {**settings.estimator_params(), **params}
        return BoostedTrees(self.features, self._grow_trees(settings), params)

    def _grow_trees(self, settings: BoostingSettings) -> WeightedTrees:
        rng = np.random.default_rng(settings.seed % 2**64)
        trees, previous_blocks = [], None
        with ExitStack() as cleanup:
            for start in range(0, settings.trees, _TREES_PER_CACHE):
                trees_bc = self.blocks.context.broadcast(
                    _to_compact_trees(trees[-_TREES_PER_CACHE:])
                )
                cleanup.callback(trees_bc.destroy)
                source = previous_blocks or self.blocks
                blocks = source.map(
                    wrap_short_task(lambda block, bc=trees_bc: block.after(bc.value))
                )
                cleanup.callback(blocks.persist(_UNCOMPRESSED).unpersist)
                if start and start % _TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()

                for _ in range(min(_TREES_PER_CACHE, settings.trees - start)):
                    # As in Spark ML, the first tree has weight 1 and the others follow the
                    # gradient of the squared error, which is twice the residual.
                    weight = 2 * settings.learning_rate if trees else 1.0
                    trees.append(
                        (weight, self._grow_tree(blocks, trees[start:], settings, rng))
                    )
                if previous_blocks:
                    previous_blocks.unpersist()
                previous_blocks = blocks
        return trees

    def _grow_tree(
        self,
        blocks: RDD,
        new_trees: WeightedTrees,
        settings: BoostingSettings,
        rng: np.random.Generator,
    ) -> Tree:
        """Fit a tree to the residuals after adding ``new_trees`` to the blocks' predictions."""
        tree = Tree(self.features)
        seed = int(rng.integers(2**63))
        sampler = partial(
            Block.sample,
            trees=_to_compact_trees(new_trees),
            share=settings.subsample,
            seed=seed,
        )
        samples = blocks.map(wrap_short_task(sampler))
        with ExitStack() as cleanup:
            # Persist the sample if the tree needs several passes, so rows are sampled only once.
            if tree.levels_of_next_pass(settings.max_depth) < settings.max_depth:
                cleanup.callback(samples.persist(_UNCOMPRESSED).unpersist)
            while levels := tree.levels_of_next_pass(settings.max_depth):
                totals = _sum_partial_aggregates(
                    samples.map(wrap_short_task(tree.next_pass(levels).tally))
                )
                tree.grow(
                    totals, levels, settings.min_child_weight, settings.colsample, rng
                )
        return tree


def _to_compact_trees(trees: WeightedTrees) -> WeightedCompactTrees:
    return [(weight, tree.routes()) for weight, tree in trees]


def _group_labels_by_cell(
    df: DataFrame, columns: Sequence[str], label: str, counts_df: DataFrame
) -> DataFrame:
    """Collect the labels of each cell, salting large cells to spread them across tasks."""
    skewed_df = counts_df.where(F.col("count") > _ROWS_PER_SLICE)
    slices_df = skewed_df.select(
        *columns, ceil(F.col("count") / _ROWS_PER_SLICE).alias("_slices")
    )
    salt = pmod(xxhash64(*df.columns, spark_partition_id()), F.col("_slices"))
    salted_df = df.join(broadcast(slices_df), list(columns), "left").withColumn(
        "_slice", salt
    )
    labels = sort_array(collect_list(label)).alias("labels")
    return salted_df.groupBy(*columns, "_slice").agg(labels).drop("_slice")


def _serialize_blocks(
    features: list[Feature], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    *columns, label_lists, partition_ids = pa.Table.from_batches(batches).columns
    bins = [
        np.searchsorted(feat.values, col.to_numpy())
        for feat, col in zip(features, columns)
    ]
    label_lists = label_lists.combine_chunks()
    arrays = (
        np.stack(bins),
        label_lists.offsets.to_numpy()[:-1],
        label_lists.values.to_numpy(),
    )
    block = Block(partition_ids[0].as_py(), *map(narrowed, arrays))
    yield pa.record_batch({"block": [pickle.dumps(block)]})


def _sum_squared_errors(
    features: list[Feature],
    trees: WeightedCompactTrees,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sse = np.zeros(len(trees))
    weight_sum = np.zeros(len(trees))
    for vectors, *scalar_columns in (batch.columns for batch in batches):
        labels, weights = (column.to_numpy() for column in scalar_columns)
        columns = vectors.flatten().to_numpy().reshape(-1, len(features)).T
        bins = np.stack([feat.bins_of(col) for feat, col in zip(features, columns)])
        predictions = np.zeros(len(labels))
        for tree_id, (weight, tree) in enumerate(trees):
            predictions += weight * tree.predict(bins)
            sse[tree_id] += np.sum(weights * (labels - predictions) ** 2)
        weight_sum += weights.sum()
    yield pa.record_batch(
        {"tree_no": np.arange(len(trees)), "squares": sse, "weight": weight_sum}
    )


def _sum_partial_aggregates(tallies: RDD) -> np.ndarray:
    """Sum the histograms on the driver, reducing on executors first if there are many partitions."""
    depth = math.ceil(math.log(tallies.getNumPartitions(), _TALLIES_PER_SUM))
    partials = (
        [tallies.treeReduce(operator.add, depth)] if depth > 1 else tallies.collect()
    )
    return Tally.totals(*partials)


def _write_model(
    spark: SparkSession,
    folder: str,
    trees: WeightedTrees,
    feature_count: int,
    params: dict,
) -> None:
    def build_metadata(class_name: str, model_params: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "paramMap": {"impurity": "variance", **model_params},
            "defaultParamMap": {},
        }
        return json.dumps({**header, **extra_fields})

    metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=feature_count, numTrees=len(trees)
    )
    metadata_df = create_local_dataframe(spark, [(metadata,)], "value string").coalesce(
        1
    )
    metadata_df.write.mode("overwrite").text(f"{folder}/metadata")
    tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
    weights = [
        (tree_id, tree_metadata, weight) for tree_id, (weight, _) in enumerate(trees)
    ]
    weights_df = create_local_dataframe(spark, weights, _WEIGHT_SCHEMA).coalesce(1)
    weights_df.write.mode("overwrite").parquet(f"{folder}/treesMetadata")
    trees_rdd = spark.sparkContext.parallelize(enumerate(tree for _, tree in trees))
    nodes_rdd = trees_rdd.flatMapValues(Tree.saved_nodes)
    nodes_df = spark.createDataFrame(nodes_rdd, _NODE_SCHEMA, verifySchema=False)
    nodes_df.write.mode("overwrite").parquet(f"{folder}/data")
