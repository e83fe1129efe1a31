"""Hyperparameters and training data preparation for Spark ML gradient-boosted trees."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame

from millrace.functions.numeric import to_double_array
from millrace.workspace import checkpoint

# Boosting runs hundreds of short jobs, so each task needs enough rows to amortize its startup cost.
_MIN_ROWS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class BoostingSettings:
    """``min_child_weight`` is the minimum number of rows per leaf. ``subsample`` is the fraction of
    rows sampled per tree, and ``colsample`` is the fraction of features considered per split.
    """

    max_depth: int = 3
    learning_rate: float = 0.1
    min_child_weight: int = 1
    subsample: float = 1.0
    colsample: float = 1.0
    trees: int = 100
    seed: int = 42

    def estimator_params(self) -> dict:
        """Return the settings as Spark ML params, except leaf size, which depends on weights."""
        return {
            "maxIter": self.trees,
            "maxDepth": self.max_depth,
            "stepSize": self.learning_rate,
            "subsamplingRate": self.subsample,
            "featureSubsetStrategy": (
                "all" if self.colsample >= 1 else str(self.colsample)
            ),
            "seed": self.seed,
        }


def feature_vector(
    columns: Sequence[str], cardinalities: Mapping[str, int] | None = None
) -> Column:
    """Build the ``features`` vector column for Spark ML.

    Columns in ``cardinalities`` are categorical and hold an index below the given cardinality.
    Trees split them on sets of categories instead of on a threshold.
    """
    cardinalities = cardinalities or {}
    slots = [{"idx": idx, "name": name} for idx, name in enumerate(columns)]
    attributes = {
        "numeric": [slot for slot in slots if slot["name"] not in cardinalities],
        "nominal": [
            {**slot, "num_vals": cardinalities[slot["name"]]}
            for slot in slots
            if slot["name"] in cardinalities
        ],
    }
    metadata = {
        "attrs": {attr_type: attrs for attr_type, attrs in attributes.items() if attrs}
    }
    return array_to_vector(to_double_array(columns)).alias(
        "features", metadata={"ml_attr": {**metadata, "num_attrs": len(columns)}}
    )


def repartition_for_training(examples: DataFrame, row_count: int) -> DataFrame:
    """Repartition the training examples evenly and checkpoint them.

    Spark ML pairs rows with their residuals by position. Refetching a shuffle partition after
    executor loss can change its row order, whereas a checkpoint preserves it.
    """
    if row_count == 0:
        raise ValueError("there are no rows to train on")
    cores = examples.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(cores, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    num_partitions = max(usable_cores, math.ceil(row_count / _MOST_ROWS_PER_TASK))
    return checkpoint(examples.repartition(num_partitions))
