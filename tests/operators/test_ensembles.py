"""Test scoring with saved tree ensembles against a reference tree traversal."""

import math
import random
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from millrace.operators import ensembles
from millrace.operators.ensembles import SavedModels
from millrace.operators.layout import create_local_dataframe
from millrace.streaming.runner import StreamRunner
from tests.samples import INF, NAN, make_leaf, split
from tests.support import assert_rows, table

FEATURE_NAMES = ["a", "b"]
FEATURE_VALUES = [None, NAN, INF, -INF, -1.0, -0.0, 0.0, 0.5, 1.0]


def make_random_node(rng: random.Random) -> dict | None:
    if rng.random() < 0.6:
        feature = rng.choice([*FEATURE_NAMES, *FEATURE_NAMES, "A"])
        return split(
            feature, rng.choice(FEATURE_VALUES), rng.choice([True, False, None])
        )
    return rng.choice(
        [None, make_leaf(None), *(make_leaf(rng.gauss(0, 1)) for _ in range(6))]
    )


def reference_tree_predict(nodes: list, features: list) -> float:
    row = dict(zip(FEATURE_NAMES, features))
    node_index = 0
    while node_index < len(nodes) and nodes[node_index] is not None:
        node = nodes[node_index]
        if "feature" not in node:
            return node["leaf_value"] or 0.0
        operands = row.get(node["feature"]), node["threshold"]
        can_compare = all(
            value is not None and math.isfinite(value) for value in operands
        )
        goes_left = operands[0] < operands[1] if can_compare else node["missing_left"]
        node_index = 2 * node_index + (1 if goes_left else 2)
    return 0.0


@pytest.fixture(scope="module")
def trees() -> list[dict]:
    rng = random.Random(5)
    return [
        {
            "model_id": tree_no % 3,
            "task": "test",
            "tree_no": tree_no,
            "nodes": [make_random_node(rng) for _ in range(rng.randrange(40))],
        }
        for tree_no in range(150)
    ]


@pytest.fixture(scope="module")
def rows(spark):
    feature_pairs = [
        [first, second] for first in FEATURE_VALUES for second in FEATURE_VALUES
    ]
    return create_local_dataframe(
        spark, enumerate(feature_pairs), "id int, features array<double>"
    ).repartition(2)


@pytest.fixture(scope="module")
def margins(trees, rows) -> list[tuple]:
    return [
        (
            row_id,
            model_id,
            sum(
                reference_tree_predict(tree["nodes"], features)
                for tree in trees[model_id::3]
            ),
        )
        for row_id, features in rows.collect()
        for model_id in range(3)
    ]


@pytest.mark.parametrize(
    "limit", [10_000, 40], ids=["one bundle", "many bundles per model"]
)
def test_margins_match_reference_traversal(spark, trees, rows, margins, limit):
    models = SavedModels.for_task(table(spark, "model_trees", trees), "test", limit)
    with mock.patch.object(
        ensembles, "_as_file", wraps=ensembles._as_file
    ) as as_file_spy:
        assert_rows(models.score(rows, FEATURE_NAMES), margins)
    bundle_sizes = [len(call.args[0]) for call in as_file_spy.call_args_list]
    assert sum(bundle_sizes) == len(trees) and max(bundle_sizes) <= limit


def test_scores_stream_with_models_spanning_multiple_bundles(
    spark, trees, rows, margins, tmp_path
):
    models = SavedModels.for_task(
        table(spark, "model_trees", trees), "test", bundle_nodes=100
    )
    rows.write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/inbox")
    scored_df = stream_df.select(
        "id", models.margin(col("id") % 3, FEATURE_NAMES).alias("margin")
    )
    StreamRunner(f"{tmp_path}/checkpoint").append(
        scored_df, f"{tmp_path}/scores"
    ).awaitTermination()
    expected = [
        (row_id, margin)
        for row_id, model_id, margin in margins
        if model_id == row_id % 3
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/scores"), expected)


def test_flatten_tree_keeps_only_reachable_nodes():
    heap = [None] * 2**16
    for depth in range(16):
        heap[2**depth - 1] = {**split("a", 1.0), "leaf_value": None}
    assert len(ensembles._flatten_tree(pa.array(heap), FEATURE_NAMES)) == 2 * 16 + 1


def test_task_without_models_returns_no_scores(spark, trees, rows):
    models = SavedModels.for_task(table(spark, "model_trees", trees), "other")
    assert models.score(rows, FEATURE_NAMES).collect() == []
