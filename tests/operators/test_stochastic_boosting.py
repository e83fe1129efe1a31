"""Test stochastic boosting against Spark ML and against trees grown one level per pass."""

import pickle
import random
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from millrace.operators import regression_trees, stochastic_boosting
from millrace.operators.boosting import BoostingSettings, feature_vector
from millrace.operators.layout import create_local_dataframe
from millrace.operators.regression_trees import Block, Feature, Tree
from millrace.operators.stochastic_boosting import PackedRows

COLUMNS = ["a", "b", "c", "kind"]
LEVELS = {"kind": 8}


@pytest.fixture(scope="module")
def rows(spark):
    rng, examples = random.Random(3), []
    for row_id in range(3000):
        a, b, c, kind = (rng.randrange(size) for size in (9, 5, 3, 6))
        label = a * b - 7 * (kind % 3) * c + rng.gauss(0, 2)
        examples.append((row_id, a, 10 * b - 20, c, kind, label))
    df = create_local_dataframe(
        spark, examples, "id int, a int, b int, c int, kind int, label double"
    )
    return df.coalesce(2)


@pytest.fixture(scope="module")
def packed(rows):
    with mock.patch.object(stochastic_boosting, "_MOST_ROWS_PER_TASK", 500):
        return PackedRows.of(rows, COLUMNS, "label", LEVELS)


def with_feature_vector(rows):
    return rows.select("id", feature_vector(COLUMNS, LEVELS), "label")


def predictions(model, rows) -> dict[int, float]:
    return dict(
        model.transform(with_feature_vector(rows)).select("id", "prediction").collect()
    )


def test_model_matches_spark_ml_without_subsampling(spark, rows, packed):
    settings = BoostingSettings(max_depth=6, min_child_weight=9, trees=10)
    regressor = GBTRegressor(minInstancesPerNode=9, **settings.estimator_params())
    reference_model = regressor.fit(with_feature_vector(rows))
    model = packed.boost(spark, settings)
    assert predictions(model, rows) == pytest.approx(predictions(reference_model, rows))


def test_model_is_independent_of_pass_count(spark, rows, packed, monkeypatch):
    settings = BoostingSettings(max_depth=5, subsample=0.6, colsample=0.7, trees=4)
    expected = predictions(packed.boost(spark, settings), rows)
    assert predictions(packed.boost(spark, replace(settings, seed=1)), rows) != expected

    monkeypatch.setattr(regression_trees, "_MOST_SLOTS", 0)
    monkeypatch.setattr(stochastic_boosting, "_TREES_PER_CACHE", 1)
    monkeypatch.setattr(stochastic_boosting, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(stochastic_boosting, "_TALLIES_PER_SUM", 3)
    assert predictions(packed.boost(spark, settings), rows) == pytest.approx(expected)


def test_colsample_limits_candidate_features_per_split(spark, packed):
    def get_root_features(colsample: float) -> set[int]:
        stump_settings = BoostingSettings(
            max_depth=1, learning_rate=1e-9, colsample=colsample, trees=20
        )
        later_trees = packed.boost(spark, stump_settings).trees[1:]
        return {tree.featureImportances.indices[0] for tree in later_trees}

    assert (len(get_root_features(1.0)), len(get_root_features(0.25))) == (
        1,
        len(COLUMNS),
    )


def test_rows_with_identical_features_span_blocks_and_are_sampled_individually(
    spark, monkeypatch
):
    monkeypatch.setattr(stochastic_boosting, "_MOST_ROWS_PER_TASK", 100_000)
    constant_feature_df = spark.range(400_000).selectExpr(
        "id", "1 AS a", "int(id % 2 * 300) AS label"
    )
    blocks = PackedRows.of(constant_feature_df, ["a"], "label", {}).blocks.collect()
    sizes = [len(block.labels) for block in blocks]
    assert sum(sizes) == 400_000 and max(sizes) < 200_000

    count, label_sum = sum(block.draw(0.6, seed=1).sum(axis=1) for block in blocks)
    assert (count, label_sum / count) == pytest.approx((240_000, 150), rel=0.01)


def test_rows_are_sampled_once_per_tree_across_passes(
    spark, packed, tmp_path, monkeypatch
):
    class LoggedBlock(Block):
        def draw(self, fraction, seed):
            with (tmp_path / f"block-{self.number}").open("a") as log:
                print(seed, file=log)
            return super().draw(fraction, seed)

    monkeypatch.setattr(regression_trees, "_MOST_SLOTS", 0)
    logged = replace(
        packed, blocks=packed.blocks.map(lambda block: LoggedBlock(**vars(block)))
    )
    logged.boost(spark, BoostingSettings(max_depth=4, subsample=0.6, trees=3))
    assert {len(log.read_text().split()) for log in tmp_path.glob("block-*")} == {3}


def test_squared_errors_match_spark_ml_including_unseen_values(spark, rows, packed):
    unseen_df = rows.selectExpr(
        "id", "a * 2 - 3 a", "b + id % 11 b", "c", "id % 8 kind", "label"
    )
    eval_df = with_feature_vector(rows.union(unseen_df)).selectExpr(
        "*", "id % 4 AS weight"
    )
    trees = packed.grow(
        BoostingSettings(max_depth=9, subsample=0.6, trees=3), weightCol="weight"
    )
    expected = trees.as_model(spark).evaluateEachIteration(eval_df, "squared")
    assert trees.squared_errors(eval_df) == pytest.approx(list(expected), rel=1e-12)


@pytest.mark.parametrize(("share", "expected"), [(1.0, [3, 12]), (0.0, [0, 0])])
def test_sparse_histogram_serializes_compactly(share, expected):
    tree = Tree([Feature(list(range(200)))] * 2)
    block = Block(
        0, np.array([[0, 199], [7, 199]], np.uint8), np.array([0, 2]), np.arange(3, 6)
    )
    histogram = tree.next_pass(2).tally(block.sample([], share, seed=1))
    assert histogram.totals().sum(axis=1).tolist() == expected
    assert len(pickle.dumps(histogram)) < 200 * 200 / 4
