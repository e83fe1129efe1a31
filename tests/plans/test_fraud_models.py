"""Tests for fraud model training, scoring and quality gates, using small models on separable data."""

from dataclasses import asdict, replace

import pytest

from millrace.plans.fraud import classifier, preparation, saved_models
from millrace.plans.fraud.classifier import FraudModel
from millrace.plans.fraud.transactions import filter_labelled, cast_transactions
from millrace.sinks.registry import ModelRegistry
from tests import samples
from tests.support import area_under_roc, assert_rows, collect_by_key, table

SETTINGS = replace(classifier.DEFAULT_SETTINGS, trees=4)


@pytest.fixture(scope="module")
def transactions(spark):
    return table(spark, "card_transactions", samples.transactions())


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("fraud")


@pytest.fixture(scope="module")
def model(spark, card_export, folder) -> FraudModel:
    preparation.prepare(spark, card_export, f"{folder}/training")
    return classifier.train_from_file(
        spark, f"{folder}/training", f"{folder}/model", SETTINGS
    )


def test_labelled_rows_with_missing_values_are_not_dropped(model, transactions):
    labelled_df = filter_labelled(cast_transactions(transactions))
    scores = model.score_raw(labelled_df).collect()
    assert len(scores) == model.inputs.train_rows == len(samples.transactions()) - 6
    assert all(row.prediction == (row.fraud_probability > 0.5) for row in scores)
    assert area_under_roc(scores) > 0.99


def test_loaded_model_on_raw_rows_matches_fitted_model_on_training_file(
    spark, model, folder, transactions
):
    expected_df = model.score(
        preparation.read_training_file(spark, f"{folder}/training")
    )
    loaded = FraudModel.load(spark, f"{folder}/model")
    assert_rows(
        loaded.score_raw(cast_transactions(transactions)).drop("txn_id"), expected_df
    )


def test_requests_are_scored_independently(spark, model):
    requests = table(spark, "score_requests", samples.requests())
    responses = sorted(model.score_requests(requests).collect())
    assert [row.status for row in responses] == ["scored"] * 4 + ["rejected"] * 4
    assert [row.prediction for row in responses] == [0, 0, 1, 0] + [None] * 4
    assert responses[0][1:] == responses[1][1:]
    assert model.score_requests(requests.where("request_id = 2")).collect() == [
        responses[2]
    ]


def test_holdout_predictions_are_accurate(transactions, tmp_path):
    paths = f"{tmp_path}/model", f"{tmp_path}/scores"
    scores = classifier.predict_held_out(transactions, *paths, SETTINGS).collect()
    splits = collect_by_key(
        preparation.split_assignments(filter_labelled(cast_transactions(transactions)))
    )
    assert {row.txn_id for row in scores} == {
        key for key in splits if splits[key].split == "test"
    }
    assert area_under_roc(scores) > 0.9
    assert sum(row.label == row.prediction for row in scores) / len(scores) > 0.95


def test_model_is_registered_only_if_it_passes_quality_gate(
    spark, card_export, tmp_path
):
    def run_pipeline(threshold: float) -> classifier.EvaluationReport:
        paths = card_export, f"{tmp_path}/work", f"{tmp_path}/registry"
        return classifier.train_evaluate_register(spark, *paths, threshold, SETTINGS)

    rejected = run_pipeline(1.01)
    assert not rejected.registered
    assert not (tmp_path / "registry").exists()
    assert rejected.labelled_rows == len(samples.transactions()) - 6
    assert rejected.accuracy > 1 - rejected.test_frauds / rejected.test_rows

    passed = run_pipeline(rejected.accuracy)
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    assert passed.registered
    assert registry.metrics(classifier.MODEL_NAME) == asdict(passed)
    model_path = registry.model_path(classifier.MODEL_NAME)
    assert (
        classifier.evaluate(
            spark, model_path, f"{tmp_path}/work/test", passed.threshold
        )
        == passed
    )


def test_only_passing_imported_models_are_registered(spark, transactions, tmp_path):
    model_trees = table(spark, "model_trees", samples.model_trees())
    report = saved_models.register_passing_models(
        transactions, model_trees, str(tmp_path)
    )
    assert_rows(report.select("model_id", "passed"), [(1, True), (2, False)])
    saved_models.register_passing_models(
        transactions, model_trees, str(tmp_path), threshold=1.01
    )
    registered_df = spark.read.parquet(str(tmp_path)).select(model_trees.columns)
    assert_rows(registered_df, model_trees.where("model_id = 1"))
