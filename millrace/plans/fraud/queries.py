"""Fraud jobs and reports that read from a data directory and write to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.layout import repartition_small_scan
from millrace.plans.fraud import (
    classifier,
    drift,
    ingest,
    preparation,
    saved_models,
    serving,
    statistics,
)
from millrace.plans.fraud.classifier import FraudModel
from millrace.plans.fraud.preparation import Preparation
from millrace.plans.fraud.transactions import filter_labelled, cast_transactions
from millrace.sinks.registry import ModelRegistry
from millrace.sources.tables import read_table
from millrace.workspace import create_scratch_folder


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the card CSV lines into a typed table; return each line's status and values."""
    scratch_dir = create_scratch_folder(spark, "card-ingest")
    lines = read_table(spark, data_dir, "card_csv_lines")
    return ingest.ingest_lines(
        lines, f"{scratch_dir}/transactions", f"{scratch_dir}/quarantine"
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each card CSV file."""
    return ingest.infer_schemas(read_table(spark, data_dir, "card_csv_lines"))


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each feature."""
    return statistics.medians(_read_transactions(spark, data_dir))


def column_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median of each feature, within 1% rank error."""
    return statistics.estimated_medians(_read_transactions(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's count, distinct count, mean, standard deviation and range."""
    return statistics.feature_profile(_read_transactions(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for the id and feature columns."""
    return statistics.estimated_distinct_counts(_read_transactions(spark, data_dir))


def feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table without constant or redundant features; return the selection results."""
    scratch_dir = create_scratch_folder(spark, "fraud-screen")
    return statistics.screen_features(
        _read_transactions(spark, data_dir), f"{scratch_dir}/screened"
    )


def stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic train/test assignment of each transaction id."""
    return preparation.split_assignments(
        read_table(spark, data_dir, "card_transactions")
    )


def prepare_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test files preprocessed without data leakage, and return their rows."""
    scratch_dir = create_scratch_folder(spark, "fraud-sets")
    transactions = _read_transactions(spark, data_dir)
    return preparation.prepare_fit_on_train(
        transactions, f"{scratch_dir}/train", f"{scratch_dir}/test"
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete transactions as vectors; return every transaction with its status."""
    scratch_dir = create_scratch_folder(spark, "fraud-vectors")
    transactions = _read_transactions(spark, data_dir)
    return preparation.assemble_vectors(
        transactions, f"{scratch_dir}/vectors", f"{scratch_dir}/quarantine"
    )


def requests_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing on the transaction history, save and reload it, then apply to requests."""
    path = f"{create_scratch_folder(spark, 'fraud-preparation')}/preparation.json"
    Preparation.fit(cast_transactions(_read_transactions(spark, data_dir))).save(
        spark, path
    )
    requests = read_table(spark, data_dir, "score_requests")
    return preparation.prepare_requests(requests, Preparation.load(spark, path))


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare a training file and train on it; score the labelled rows with the saved model."""
    model = FraudModel.load(spark, _prepare_and_train(spark, data_dir))
    return model.score_raw(
        filter_labelled(cast_transactions(_read_transactions(spark, data_dir)))
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then load it to score the requests."""
    model = FraudModel.load(spark, _prepare_and_train(spark, data_dir))
    return model.score_requests(
        repartition_small_scan(read_table(spark, data_dir, "score_requests"))
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without data leakage and return the scores for the holdout set."""
    scratch_dir = create_scratch_folder(spark, "fraud-holdout")
    transactions = _read_transactions(spark, data_dir)
    return classifier.predict_held_out(
        transactions, f"{scratch_dir}/model", f"{scratch_dir}/scores"
    )


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with each externally trained fraud model."""
    model_trees = read_table(spark, data_dir, "model_trees")
    return saved_models.score_transactions(
        _read_transactions(spark, data_dir), model_trees
    )


def saved_model_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register saved fraud models that meet the accuracy threshold; return all models' metrics."""
    model_trees = read_table(spark, data_dir, "model_trees")
    registry_path = f"{create_scratch_folder(spark, 'fraud-registry')}/models"
    return saved_models.register_passing_models(
        _read_transactions(spark, data_dir), model_trees, registry_path
    )


def registry_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit one saved model per quarter to a registry; score each request as of its timestamp."""
    registry = ModelRegistry(spark, create_scratch_folder(spark, "fraud-serving"))
    inputs = _read_transactions(spark, data_dir), read_table(
        spark, data_dir, "model_trees"
    )
    serving.submit_candidate_models(
        *inputs, registry, serving.MODEL_NAME, serving.schedule()
    )
    requests = read_table(spark, data_dir, "score_requests")
    return serving.serve_requests(requests, registry, serving.MODEL_NAME)


def saved_model_cut_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for every saved fraud model at each decision threshold."""
    model_trees = read_table(spark, data_dir, "model_trees")
    return saved_models.compare_thresholds(
        _read_transactions(spark, data_dir), model_trees
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the scoring requests and the transaction history."""
    requests = read_table(spark, data_dir, "score_requests")
    return drift.request_drift(_read_transactions(spark, data_dir), requests)


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "card_transactions"))


def _prepare_and_train(spark: SparkSession, data_dir: str) -> str:
    """Write a training file, train on it, and return the saved model's path."""
    scratch_dir = create_scratch_folder(spark, "fraud-model")
    preparation.scale_and_write(
        _read_transactions(spark, data_dir), f"{scratch_dir}/training"
    )
    classifier.train_from_file(spark, f"{scratch_dir}/training", f"{scratch_dir}/model")
    return f"{scratch_dir}/model"
