"""Model quality tests on the sample data, using default settings and all 100 trees."""

import statistics

import pytest

from millrace.plans.fraud import queries as fraud
from millrace.plans.traffic import duckdb_sql as traffic_sql
from millrace.plans.traffic import queries as traffic
from tests.support import area_under_roc, rmse, run_sql

pytestmark = pytest.mark.slow


def test_classifier_meets_holdout_auc_and_recall_thresholds(spark, data_dir):
    scores = fraud.holdout_predictions(spark, data_dir).collect()
    assert area_under_roc(scores) >= 0.75
    assert statistics.mean(row.prediction for row in scores if row.label == 1) >= 1 / 3


def test_regressor_outperforms_constant_baseline(spark, data_dir):
    rows = traffic.volume_regressor(spark, data_dir).collect()
    stddev = statistics.pstdev(row.traffic_volume for row in rows)
    assert rmse(row[1:] for row in rows) <= 0.4 * stddev


def test_best_boosting_round_outperforms_mean_baseline(spark, data_dir):
    curve = sorted(traffic.boosting_curve(spark, data_dir).collect())
    assert [row.round_no for row in curve] == list(range(1, 101))
    assert curve[-1].train_rmse < curve[0].train_rmse
    rows = traffic.train_and_validation_sets(spark, data_dir).collect()
    train_mean = statistics.mean(
        row.traffic_volume for row in rows if row.split == "train"
    )
    baseline_rmse = rmse(
        (row.traffic_volume, train_mean) for row in rows if row.split != "train"
    )
    [best] = [row for row in curve if row.is_best]
    assert best.validation_rmse <= 0.7 * baseline_rmse


def test_classifier_meets_training_auc_threshold(spark, largest_dir):
    assert area_under_roc(fraud.train_model(spark, largest_dir).collect()) >= 0.9


def test_classifier_detects_most_holdout_fraud_on_largest_sample(spark, largest_dir):
    scores = fraud.holdout_predictions(spark, largest_dir).collect()
    assert area_under_roc(scores) >= 0.9
    assert statistics.mean(row.prediction for row in scores if row.label) >= 0.6


def test_predicted_fraud_rate_is_close_to_base_rate(spark, largest_dir):
    responses = (
        fraud.score_requests(spark, largest_dir).where("status = 'scored'").collect()
    )
    base_rate_sql = "SELECT avg((fraud_class = '1')::INT) FROM card_transactions"
    _, [[base_rate]] = run_sql(largest_dir, base_rate_sql)
    assert (
        base_rate / 3
        <= statistics.mean(row.prediction for row in responses)
        <= 2 * base_rate
    )


def test_hyperparameter_search_outperforms_baseline(spark, largest_dir):
    trials = traffic.tune_register(spark, largest_dir).collect()
    assert len({row[1:6] for row in trials}) == len(trials) == 10
    [best] = [row for row in trials if row.is_best]
    assert best.validation_rmse <= 0.7 * best.baseline_rmse


def test_deployed_model_reproduces_registered_rmse(spark, data_dir):
    predictions = traffic.tune_deploy(spark, data_dir).collect()
    [registered_rmse] = {row.registered_rmse for row in predictions}
    validation = [row[2:4] for row in predictions if row.source == "validation"]
    assert rmse(validation) == pytest.approx(registered_rmse)
    assert registered_rmse <= 0.7 * statistics.pstdev(
        volume for volume, _ in validation
    )
    timestamped_lines_sql = f"SELECT line_id FROM ({traffic_sql.PARSED_LINES}) WHERE reading_time IS NOT NULL"
    _, line_ids = run_sql(data_dir, timestamped_lines_sql)
    assert sorted(row[1:2] for row in predictions if row.source == "new") == sorted(
        line_ids
    )
