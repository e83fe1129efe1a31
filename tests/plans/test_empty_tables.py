"""Test empty input tables: jobs return no rows, and fixed-size reports keep their row counts."""

import inspect

import pytest

from millrace.plans.audit import queries as audit
from millrace.plans.fraud import queries as fraud
from millrace.plans.orders import queries as orders
from millrace.plans.traffic import queries as traffic
from millrace.plans.tuning import queries as tuning
from tests import samples
from tests.support import assert_rows, query_name, write_data_dir

FIXED_ROW_COUNTS = {
    fraud.column_medians: 29,
    fraud.column_medians_approx: 29,
    fraud.feature_profile: 29,
    fraud.feature_screen: 29,
    fraud.request_drift: 29,
    fraud.distinct_counts_approx: 31,
    traffic.cast_report: 3,
    traffic.quantiles: 6,
    traffic.quantiles_approx: 6,
    traffic.cleaning_report: 1,
    traffic.describe: 8,
    traffic.constant_columns: 9,
    traffic.correlation_matrix: 25,
}

TRAINING_QUERIES = [
    fraud.train_model,
    fraud.score_requests,
    fraud.holdout_predictions,
    traffic.volume_regressor,
    traffic.boosting_curve,
    traffic.tune_register,
    traffic.tune_deploy,
]

OTHER_QUERIES = [
    query
    for module in (audit, fraud, orders, traffic, tuning)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and not name.startswith("_")
    and query not in TRAINING_QUERIES
]


@pytest.mark.parametrize("query", OTHER_QUERIES, ids=query_name)
def test_query_succeeds(spark, empty_dir, query):
    assert len(query(spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(query, 0)


@pytest.mark.parametrize("query", TRAINING_QUERIES, ids=query_name)
def test_training_raises_descriptive_error(spark, empty_dir, query):
    with pytest.raises(ValueError, match="no rows to train on"):
        query(spark, empty_dir)


def test_imported_models_are_listed_but_none_is_selected(spark, tmp_path):
    input_dir = write_data_dir(tmp_path, {"model_trees": samples.model_trees()})
    assert_rows(
        fraud.saved_model_gate(spark, input_dir),
        [(model_id, 0, 0, 0, 0, None, False) for model_id in (1, 2)],
    )
    assert_rows(
        traffic.saved_model_rmse(spark, input_dir),
        [(model_id, 0, None, False) for model_id in (3, 4, 5)],
    )
