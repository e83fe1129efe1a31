"""Compare every query expressible in SQL with its DuckDB reference on the sample data."""

import pytest

from millrace.plans.audit import duckdb_sql as audit_sql
from millrace.plans.audit import queries as audit
from millrace.plans.fraud import duckdb_sql as fraud_sql
from millrace.plans.fraud import queries as fraud
from millrace.plans.orders import duckdb_sql as orders_sql
from millrace.plans.orders import queries as orders
from millrace.plans.traffic import duckdb_sql as traffic_sql
from millrace.plans.traffic import queries as traffic
from millrace.plans.tuning import duckdb_sql as tuning_sql
from millrace.plans.tuning import queries as tuning
from tests.support import assert_matches_sql, query_name

REFERENCE_SQL = {
    orders.customer_merge: orders_sql.CUSTOMER_MERGE,
    orders.feed_publish: orders_sql.FEED_MESSAGES,
    orders.feed_reconcile: orders_sql.FEED_RECONCILIATION,
    audit.unwrap_events: audit_sql.EVENT_FIELDS,
    audit.caller_identities: audit_sql.CALLER_IDENTITIES,
    audit.event_flags: audit_sql.EVENT_FLAGS,
    audit.first_parameter: audit_sql.FIRST_PARAMETER,
    audit.record_status: audit_sql.RECORD_STATUS,
    audit.alert_table: audit_sql.ALERTS,
    audit.quarantine_table: audit_sql.QUARANTINE,
    audit.console_change_alerts: audit_sql.CONSOLE_CHANGE_ALERTS,
    audit.failed_posts_retry: audit_sql.RETRIED_POSTS,
    audit.batch_records: audit_sql.BATCH_RECORDS,
    audit.batch_responses: audit_sql.BATCH_RESPONSES,
    audit.status_counts: audit_sql.STATUS_COUNTS,
    audit.manual_changes_by_user: audit_sql.MANUAL_CHANGES,
    audit.rule_coverage: audit_sql.RULE_COVERAGE,
    tuning.trial_metrics: tuning_sql.TRIAL_METRICS,
    tuning.best_trials: tuning_sql.BEST_TRIALS,
    fraud.csv_ingest: fraud_sql.PARSED_LINES,
    fraud.csv_infer_schema: fraud_sql.INFERRED_SCHEMAS,
    fraud.column_medians: fraud_sql.MEDIANS,
    fraud.feature_profile: fraud_sql.FEATURE_PROFILE,
    fraud.feature_screen: fraud_sql.FEATURE_VERDICTS,
    fraud.stable_split: fraud_sql.SPLIT_ASSIGNMENTS,
    fraud.prepare_fit_on_train: fraud_sql.SETS_FITTED_ON_TRAIN,
    fraud.feature_vectors: fraud_sql.FEATURE_VECTORS,
    fraud.requests_prepare: fraud_sql.PREPARED_REQUESTS,
    fraud.saved_model_scores: fraud_sql.SAVED_MODEL_SCORES,
    fraud.saved_model_gate: fraud_sql.SAVED_MODEL_ACCURACY,
    fraud.saved_model_cut_offs: fraud_sql.THRESHOLD_COMPARISON,
    fraud.request_drift: fraud_sql.REQUEST_DRIFT,
    fraud.registry_serving: fraud_sql.ANSWERS_AS_OF_REQUEST,
    traffic.file_routing: traffic_sql.FILE_ROUTES,
    traffic.csv_ingest: traffic_sql.PARSED_LINES,
    traffic.typed_readings: traffic_sql.TYPED_READINGS,
    traffic.cast_report: traffic_sql.CAST_REPORT,
    traffic.distinct_readings: traffic_sql.DISTINCT_READINGS,
    traffic.quantiles: traffic_sql.PERCENTILES,
    traffic.clean_readings: traffic_sql.CLEAN_READINGS,
    traffic.cleaning_report: traffic_sql.CLEANING_REPORT,
    traffic.calendar_features: traffic_sql.CALENDAR,
    traffic.log_interaction_features: traffic_sql.LOGS_AND_INTERACTION,
    traffic.volume_zscore: traffic_sql.VOLUME_ZSCORE,
    traffic.road_type_one_hot: traffic_sql.ROAD_TYPE_ONE_HOT,
    traffic.weekday_one_hot: traffic_sql.WEEKDAY_ONE_HOT,
    traffic.describe: traffic_sql.COLUMN_SUMMARY,
    traffic.constant_columns: traffic_sql.CONSTANT_COLUMNS,
    traffic.min_max_vectors: traffic_sql.MIN_MAX_VECTORS,
    traffic.standardized_vectors: traffic_sql.STANDARDIZED_VECTORS,
    traffic.correlation_matrix: traffic_sql.CORRELATION_MATRIX,
    traffic.train_and_validation_sets: traffic_sql.TRAINING_SETS,
    traffic.saved_model_rmse: traffic_sql.SAVED_MODEL_ERRORS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=query_name)
def test_query_matches_sql(spark, any_data_dir, query):
    assert_matches_sql(query(spark, any_data_dir), any_data_dir, REFERENCE_SQL[query])
