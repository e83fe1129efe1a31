"""Tests for physical plan properties that the jobs rely on to scale."""

import re

import pytest

from millrace.plans.audit import alerts, reports
from millrace.plans.fraud import ingest, preparation
from millrace.plans.fraud.transactions import (
    FEATURES,
    filter_labelled,
    cast_transactions,
)
from millrace.plans.orders import feed
from millrace.plans.orders.reconcile import reconcile_feed
from millrace.plans.traffic import readings, vectors
from millrace.plans.traffic.cleaning import CleanReadings
from millrace.plans.tuning.trials import trial_metrics
from millrace.sources import csv_files
from millrace.sources.tables import read_table
from millrace.workspace import materialize
from tests.support import get_physical_plan


@pytest.fixture
def read(spark, data_dir):
    return lambda name: read_table(spark, data_dir, name)


def test_alerts_avoid_shuffle_and_parse_each_json_level_once(read):
    plan = get_physical_plan(alerts.console_change_alerts(read("audit_records")))
    assert "Exchange" not in plan
    assert len(
        re.findall(r"EvalPython \[second_reading\(CASE WHEN", plan)
    ) == plan.count("Python")
    assert (plan.count("parseJson"), plan.count("from_json")) == (2, 1)


def test_distinct_counts_are_hash_partitioned_by_counted_column(read):
    plan = get_physical_plan(reports.status_counts(read("audit_records")))
    assert re.search(r"hashpartitioning\([^)]*message_id", plan)


def test_feed_prunes_unused_columns(read):
    tables = feed.FeedTables(read("catalog_customers"), read("catalog_orders"))
    plan = get_physical_plan(feed.build_messages(tables))
    assert "ship_note" not in plan and "territory" not in plan
    assert plan.count("PushedFilters: [IsNotNull(customer_id)]") == 2
    assert "Join" not in get_physical_plan(reconcile_feed(tables))


def test_deduplication_uses_partial_aggregation_before_single_shuffle(read):
    plan = get_physical_plan(
        readings.distinct(readings.cast_readings(read("traffic_readings")))
    )
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan.split("Exchange")[1]


def test_header_detection_avoids_sort(read, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df, name):
        plans.append(get_physical_plan(df))
        return materialize(df, name)

    for module in (csv_files, ingest):
        monkeypatch.setattr(module, "materialize", capture_plan_and_materialize)
    plans.append(get_physical_plan(ingest.parse_lines(read("card_csv_lines"))))
    assert len(plans) == 3 and not any("Sort" in plan for plan in plans)


def test_trial_aggregation_avoids_sort(read):
    assert "Sort" not in get_physical_plan(trial_metrics(read("trial_logs")))


def test_fitted_pca_transform_avoids_shuffle_and_udfs(read):
    clean_readings = CleanReadings.of(read("traffic_readings"))
    plan = get_physical_plan(
        vectors.PcaFeatures.fit(clean_readings).apply(
            clean_readings.distinct, "reading_id"
        )
    )
    assert not re.search(r"\bExchange|UDF", plan)


def test_wide_fraud_codegen_stages_stay_under_jit_method_size_limit(read, capsys):
    preprocessor = preparation.Preparation(dict.fromkeys(FEATURES, 0.1), 0.0, 9.0)
    filter_labelled(
        preprocessor.apply(cast_transactions(read("card_transactions")))
    ).explain("codegen")
    preparation.prepare_requests(read("score_requests"), preprocessor).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
