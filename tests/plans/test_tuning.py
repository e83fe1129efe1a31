"""Tests for parsing error metrics from tuning logs and registering the best trials."""

from datetime import timedelta
from unittest import mock

import pytest

from millrace.plans.tuning import trials
from millrace.plans.tuning.versions import VersionTables
from millrace.workspace import materialize
from tests import samples
from tests.samples import NOON
from tests.support import assert_rows, table


@pytest.fixture(scope="module")
def metrics(spark):
    return trials.trial_metrics(table(spark, "trial_logs", samples.trial_logs()))


@pytest.fixture(scope="module")
def runs(metrics):
    return materialize(trials.best_trials(metrics), "runs")


CURRENT = [("a", 2, 1, 1, 7.0, NOON + timedelta(minutes=9))]


def test_final_trial_metric_is_last_parseable_value(metrics):
    assert_rows(
        metrics.drop("finished_at"),
        [
            ("a", 1, 1, 5, 4, 0.5, 7.0),
            ("a", 1, 2, 1, 1, 7.0, 7.0),
            ("a", 1, 3, 1, 0, None, None),
            ("a", 2, 1, 1, 1, 1.0, 1.0),
            ("A", 1, 1, 1, 0, None, None),
        ],
    )


def test_late_or_replayed_batch_does_not_overwrite_newer_version(spark, runs, tmp_path):
    tables = VersionTables(str(tmp_path))
    for run_id in (1, 2, 2):
        tables.register(runs.where(f"run_id = {run_id}"))
    assert_rows(tables.current.read(spark), CURRENT)
    assert tables.versions.read(spark).count() == 2


def test_batch_retry_recovers_from_failure_between_table_writes(spark, runs, tmp_path):
    tables = VersionTables(str(tmp_path))
    failing_table = mock.Mock(**{"upsert.side_effect": OSError})
    with mock.patch.object(tables, "current", failing_table), pytest.raises(OSError):
        tables.register(runs)
    tables.register(runs)
    assert_rows(tables.current.read(spark), CURRENT)
