"""Tests for quality gating of successive imported models and point-in-time request scoring."""

from datetime import datetime, timedelta
from itertools import islice

import pytest

from millrace.plans.fraud import serving
from millrace.sinks.registry import ModelRegistry
from tests import samples
from tests.samples import NOON, make_leaf
from tests.support import assert_rows, table

DAY = timedelta(days=1)


@pytest.fixture
def registry(spark, tmp_path) -> ModelRegistry:
    return ModelRegistry(spark, str(tmp_path))


def offer(spark, registry, margins: dict[int, float], submit_times) -> None:
    """Submit constant models. The data has no fraud, so a model passes if its margin is negative."""
    transactions = table(spark, "card_transactions", [samples.make_transaction(1, "0")])
    trees = [
        {
            "model_id": model_id,
            "task": "fraud",
            "tree_no": 0,
            "nodes": [make_leaf(margin)],
        }
        for model_id, margin in margins.items()
    ]
    serving.submit_candidate_models(
        transactions, table(spark, "model_trees", trees), registry, "name", submit_times
    )


def test_serves_latest_passing_model_as_of_request_time(spark, registry):
    request_times = [
        NOON - timedelta(microseconds=1),
        NOON,
        NOON + DAY,
        NOON + 2 * DAY,
        NOON + 3 * DAY,
    ]
    rows = [
        {
            "request_id": index,
            "requested_at": time,
            "features": [1.0] * (29 if index < 4 else 28),
        }
        for index, time in enumerate(request_times)
    ]
    requests = table(spark, "score_requests", rows)
    assert {
        row.status
        for row in serving.serve_requests(requests, registry, "name").collect()
    } == {"no_model"}

    offer(spark, registry, {10: -1.0, 11: 1.0}, [NOON, NOON + DAY])
    assert registry.versions("name") == [1]
    before = sorted(serving.serve_requests(requests, registry, "name").collect())
    assert [row.model_id for row in before] == [None, 10, 10, 10, 10]

    offer(spark, registry, {12: -2.0}, [NOON + 2 * DAY])
    after = sorted(serving.serve_requests(requests, registry, "name").collect())
    assert after[:3] == before[:3]
    assert_rows(
        after[3:],
        [(3, 12, "scored", 0.119202922022, 0), (4, 12, "rejected", None, None)],
    )


def test_schedule_advances_by_calendar_months():
    dates = [
        time.date().isoformat()
        for time in islice(serving.schedule(datetime(2023, 8, 31)), 4)
    ]
    assert dates == ["2023-08-31", "2023-11-30", "2024-02-29", "2024-05-31"]
