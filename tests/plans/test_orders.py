"""Tests for the orders feed: message serialization, failure recovery and retries."""

from datetime import timedelta
from unittest import mock

import pytest

from millrace.plans.orders import duckdb_sql, feed, queries
from millrace.plans.orders.progress import JobProgress, Run
from millrace.sinks.topics import FolderTopic
from tests import samples
from tests.samples import NOON
from tests.support import assert_matches_sql, assert_rows, table


@pytest.fixture
def tables(spark) -> feed.FeedTables:
    customers = table(spark, "catalog_customers", samples.customers())
    return feed.FeedTables(customers, table(spark, "catalog_orders", samples.orders()))


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(f"{tmp_path}/topic")


@pytest.fixture
def progress(spark, tmp_path) -> JobProgress:
    return JobProgress(spark, f"{tmp_path}/progress", "nightly")


def test_messages_serialize_to_expected_json(spark, tables):
    rows = [{"customer_id": 1, "fullname": '"é/🙂"\t\x1b\x7f'}, {"customer_id": 2}]
    customers = table(spark, "catalog_customers", rows)
    messages = feed.build_messages(
        feed.FeedTables(customers, tables.orders.where("sales_order_id < 12"))
    )
    assert sorted(row.value for row in messages.collect()) == [
        '{"CustomerID":1,"Fullname":"\\"é/🙂\\"\\t\\u001B\x7f","SalesOrderID":10,'
        '"OrderDate":"2024-03-10T02:30:00.999","TotalDue":0.00}',
        '{"CustomerID":2,"SalesOrderID":11}',
    ]


def test_run_is_committed_only_after_publishing(tables, topic, progress):
    failing_topic = mock.Mock(**{"publish.side_effect": ConnectionError})
    with pytest.raises(ConnectionError):
        feed.publish_full(tables, failing_topic, progress)
    assert progress.last_committed() == Run(0)
    run = feed.publish_full(tables, topic, progress)
    assert run == progress.last_committed() == Run(1, NOON + timedelta(days=3))


def test_incremental_runs_resume_after_full_load(spark, tables, topic, progress):
    initial_orders = tables.orders.where(f"loaded_at <= timestamp_ntz'{NOON}'")
    initial_tables = feed.FeedTables(tables.customers, initial_orders)
    feed.publish_full(initial_tables, topic, progress)
    assert feed.publish_incremental(initial_tables, topic, progress) is None
    feed.publish_incremental(tables, topic, progress)
    assert_rows(topic.read(spark).select("value"), feed.build_messages(tables))


def test_uncommitted_run_is_replayed_idempotently(spark, tables, topic, progress):
    feed.publish_incremental(tables, topic, progress, NOON)
    with mock.patch.object(progress, "commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        feed.publish_incremental(tables, topic, progress, NOON + timedelta(days=1))

    assert feed.publish_incremental(tables, topic, progress) == Run(
        2, NOON + timedelta(days=1)
    )
    assert feed.publish_incremental(tables, topic, progress) == Run(
        3, NOON + timedelta(days=3)
    )
    assert feed.publish_incremental(tables, topic, progress) is None
    assert_rows(topic.read(spark).select("value"), feed.build_messages(tables))


def test_progress_is_isolated_per_job(spark, tmp_path, progress):
    progress.commit(Run(1, NOON))
    assert JobProgress(
        spark, f"{tmp_path}/progress", "nightly"
    ).last_committed() == Run(1, NOON)
    assert JobProgress(spark, f"{tmp_path}/progress", "hourly").last_committed() == Run(
        0
    )
    with pytest.raises(ValueError, match="job name"):
        JobProgress(spark, f"{tmp_path}/progress", "../nightly")


def test_combined_incremental_runs_match_full_feed(spark, any_data_dir):
    published_df = queries.feed_incremental(spark, any_data_dir)
    assert_matches_sql(
        published_df.select("value"), any_data_dir, duckdb_sql.FEED_MESSAGES
    )
    load_times, run_numbers = zip(
        *sorted(published_df.select("loaded_at", "run_no").distinct().collect())
    )
    assert len(set(load_times)) == len(load_times)
    assert list(run_numbers) == sorted(run_numbers)
    assert set(run_numbers) == {1, 2, 3}
