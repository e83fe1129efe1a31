"""Tests that streaming output matches batch output, even if a written micro-batch loses its commit."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

import pytest

from millrace.plans.audit import alerts
from millrace.plans.audit.delivery import LiveService
from millrace.plans.fraud import saved_models
from millrace.plans.orders import feed
from millrace.plans.traffic import readings, regressor
from millrace.plans.traffic.cleaning import CleanReadings
from millrace.plans.traffic.vectors import PcaFeatures
from millrace.sinks.chat import open_channel
from millrace.sinks.topics import FolderTopic
from millrace.sources.tables import read_stream, read_table
from millrace.streaming import audit, fraud, orders, traffic
from millrace.streaming.runner import StreamRunner
from tests import samples
from tests.samples import NOON, make_event
from tests.support import (
    assert_rows,
    collect_by_key,
    read_posted_texts,
    table,
    write_table,
)

pytestmark = pytest.mark.usefixtures("without_success_files")

RECORDS = samples.audit_records(body for body, _ in samples.AUDIT_CASES)


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


@pytest.fixture
def feed_with_a_crash(spark, tmp_path):
    """Feed rows to a stream in two micro-batches, replaying the first to simulate crash recovery."""

    def run(table_name: str, rows: list[dict], start_query: Callable) -> None:
        runner = StreamRunner(f"{tmp_path}/checkpoint")
        write_table(tmp_path / "inbox/first.parquet", table_name, rows[1::2])
        start_query(
            read_stream(spark, f"{tmp_path}/inbox", table_name), runner
        ).awaitTermination()
        for commit_file in (tmp_path / "checkpoint/commits").iterdir():
            commit_file.unlink()
        for _ in range(2):
            start_query(
                read_stream(spark, f"{tmp_path}/inbox", table_name), runner
            ).awaitTermination()
            write_table(tmp_path / "inbox/second.parquet", table_name, rows[::2])

    return run


def test_alerts_and_quarantine_match_batch_output(spark, feed_with_a_crash, output):
    def start_query(stream_df, runner):
        return audit.stream_alerts(
            stream_df, f"{output}/alerts", f"{output}/failed", runner
        )

    feed_with_a_crash("audit_records", RECORDS, start_query)
    records_df = table(spark, "audit_records", RECORDS)
    alerts_df = alerts.get_alert_records(records_df).select(*alerts.ALERT_COLUMNS)
    assert_rows(spark.read.parquet(f"{output}/alerts").drop("batch"), alerts_df)
    assert_rows(
        spark.read.parquet(f"{output}/failed").drop("batch"),
        alerts.get_failed_records(records_df),
    )


def test_replayed_batch_does_not_post_duplicates(
    spark, feed_with_a_crash, output, tmp_path
):
    def start_query(stream_df, runner):
        service = LiveService(
            open_channel(spark, f"{tmp_path}/outbox", "alerts"), senders=2
        )
        return audit.stream_deliveries(stream_df, service, output, runner)

    feed_with_a_crash("audit_records", RECORDS, start_query)
    alerts_df = alerts.get_alert_records(table(spark, "audit_records", RECORDS)).select(
        "receipt_id", "message"
    )
    assert_rows(
        zip(read_posted_texts(tmp_path / "outbox")), alerts_df.select("message")
    )
    assert (
        collect_by_key(spark.read.parquet(output).where("delivered")).keys()
        == collect_by_key(alerts_df).keys()
    )


@pytest.fixture
def redeliveries() -> list[dict]:
    """Return redelivered records. Message 1's earliest arrives a year late, in the second batch."""
    rows = [
        (1, -365, make_event()),
        (1, 0, make_event()),
        (1, -400, "{"),
        (2, 0, make_event()),
        (2, 0, make_event()),
    ]
    return [
        {
            "receipt_id": i,
            "message_id": message_id,
            "received_at": NOON + timedelta(days),
            "body": body,
        }
        for i, (message_id, days, body) in enumerate(rows)
    ]


def test_alerts_are_deduplicated_by_message_id(
    spark, feed_with_a_crash, output, redeliveries
):
    def start_query(stream_df, runner):
        return audit.stream_deduplicated_alerts(stream_df, output, runner)

    feed_with_a_crash("audit_records", redeliveries, start_query)
    actual_df = audit.deduplicated_alerts_table(output).read(spark).drop("message")
    assert_rows(actual_df, [(1, 0, NOON - timedelta(365), 2), (2, 3, NOON, 2)])


def test_daily_counts_include_late_records(
    spark, feed_with_a_crash, output, redeliveries
):
    def start_query(stream_df, runner):
        return audit.stream_daily_counts(stream_df, output, runner)

    feed_with_a_crash("audit_records", redeliveries, start_query)
    counts = [(0, "alert", 3), (-365, "alert", 1), (-400, "error", 1)]
    expected = [(NOON.date() + timedelta(days), *rest) for days, *rest in counts]
    assert_rows(audit.daily_counts_table(output).read(spark), expected)


def test_state_partition_count_falls_back_to_default_parallelism(
    spark, output, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    write_table(tmp_path / "inbox/records.parquet", "audit_records", RECORDS)
    stream_df = read_stream(session, f"{tmp_path}/inbox", "audit_records")
    query = audit.stream_daily_counts(
        stream_df, output, StreamRunner(f"{tmp_path}/checkpoint")
    )
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


def test_orders_feed_matches_batch_output(spark, feed_with_a_crash, output):
    customers_df = table(spark, "catalog_customers", samples.customers())
    topic = FolderTopic(output)

    def start_query(stream_df, runner):
        return orders.stream_feed(stream_df, customers_df, topic, runner)

    feed_with_a_crash("catalog_orders", samples.orders(), start_query)
    tables = feed.FeedTables(
        customers_df, table(spark, "catalog_orders", samples.orders())
    )
    assert_rows(topic.read(spark).select("value"), feed.build_messages(tables))


def test_each_request_gets_exactly_one_response(spark, feed_with_a_crash, output):
    model_trees_df = table(spark, "model_trees", samples.model_trees())

    def start_query(stream_df, runner):
        return fraud.stream_saved_model_scores(
            stream_df, model_trees_df, output, runner
        )

    feed_with_a_crash("score_requests", samples.requests(), start_query)
    responses = sorted(spark.read.parquet(output).collect())
    assert [row.prediction for row in responses] == [0, 0, 1, 0] + [None] * 4
    requests_df = table(spark, "score_requests", samples.requests())
    assert_rows(
        responses, saved_models.score_requests(requests_df, model_trees_df, model_id=1)
    )


def test_readings_are_deduplicated_across_restarts(spark, feed_with_a_crash, output):
    def start_query(stream_df, runner):
        return traffic.stream_deduplicated_readings(stream_df, output, runner)

    rows = samples.readings(samples.reading_fields(20) * 3 + samples.reading_fields(30))
    feed_with_a_crash("traffic_readings", rows, start_query)
    deduplicated_df = readings.distinct(
        readings.cast_readings(table(spark, "traffic_readings", rows))
    )
    assert_rows(spark.read.parquet(output), deduplicated_df.select(*readings.FIELDS))


def test_features_use_saved_pca_model(
    spark, feed_with_a_crash, output, handmade_dir, tmp_path
):
    pca_model = PcaFeatures.fit(
        CleanReadings.of(read_table(spark, handmade_dir, "traffic_readings"))
    )
    pca_model.save(spark, f"{tmp_path}/fitted.json")

    def start_query(stream_df, runner):
        return traffic.stream_features(
            stream_df, f"{tmp_path}/fitted.json", output, runner
        )

    feed_with_a_crash("traffic_csv_lines", samples.counter_lines(), start_query)
    accepted_df = readings.accepted_lines(
        table(spark, "traffic_csv_lines", samples.counter_lines())
    )
    assert_rows(spark.read.parquet(output), pca_model.apply(accepted_df, "line_id"))
    assert collect_by_key(spark.read.parquet(output)).keys() == {0, 1, 2, 3, 5, 6}


def test_each_line_with_timestamp_gets_prediction(
    spark, feed_with_a_crash, output, handmade_dir
):
    history_df = read_table(spark, handmade_dir, "traffic_readings")
    settings = replace(regressor.DEFAULT_SETTINGS, trees=3)
    regressor.train_and_validate(history_df, f"{output}-model", settings)

    def start_query(stream_df, runner):
        return traffic.stream_predictions(stream_df, f"{output}-model", output, runner)

    feed_with_a_crash("traffic_csv_lines", samples.counter_lines(), start_query)
    predictions = sorted(spark.read.parquet(output).collect())
    assert [row.traffic_volume for row in predictions] == [400, 400, 400, None, 9999999]
    assert predictions[0].predicted_volume == predictions[1].predicted_volume
    assert predictions[3].predicted_volume == predictions[4].predicted_volume
