"""Streaming audit jobs: alert generation, delivery and deduplication, plus daily record counts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from millrace.plans.audit.alerts import get_alert_records, write_alerts
from millrace.plans.audit.delivery import ChatService, DeliveryLog
from millrace.plans.audit.events import classify_records
from millrace.sinks.folders import append_batch
from millrace.sinks.keyed_table import KeyedTable
from millrace.streaming.runner import StreamRunner


def stream_alerts(
    records: DataFrame, alerts_path: str, quarantine_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append an alert for each record that triggers one, and quarantine invalid records."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        write_alerts(
            batch_df,
            alerts_path,
            quarantine_path,
            partial(append_batch, batch=batch_name),
        )

    return runner.each_batch(records, process_batch)


def stream_deliveries(
    records: DataFrame, service: ChatService, log_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Post alerts for incoming records to a chat service and write the outcomes to a delivery log.

    A replayed batch is not posted again if its outcomes were already logged.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        DeliveryLog(batch_df.sparkSession, log_path).post_batch(
            get_alert_records(batch_df), service, batch_name
        )

    return runner.each_batch(records, process_batch)


def deduplicated_alerts_table(path: str) -> KeyedTable:
    """Return the target table of ``stream_deduplicated_alerts``."""
    schema = (
        "message_id bigint, receipt_id bigint, received_at timestamp_ntz, deliveries bigint, "
        "message string"
    )
    return KeyedTable(path, ["message_id"], schema)


def stream_deduplicated_alerts(
    records: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Upsert one alert per message, keeping the earliest delivery and the delivery count."""
    earliest = F.min(struct("received_at", "receipt_id", "message")).alias("earliest")
    delivery_count = count("*").alias("deliveries")
    aggregated_df = (
        get_alert_records(records).groupBy("message_id").agg(earliest, delivery_count)
    )
    alerts = aggregated_df.select("message_id", "deliveries", "earliest.*")
    return runner.upsert(alerts, deduplicated_alerts_table(path))


def daily_counts_table(path: str) -> KeyedTable:
    """Return the target table of ``stream_daily_counts``."""
    schema = "received_date date, status string, record_count bigint"
    return KeyedTable(path, ["received_date", "status"], schema)


def stream_daily_counts(
    records: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Upsert record counts by received date and status. No watermark is set, so late data counts."""
    received_date = col("received_at").cast("date").alias("received_date")
    counts = (
        classify_records(records)
        .groupBy(received_date, "status")
        .agg(count("*").alias("record_count"))
    )
    return runner.upsert(counts, daily_counts_table(path))
