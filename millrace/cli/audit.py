"""Generate alerts for manual changes from queued cloud audit records."""

from typing import Annotated

from pyspark.sql import SparkSession

from millrace.cli.options import (
    Checkpoint,
    FilesPerBatch,
    Interval,
    Output,
    Quarantine,
    Reports,
    StreamOutput,
)
from millrace.plans.audit import batches, reports
from millrace.plans.audit.alerts import (
    ALERT_SCHEMA,
    console_change_alerts,
    write_alerts,
)
from millrace.plans.audit.delivery import MAX_ATTEMPTS, DeliveryLog, LiveService
from millrace.sinks.chat import RetryPolicy, open_channel
from millrace.sinks.folders import write_parquet
from millrace.sources.tables import read_parquet, read_stream
from millrace.streaming import audit as streams
from millrace.streaming.runner import StreamRunner

Records = Annotated[str, "Parquet folder of queue records"]
AlertTable = Annotated[str, "Parquet table of alerts"]
Destination = Annotated[
    str, "HTTP address of the chat service, or a folder as an outbox"
]
ChannelName = Annotated[str, "channel to post to"]
DeliveryLogPath = Annotated[str, "Parquet table that records each post's outcome"]
SenderParallelism = Annotated[int | None, "number of tasks that post at the same time"]


def alert(
    spark: SparkSession, *, source: Records, alerts: AlertTable, quarantine: Quarantine
) -> None:
    """Append an alert for each manual change and quarantine invalid records."""
    write_alerts(read_parquet(spark, source, "audit_records"), alerts, quarantine)


def console_changes(spark: SparkSession, *, source: Records, output: Output) -> None:
    """Write alerts for mutating console calls only, excluding replays."""
    write_parquet(
        console_change_alerts(read_parquet(spark, source, "audit_records")), output
    )


def respond(
    spark: SparkSession,
    *,
    source: Annotated[str, "Parquet folder of bundled deliveries"],
    output: Output,
    quarantine: Quarantine,
) -> None:
    """Write the processing result and alerts for each batch of queue records."""
    write_parquet(
        batches.process_batches(
            read_parquet(spark, source, "audit_batches"), quarantine
        ),
        output,
    )


def deliver(
    spark: SparkSession,
    *,
    alerts: AlertTable,
    destination: Destination,
    channel: ChannelName,
    ledger: DeliveryLogPath,
    senders: SenderParallelism = None,
) -> None:
    """Post unsent alerts to a chat channel."""
    service = LiveService(open_channel(spark, destination, channel), senders)
    DeliveryLog(spark, ledger).deliver(
        spark.read.schema(ALERT_SCHEMA).parquet(alerts), service
    )


def retry(
    spark: SparkSession,
    *,
    destination: Destination,
    channel: ChannelName,
    ledger: DeliveryLogPath,
    output: Output,
    most_posts: Annotated[
        int, "posts per alert in all (default: %(default)s)"
    ] = MAX_ATTEMPTS,
    senders: SenderParallelism = None,
) -> None:
    """Retry rate-limit and outage failures once, and report all alerts with a failed attempt."""
    service = LiveService(
        open_channel(spark, destination, channel), senders, RetryPolicy(attempts=1)
    )
    DeliveryLog(spark, ledger).retry(service, most_posts)
    write_parquet(DeliveryLog(spark, ledger).report(most_posts), output)


def report(spark: SparkSession, *, source: Records, output: Reports) -> None:
    """Write reports on status counts, manual changes per user and rule coverage."""
    records = read_parquet(spark, source, "audit_records")
    write_parquet(reports.status_counts(records), f"{output}/status_counts")
    write_parquet(reports.manual_changes_by_user(records), f"{output}/manual_changes")
    write_parquet(reports.rule_coverage(records), f"{output}/rule_coverage")


def stream_alerts(
    spark: SparkSession,
    *,
    source: Records,
    alerts: AlertTable,
    quarantine: Quarantine,
    checkpoint: Checkpoint,
    interval: Interval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Generate alerts from a stream of audit records."""
    records = read_stream(spark, source, "audit_records", files_per_batch)
    runner = StreamRunner(checkpoint, interval)
    streams.stream_alerts(records, alerts, quarantine, runner).awaitTermination()


def stream_deliveries(
    spark: SparkSession,
    *,
    source: Records,
    destination: Destination,
    channel: ChannelName,
    ledger: DeliveryLogPath,
    checkpoint: Checkpoint,
    senders: SenderParallelism = None,
    interval: Interval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Stream alerts to a chat channel and log the result of each delivery."""
    records = read_stream(spark, source, "audit_records", files_per_batch)
    service = LiveService(open_channel(spark, destination, channel), senders)
    runner = StreamRunner(checkpoint, interval)
    streams.stream_deliveries(records, service, ledger, runner).awaitTermination()


def stream_alerts_once(
    spark: SparkSession,
    *,
    source: Records,
    output: StreamOutput,
    checkpoint: Checkpoint,
    interval: Interval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Stream one alert per message, deduplicating queue redeliveries."""
    records = read_stream(spark, source, "audit_records", files_per_batch)
    runner = StreamRunner(checkpoint, interval)
    streams.stream_deduplicated_alerts(records, output, runner).awaitTermination()


def stream_counts(
    spark: SparkSession,
    *,
    source: Records,
    output: StreamOutput,
    checkpoint: Checkpoint,
    interval: Interval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Maintain running record counts by day and status."""
    records = read_stream(spark, source, "audit_records", files_per_batch)
    runner = StreamRunner(checkpoint, interval)
    streams.stream_daily_counts(records, output, runner).awaitTermination()


JOBS = (
    alert,
    console_changes,
    respond,
    deliver,
    retry,
    report,
    stream_alerts,
    stream_deliveries,
    stream_alerts_once,
    stream_counts,
)
