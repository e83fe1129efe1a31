"""Run the audit jobs and reports on a data directory, writing outputs to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.layout import repartition_small_scan
from millrace.plans.audit import alerts, batches, delivery, events, reports
from millrace.sinks.chat import open_channel
from millrace.sinks.folders import write_parquet
from millrace.sources.tables import read_table
from millrace.workspace import create_scratch_folder


def unwrap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's envelope type and main event fields."""
    fields = (
        "event_name",
        "event_time_text",
        "user_agent",
        "principal_id",
        "arn",
        "issuer_name",
    )
    return events.parse_events(_read_records(spark, data_dir)).select(
        "receipt_id", "envelope", *fields
    )


def caller_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user ID and email address of each event's caller."""
    columns = ("user_id", "email", "principal_has_email", "arn_has_email")
    return _read_events(spark, data_dir).select("receipt_id", *columns)


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the console, read-only, replay and manual-change flags for each event."""
    return _read_events(spark, data_dir).select("receipt_id", *events.FLAGS)


def first_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's first request parameter and whether it is denylisted."""
    columns = ("parameter_name", "parameter_value", "resource_info", "is_denylisted")
    return (
        _read_events(spark, data_dir)
        .where("NOT has_bad_parameters")
        .select("receipt_id", *columns)
    )


def record_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's status (alert, error or a skip reason) and error reason."""
    return events.classify_records(_read_records(spark, data_dir)).select(
        "receipt_id", "status", "error_reason"
    )


def alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job and return the alert table."""
    scratch_dir = create_scratch_folder(spark, "audit-alerts")
    alerts.write_alerts(
        _read_records(spark, data_dir),
        f"{scratch_dir}/alerts",
        f"{scratch_dir}/quarantine",
    )
    return spark.read.schema(alerts.ALERT_SCHEMA).parquet(f"{scratch_dir}/alerts")


def quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failed records to a quarantine table and return it."""
    scratch_dir = create_scratch_folder(spark, "audit-quarantine")
    return write_parquet(
        alerts.get_failed_records(_read_records(spark, data_dir)),
        f"{scratch_dir}/quarantine",
    )


def console_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for console calls, excluding read-only calls and replays."""
    return alerts.console_change_alerts(_read_records(spark, data_dir))


def alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post every alert to an outbox instead of a chat service and return the delivery outcomes."""
    scratch_dir = create_scratch_folder(spark, "audit-delivery")
    outbox = delivery.LiveService(
        open_channel(spark, f"{scratch_dir}/outbox", "audit-alerts")
    )
    delivery_log = delivery.DeliveryLog(spark, f"{scratch_dir}/ledger")
    delivery_log.deliver(
        alerts.get_alert_records(_read_records(spark, data_dir)), outbox
    )
    return delivery_log.outcomes().drop("message")


def failed_posts_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post every alert to a scripted service and retry until no retryable alerts remain.

    Returns the final outcome of each alert whose first attempt failed.
    """
    service = delivery.ScriptedService(read_table(spark, data_dir, "chat_replies"))
    delivery_log = delivery.DeliveryLog(
        spark, f"{create_scratch_folder(spark, 'audit-retries')}/ledger"
    )
    delivery_log.deliver(
        alerts.get_alert_records(_read_records(spark, data_dir)), service
    )
    delivery_log.retry_until_settled(service)
    return delivery_log.report().select(
        "receipt_id", "attempts", "http_status", "outcome"
    )


def batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the batch payloads into one row per record."""
    return batches.explode_batches(
        repartition_small_scan(read_table(spark, data_dir, "audit_batches"))
    )


def batch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processing result and list of alerts for each batch."""
    audit_batches = repartition_small_scan(read_table(spark, data_dir, "audit_batches"))
    return batches.process_batches(
        audit_batches, f"{create_scratch_folder(spark, 'audit-batches')}/quarantine"
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct messages per outcome."""
    return reports.status_counts(_read_records(spark, data_dir))


def manual_changes_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate manual changes by user and event name."""
    return reports.manual_changes_by_user(_read_records(spark, data_dir))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct callers per status and flag combination."""
    return reports.rule_coverage(_read_records(spark, data_dir))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "audit_records"))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.parse_events(_read_records(spark, data_dir)).where("has_event")
