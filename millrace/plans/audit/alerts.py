"""Alert job that formats a message for each manual change and quarantines invalid records."""

from collections.abc import Callable
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, when

from millrace.functions.times import format_timestamp_ntz
from millrace.plans.audit.events import ALERT, ERROR, classify_records
from millrace.sinks.folders import append_parquet
from millrace.workspace import cached

ALERT_SCHEMA = "receipt_id bigint, user_id string, event_name string, event_time timestamp_ntz, message string"
ALERT_COLUMNS = ("receipt_id", "user_id", "event_name", "event_time", "message")
QUARANTINE_COLUMNS = ("receipt_id", "message_id", "received_at", "error_reason", "body")

# Alert message template in chat markup, and its timestamp format.
MESSAGE_TEMPLATE = """\
*Manual AWS Change Detected:*
*User ID:* `{user_id}`
*User Identity ARN:* `{arn}`
*Event:* {event_name}
*Time:* :clock1: {event_time}
*Resource Info:* ```{resource_info}```
"""
TIME_PATTERN = "EEEE, MMMM dd, yyyy hh:mm:ss a 'UTC'"


def alert_message() -> Column:
    """Format a classified record's alert, or null if none. Values are not escaped or truncated."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(MESSAGE_TEMPLATE):
        parts.append(lit(literal))
        if field_name == "event_time":
            parts.append(format_timestamp_ntz(col(field_name), TIME_PATTERN))
        elif field_name:
            parts.append(col(field_name))
    return when(col("status") == ALERT, concat(*parts))


def get_alert_records(df: DataFrame) -> DataFrame:
    """Return the alert records with all classification columns and their ``message``."""
    return (
        classify_records(df)
        .where(col("status") == ALERT)
        .withColumn("message", alert_message())
    )


def get_failed_records(df: DataFrame) -> DataFrame:
    """Return the records that cannot be processed, with their error reason and raw body."""
    return (
        classify_records(df).where(col("status") == ERROR).select(*QUARANTINE_COLUMNS)
    )


def console_change_alerts(df: DataFrame) -> DataFrame:
    """Return alerts for console calls only, excluding read-only calls and replays to cut noise."""
    changes_df = get_alert_records(df).where(
        "is_console AND NOT is_readonly AND NOT is_replay"
    )
    return changes_df.select(*ALERT_COLUMNS[:-1], "is_manual_change", "message")


def write_alerts(
    df: DataFrame,
    alerts_path: str,
    quarantine_path: str,
    append: Callable[[DataFrame, str], None] = append_parquet,
) -> None:
    """Append alerts to one table and failed records to another, parsing each record once."""
    classified_df = (
        classify_records(df)
        .where(col("status").isin(ALERT, ERROR))
        .withColumn("message", alert_message())
        .withColumn("body", when(col("status") == ERROR, col("body")))
        .select(*dict.fromkeys(ALERT_COLUMNS + QUARANTINE_COLUMNS))
    )
    with cached(classified_df):
        append(
            classified_df.where(isnull("error_reason")).select(*ALERT_COLUMNS),
            alerts_path,
        )
        failed_df = classified_df.where(isnotnull("error_reason"))
        append(failed_df.select(*QUARANTINE_COLUMNS), quarantine_path)
