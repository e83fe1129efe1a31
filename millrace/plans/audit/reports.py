"""Monitoring reports for the alert job.

Distinct counts pre-aggregate by the counted value, so hot keys such as a very active caller or a
very common outcome do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if

from millrace.plans.audit.events import ERROR, FLAGS, classify_records


def status_counts(records: DataFrame) -> DataFrame:
    """Count records and distinct messages per outcome."""
    return (
        classify_records(records)
        .groupBy("outcome", "status")
        .agg(
            count("*").alias("record_count"),
            count_distinct("message_id").alias("message_count"),
        )
    )


def manual_changes_by_user(records: DataFrame) -> DataFrame:
    """Aggregate manual changes by user and event name, counting redeliveries as one change."""
    changes = classify_records(records).where(
        col("is_manual_change") & (col("status") != ERROR)
    )
    per_message = changes.groupBy("email", "event_name", "message_id").agg(
        count("*").alias("deliveries"),
        bool_or("is_console").alias("is_console"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return per_message.groupBy("email", "event_name").agg(
        F.sum("deliveries").alias("record_count"),
        count("*").alias("change_count"),
        count_if("is_console").alias("console_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def rule_coverage(records: DataFrame) -> DataFrame:
    """Count records and callers by status and flags to surface noisy alerts and missed changes."""
    return (
        classify_records(records)
        .where(col("outcome") != "bad_json")
        .groupBy("status", *FLAGS)
        .agg(
            count("*").alias("record_count"),
            count_distinct("arn").alias("caller_count"),
        )
    )
