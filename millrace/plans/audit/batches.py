"""Process batched queue messages of the form ``{"Records": [{"messageId", "body"}]}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from millrace.functions.json_text import string_value
from millrace.operators.json_parsing import (
    may_exceed_limits,
    with_json_object,
    with_fallback_parse,
)
from millrace.plans.audit import oversized
from millrace.plans.audit.alerts import alert_message
from millrace.plans.audit.events import ALERT, ERROR, classify_records
from millrace.workspace import materialize

_BATCH_SCHEMA = "Records: array<struct<messageId: variant, body: variant>>"
_RECORD_COLUMNS = ("batch_id", "record_no", "message_id")


def explode_batches(batches_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode batches into one row per record, numbered from 1 within each batch.

    With ``keep_empty``, an empty batch produces one row with a null ``record_no``.
    """
    payload = col("payload")
    parsed_df = with_json_object(batches_df, "bundle", payload, _BATCH_SCHEMA)
    records = transform("bundle.Records", _extract_record_fields).cast(
        oversized.RECORDS_SCHEMA
    )
    unparsed_payload = when(isnull("bundle") & may_exceed_limits(payload), payload)
    df = parsed_df.select(
        "batch_id", records.alias("records"), unparsed_payload.alias("refused")
    )
    df = with_fallback_parse(
        df, "again", col("refused"), oversized.bundle_records, oversized.RECORDS_SCHEMA
    )
    explode = posexplode_outer if keep_empty else posexplode
    exploded_df = df.select(
        "batch_id", explode(coalesce("records", "again")).alias("at", "one")
    )
    return exploded_df.select("batch_id", (col("at") + 1).alias("record_no"), "one.*")


def _extract_record_fields(record: Column) -> Column:
    return struct(string_value(record["messageId"]), string_value(record["body"]))


def process_batches(batches_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine failed records and return the counts and alert messages for each batch.

    Each batch arrives as a single value, so its collected alerts are no larger than one input row.
    """
    status = col("status")
    classified_df = classify_records(explode_batches(batches_df, keep_empty=True))
    outcomes_df = materialize(
        classified_df.withColumn("status", when(isnotnull("record_no"), status)).select(
            *_RECORD_COLUMNS,
            "status",
            "error_reason",
            when(status == ERROR, col("body")).alias("body"),
            alert_message().alias("message"),
        ),
        "batch-outcomes",
    )
    failed_df = outcomes_df.where(status == ERROR).select(
        *_RECORD_COLUMNS, "error_reason", "body"
    )
    failed_df.write.parquet(quarantine_path, mode="append")

    numbered_alerts = collect_list(
        when(status == ALERT, struct("record_no", "message"))
    )
    return outcomes_df.groupBy("batch_id").agg(
        count("status").alias("record_count"),
        count_if(status == ALERT).alias("alert_count"),
        count_if(status == ERROR).alias("error_count"),
        count_if(~status.isin(ALERT, ERROR)).alias("skipped_count"),
        sort_array(numbered_alerts)["message"].alias("events_processed"),
    )
