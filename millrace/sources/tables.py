"""The input tables and their declared schemas, shared by the batch and stream readers."""

from pyspark.sql import DataFrame, SparkSession

_ANONYMOUS_FEATURES = ", ".join(f"v{i} double" for i in range(1, 29))
_CSV_LINES = "line_id bigint, file_id bigint, line_text string"

SCHEMAS = {
    "audit_batches": "batch_id bigint, received_at timestamp_ntz, payload string",
    "audit_records": "receipt_id bigint, message_id bigint, received_at timestamp_ntz, body string",
    "card_csv_lines": _CSV_LINES,
    "card_transactions": (
        "txn_id bigint, merchant_id bigint, txn_time timestamp_ntz, "
        f"{_ANONYMOUS_FEATURES}, amount double, fraud_class string"
    ),
    "catalog_customers": "customer_id bigint, fullname string, territory string",
    "catalog_orders": (
        "sales_order_id bigint, customer_id bigint, order_date timestamp_ntz, "
        "sub_total decimal(14,2), total_due decimal(14,2), purchase_ref string, "
        "ship_note string, loaded_at timestamp_ntz"
    ),
    "chat_replies": (
        "reply_id bigint, receipt_id bigint, attempt_no int, http_status int, reply_text string"
    ),
    "model_trees": (
        "tree_id bigint, model_id bigint, task string, tree_no int, nodes array<struct<"
        "feature: string, threshold: double, missing_left: boolean, leaf_value: double>>"
    ),
    "score_requests": "request_id bigint, requested_at timestamp_ntz, features array<double>",
    "traffic_csv_lines": _CSV_LINES,
    "traffic_readings": (
        "reading_id bigint, reading_time string, traffic_volume string, speed string, "
        "road_type string"
    ),
    "trial_logs": (
        "log_id bigint, model_name string, run_id bigint, trial_no int, "
        "logged_at timestamp_ntz, log_text string"
    ),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``data_dir``."""
    return read_parquet(spark, get_table_path(data_dir, table_name), table_name)


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
