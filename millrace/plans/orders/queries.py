"""Entry points that run the orders jobs on a data directory and write to a scratch directory."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.layout import create_local_dataframe
from millrace.plans.orders import feed
from millrace.plans.orders.progress import JobProgress
from millrace.plans.orders.reconcile import reconcile_feed
from millrace.sinks.folders import write_parquet
from millrace.sinks.topics import FolderTopic
from millrace.sources.catalog import register_parquet_tables
from millrace.sources.tables import read_table, get_table_path
from millrace.workspace import create_scratch_folder, get_shared_folder

_BACKFILL_RUNS = 3


def customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to their orders, write the typed result to Parquet and return it."""
    folder = create_scratch_folder(spark, "orders-merge")
    return write_parquet(
        feed.join_customer_orders(_register_catalog_tables(spark, data_dir)),
        f"{folder}/merged",
    )


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per customer-order row and return the published messages."""
    folder = create_scratch_folder(spark, "orders-feed")
    topic = FolderTopic(f"{folder}/{feed.TOPIC}")
    progress = JobProgress(spark, f"{folder}/progress", "orders-feed")
    feed.publish_full(_register_catalog_tables(spark, data_dir), topic, progress)
    return topic.read(spark).select("value")


def feed_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed in incremental runs and return each message with its run number."""
    folder = create_scratch_folder(spark, "orders-increments")
    topic = FolderTopic(f"{folder}/{feed.TOPIC}")
    progress = JobProgress(spark, f"{folder}/progress", "orders-increments")
    feed.backfill(
        _register_catalog_tables(spark, data_dir), topic, progress, _BACKFILL_RUNS
    )
    if progress.last_committed().run_no == 0:
        return create_local_dataframe(
            spark, [], "run_no int, loaded_at timestamp_ntz, value string"
        )
    return topic.read(spark).select("run_no", "loaded_at", "value")


def feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per customer, whether the feed drops or duplicates orders."""
    customers = read_table(spark, data_dir, "catalog_customers")
    return reconcile_feed(
        feed.FeedTables(customers, read_table(spark, data_dir, "catalog_orders"))
    )


def _register_catalog_tables(spark: SparkSession, data_dir: str) -> feed.FeedTables:
    """Register both input tables in a catalog database unique to ``data_dir`` and read them."""
    database = f"sales_{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    paths = {
        name: get_table_path(data_dir, f"catalog_{name}")
        for name in ("customers", "orders")
    }
    register_parquet_tables(
        spark, database, f"{get_shared_folder(spark)}/{database}.db", paths
    )
    return feed.FeedTables.from_catalog(spark, database)
