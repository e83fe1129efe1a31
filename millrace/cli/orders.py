"""Join customers to their orders and publish a JSON message for each pair."""

from datetime import datetime
from typing import Annotated

from pyspark.sql import SparkSession

from millrace.cli.options import Checkpoint, FilesPerBatch, Interval, Output
from millrace.plans.orders import feed
from millrace.plans.orders.feed import FeedTables
from millrace.plans.orders.progress import JobProgress
from millrace.plans.orders.reconcile import reconcile_feed
from millrace.sinks.folders import write_parquet
from millrace.sinks.topics import open_topic
from millrace.sources.catalog import read_catalog_table
from millrace.sources.tables import read_stream
from millrace.streaming.orders import stream_feed
from millrace.streaming.runner import StreamRunner

Database = Annotated[str, "catalog database with the tables customers and orders"]
Destination = Annotated[
    str, "kafka://host:port,... or a folder that stands in for the brokers"
]
JobName = Annotated[str, "name under which the job's runs are recorded"]
RunStatePath = Annotated[str, "shared folder that records the runs"]
TopicName = Annotated[str, "topic to publish to (default: %(default)s)"]


def publish(
    spark: SparkSession,
    *,
    job_name: JobName,
    database: Database,
    destination: Destination,
    progress: RunStatePath,
    topic: TopicName = feed.TOPIC,
) -> None:
    """Publish a message for every order, then commit the run."""
    tables = FeedTables.from_catalog(spark, database)
    job_progress = JobProgress(spark, progress, job_name)
    feed.publish_full(tables, open_topic(destination, topic), job_progress)


def publish_new(
    spark: SparkSession,
    *,
    job_name: JobName,
    database: Database,
    destination: Destination,
    progress: RunStatePath,
    topic: TopicName = feed.TOPIC,
    until: Annotated[
        datetime | None, "leave orders loaded after this UTC time for later"
    ] = None,
) -> None:
    """Incrementally publish orders loaded since the job's last committed run."""
    tables = FeedTables.from_catalog(spark, database)
    job_progress = JobProgress(spark, progress, job_name)
    feed.publish_incremental(
        tables, open_topic(destination, topic), job_progress, until
    )


def merge(spark: SparkSession, *, database: Database, output: Output) -> None:
    """Join customers to their orders and write the result as a typed table."""
    write_parquet(
        feed.join_customer_orders(FeedTables.from_catalog(spark, database)), output
    )


def reconcile(spark: SparkSession, *, database: Database, output: Output) -> None:
    """Report the orders that the feed drops or duplicates for each customer."""
    write_parquet(reconcile_feed(FeedTables.from_catalog(spark, database)), output)


def stream(
    spark: SparkSession,
    *,
    source: Annotated[str, "folder in which Parquet files of orders arrive"],
    database: Database,
    destination: Destination,
    checkpoint: Checkpoint,
    topic: TopicName = feed.TOPIC,
    interval: Interval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Publish messages from a stream of orders."""
    orders = read_stream(spark, source, "catalog_orders", files_per_batch)
    customers = read_catalog_table(spark, database, "customers")
    runner = StreamRunner(checkpoint, interval)
    stream_feed(
        orders, customers, open_topic(destination, topic), runner
    ).awaitTermination()


JOBS = (publish, publish_new, merge, reconcile, stream)
