"""The orders feed: customers joined to their orders, published as JSON messages."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, struct, to_json

from millrace.operators.joins import balanced_join
from millrace.operators.layout import repartition_small_scan
from millrace.plans.orders.progress import JobProgress, Run
from millrace.sinks.topics import Topic
from millrace.sources.catalog import read_catalog_table

TOPIC = "customer_orders"

# Maps each JSON field to its source column, in message order.
MESSAGE_FIELDS = {
    "CustomerID": "customer_id",
    "Fullname": "fullname",
    "SalesOrderID": "sales_order_id",
    "OrderDate": "order_date",
    "TotalDue": "total_due",
}
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "ignoreNullFields": "true",
}


@dataclass(frozen=True)
class FeedTables:
    """Input tables for the orders feed."""

    customers: DataFrame
    orders: DataFrame

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "FeedTables":
        """Read the ``customers`` and ``orders`` tables from a catalog database."""
        return cls(
            *(
                read_catalog_table(spark, database, name)
                for name in ("customers", "orders")
            )
        )


def join_customer_orders(tables: FeedTables, *extra_order_columns: str) -> DataFrame:
    """Inner join orders to customers on ``customer_id``."""
    orders = tables.orders.select(
        "customer_id", "sales_order_id", "order_date", "total_due", *extra_order_columns
    )
    customers = tables.customers.select("customer_id", "fullname")
    joined_df = balanced_join(repartition_small_scan(orders), customers, "customer_id")
    return joined_df.select(*MESSAGE_FIELDS.values(), *extra_order_columns)


def build_messages(tables: FeedTables, *extra_order_columns: str) -> DataFrame:
    """Serialize each customer-order row to a JSON ``value`` column, omitting null fields."""
    payload = struct(
        *(col(column).alias(name) for name, column in MESSAGE_FIELDS.items())
    )
    value = to_json(payload, _JSON_OPTIONS).alias("value")
    return join_customer_orders(tables, *extra_order_columns).select(
        *extra_order_columns, value
    )


def publish_full(tables: FeedTables, topic: Topic, progress: JobProgress) -> Run:
    """Publish a message for every customer-order row and commit the run on success.

    The run records its ``loaded_at`` high-water mark, where ``publish_incremental`` resumes.
    """
    last_run = progress.last_committed()
    max_loaded_at = tables.orders.agg(F.max("loaded_at")).first()[0]
    run = Run(
        last_run.run_no + 1,
        max(filter(None, [last_run.loaded_until, max_loaded_at]), default=None),
    )
    in_range = (
        _load_time_filter(None, run.loaded_until) if run.loaded_until else lit(False)
    )
    batch = build_messages(FeedTables(tables.customers, tables.orders.where(in_range)))
    topic.publish(batch, progress.batch_name(run))
    progress.commit(run)
    return run


def publish_incremental(
    tables: FeedTables,
    topic: Topic,
    progress: JobProgress,
    cutoff: datetime | None = None,
) -> Run | None:
    """Publish the orders loaded after the last committed run and no later than ``cutoff``.

    The run's range is checkpointed before publishing and committed afterwards, so an interrupted
    run is retried with the same rows and batch name. If there are no new orders, publish nothing
    and return None.
    """
    last_run = progress.last_committed()
    run = progress.unfinished()
    if run is None:
        pending_orders = tables.orders.where(
            _load_time_filter(last_run.loaded_until, cutoff)
        )
        max_loaded_at = pending_orders.agg(F.max("loaded_at")).first()[0]
        if max_loaded_at is None:
            return None
        run = Run(last_run.run_no + 1, max_loaded_at)
        progress.begin(run)

    orders = tables.orders.where(
        _load_time_filter(last_run.loaded_until, run.loaded_until)
    )
    batch = build_messages(FeedTables(tables.customers, orders), "loaded_at")
    topic.publish(
        batch.select(lit(run.run_no).alias("run_no"), "*"), progress.batch_name(run)
    )
    progress.commit(run)
    return run


def backfill(
    tables: FeedTables, topic: Topic, progress: JobProgress, num_runs: int
) -> None:
    """Backfill in ``num_runs`` separately committed runs, splitting the loads about evenly."""
    load_times = tables.orders.select("loaded_at").distinct()
    cutoffs = [
        percentile_approx("loaded_at", run_no / num_runs)
        for run_no in range(1, num_runs)
    ]
    unbounded = lit(None)
    for cutoff in load_times.agg(*cutoffs, unbounded).first():
        publish_incremental(tables, topic, progress, cutoff)


def _load_time_filter(after: datetime | None, until: datetime | None) -> Column:
    """Build a pushdown predicate for ``after < loaded_at <= until``. None means unbounded."""
    predicate = lit(True)
    if after:
        predicate &= col("loaded_at") > lit(after.isoformat()).cast("timestamp_ntz")
    if until:
        predicate &= col("loaded_at") <= lit(until.isoformat()).cast("timestamp_ntz")
    return predicate
