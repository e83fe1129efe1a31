"""Streaming version of the orders feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.plans.orders.feed import FeedTables, build_messages
from millrace.sinks.topics import Topic
from millrace.streaming.runner import StreamRunner


def stream_feed(
    orders: DataFrame, customers: DataFrame, topic: Topic, runner: StreamRunner
) -> StreamingQuery:
    """Publish messages for incoming orders, choosing the join strategy by each micro-batch's skew."""

    def publish_batch(batch_df: DataFrame, batch_name: str) -> None:
        topic.publish(build_messages(FeedTables(customers, batch_df)), batch_name)

    return runner.each_batch(orders, publish_batch)
