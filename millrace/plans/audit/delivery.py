"""Alert delivery to a chat service, with a log of every outcome and retries for failed posts.

The delivery log is an append-only Parquet table shared by batch runs, streams and retries. An
alert's latest outcome is its row with the highest ``attempts``. Failed rows retain the message,
so retries only need to read the log.
"""

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from millrace.operators.layout import create_local_dataframe
from millrace.sinks import chat
from millrace.sinks.folders import append_batch, has_batch
from millrace.sources import files

MAX_ATTEMPTS = 4

_DELIVERY_LOG_FIELDS = {
    "receipt_id": "bigint",
    "delivered": "boolean",
    "attempts": "int",
    "http_status": "int",
    "reply_text": "string",
    "message": "string",
}


class ChatService(Protocol):
    """Interface for posting alerts with ``receipt_id``, ``message`` and prior ``attempts``."""

    def post(self, alerts: DataFrame) -> DataFrame:
        """Post the alerts and return them with updated delivery log columns."""


@dataclass(frozen=True)
class LiveService:
    """Posts to a channel from ``senders`` parallel tasks, by default one per core.

    Delivery is at-least-once: a task that fails midway reposts its whole partition.
    """

    channel: chat.Channel
    senders: int | None = None
    retries: chat.RetryPolicy = chat.RetryPolicy()

    def post(self, alerts: DataFrame) -> DataFrame:
        num_partitions = (
            self.senders or alerts.sparkSession.sparkContext.defaultParallelism
        )
        partitioned = alerts.repartition(num_partitions, "receipt_id")
        posted = chat.post_messages(partitioned, self.channel, self.retries)
        return posted.withColumn("attempts", col("attempts") + col("posts"))


@dataclass(frozen=True)
class ScriptedService:
    """Stub service that simulates failures using responses from a table like ``chat_replies``.

    An alert's n-th attempt gets the row with its ``receipt_id`` and ``attempt_no`` n, with ties
    broken by lowest ``reply_id``. A missing row is treated as a connection failure.
    """

    replies: DataFrame

    def post(self, alerts: DataFrame) -> DataFrame:
        join_keys = ["receipt_id", "attempts"]
        first_reply = F.min(struct("reply_id", "http_status", "reply_text")).alias(
            "reply"
        )
        responses = (
            self.replies.withColumnRenamed("attempt_no", "attempts")
            .groupBy(join_keys)
            .agg(first_reply)
        )
        posts = alerts.withColumn("attempts", col("attempts") + 1)
        joined = posts.join(responses.select(*join_keys, "reply.*"), join_keys, "left")
        is_success = col("http_status").isin(*chat.SUCCESS_STATUS_CODES)
        return joined.withColumn("delivered", coalesce(is_success, lit(False)))


@dataclass(frozen=True)
class DeliveryLog:
    """Append-only log of delivery outcomes, stored under ``path``."""

    spark: SparkSession
    path: str

    def outcomes(self) -> DataFrame:
        """Return the full log, with one row per alert for each run that posted it."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _DELIVERY_LOG_FIELDS.items()
        )
        if not files.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(*_DELIVERY_LOG_FIELDS)
        )

    def troubled(self) -> DataFrame:
        """Return the latest row for each alert whose first attempt failed."""
        failed_or_retried = self.outcomes().where("NOT delivered OR attempts > 1")
        latest = failed_or_retried.groupBy("receipt_id").agg(
            max_by(struct("*"), "attempts").alias("row")
        )
        return latest.select("row.*")

    def post_batch(self, alerts: DataFrame, service: ChatService, batch: str) -> None:
        """Post alerts for the first time, skipping the batch if it is already logged."""
        if not has_batch(self.spark, self.path, batch):
            self._post(alerts.withColumn("attempts", lit(0)), service, batch)

    def deliver(self, alerts: DataFrame, service: ChatService) -> None:
        """Post alerts that are not yet in the log. Failures are logged without aborting the run."""
        pending = alerts.join(self.outcomes(), "receipt_id", "left_anti")
        self.post_batch(pending, service, f"first-{uuid.uuid4().hex}")

    def retry(self, service: ChatService, max_attempts: int = MAX_ATTEMPTS) -> bool:
        """Retry transient failures once and return whether there were any to retry.

        Alerts that were delivered, were refused or have reached ``max_attempts`` are never retried.
        """
        is_retryable = chat.is_temporary(col("http_status")) & (
            col("attempts") < max_attempts
        )
        retryable = self.troubled().where(is_retryable)
        if retryable.isEmpty():
            return False
        self._post(retryable, service, f"retry-{uuid.uuid4().hex}")
        return True

    def retry_until_settled(
        self, service: ChatService, max_attempts: int = MAX_ATTEMPTS
    ) -> None:
        """Retry until no retryable alerts remain, with no backoff between rounds."""
        for _ in range(1, max_attempts):
            if not self.retry(service, max_attempts):
                return

    def report(self, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
        """Return ``troubled`` rows with an ``outcome``: delivered, refused, waiting or gave_up."""
        outcome = (
            when(col("delivered"), "delivered")
            .when(~chat.is_temporary(col("http_status")), "refused")
            .when(col("attempts") < max_attempts, "waiting")
            .otherwise("gave_up")
        )
        return self.troubled().withColumn("outcome", outcome)

    def _post(self, alerts: DataFrame, service: ChatService, batch: str) -> None:
        posted = service.post(alerts.select("receipt_id", "message", "attempts"))
        log_entries = posted.withColumn(
            "message", when(~col("delivered"), col("message"))
        )
        append_batch(log_entries.select(*_DELIVERY_LOG_FIELDS), self.path, batch)
