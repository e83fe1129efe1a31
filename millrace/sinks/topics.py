"""Message sinks: a Kafka topic or a file-based substitute."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from millrace.sinks.folders import append_batch

_KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    """A sink for batches of messages, with the text payload in the ``value`` column."""

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Publish all messages or raise. Retries reuse the same ``batch`` name."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Writes are idempotent: a retried batch replaces its earlier attempt."""

    path: str

    def publish(self, messages: DataFrame, batch: str) -> None:
        append_batch(messages, self.path, batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages along with their ``batch`` names."""
        return spark.read.parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic written from the executors. Requires the Spark Kafka connector package.

    Records sent by a failed attempt remain in Kafka, so delivery is at-least-once. Each record
    carries its batch name in a header so that consumers can detect replayed batches.
    """

    servers: str
    name: str

    def publish(self, messages: DataFrame, batch: str) -> None:
        header = struct(lit("batch").alias("key"), lit(batch.encode()).alias("value"))
        records = messages.select("value", array(header).alias("headers"))
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        records.write.save(format="kafka", mode="append", **options)


def open_topic(destination: str, name: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port,...`` or a ``FolderTopic`` for other paths."""
    if destination.startswith(_KAFKA_SCHEME):
        return KafkaTopic(destination.removeprefix(_KAFKA_SCHEME), name)
    return FolderTopic(f"{destination}/{name}")
