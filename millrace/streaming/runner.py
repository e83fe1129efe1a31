"""Streaming query runner with three exactly-once write modes: append, upsert and per-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.session import session_options
from millrace.sinks.keyed_table import KeyedTable
from millrace.sources import files

# These streams detect arbitrarily late duplicates, so they have no watermark and unbounded state.
# RocksDB keeps the state off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MIN_CLUSTER_PARTITIONS = 200


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query, or resumes it from its ``checkpoint`` directory.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped. Without one, it
    processes all available data and then terminates.
    """

    checkpoint: str
    interval: str | None = None

    def append(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append to a Parquet table. The sink's metadata log hides files from uncommitted batches."""
        writer = df.writeStream.format("parquet").option("path", path)
        return self._start(df.sparkSession, writer)

    def upsert(self, aggregates: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert the groups updated by each micro-batch into ``table``."""
        writer = aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)
        return self._start(aggregates.sparkSession, writer)

    def each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and a globally unique name that is stable on replay.

        For aggregations, each micro-batch contains only the updated groups.
        """
        spark = df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = files.read_json(spark, f"{self.checkpoint}/metadata")["id"]
            handler(batch_df, f"{query_id}-{batch_id}")

        return self._start(
            spark, df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_options = {
            "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark))
        }
        with session_options(spark, _STATE_OPTIONS | shuffle_options):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def _get_state_partition_count(spark: SparkSession) -> int:
    """Use one partition per core, since each opens a state store and is never coalesced or split.

    On a cluster, a minimum count leaves headroom for executors that have not registered yet.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else _MIN_CLUSTER_PARTITIONS
    return max(sc.defaultParallelism, min_partitions)
