"""Key-based upserts on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from millrace.operators.layout import create_local_dataframe
from millrace.sinks.folders import (
    COMPLETION_MARKERS,
    is_write_complete,
    write_with_completion_marker,
)
from millrace.sources import files


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Each upsert writes only the changed rows as a numbered revision, so its cost scales with the
    batch size rather than the table size. Reads resolve each key to its latest committed revision.

    Every ``snapshot_interval``-th revision is a full snapshot. Reads start from the latest
    snapshot, so older revisions can be expired by the storage retention policy.
    """

    path: str
    keys: Sequence[str]
    schema: str
    snapshot_interval: int = 100

    def upsert(self, df: DataFrame, revision: int | None = None) -> None:
        """Upsert the rows of ``df``, which must have unique keys.

        Streaming queries pass their batch ID as ``revision`` so that a replayed batch replaces
        its earlier attempt. Defaults to the next revision number.
        """
        spark = df.sparkSession
        if revision is None:
            revision = max(self._revisions(spark), default=-1) + 1
        elif is_write_complete(spark, self._folder(revision + 1)):
            raise ValueError(
                f"{self.path} is past revision {revision}; was a checkpoint lost?"
            )

        if revision > 0 and revision % self.snapshot_interval == 0:
            existing_df = self._stored(
                spark, [rev for rev in self._revisions(spark) if rev < revision]
            )
            df = self._newest(
                existing_df.unionByName(df.withColumn("revision", lit(revision)))
            )
        write_with_completion_marker(df, self._folder(revision))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._stored(spark, self._revisions(spark)))

    def _stored(self, spark: SparkSession, revisions: Sequence[int]) -> DataFrame:
        """Read the latest snapshot in ``revisions`` and the revisions that follow it."""
        schema = f"{self.schema}, revision bigint"
        latest_snapshot = max(
            (rev for rev in revisions if rev % self.snapshot_interval == 0), default=0
        )
        paths = [self._folder(rev) for rev in revisions if rev >= latest_snapshot]
        if not paths:
            return create_local_dataframe(spark, [], schema)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*self.keys).orderBy(desc("revision"))
        ranked_df = df.withColumn("age", row_number().over(window_spec))
        return ranked_df.where("age = 1").drop("age", "revision")

    def _revisions(self, spark: SparkSession) -> list[int]:
        return files.list_committed_partitions(
            spark, self.path, "revision", *COMPLETION_MARKERS
        )

    def _folder(self, revision: int) -> str:
        return f"{self.path}/revision={revision}"
