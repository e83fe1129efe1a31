"""Writers for CSV and Parquet directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millrace.sources import files
from millrace.sources.csv_files import CSV_OPTIONS
from millrace.workspace import cached

# Clusters can disable Spark's _SUCCESS marker, so we also write our own. Either marks a completed
# write. Spark ignores underscore-prefixed files when reading a directory.
_COMPLETION_MARKER = "_finished.json"
COMPLETION_MARKERS = (_COMPLETION_MARKER, "_SUCCESS")


def write_csv(frame: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite a CSV directory."""
    frame.write.options(**CSV_OPTIONS).csv(path, mode="overwrite", header=header)


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory and read it back to avoid recomputation downstream."""
    frame.write.parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def append_parquet(frame: DataFrame, path: str) -> None:
    """Append rows to a Parquet table."""
    frame.write.parquet(path, mode="append")


def write_with_completion_marker(frame: DataFrame, path: str) -> None:
    """Overwrite a Parquet directory and add a completion marker once the write succeeds."""
    frame.write.parquet(path, mode="overwrite")
    files.commit_json(frame.sparkSession, f"{path}/{_COMPLETION_MARKER}", {})


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a completion marker."""
    return any(files.exists(spark, f"{path}/{marker}") for marker in COMPLETION_MARKERS)


def append_batch(frame: DataFrame, path: str, batch: str) -> None:
    """Write a named batch as a Parquet table partition. Rerunning overwrites that partition."""
    write_with_completion_marker(frame, f"{path}/batch={batch}")


def has_batch(spark: SparkSession, path: str, batch: str) -> bool:
    """Return whether ``append_batch`` has finished writing the named batch."""
    return is_write_complete(spark, f"{path}/batch={batch}")


def write_with_quarantine(
    parsed_df: DataFrame, raw_column: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write rows whose ``status`` is ``ok`` to the output table and quarantine the rest.

    Only quarantined rows retain ``raw_column``, so they can be repaired. The input is cached to
    avoid parsing it twice. Returns the union of both tables, read back without ``raw_column``.
    """
    is_ok = col("status") == "ok"
    with cached(parsed_df.withColumn(raw_column, when(~is_ok, col(raw_column)))) as df:
        accepted_df = write_parquet(df.where(is_ok).drop(raw_column), output_path)
        rejected_df = write_parquet(df.where(~is_ok), quarantine_path)
    return accepted_df.unionByName(rejected_df.drop(raw_column))
