"""Helpers that control DataFrame partitioning, shape and evaluation."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, posexplode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.numeric import to_double_array, finite_or_null

_MIN_REPARTITION_BYTES = 256 * 1024
_ROW_GROUP_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without reading any data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A Parquet row group is read by one task, so a few files leave most cores idle. Scans that
    already have enough parallelism are returned unchanged to avoid a shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        _MIN_REPARTITION_BYTES < estimated_bytes(df) < cores * _ROW_GROUP_BYTES // 2
    )
    if is_small and 0 < len(df.inputFiles()) < cores / 2:
        return df.repartition(cores)
    return df


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    would re-parse a document for every reference. A generator blocks this predicate pushdown.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def unpivot_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns into rows of zero-based ``column_no`` and ``value`` (null unless finite).

    A single narrow aggregation grouped by column can then handle any number of columns, and stays
    within whole-stage code generation where hundreds of aggregation buffers would not.
    """
    unpivoted_df = df.select(
        posexplode(to_double_array(columns)).alias("column_no", "value")
    )
    return unpivoted_df.withColumn("value", finite_or_null(col("value")))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, from driver-side rows without running a job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
