"""Readers for CSV with or without a header. Records are single-line, so files are splittable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    monotonically_increasing_id,
    xxhash64,
)

from millrace.functions.casts import is_blank
from millrace.functions.csv_text import split_fields, unescape
from millrace.operators.joins import broadcast_if_small
from millrace.operators.layout import evaluate_once
from millrace.workspace import materialize

# Quotes in a quoted field are escaped by doubling. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_with_header(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read CSV files that start with a header row.

    Each header is validated against the schema, so a file with a different column order fails the
    job instead of being misread. Values that cannot be cast to their type become null. If
    ``schema`` is omitted it is inferred, which costs an extra pass over the data.
    """
    reader = spark.read.options(**CSV_OPTIONS, header=True, enforceSchema=False)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_header_names(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header row. Reads only the start of one file."""
    return spark.read.options(**CSV_OPTIONS, header=True).csv(path).columns


def read_headerless_csv(
    spark: SparkSession, path: str, names: Sequence[str]
) -> DataFrame:
    """Read headerless CSV files and parse them with ``parse_csv_lines``."""
    return parse_csv_lines(read_lines(spark, path), names)


def parse_csv_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse non-blank lines, mapping fields to ``names`` by position and adding ``field_count``.

    The count is null for lines with malformed quoting. Validate it before using the fields, since
    an extra or missing comma shifts subsequent values into the wrong columns.
    """
    line_text = col("line_text")
    split_df = evaluate_once(
        lines.where(~is_blank(line_text)), fields=split_fields(line_text)
    )
    field_cols = (
        unescape(get("fields", i)).alias(name) for i, name in enumerate(names)
    )
    return split_df.select(
        *lines.columns, array_size("fields").alias("field_count"), *field_cols
    )


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first non-blank line of each file, aggregating only the IDs to find it."""
    non_blank_df = lines.where(~is_blank(col("line_text")))
    first_ids = materialize(
        non_blank_df.groupBy("file_id").agg(F.min("line_id").alias("line_id")), "firsts"
    )
    return lines.join(
        broadcast_if_small(first_ids.select("line_id")), "line_id", "left_semi"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines as ``line_id``, ``file_id`` (a hash of the path) and ``line_text``.

    Line IDs increase within each file because the scan assigns a file's splits in order.
    """
    return spark.read.text(path).select(
        scan_row_id().alias("line_id"),
        xxhash64("_metadata.file_path").alias("file_id"),
        col("value").alias("line_text"),
    )


def scan_row_id() -> Column:
    """Return a surrogate row ID based on file scan position, stable across task retries.

    IDs are not stable across scans: file splits can change, e.g. when executors are added or
    removed. Materialize the rows before comparing or joining IDs across passes.
    """
    return monotonically_increasing_id()
