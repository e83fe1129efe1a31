"""Parse, cast and deduplicate traffic counter readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from millrace.functions import casts
from millrace.operators.profile import aggregate_by_column
from millrace.sinks.folders import write_parquet, write_with_quarantine
from millrace.sources.csv_files import parse_csv_lines, read_headerless_csv

# Reading fields in CSV column order. Some counters omit the road type.
FIELDS = ("reading_time", "traffic_volume", "speed", "road_type")
MEASURED_FIELDS = FIELDS[:3]

_CONVERSIONS = {
    "reading_time": casts.to_utc_time,
    "traffic_volume": casts.to_integer,
    "speed": lambda text: casts.to_finite(text, "float"),
    "road_type": lambda text: nullif(text, lit("")),
}


def read_counter_files(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    fields: Sequence[str] = FIELDS,
    numbered: bool = False,
) -> DataFrame:
    """Read headerless counter CSV files as string columns, with a ``reading_id`` for each line.

    If ``numbered``, the ID is the last field; otherwise it is the line's position in the scan.
    Lines are never padded or truncated: those with malformed quotes, a wrong field count or an
    invalid ID overwrite the Parquet data at ``quarantine_path``, with their text and ``reason``.
    """
    columns = [*fields, "reading_id"] if numbered else fields
    reading_id = col("reading_id").try_cast("bigint") if numbered else col("line_id")
    reason = (
        when(isnull("field_count"), "bad_quotes")
        .when(col("field_count") != len(columns), "bad_field_count")
        .when(reading_id.isNull(), "bad_id")
    )
    lines = read_headerless_csv(spark, path, columns).withColumn("reason", reason)
    invalid_df = lines.dropna(subset="reason").select(
        "line_id", "file_id", "reason", "line_text"
    )
    write_parquet(invalid_df, quarantine_path)
    return lines.where(isnull("reason")).select(reading_id.alias("reading_id"), *fields)


def cast_readings(raw_df: DataFrame) -> DataFrame:
    """Cast the reading fields present in ``raw_df``. Malformed values become null."""
    fields = [name for name in FIELDS if name in raw_df.columns]
    return raw_df.withColumns({name: _CONVERSIONS[name](col(name)) for name in fields})


def distinct(readings: DataFrame) -> DataFrame:
    """Deduplicate typed readings, keeping the lowest ID and counting occurrences in ``copies``."""
    fields = [name for name in FIELDS if name in readings.columns]
    deduped_df = readings.groupBy(*fields).agg(
        F.min("reading_id").alias("reading_id"), count("*").alias("copies")
    )
    return deduped_df.select("reading_id", *fields, "copies")


def cast_report(raw_df: DataFrame) -> DataFrame:
    """Count the missing, valid, malformed and distinct malformed values per field."""
    structs = []
    for column_index, name in enumerate(MEASURED_FIELDS):
        text = col(name)
        is_valid = _CONVERSIONS[name](text).isNotNull().alias("is_readable")
        structs.append(struct(lit(column_index), text.alias("text"), is_valid))
    unpivoted_df = raw_df.select(
        inline(array(*structs)).alias("column_no", "text", "is_readable")
    )
    is_missing = casts.is_blank(col("text"))
    classified_df = unpivoted_df.select(
        "column_no",
        "is_readable",
        is_missing.alias("is_absent"),
        when(~col("is_readable") & ~is_missing, col("text")).alias("malformed"),
    )
    return aggregate_by_column(
        classified_df,
        MEASURED_FIELDS,
        count_if("is_absent").alias("absent_count"),
        count_if("is_readable").alias("readable_count"),
        count("malformed").alias("malformed_count"),
        count_distinct("malformed").alias("distinct_malformed"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank CSV line into a ``status`` and, if valid, its typed fields."""
    field_count = col("field_count")
    is_valid = field_count.isin(len(MEASURED_FIELDS), len(FIELDS))
    status = (
        when(field_count.isNull(), "bad_quotes")
        .when(is_valid, "ok")
        .otherwise("bad_field_count")
    )
    values = (when(is_valid, col(name)).alias(name) for name in FIELDS)
    columns = (
        "line_id",
        "file_id",
        status.alias("status"),
        field_count,
        *values,
        "line_text",
    )
    return cast_readings(parse_csv_lines(lines, FIELDS).select(*columns))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the ``line_id`` and typed fields of each valid CSV line."""
    valid_df = parse_lines(lines).where(col("status") == "ok")
    # inline() blocks predicate pushdown, so downstream filters do not re-evaluate the casts.
    return valid_df.select("line_id", inline(array(struct(*FIELDS))))


def ingest_lines(lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Write valid lines to a typed table and quarantine the rest; return each line's result."""
    return write_with_quarantine(
        parse_lines(lines), "line_text", output_path, quarantine_path
    )
