"""Ingest card exports from raw CSV lines, where each file has its own header.

Headers are reduced to one row per file and joined back to the lines. No file is collected into a
single task, so skewed input (e.g. one file with a third of all lines) needs no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    count,
    element_at,
    forall,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    transform,
    trim,
    when,
)

from millrace.functions import casts
from millrace.functions.csv_text import split_fields, unescape
from millrace.functions.numeric import NON_FINITE_VALUES, double_array
from millrace.operators.joins import balanced_join
from millrace.operators.layout import evaluate_once, repartition_small_scan
from millrace.plans.fraud.transactions import EXPORT_FEATURES, EXPORT_LABEL, FEATURES
from millrace.sinks.folders import write_with_quarantine
from millrace.sources.csv_files import get_first_lines
from millrace.workspace import materialize

# Candidate types for schema inference. Numeric types are ordered from narrowest to widest.
_TYPES = ["int", "bigint", "double", "timestamp", "string"]
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = range(len(_TYPES))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line, returning its ``status`` and, for valid lines, its typed values."""
    required = lit([*EXPORT_FEATURES, EXPORT_LABEL])
    names = col("names")
    is_valid_header = forall(
        required, lambda name: _count_occurrences(names, name) == 1
    )
    positions = transform(
        required, lambda name: array_position(names, name).cast("int")
    )
    layouts = _extract_headers(lines).select(
        "file_id",
        "header_id",
        "width",
        when(is_valid_header, positions).alias("positions"),
    )
    df = _get_data_lines(lines, materialize(layouts, "card-layouts"))

    has_expected_width = size("fields") == col("width")
    texts = transform(
        "positions", lambda pos: _normalize_value(element_at("fields", pos))
    )
    df = evaluate_once(df, texts=when(has_expected_width, texts))
    label_text = get("texts", len(FEATURES))
    df = evaluate_once(
        df,
        numbers=_parse_doubles(F.slice("texts", 1, len(FEATURES))),
        label=casts.to_integer(label_text),
    )
    has_bad_value = (
        isnull("numbers")
        | arrays_overlap("numbers", double_array(NON_FINITE_VALUES))
        | (isnull("label") & label_text.isNotNull())
    )
    status = (
        when(isnull("positions"), "bad_header")
        .when(isnull("texts"), "bad_shape")
        .when(has_bad_value, "bad_value")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    validated = evaluate_once(df, status=status).withColumns(
        {name: when(is_ok, col(name)) for name in ("numbers", "label")}
    )
    features = [f"numbers[{pos}] AS {name}" for pos, name in enumerate(FEATURES)]
    return validated.selectExpr(
        "line_id", "file_id", "status", *features, "label", "line_text"
    )


def ingest_lines(lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Write valid lines to a typed table, quarantine the rest, and return every line's result."""
    return write_with_quarantine(
        parse_lines(lines), "line_text", output_path, quarantine_path
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values for each column of each file."""
    headers = materialize(_extract_headers(lines), "card-headers").dropna(
        subset=["names"]
    )
    df = _get_data_lines(lines, headers).where(size("fields") == col("width"))
    first_field_matches = _normalize_header(get("fields", 0)) == get("names", 0)
    df = df.where(
        ~(
            first_field_matches
            & (transform("fields", _normalize_header) == col("names"))
        )
    )

    cells = df.select("file_id", posexplode("fields").alias("at", "field"))
    values = cells.where(~casts.is_blank(col("field"))).withColumn(
        "kind", _infer_type_index(col("field"))
    )
    type_stats = values.groupBy("file_id", "at").agg(
        count("*").alias("value_count"),
        F.min("kind").alias("least"),
        F.max("kind").alias("most"),
    )
    min_type, max_type = col("least"), col("most")
    type_index = when(
        (max_type <= _DOUBLE) | (min_type == max_type), max_type
    ).otherwise(_STRING)
    columns = headers.select("file_id", posexplode("names").alias("at", "column_name"))
    return columns.join(type_stats, ["file_id", "at"], "left").select(
        "file_id",
        (col("at") + 1).alias("column_no"),
        "column_name",
        coalesce("value_count", lit(0)).alias("value_count"),
        lit(_TYPES)[type_index].alias("inferred_type"),
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first non-blank line as its header. ``names`` is null if malformed."""
    first_lines = get_first_lines(lines).withColumnRenamed("line_id", "header_id")
    headers = first_lines.withColumn(
        "names", transform(split_fields(col("line_text")), _normalize_header)
    )
    return headers.select(
        "file_id", "header_id", "names", array_size("names").alias("width")
    )


def _get_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    joined = balanced_join(
        _drop_blank_lines(repartition_small_scan(lines)), headers, "file_id"
    )
    data_lines = joined.where(col("line_id") > col("header_id"))
    return evaluate_once(data_lines, fields=split_fields(col("line_text")))


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~casts.is_blank(col("line_text")))


def _count_occurrences(array_col: Column, value: Column) -> Column:
    return array_size(array_col) - array_size(array_remove(array_col, value))


def _normalize_header(field: Column) -> Column:
    return trim(unescape(field))


def _normalize_value(field: Column) -> Column:
    return nullif(trim(field), lit(""))


def _parse_doubles(texts: Column) -> Column:
    """Validate the feature strings with one regex and cast to doubles; null if any is malformed."""
    optional_number = f"(?:{casts.DECIMAL_PATTERN})?+"
    row_pattern = f"{optional_number}(?:,{optional_number}){{{len(FEATURES) - 1}}}"
    all_numeric = casts.matches_pattern(array_join(texts, ",", ""), row_pattern)
    return when(all_numeric, texts).cast("array<double>")


def _infer_type_index(text: Column) -> Column:
    """Return the index in ``_TYPES`` of the first type that can represent the value."""
    integer_value = casts.to_integer(text, "bigint")
    integer_type = when(integer_value.between(-(2**31), 2**31 - 1), _INT).otherwise(
        _BIGINT
    )
    has_timestamp_format = casts.matches_pattern(
        text, f"{casts.DATE_PATTERN} {casts.TIME_PATTERN}"
    )
    return coalesce(
        when(integer_value.isNotNull(), integer_type),
        when(casts.is_finite_number(text), _DOUBLE),
        when(has_timestamp_format & casts.to_utc_time(text).isNotNull(), _TIMESTAMP),
        lit(_STRING),
    )
