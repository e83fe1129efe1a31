"""Helpers for building small DataFrames and comparing results."""

import csv
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.layout import create_local_dataframe
from millrace.sources.tables import SCHEMAS, get_table_path


def table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema. Omitted columns default to null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    rows = [[record.get(column) for column in columns] for record in records]
    return create_local_dataframe(spark, rows, SCHEMAS[name]).repartition(3)


def write_table(path: Path | str, name: str, records: Iterable[dict]) -> None:
    """Write rows of an input table as one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pyarrow.parquet.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_data_dir(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input tables to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(get_table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def write_csv_file(path: Path, rows: Iterable[Sequence]) -> str:
    """Write one CSV file without Spark."""
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return str(path)


def read_posted_texts(outbox: Path) -> list[str]:
    """Return the text of each message posted to a folder channel."""
    lines = (
        line
        for file in outbox.glob("*.jsonl")
        for line in file.read_text().splitlines()
    )
    return [json.loads(line)["text"] for line in lines]


def area_under_roc(scores: Iterable) -> float:
    """Compute ROC AUC: the probability that a positive outranks a negative, counting ties as 0.5."""
    positive_scores, negative_scores = [], []
    for row in scores:
        (positive_scores if row.label else negative_scores).append(
            row.fraud_probability
        )
    return float(
        (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    )


def rmse(pairs: Iterable[tuple[float, float]]) -> float:
    """Compute the root mean squared error between paired values."""
    return math.sqrt(np.mean([(first - second) ** 2 for first, second in pairs]))


def collect_by_key(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[0]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def evaluate(
    spark: SparkSession, expression: Column, values: Sequence, data_type="string"
) -> list:
    """Evaluate ``expression`` for each value of column ``x`` using Spark's codegen path."""
    df = create_local_dataframe(
        spark, enumerate(values), f"place int, x {data_type}"
    ).repartition(2)
    return [value for _, value in sorted(df.select("place", expression).collect())]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, rows)


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def query_name(query) -> str:
    """Return the query's ``<flow>.<name>`` for use as a test ID."""
    return f"{query.__module__.split('.')[-2]}.{query.__name__}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, local_rows), key=_sort_key)


def _sort_key(value) -> tuple:
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(entry) for entry in value]
    if isinstance(value, float):
        return 1, round(value, 6)
    return (0, 0) if value is None else (1, value)


def _close(found, wanted) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, (float, int)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
