"""Normalize card transactions and scoring requests to the schema shared by the fraud jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get

from millrace.functions.casts import to_integer
from millrace.functions.numeric import count_missing
from millrace.sources.csv_files import (
    read_header_names,
    read_csv_with_header,
    scan_row_id,
)

ANONYMOUS_FEATURES = [f"v{number}" for number in range(1, 29)]
FEATURES = ["amount", *ANONYMOUS_FEATURES]

# Header names of the feature, label and optional id columns in a card export.
EXPORT_FEATURES = [name.capitalize() for name in FEATURES]
EXPORT_LABEL = "Class"
EXPORT_ID = "TxnId"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read card CSV files that share a header, with features as doubles and the label as a string.

    Columns may be in any order, and extra columns are ignored. Ids are generated if the export
    has no id column.
    """
    names = read_header_names(spark, path)
    if missing_cols := [
        name for name in (*EXPORT_FEATURES, EXPORT_LABEL) if name not in names
    ]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_cols)}")
    types = {**dict.fromkeys(EXPORT_FEATURES, "double"), EXPORT_ID: "bigint"}
    schema = ", ".join(f"`{name}` {types.get(name, 'string')}" for name in names)
    txn_id = col(EXPORT_ID) if EXPORT_ID in names else scan_row_id()
    df = read_csv_with_header(spark, path, schema).select(
        txn_id, *EXPORT_FEATURES, EXPORT_LABEL
    )
    return df.toDF("txn_id", *FEATURES, "fraud_class")


def cast_transactions(transactions: DataFrame) -> DataFrame:
    """Select ``txn_id``, the raw features and ``fraud_class`` cast to an integer ``label``."""
    label = to_integer(col("fraud_class")).alias("label")
    return transactions.select("txn_id", *FEATURES, label)


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep only rows labelled as fraud (1) or non-fraud (0)."""
    return df.where(col("label").isin(0, 1))


def parse_requests(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Expand each request's feature array into columns; set ``is_valid`` if its length matches."""
    features = col("features")
    return requests.select(
        "request_id",
        *passthrough_cols,
        array_size(features).eqNullSafe(len(FEATURES)).alias("is_valid"),
        count_missing(features).alias("missing_count"),
        *(get(features, pos).alias(name) for pos, name in enumerate(FEATURES)),
    )
