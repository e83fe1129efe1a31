"""Feature drift detection between scoring requests and the model's training transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from millrace.functions.numeric import double_array
from millrace.operators import quantiles
from millrace.operators.layout import unpivot_numeric
from millrace.operators.profile import aggregate_by_column
from millrace.plans.fraud.transactions import FEATURES, parse_requests

DECILES = range(10, 100, 10)

# By convention, a population stability index (PSI) above this indicates significant drift.
DRIFT_LIMIT = 0.25

# Count assigned to empty bins to avoid log(0).
EMPTY_BIN_PSEUDOCOUNT = 0.5


def request_drift(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each feature's PSI between historical transactions and valid requests.

    Values are binned by the historical deciles, with a separate bin for missing values. If either
    side has no rows, the index is null and ``has_drifted`` is false.
    """
    deciles = quantiles.percentiles(transactions, FEATURES, DECILES)
    baseline = unpivot_numeric(transactions, FEATURES).withColumn(
        "is_request", lit(False)
    )
    valid_requests = parse_requests(requests).where("is_valid")
    feature_values = baseline.union(
        unpivot_numeric(valid_requests, FEATURES).withColumn("is_request", lit(True))
    )
    bin_counts = feature_values.groupBy(
        "column_no", _bin_index([deciles[name].values for name in FEATURES])
    ).agg(
        count_if(~col("is_request")).alias("history_rows"),
        count_if("is_request").alias("request_rows"),
    )

    expected = _bin_proportion("history_rows")
    actual = _bin_proportion("request_rows")
    psi = F.sum("term")
    return aggregate_by_column(
        bin_counts.withColumn("term", (actual - expected) * log(actual / expected)),
        FEATURES,
        coalesce(F.sum("history_rows"), lit(0)).alias("history_rows"),
        coalesce(F.sum("request_rows"), lit(0)).alias("request_rows"),
        psi.alias("stability_index"),
        coalesce(psi > DRIFT_LIMIT, lit(False)).alias("has_drifted"),
    )


def _bin_index(edges_by_feature: Sequence[Sequence[float | None]]) -> Column:
    """Return how many of its feature's bin edges a value exceeds, or null for a missing value."""
    value = col("value")
    edges = (double_array(edge)[col("column_no")] for edge in zip(*edges_by_feature))
    bin_index = sum(when(value > edge, 1).otherwise(0) for edge in edges)
    return when(value.isNotNull(), bin_index).alias("band")


def _bin_proportion(count_col: str) -> Column:
    total = F.sum(count_col).over(Window.partitionBy("column_no"))
    return try_divide(greatest(count_col, lit(EMPTY_BIN_PSEUDOCOUNT)), total)
