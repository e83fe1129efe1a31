"""Card feature statistics for exploratory analysis before training."""

from pyspark.sql import DataFrame

from millrace.operators import profile, quantiles, selection
from millrace.operators.gaps import fill_missing
from millrace.operators.layout import create_local_dataframe
from millrace.plans.fraud.transactions import FEATURES, cast_transactions
from millrace.sinks.folders import write_parquet


def medians(transactions: DataFrame) -> DataFrame:
    """Compute each feature's exact median and its counts of present and missing values."""
    rows = [
        (name, column.value_count, column.missing_count, column.median)
        for name, column in quantiles.medians(transactions, FEATURES).items()
    ]
    schema = (
        "column_name string, value_count bigint, missing_count bigint, median double"
    )
    return create_local_dataframe(transactions.sparkSession, rows, schema)


def estimated_medians(transactions: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate each feature's median with an observed value, accurate to ``rank_error``."""
    stats = quantiles.percentiles(transactions, FEATURES, [50], rank_error)
    rows = [
        (name, column.value_count, *column.values) for name, column in stats.items()
    ]
    schema = "column_name string, value_count bigint, median double"
    return create_local_dataframe(transactions.sparkSession, rows, schema)


def feature_profile(transactions: DataFrame) -> DataFrame:
    """Compute each feature's count, exact distinct count, mean, standard deviation and range.

    The two aggregations use separate scans, so the large distinct shuffle carries only the values.
    """
    summary = profile.describe(transactions, FEATURES)
    distinct_counts = profile.count_distinct_numbers(transactions, FEATURES)
    return summary.join(distinct_counts, "column_name").select(
        *summary.columns[:2], "distinct_count", *summary.columns[2:]
    )


def estimated_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Compute the approximate distinct count of each id and feature column."""
    return profile.estimate_distinct_numbers(
        transactions, ["txn_id", "merchant_id", *FEATURES]
    )


def screen_features(transactions: DataFrame, output_path: str) -> DataFrame:
    """Write median-imputed data without constant or redundant features; return selection results."""
    stats = quantiles.medians(transactions, FEATURES)
    fill_values = {
        name: column.median for name, column in stats.items() if column.value_count
    }
    ranges = {name: stats[name].high - stats[name].low for name in fill_values}
    imputed = fill_missing(cast_transactions(transactions), FEATURES, fill_values)
    results = selection.select_features(
        FEATURES, selection.compute_correlation_matrix(imputed, FEATURES, ranges)
    )
    selected_features = [
        result.feature_name for result in results if result.verdict == "kept"
    ]
    write_parquet(imputed.select(*selected_features, "label"), output_path)
    return create_local_dataframe(
        transactions.sparkSession, results, selection.VERDICT_SCHEMA
    )
