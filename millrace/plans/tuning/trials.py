"""Parse and aggregate validation metrics from tuning trial logs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    regexp_extract,
    struct,
    when,
)

from millrace.functions.casts import DECIMAL_PATTERN, matches_pattern

RUN_KEY = ("model_name", "run_id")

# Matches the objective metric in a trial log line.
METRIC_PATTERN = r"validation-rmse:([0-9.]+)"


def extract_rmse(log_text: Column) -> Column:
    """Extract the first validation RMSE in a log line, or null if it is missing or malformed."""
    rmse_text = regexp_extract(log_text, METRIC_PATTERN, 1)
    return when(matches_pattern(rmse_text, DECIMAL_PATTERN), rmse_text).cast("double")


def trial_metrics(logs: DataFrame) -> DataFrame:
    """Deduplicate logs and return line and metric counts and the lowest and final RMSE per trial.

    The RMSE is extracted first to avoid shuffling long stack traces.
    """
    rmse = extract_rmse(col("log_text")).alias("rmse")
    deduped_df = logs.select(
        *RUN_KEY, "trial_no", "logged_at", "log_id", rmse
    ).distinct()
    # Pack the timestamp and ID into one decimal, since aggregating by a struct would sort all rows.
    micros = expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', logged_at)")
    sort_key = micros.cast("decimal(19)") * lit(Decimal(2**64)) + col("log_id")
    rmse_sort_key = when(isnotnull("rmse"), sort_key)
    return deduped_df.groupBy(*RUN_KEY, "trial_no").agg(
        count("*").alias("line_count"),
        count("rmse").alias("report_count"),
        F.min("rmse").alias("lowest_rmse"),
        max_by("rmse", rmse_sort_key).alias("final_rmse"),
        F.max("logged_at").alias("finished_at"),
    )


def best_trials(metrics_df: DataFrame) -> DataFrame:
    """Return the trial with the lowest final RMSE per run, given the output of ``trial_metrics``.

    Ties are broken by lowest trial number.
    """
    sort_key = when(isnotnull("final_rmse"), struct("final_rmse", "trial_no"))
    return metrics_df.groupBy(*RUN_KEY).agg(
        count("*").alias("trial_count"),
        count("final_rmse").alias("scored_trials"),
        min_by("trial_no", sort_key).alias("best_trial_no"),
        F.min("final_rmse").alias("best_rmse"),
        F.max("finished_at").alias("finished_at"),
    )
