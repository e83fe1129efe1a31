"""Queries over the tuning logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.layout import repartition_small_scan
from millrace.plans.tuning import trials
from millrace.sources.tables import read_table


def trial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest and final validation RMSE logged by each trial."""
    return trials.trial_metrics(_read_logs(spark, data_dir)).drop("finished_at")


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial for each tuning run."""
    return trials.best_trials(trials.trial_metrics(_read_logs(spark, data_dir)))


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "trial_logs"))
