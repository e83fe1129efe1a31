"""Parse hyperparameter tuning logs and register each run's best trial."""

from typing import Annotated

from pyspark.sql import SparkSession

from millrace.cli.options import Reports
from millrace.plans.tuning import trials
from millrace.plans.tuning.versions import VersionTables
from millrace.sinks.folders import write_parquet
from millrace.sources.tables import read_parquet

Logs = Annotated[str, "Parquet folder with the log lines of whole runs"]


def report(spark: SparkSession, *, source: Logs, output: Reports) -> None:
    """Write the validation error of every trial, and the best trial of every run."""
    logs = read_parquet(spark, source, "trial_logs")
    metrics = write_parquet(trials.trial_metrics(logs), f"{output}/trials")
    write_parquet(trials.best_trials(metrics), f"{output}/best_trials")


def register(
    spark: SparkSession,
    *,
    source: Logs,
    registry: Annotated[
        str, "folder of the tables of all versions and of the current ones"
    ],
) -> None:
    """Register each run's best trial as a model version and update the current versions table."""
    metrics = trials.trial_metrics(read_parquet(spark, source, "trial_logs"))
    VersionTables(registry).register(trials.best_trials(metrics))


JOBS = (report, register)
