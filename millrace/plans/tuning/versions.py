"""Register tuning runs in a version history table and track each model's current version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from millrace.plans.tuning.trials import RUN_KEY
from millrace.sinks.keyed_table import KeyedTable
from millrace.workspace import cached

_VERSION_FIELDS = (
    "run_id bigint, trial_no int, validation_rmse double, finished_at timestamp_ntz"
)


class VersionTables:
    """The ``versions`` and ``current`` tables, stored under one directory."""

    def __init__(self, path: str):
        self.versions = KeyedTable(
            f"{path}/versions", RUN_KEY, f"model_name string, {_VERSION_FIELDS}"
        )
        self.current = KeyedTable(
            f"{path}/current",
            ["model_name"],
            f"model_name string, version_count bigint, {_VERSION_FIELDS}",
        )

    def register(self, runs: DataFrame) -> None:
        """Upsert rows from ``best_trials``. Idempotent, and batches may arrive in any order.

        The current version of each model in the batch is recomputed from the stored versions, so
        replaying a batch also recovers from a failure between the two table writes.
        """
        spark = runs.sparkSession
        candidates = runs.where(isnotnull("best_trial_no")).select(
            *RUN_KEY,
            col("best_trial_no").alias("trial_no"),
            col("best_rmse").alias("validation_rmse"),
            "finished_at",
        )
        with cached(candidates.dropDuplicates(list(RUN_KEY))) as batch:
            self.versions.upsert(
                batch.join(self.versions.read(spark), batch.columns, "left_anti")
            )
            latest_df = _get_latest_versions(self.versions.read(spark))
            model_names = batch.select("model_name").distinct()
            self.current.upsert(latest_df.join(model_names, "model_name", "left_semi"))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each model's latest version by finish time, breaking ties by highest run ID."""
    latest_version = F.max(
        struct("finished_at", "run_id", "trial_no", "validation_rmse")
    )
    latest_df = versions.groupBy("model_name").agg(
        count("*").alias("version_count"), latest_version.alias("newest")
    )
    fields = ("run_id", "trial_no", "validation_rmse", "finished_at")
    return latest_df.select(
        "model_name", "version_count", *(f"newest.{name}" for name in fields)
    )
