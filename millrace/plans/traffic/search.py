"""Tune the volume regressor's hyperparameters and register the best model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.boosting import BoostingSettings
from millrace.operators.layout import create_local_dataframe
from millrace.operators.search import Range, Hyperparameters, minimize
from millrace.plans.traffic.regressor import (
    DEFAULT_SETTINGS,
    Cells,
    VolumeEncoding,
    VolumeModel,
)
from millrace.plans.traffic.training_sets import read_median_speed
from millrace.session import context_options
from millrace.sinks.registry import ModelRegistry
from millrace.sources import files

MODEL_NAME = "traffic-volume"
TRIAL_COUNT = 10

# Hyperparameter search space.
SEARCH_RANGES = {
    "max_depth": Range(3, 10, costly=True),
    "learning_rate": Range(0.01, 0.2),
    "min_child_weight": Range(1, 10),
    "subsample": Range(0.5, 1.0),
    "colsample": Range(0.5, 1.0),
}

# Each job allocates a full block to broadcast its code. Over thousands of jobs, the default 4 MB
# blocks grow the JVM heap to its limit, even though they can be garbage collected immediately.
_MANY_JOBS_OPTIONS = {"spark.broadcast.blockSize": "256k"}

_REPORT_SCHEMA = (
    "trial_no int, max_depth int, learning_rate double, min_child_weight int, subsample double, "
    "colsample double, train_rows bigint, validation_rows bigint, validation_rmse double, "
    "baseline_rmse double, is_best boolean"
)


def tune_and_register(
    spark: SparkSession,
    train_path: str,
    validation_path: str,
    model_path: str,
    registry_path: str,
    trial_count: int = TRIAL_COUNT,
    fixed: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run tuning trials, then save and register the model with the lowest validation RMSE.

    Returns one row per trial. ``fixed`` supplies the hyperparameters that are not tuned. The
    training and validation sets are encoded once and shared across trials.
    """
    train_df = spark.read.parquet(train_path)
    encoding = VolumeEncoding.fit(train_df, read_median_speed(spark, train_path))
    train_cells = Cells.of(train_df, encoding)
    validation_cells = Cells.of(spark.read.parquet(validation_path), encoding)

    def run_trial(params: Hyperparameters) -> tuple[VolumeModel, float]:
        model = VolumeModel.train(train_cells, replace(fixed, **params))
        return model, validation_cells.rmse_by_trees(model.fitted)[-1]

    with context_options(spark, _MANY_JOBS_OPTIONS):
        trials = minimize(spark, run_trial, SEARCH_RANGES, trial_count, fixed.seed)
    best_trial = min(trials, key=lambda trial: trial.error)
    baseline_rmse = validation_cells.rmse_of_constant(train_cells.mean_volume)
    report = [
        {
            "trial_no": trial_no,
            **trial.settings,
            "train_rows": train_cells.row_count,
            "validation_rows": validation_cells.row_count,
            "validation_rmse": trial.error,
            "baseline_rmse": baseline_rmse,
            "is_best": trial is best_trial,
        }
        for trial_no, trial in enumerate(trials, start=1)
    ]

    metrics = next(row for row in report if row["is_best"])
    best_trial.model.save(spark, model_path)
    files.write_json(spark, f"{model_path}/metrics.json", metrics)
    ModelRegistry(spark, registry_path).register(MODEL_NAME, model_path, metrics)
    return create_local_dataframe(
        spark, [list(row.values()) for row in report], _REPORT_SCHEMA
    )
