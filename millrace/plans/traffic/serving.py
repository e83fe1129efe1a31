"""Batch inference with the volume model registered during tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.plans.traffic.features import with_calendar
from millrace.plans.traffic.readings import accepted_lines
from millrace.plans.traffic.regressor import VolumeModel
from millrace.plans.traffic.training_sets import FEATURES, TARGET
from millrace.sinks.registry import ModelRegistry


def lines_to_requests(lines: DataFrame) -> DataFrame:
    """Return ``line_id``, features and observed volume for valid counter lines with a timestamp."""
    features_df = with_calendar(accepted_lines(lines).dropna(subset=["reading_time"]))
    return features_df.select("line_id", *FEATURES, TARGET)


def score_requests(
    spark: SparkSession,
    registry_path: str,
    model_name: str,
    requests_path: str,
    output_path: str,
) -> DataFrame:
    """Score Parquet requests with the latest model version, write JSON and return the results.

    Requests must contain the regressor's six features. The output has the remaining columns,
    ``predicted_volume``, and ``registered_rmse`` (the validation RMSE stored with that version).
    """
    registry = ModelRegistry(spark, registry_path)
    version = registry.current_version(model_name)
    model = VolumeModel.load(spark, registry.model_path(model_name, version))
    rmse = lit(registry.metrics(model_name, version)["validation_rmse"])
    predictions = model.predict(spark.read.parquet(requests_path))
    output_df = predictions.drop(*FEATURES).withColumn("registered_rmse", rmse)
    output_df.write.json(output_path, mode="overwrite")
    return spark.read.schema(output_df.schema).json(output_path)
