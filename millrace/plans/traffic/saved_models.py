"""Evaluate externally trained volume models on the cleaned readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from millrace.functions import metrics
from millrace.functions.numeric import to_double_array
from millrace.operators.ensembles import SavedModels
from millrace.plans.traffic.features import with_calendar
from millrace.workspace import materialize

TASK = "traffic"
FEATURES = ("speed", "hour", "day_of_week", "rush_hour")


def compare_models(clean_df: DataFrame, model_trees: DataFrame) -> DataFrame:
    """Compute each model's RMSE and flag the lowest, breaking ties by lowest model ID.

    Readings with identical features get identical predictions, so each group is scored only once.
    """
    readings = with_calendar(clean_df)
    grouped_df = readings.groupBy(*FEATURES).agg(
        *metrics.target_summary("traffic_volume")
    )
    models = SavedModels.for_task(model_trees, TASK)
    summary_df = models.summarize(
        models.score(
            grouped_df.withColumn("features", to_double_array(FEATURES)), FEATURES
        ),
        coalesce(F.sum("weight"), lit(0)).alias("scored_rows"),
        metrics.pooled_rmse(col("margin")).alias("rmse"),
    )
    rmse_df = materialize(summary_df, "model-errors")
    best = rmse_df.dropna(subset="rmse").orderBy("rmse", "model_id").first()
    return rmse_df.withColumn(
        "is_best", col("model_id").eqNullSafe(best and best.model_id)
    )
