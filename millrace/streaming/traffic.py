"""Streaming jobs for traffic readings: deduplication, feature extraction and volume prediction."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.plans.traffic import readings
from millrace.plans.traffic.regressor import VolumeModel
from millrace.plans.traffic.serving import lines_to_requests
from millrace.plans.traffic.vectors import PcaFeatures
from millrace.streaming.runner import StreamRunner


def stream_deduplicated_readings(
    raw_df: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Cast and deduplicate incoming readings, then append them to ``path``.

    Streaming ``dropDuplicates`` shuffles all duplicates of a reading to one task, so each Arrow
    batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    # State keys are compared bitwise, so add zero to normalize a speed of -0.0 to 0.0.
    typed_df = readings.cast_readings(raw_df.select(*readings.FIELDS))
    typed_df = typed_df.withColumn("speed", col("speed") + lit(0).cast("float"))
    return runner.append(
        typed_df.mapInArrow(deduplicate_batches, typed_df.schema).dropDuplicates(), path
    )


def stream_features(
    lines: DataFrame, params_path: str, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append PCA features for incoming counter lines, using parameters fitted on historical data."""
    pca = PcaFeatures.load(lines.sparkSession, params_path)
    return runner.append(pca.apply(readings.accepted_lines(lines), "line_id"), path)


def stream_predictions(
    lines: DataFrame, model_path: str, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append the actual and predicted volume for incoming counter lines that have a timestamp."""
    model = VolumeModel.load(lines.sparkSession, model_path)
    predictions = model.predict(lines_to_requests(lines))
    return runner.append(
        predictions.select("line_id", "traffic_volume", "predicted_volume"), path
    )
