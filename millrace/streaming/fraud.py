"""Streaming fraud scoring, as an alternative to an online inference endpoint."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.plans.fraud import saved_models
from millrace.plans.fraud.classifier import FraudModel
from millrace.streaming.runner import StreamRunner


def stream_saved_model_scores(
    requests: DataFrame,
    model_trees: DataFrame,
    scores_path: str,
    runner: StreamRunner,
    model_id: int | None = None,
) -> StreamingQuery:
    """Score each request exactly once with an externally trained model (default: lowest model ID)."""
    return runner.append(
        saved_models.score_requests(requests, model_trees, model_id), scores_path
    )


def stream_scores(
    requests: DataFrame, model_path: str, scores_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Score each request exactly once with a model trained by this library."""
    model = FraudModel.load(requests.sparkSession, model_path)
    return runner.append(model.score_requests(requests), scores_path)
