"""Validate and register externally trained fraud models in order; serve them from the registry."""

import calendar
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, get, isnull, lit, transform, when

from millrace.operators.ensembles import SavedModels
from millrace.operators.layout import create_local_dataframe
from millrace.plans.fraud import saved_models
from millrace.plans.fraud.classifier import ACCURACY_THRESHOLD, SCORE_COLUMNS
from millrace.sinks.registry import ModelRegistry
from millrace.sources.tables import SCHEMAS, read_parquet
from millrace.workspace import create_scratch_folder

MODEL_NAME = "fraud-imported"
FIRST_SUBMISSION_TIME = datetime(2024, 2, 1)
MONTHS_BETWEEN_SUBMISSIONS = 3


def schedule(
    start: datetime = FIRST_SUBMISSION_TIME, months: int = MONTHS_BETWEEN_SUBMISSIONS
) -> Iterator[datetime]:
    """Yield UTC timestamps ``months`` calendar months apart, clamping the day to month end."""
    for month_index in count(start.year * 12 + start.month - 1, months):
        year = month_index // 12
        month = month_index % 12 + 1
        yield start.replace(
            year, month, min(start.day, calendar.monthrange(year, month)[1])
        )


def submit_candidate_models(
    transactions: DataFrame,
    model_trees: DataFrame,
    registry: ModelRegistry,
    name: str,
    submission_times: Iterable[datetime],
    threshold: float = ACCURACY_THRESHOLD,
) -> None:
    """Submit the fraud models to the registry in id order, one per submission time.

    A model that meets the accuracy threshold on the labelled transactions is registered as a new
    version of ``name``, effective from its submission time. Models that fail are skipped.
    """
    models = SavedModels.for_task(model_trees, saved_models.TASK)
    scratch_dir = create_scratch_folder(transactions.sparkSession, "offered-models")
    results = saved_models.evaluate_models(transactions, models, threshold).collect()
    for result, timestamp in zip(sorted(results), submission_times):
        if result.passed:
            path = f"{scratch_dir}/{result.model_id}"
            models.trees.where(col("model_id") == result.model_id).write.parquet(path)
            registry.register(
                name, path, {**result.asDict(), "serves_from": timestamp.isoformat()}
            )


def serve_requests(
    requests: DataFrame, registry: ModelRegistry, name: str
) -> DataFrame:
    """Score each request with the latest version of ``name`` in effect at its ``requested_at``.

    The status is ``no_model`` if no version was in effect yet, ``rejected`` if the feature array
    has the wrong length, and ``scored`` otherwise. Only the selected model's trees are evaluated
    for each request.
    """
    spark = requests.sparkSession
    versions = registry.versions(name)
    metadata = [registry.metrics(name, version) for version in versions]
    tree_dfs = [
        read_parquet(
            spark, registry.model_path(name, version), "model_trees"
        ).withColumn("model_id", lit(pos).cast("bigint"))
        for pos, version in enumerate(versions)
    ]
    trees = reduce(
        DataFrame.union,
        tree_dfs,
        create_local_dataframe(spark, [], SCHEMAS["model_trees"]),
    )

    start_times = lit([record["serves_from"] for record in metadata]).cast(
        "array<timestamp_ntz>"
    )
    eligible = transform(
        start_times, lambda ts, pos: when(ts <= col("requested_at"), pos)
    )
    models = SavedModels.for_task(trees, saved_models.TASK)
    responses = saved_models.answer(
        requests.withColumn("model_id", array_max(eligible)), models
    )

    model_ids = lit([record["model_id"] for record in metadata]).cast("array<bigint>")
    return responses.select(
        "request_id",
        get(model_ids, "model_id").alias("model_id"),
        when(isnull("model_id"), "no_model").otherwise(col("status")).alias("status"),
        *SCORE_COLUMNS,
    )
