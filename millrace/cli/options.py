"""Shared CLI options, defined as types annotated with their help text."""

from typing import Annotated

from pyspark.sql import SparkSession

from millrace.sinks.registry import ModelRegistry

Output = Annotated[str, "Parquet folder to overwrite"]
Reports = Annotated[
    str, "folder in which each report overwrites a Parquet table of its own"
]
Quarantine = Annotated[str, "Parquet folder for the rows that are set aside"]
Model = Annotated[str, "folder of the saved model"]
ModelTrees = Annotated[
    str, "Parquet table of models trained elsewhere, one row per tree"
]
Registry = Annotated[str, "folder of the model registry"]
ServedModel = Annotated[
    str, "folder of a saved model or, with --registry, a model's name there"
]
ServingRegistry = Annotated[
    str | None, "registry whose newest version of the model is served"
]

StreamOutput = Annotated[str, "Parquet table that the stream adds to"]
Checkpoint = Annotated[str, "shared folder from which the stream resumes"]
Interval = Annotated[
    str | None,
    "time between batches, such as '1 minute'; without it the job ends once caught up",
]
FilesPerBatch = Annotated[int | None, "the most input files that one batch takes"]


def resolve_model_path(spark: SparkSession, model: str, registry: str | None) -> str:
    """Look up the path of ``model`` in the registry, or treat it as a path if there is none."""
    return (
        model if registry is None else ModelRegistry(spark, registry).model_path(model)
    )
