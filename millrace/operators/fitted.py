"""Persistence for fitted artifacts, so they can be reused by another run or a streaming query."""

from dataclasses import fields, is_dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from millrace.sources import files


class FittedArtifact:
    """Base class for dataclasses that hold fitted state.

    Plain values are stored as JSON. Values that grow with the data are DataFrame fields, which are
    stored as Parquet in a directory next to the JSON file.
    """

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the artifact to the file ``path``. Doubles round-trip exactly."""
        files.write_json(spark, path, _serialize(self, f"{path}.tables"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an artifact written by ``save``."""
        return _deserialize(spark, cls, files.read_json(spark, path), f"{path}.tables")


def _serialize(value: Any, folder: str) -> Any:
    if isinstance(value, DataFrame):
        value.write.parquet(folder, mode="overwrite")
        return value.schema.toDDL()
    if not is_dataclass(value):
        return value
    names = (field.name for field in fields(value))
    return {
        name: _serialize(getattr(value, name), f"{folder}/{name}") for name in names
    }


def _deserialize(
    spark: SparkSession, target_type: Any, serialized: Any, folder: str
) -> Any:
    if target_type is DataFrame:
        return spark.read.schema(serialized).parquet(folder)
    if not is_dataclass(target_type):
        return serialized
    field_args = (
        (field.type, serialized[field.name], f"{folder}/{field.name}")
        for field in fields(target_type)
    )
    return target_type(*(_deserialize(spark, *args) for args in field_args))
