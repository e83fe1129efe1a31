"""File-based model registry. Each model has numbered versions, and the latest is current."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from millrace.sources import files

_METRICS = "metrics.json"

_log = logging.getLogger(__name__)


class ModelRegistry:
    """Stores model versions under ``path/name/version=n``. A version becomes visible only after
    its metrics are committed, so readers never see a partially copied model.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def register(self, name: str, model_path: str, metrics: Mapping[str, Any]) -> int:
        """Copy a saved model into the registry under ``name`` and return its new version number."""
        version = max(self.versions(name), default=0) + 1
        while files.exists(self._spark, self._folder(name, version)):
            version += 1
        files.copy_folder(self._spark, model_path, self.model_path(name, version))
        files.commit_json(
            self._spark, f"{self._folder(name, version)}/{_METRICS}", dict(metrics)
        )
        _log.info("registered version %d of %s in %s", version, name, self._path)
        return version

    def versions(self, name: str) -> list[int]:
        """Return the registered version numbers in ascending order."""
        return files.list_committed_partitions(
            self._spark, f"{self._path}/{name}", "version", _METRICS
        )

    def current_version(self, name: str) -> int:
        """Return the latest version number."""
        if not (versions := self.versions(name)):
            raise LookupError(f"no model is registered as {name!r} in {self._path}")
        return versions[-1]

    def model_path(self, name: str, version: int | None = None) -> str:
        """Return the model path for ``version``, defaulting to the current version."""
        return f"{self._folder(name, version)}/model"

    def metrics(self, name: str, version: int | None = None) -> dict[str, Any]:
        """Return the metrics registered with ``version``, defaulting to the current version."""
        return files.read_json(self._spark, f"{self._folder(name, version)}/{_METRICS}")

    def _folder(self, name: str, version: int | None) -> str:
        return f"{self._path}/{name}/version={version or self.current_version(name)}"
