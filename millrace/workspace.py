"""Store intermediate results on shared cluster storage so that they survive executor loss."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from millrace.sources import files

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_PACKAGE_ARCHIVE = "millrace-tasks.zip"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also becomes the checkpoint folder.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="millrace-")
    if checkpoint_dir is None or not files.is_subpath(
        spark, checkpoint_dir, shared_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create a scratch directory on shared storage that is deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back to avoid recomputation."""
    return _write_and_reload(
        frame, f"{create_scratch_folder(frame.sparkSession, name)}/rows"
    )


class ScratchSpace:
    """Context manager for a multi-step job's scratch tables. Deletes their directory on exit."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name
        self._tables = 0

    def __enter__(self) -> Self:
        self._folder = create_scratch_folder(self._spark, self._name)
        return self

    def __exit__(self, *_exc_info) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    def table(self, frame: DataFrame, **options: str) -> DataFrame:
        """Materialize ``frame`` with Parquet ``options``. Readable only inside the ``with`` block."""
        self._tables += 1
        return _write_and_reload(frame, f"{self._folder}/{self._tables}", **options)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python tasks can import it without installation."""
    sc = spark.sparkContext
    if any(name.endswith(_PACKAGE_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files(__package__), __package__)
    path = f"{create_scratch_folder(spark, 'package')}/{_PACKAGE_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(files.get_qualified_uri(spark, path))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate the lineage of ``frame`` while preserving its partitioning, for iterative training."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` while it is written to multiple sinks. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _write_and_reload(frame: DataFrame, path: str, **options: str) -> DataFrame:
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
