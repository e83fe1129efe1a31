"""Small-file I/O and directory listing for any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path`` so that it resolves identically on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_subpath(spark: SparkSession, path: str, parent: str) -> bool:
    """Return whether ``path`` equals or is nested under ``parent``, comparing qualified URIs."""
    return f"{get_qualified_uri(spark, path)}/".startswith(
        f"{get_qualified_uri(spark, parent).rstrip('/')}/"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_committed_partitions(
    spark: SparkSession, parent: str, key: str, *markers: str
) -> list[int]:
    """Return the sorted values ``n`` of the ``parent/key=n`` partitions that contain a marker file."""
    fs, pattern = resolve_hadoop_path(
        spark, f"{parent}/{key}=*/{{{','.join(markers)}}}"
    )
    matches = fs.globStatus(pattern) or []
    return sorted(
        {int(match.getPath().getParent().getName().split("=")[1]) for match in matches}
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def commit_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically create a JSON document for use as a commit marker."""
    temp_path = f"{path}.draft"
    write_json(spark, temp_path, document)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was committed by another run")


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small directory, such as a saved model, to a path that does not exist yet."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
        False,
        hadoop_conf,
    )
