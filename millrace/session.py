"""SparkSession setup for command-line jobs. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM won't JIT-compile larger methods, so such stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every Column dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "millrace",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(options or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session options that the user has not already set."""
    applied_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def context_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Like ``session_options``, but for SparkContext options that are re-read for each job."""
    conf = spark.sparkContext._jsc.sc().conf()
    applied_keys = [key for key in options if not conf.contains(key)]
    for key in applied_keys:
        conf.set(key, options[key])
    try:
        yield
    finally:
        for key in applied_keys:
            conf.remove(key)
