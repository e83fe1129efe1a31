"""Deterministic assignment of rows to training and holdout sets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import conv, lit, md5, pmod, substring, when, xxhash64

TRAIN = "train"
TRAIN_PERCENT = 80
SEED = 42


def id_bucket(row_id: Column) -> Column:
    """Hash the ID to a bucket from 0 to 99, using MD5 so that other tools can reproduce it."""
    digest = substring(md5(row_id.cast("string")), 1, 8)
    return (conv(digest, 16, 10).cast("bigint") % 100).cast("int")


def split_by_bucket(
    bucket: Column, holdout_name: str, train_percent: int = TRAIN_PERCENT
) -> Column:
    """Return ``train`` for buckets below ``train_percent`` and ``holdout_name`` otherwise."""
    return when(bucket < train_percent, TRAIN).otherwise(holdout_name)


def split_by_id(
    row_id: Column, holdout_name: str, train_percent: int = TRAIN_PERCENT
) -> Column:
    """Assign ``train`` or ``holdout_name`` by ID hash, so splits stay stable as the data grows."""
    return split_by_bucket(id_bucket(row_id), holdout_name, train_percent)


def random_split(
    key_cols: Sequence[str],
    holdout_name: str,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> Column:
    """Assign ``train`` or ``holdout_name`` using a seeded hash of the key columns.

    The result is independent of file layout and partitioning. Duplicate rows are assigned
    independently if the key includes an occurrence number.
    """
    return split_by_bucket(
        pmod(xxhash64(lit(seed), *key_cols), 100), holdout_name, train_percent
    )
