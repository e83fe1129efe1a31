"""Consecutive row numbering without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from millrace.operators.joins import broadcast_if_small
from millrace.workspace import materialize

# monotonically_increasing_id() uses this many low bits for the row, and the rest for the partition.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, name: str, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Sort, materialize and number the rows from 0. Return the DataFrame and its row count."""
    sorted_df = df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    materialized_df = materialize(sorted_df, "numbered")
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)
    )
    *offsets, row_count = accumulate(ordered_sizes, initial=0)
    row_number = lit(offsets)[partition_id] + col(name) % (1 << _ROW_BITS)
    return materialized_df.withColumn(name, row_number), row_count


def materialize_with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Materialize the rows with a unique row ID, ``place``, that encodes the source partition."""
    return materialize(df.withColumn("place", monotonically_increasing_id()), name)


def number_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Replace ``place`` with ``copy_no``, a zero-based index among rows with the same key.

    ``df`` must come from ``materialize_with_row_ids``. Duplicates are counted per source partition
    first, so the rows of a hot key are never all shuffled to one task.
    """
    keys_df = df.select(key, "place", shiftright("place", _ROW_BITS).alias("part"))
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("part"))
    counts_df = (
        keys_df.groupBy(key, "part")
        .count()
        .withColumn("so_far", running_count)
        .where("so_far > 1")
    )
    reverse_rank = F.row_number().over(
        Window.partitionBy(key, "part").orderBy(desc("place"))
    )
    ranked_df = keys_df.join(counts_df, [key, "part"]).withColumn(
        "copy_no", col("so_far") - reverse_rank
    )
    duplicates_df = materialize(
        ranked_df.where("copy_no > 0").select("place", "copy_no"), "copies"
    )
    numbered_df = df.join(broadcast_if_small(duplicates_df), "place", "left")
    return numbered_df.withColumn("copy_no", zeroifnull("copy_no")).drop("place")
