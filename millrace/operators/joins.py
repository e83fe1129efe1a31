"""Equi-joins that check measured size before broadcasting and salt hot keys to handle skew."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DatetimeType, NumericType

from millrace.operators.layout import estimated_bytes

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES, _FIELD_BYTES = 16, 8

# Hot keys are detected by sampling the join key. This only affects partitioning, never the result.
_SAMPLE_FRACTION = 0.01

# Salt buckets are hash-partitioned, so they must be small to spread evenly across partitions.
_SALTS_PER_PARTITION = 32
_HOT_KEYS_PER_PARTITION = 4
_STREAM_SALT_BUCKETS = 32
_NULL_KEY_SALT_BUCKETS = 1 << 30

# A 16 MB Bloom filter has a false positive rate of about 1 in 70 with ten million keys.
_FILTER_WORDS = 1 << 21
_WORD_BITS = 64
_BITS_PER_KEY = 3


def balanced_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner join on ``key``. Null keys never match, and duplicate keys multiply the rows.

    A side of at most ``broadcast_limit`` bytes is broadcast to avoid shuffling the other.
    Otherwise both sides are shuffled. Keys too large for one partition are then salted, and the
    matching rows on the other side are replicated for each salt value.
    """
    facts = facts.dropna(subset=[key])
    lookup = lookup.dropna(subset=[key])
    if _fits_size_limit(lookup, broadcast_limit):
        return facts.join(broadcast(lookup), key)
    if _fits_size_limit(facts, broadcast_limit):
        return broadcast(facts).join(lookup, key)
    return _salted_join(facts, lookup, key)


def sparse_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Like ``balanced_join``, for a large fact table with few matches on an integer or string key.

    If ``lookup`` is too large to broadcast, a Bloom filter of its keys is broadcast instead. This
    drops most unmatched fact rows map-side, so only the remaining rows are shuffled.
    """
    if _fits_size_limit(lookup, broadcast_limit):
        return facts.join(broadcast(lookup), key)
    facts = facts.dropna(subset=[key])
    lookup = lookup.dropna(subset=[key])
    return _salted_join(apply_bloom_filter(facts, lookup, key), lookup, key)


def apply_bloom_filter(
    facts: DataFrame, lookup: DataFrame, key: str, filter_words: int = _FILTER_WORDS
) -> DataFrame:
    """Keep fact rows whose key is in ``lookup``, plus some false positives, without shuffling them.

    Each key sets a few bits in a single word, so the broadcast filter has at most ``filter_words``
    rows. The false positive rate rises as the filter fills up.
    """
    common_type = facts.select(key).union(lookup.select(key)).schema[key].dataType
    key_hash = xxhash64(col(key).cast(common_type))
    word_idx = pmod(key_hash, lit(filter_words))
    bit_positions = (
        pmod(F.hash(key_hash, lit(i)), lit(_WORD_BITS)) for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = lookup.groupBy(word_idx.alias("_word_no")).agg(
        bit_or(mask).alias("_word")
    )
    might_contain = (word_idx == col("_word_no")) & (
        col("_word").bitwiseAND(mask) == mask
    )
    return facts.join(broadcast(bloom_filter), might_contain, "left_semi")


def left_join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left join ``lookup``, which must be unique on ``key``. Unmatched and null keys get nulls.

    As in ``balanced_join``, hot keys are salted when the lookup is too large to broadcast.
    Streaming input cannot be sampled, so all of its keys get the same number of salt buckets.
    """
    if _fits_size_limit(lookup, broadcast_limit):
        return facts.join(broadcast(lookup), key, "left")
    num_buckets = (
        lit(_STREAM_SALT_BUCKETS)
        if facts.isStreaming
        else _salt_bucket_count(facts, key)
    )
    fact_buckets = when(col(key).isNull(), _NULL_KEY_SALT_BUCKETS).otherwise(
        num_buckets
    )
    joined = _add_salt(facts, "_fact_slice", fact_buckets).join(
        _replicate_for_salts(lookup, "_fact_slice", num_buckets).hint("merge"),
        [key, "_fact_slice"],
        "left",
    )
    return joined.drop("_fact_slice")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the measured size fits ``max_bytes``. For joins without hot keys."""
    return broadcast(df) if _fits_size_limit(df, max_bytes) else df


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Check the size estimate, then measure the rows, which can be far larger than on disk."""
    if estimated_bytes(df) > max_bytes:
        return False
    row_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, DatetimeType)):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _salted_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    fact_buckets = _salt_bucket_count(facts, key)
    lookup_buckets = _salt_bucket_count(lookup, key)
    salted_facts = _add_salt(facts, "_fact_slice", fact_buckets)
    salted_lookup = _add_salt(lookup, "_lookup_slice", lookup_buckets)
    joined = _replicate_for_salts(salted_facts, "_lookup_slice", lookup_buckets).join(
        _replicate_for_salts(salted_lookup, "_fact_slice", fact_buckets).hint("merge"),
        [key, "_fact_slice", "_lookup_slice"],
    )
    return joined.drop("_fact_slice", "_lookup_slice")


def _salt_bucket_count(df: DataFrame, key: str) -> Column:
    """Return the salt bucket count for each row's key: 1 unless it exceeds a quarter of a partition.

    Only keys above that threshold are mapped, so the partition count bounds the size of the map.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_hot_keys = _HOT_KEYS_PER_PARTITION * num_partitions
    sample = df.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0)
    top_key_counts = dict(
        sample.rollup(key).count().orderBy(desc("count")).head(max_hot_keys + 1)
    )
    sample_size = top_key_counts.pop(None, 0)
    buckets_by_key = {
        value: math.ceil(
            row_count / sample_size * num_partitions * _SALTS_PER_PARTITION
        )
        for value, row_count in top_key_counts.items()
        if row_count * max_hot_keys > sample_size
    }
    map_args = [lit(item) for entry in buckets_by_key.items() for item in entry]
    if not map_args:
        return lit(1)
    return coalesce(try_element_at(create_map(*map_args), col(key)), lit(1))


def _add_salt(df: DataFrame, name: str, num_buckets: Column) -> DataFrame:
    """Add a salt that is stable across task retries. The partition id spreads duplicate rows."""
    row_hash = xxhash64(*df.columns, spark_partition_id())
    return df.withColumn(
        name,
        when(num_buckets > 1, pmod(row_hash, num_buckets).cast("int")).otherwise(0),
    )


def _replicate_for_salts(df: DataFrame, name: str, num_buckets: Column) -> DataFrame:
    return df.withColumn(name, explode(sequence(lit(0), num_buckets - 1)))
