"""Test skew-aware joins against a standard Spark join."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from millrace.operators.joins import (
    left_join_lookup,
    balanced_join,
    apply_bloom_filter,
    sparse_join,
)
from millrace.operators.layout import estimated_bytes
from millrace.session import session_options
from millrace.workspace import materialize
from tests.support import assert_rows, get_physical_plan

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return facts where a third of the rows are duplicates with key 0 and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id % 500 END AS key"
    return spark.range(0, 60_000, 1, 32).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS fact"
    )


@pytest.fixture
def even(spark):
    """Return a lookup table with keys 0 to 9 duplicated, one null key and no keys above 399."""
    return spark.range(410).selectExpr("nullif(id % 400, 77) AS key", "id AS name")


def test_small_lookup_is_broadcast(skewed, even):
    joined_df = balanced_join(skewed, even, "key")
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert_rows(joined_df, skewed.join(even, "key"))


def test_large_rows_in_small_files_are_not_broadcast(skewed, even):
    large_lookup_df = materialize(
        even.withColumn("name", lit("x" * 10_000)).coalesce(1), "bulky"
    )
    assert estimated_bytes(large_lookup_df) < 100_000
    assert "Broadcast" not in get_physical_plan(
        balanced_join(skewed, large_lookup_df, "key", 100_000)
    )


@pytest.mark.parametrize("hot_side", ["facts", "lookup"])
def test_hot_key_is_spread_across_partitions(spark, skewed, even, hot_side):
    facts_df, lookup_df = (skewed, even) if hot_side == "facts" else (even, skewed)
    with session_options(spark, NO_BROADCAST_OR_COALESCE_CONF):
        joined_df = balanced_join(facts_df, lookup_df, "key", broadcast_limit=0)
        assert "Broadcast" not in get_physical_plan(joined_df)
        rows = joined_df.withColumn("partition", spark_partition_id()).collect()
    assert_rows([row[:-1] for row in rows], facts_df.join(lookup_df, "key"))
    partition_ids = [row.partition for row in rows if row.key == 0]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


@pytest.mark.parametrize("limit", [0, 10**6], ids=["shuffled", "broadcast"])
def test_left_join_lookup_keeps_unmatched_and_null_key_rows(skewed, even, limit):
    lookup_df = even.where("name < 400")
    assert_rows(
        left_join_lookup(skewed, lookup_df, "key", limit),
        skewed.join(lookup_df, "key", "left"),
    )


@pytest.mark.parametrize("join", [balanced_join, sparse_join])
def test_returns_no_rows_when_either_side_is_empty(skewed, even, join):
    assert join(skewed.where("fact < 0"), even, "key", broadcast_limit=0).isEmpty()
    assert join(skewed, even.where("name < 0"), "key", broadcast_limit=0).isEmpty()


@pytest.mark.parametrize("limit", [0, 10**6], ids=["filtered", "broadcast"])
def test_sparse_join_keeps_all_matches_when_key_types_differ(skewed, even, limit):
    lookup_df = even.where("name % 10 = 0").withColumn("key", col("key").cast("int"))
    assert_rows(
        sparse_join(skewed, lookup_df, "key", limit), skewed.join(lookup_df, "key")
    )


@pytest.mark.parametrize(("filter_words", "most_others"), [(200, 2500), (1, 99_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, filter_words, most_others
):
    facts_df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 100)
    candidate_ids = {
        row.id
        for row in apply_bloom_filter(facts_df, lookup_df, "id", filter_words).collect()
    }
    assert candidate_ids >= set(range(0, 100_000, 100))
    assert len(candidate_ids) <= 1000 + most_others
