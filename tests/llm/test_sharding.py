"""Test that shards contain each document once, are byte-balanced and ignore input partitioning."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest

from millrace.llm import queries
from millrace.llm.sharding import assign_shards, write_shards
from millrace.operators.layout import create_local_dataframe
from tests.llm import corpus
from tests.support import assert_rows, collect_by_key, get_physical_plan


def assert_balanced(rows, num_shards, tolerance=0.002):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(num_shards))
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    end_offsets = list(
        accumulate(
            sum(row.size for row in rows_by_shard[shard]) for shard in range(num_shards)
        )
    )
    max_deviation = max(
        tolerance * end_offsets[-1] / num_shards, max(row.size for row in rows) / 2
    )
    for shard_number, end_offset in enumerate(end_offsets, 1):
        assert (
            abs(end_offset - end_offsets[-1] * shard_number / num_shards)
            <= max_deviation
        )


def test_sample_shards_are_balanced(spark, data_dir, sample_texts):
    assignments = collect_by_key(queries.byte_balanced_shards(spark, data_dir))
    assert_balanced(assignments.values(), 40)
    encoded = {key: text.encode() for key, text in sample_texts.items()}
    expected = {
        key: (len(text) + 16, zlib.crc32(text), "bytes")
        for key, text in encoded.items()
    }
    assert {
        key: (row.size, row.text_crc32, row.law) for key, row in assignments.items()
    } == expected


def test_large_duplicate_group_is_split_across_shards_by_id(spark):
    rng = random.Random(4)
    texts = [corpus.generate_text(rng, 8) for _ in range(6000)]
    texts[::3] = [texts[0]] * 2000
    ids = [-(2**63), 2**63 - 1, *range(-3000, 2998)]
    documents_df = create_local_dataframe(
        spark, zip(ids, texts), "doc_id bigint, text string"
    )
    assignments = assign_shards(documents_df.repartition(2), 12).collect()
    assert_balanced(assignments, 12)
    assert_rows(assign_shards(documents_df.repartition(7), 12), assignments)


def test_small_duplicate_groups_are_colocated(spark):
    texts = [f"text {number % 500}" for number in range(1500)] + ["long " * 30]
    assignments = assign_shards(corpus.documents(spark, texts), 25).collect()
    assert len({(row.text, row.shard) for row in assignments}) == 501


@pytest.mark.parametrize("shards", [1, 3, 50])
def test_all_edge_case_texts_are_assigned_to_shards(spark, shards):
    assignments = assign_shards(
        corpus.documents(spark, corpus.EDGE_CASE_TEXTS), shards
    ).collect()
    assert [row.text for row in sorted(assignments)] == corpus.EDGE_CASE_TEXTS
    assert_balanced(assignments, shards)


def test_documents_are_shuffled_once_and_written_by_shard(spark, data_dir, tmp_path):
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    sharded_df = assign_shards(documents_df, 4)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    write_shards(documents_df, str(tmp_path / "shards"), 4)
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )
