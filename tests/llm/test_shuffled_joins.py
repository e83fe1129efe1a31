"""Test that shuffle joins (large corpora) and broadcast joins (small ones) return the same rows."""

import pytest

from millrace.llm import queries
from millrace.operators import joins
from millrace.session import session_options
from tests.support import assert_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.languages,
        queries.near_duplicate_documents,
        queries.packed_sequences,
        queries.deduplicated_lines,
    ],
)
def test_results_match_when_broadcast_joins_are_disabled(
    spark, smallest_dir, monkeypatch, query
):
    expected = query(spark, smallest_dir).collect()
    monkeypatch.setattr(joins, "estimated_bytes", lambda df: 2**60)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(query(spark, smallest_dir), expected)
