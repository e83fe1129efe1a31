"""Test benchmark contamination detection against DuckDB and hand-written cases."""

import hashlib
import random

import duckdb
import pytest

from millrace.llm import decontamination, duckdb_sql, queries
from millrace.llm.decontamination import (
    find_benchmark_occurrences,
    build_contamination_report,
)
from millrace.llm.tables import read_table
from millrace.operators.joins import sparse_join
from millrace.operators.layout import create_local_dataframe
from tests.llm import corpus
from tests.support import assert_rows, collect_by_key, get_physical_plan

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def run_reference_sql(documents_df, benchmark_df):
    with duckdb.connect() as conn:
        conn.register("documents", documents_df.toArrow())
        conn.register("benchmark", benchmark_df.toArrow())
        return conn.sql(duckdb_sql.BENCHMARK_CONTAMINATION).fetchall()


def test_sample_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    report_df = queries.benchmark_contamination(spark, data_dir)
    assert any(row[-1] for row in expected)
    assert_rows(report_df, expected)
    assert not any(
        word in get_physical_plan(report_df) for word in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_edge_case_texts_and_items_match_reference_sql(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(
            decontamination, "sparse_join", lambda *args: sparse_join(*args, -1)
        )
    rng = random.Random(1)
    small_vocab_texts = [
        " ".join(rng.choices("aAb", k=rng.randint(1, 60))) for _ in range(60)
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *small_vocab_texts,
        f"{corpus.generate_text(rng, 30_000)} {BENCHMARK_TEXT}",
        BENCHMARK_TEXT,
    ]
    items = [
        (1, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (10, BENCHMARK_TEXT.upper()),
        (9, "x"),
        (3, None),
        (4, "?!"),
        (5, "École"),
    ]
    items += [
        (None, "line ends"),
        (6, "la " * 10),
        (7, "b b b b"),
        (8, small_vocab_texts[0]),
        (8, "345"),
    ]
    documents_df = corpus.documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, items)
    assert_rows(
        build_contamination_report(documents_df, benchmark_df),
        run_reference_sql(documents_df, benchmark_df),
    )


def test_window_match_requires_ten_words_in_order(spark):
    words = BENCHMARK_TEXT.split()
    texts = [
        " ".join(words[:9]),
        " ".join(words[::-1]),
        "so: " + ",\n".join(words[1:]).title(),
    ]
    benchmark_df = make_benchmark_df(spark, [(9, BENCHMARK_TEXT), (10, BENCHMARK_TEXT)])
    report = collect_by_key(
        build_contamination_report(corpus.documents(spark, texts), benchmark_df)
    )
    assert [report[doc_id].n_hit for doc_id in range(3)] == [0, 0, 11]
    assert report[0].items_sha256 == hashlib.sha256(b"").hexdigest()
    assert report[2].items_sha256 == hashlib.sha256(b"10,9").hexdigest()


def test_lower_containment_tolerates_one_substitution_at_any_position(spark):
    words = BENCHMARK_TEXT.split()[:10]
    texts = [
        " ".join([*words[:index], "other", *words[index + 1 :]]) for index in range(10)
    ]
    texts.append(texts[2].replace("seven", "other"))
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(words))])
    result_df = find_benchmark_occurrences(
        corpus.documents(spark, texts), benchmark_df, containment=0.75
    )
    assert_rows(result_df, [(doc_id, 1, 0, 10) for doc_id in range(10)])


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = build_contamination_report(
        corpus.documents(spark, [BENCHMARK_TEXT]), make_benchmark_df(spark, [])
    )
    assert_rows(report_df.drop("items_sha256"), [(0, 12, 0, 0, False)])
