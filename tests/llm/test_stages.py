"""Test pipeline stages on injected bad records, and stages and queries on dirty and empty tables."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from millrace.llm import queries, stages
from millrace.llm.tables import read_table
from millrace.operators.layout import create_local_dataframe
from tests.llm import corpus
from tests.llm.brute_force import reference_token_ids
from tests.support import collect_by_key

FILTER_STAGES = [
    stages.keep_identified_languages,
    stages.drop_repeated_lines,
    stages.drop_near_duplicates,
    stages.drop_benchmark_leaks,
]
QUERIES = [
    queries.benchmark_contamination,
    queries.token_counts,
    queries.quality_scores,
    queries.byte_balanced_shards,
    queries.languages,
    queries.near_duplicate_documents,
    queries.packed_sequences,
    queries.deduplicated_lines,
    queries.stored_token_ids,
]
INTERNAL_COLUMN_NAMES = (
    "row count kept size shard group line_nos lines score component_id a.b".split()
)
PASSAGE = corpus.generate_text(random.Random(15), 12)


def write_documents(output_dir, documents_df) -> str:
    spark = documents_df.sparkSession
    documents_df.write.parquet(f"{output_dir}/documents.parquet")
    benchmark_df = create_local_dataframe(
        spark, [(1, PASSAGE)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    labels_df = documents_df.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write valid documents 0 to 5, plus duplicates, nulls and columns named like internal ones."""
    rng = random.Random(16)
    rows = [
        (doc_id, corpus.generate_text(rng, 80), "north", "web", None)
        for doc_id in range(5)
    ]
    rows += [
        (5, corpus.generate_text(rng, 80), None, None, None),
        (6, None, None, None, None),
    ]
    rows += [(7, "", "north", "web", 0), rows[0], rows[0], (1, "", "north", "web", 0)]
    rows += [(None, "no id", "north", "web", 5), (None,) * 5]
    extra_columns = [lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES]
    documents_df = create_local_dataframe(spark, rows, corpus.DOCUMENT_SCHEMA).select(
        "*", *extra_columns
    )
    return write_documents(tmp_path_factory.mktemp("odd-corpus"), documents_df)


@pytest.fixture(scope="module")
def no_documents_dir(spark, tmp_path_factory) -> str:
    return write_documents(
        tmp_path_factory.mktemp("no-corpus"), corpus.documents(spark, [])
    )


def test_each_stage_removes_only_its_injected_record(spark, tmp_path, monkeypatch):
    rng = random.Random(17)
    langs = ["north", "south"] * 20
    clean_texts = [
        "\n".join(corpus.generate_text(rng, 60, lang) for _ in range(3))
        for lang in langs
    ]
    unique_line = corpus.generate_text(rng, 100)
    injected = {
        "language_id": "12 34 !!",
        "line_dedup": clean_texts[0].upper(),
        "near_dedup": clean_texts[2].replace("\n", " "),
        "decontamination": f"{corpus.generate_text(rng, 100)} {PASSAGE}",
    }
    texts = [
        *clean_texts,
        f"{clean_texts[4].splitlines()[1]}\n{unique_line}",
        *injected.values(),
    ]
    corpus_dir = write_documents(tmp_path, corpus.documents(spark, texts, langs))

    stage_inputs = []

    def spy_on_stage(name, stage):
        def run(session, documents_df, data_dir):
            stage_inputs.append(collect_by_key(documents_df))
            return stage(session, documents_df, data_dir)

        return name, run

    assert list(dict(corpus_pipeline.STAGES)) == [*injected, "packing"]
    wrapped_stages = [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", wrapped_stages)
    chunks_df = corpus_pipeline.run(spark, corpus_dir)
    for name, before, after in zip(injected, stage_inputs, stage_inputs[1:]):
        assert [before[doc_id].text for doc_id in before.keys() - after.keys()] == [
            injected[name]
        ]
    expected_texts = [*clean_texts, unique_line]
    assert [(row.text, row.n_chars) for _, row in sorted(stage_inputs[-1].items())] == [
        (text, len(text)) for text in expected_texts
    ]
    lengths = [
        len(reference_token_ids(stages.TRAINING_TOKENIZER, text)) + 1
        for text in expected_texts
    ]
    assert [chunk.length for chunk in sorted(chunks_df.collect())] == lengths


@pytest.mark.parametrize("stage", FILTER_STAGES)
def test_filter_keeps_each_valid_document_once_and_preserves_columns(
    spark, odd_dir, stage
):
    documents_df = read_table(spark, odd_dir, "documents")
    result_df = stage(spark, documents_df, odd_dir)
    assert result_df.dtypes == documents_df.dtypes
    rows_by_id = collect_by_key(result_df)
    assert sorted(rows_by_id) == list(
        range(6 if stage is stages.keep_identified_languages else 8)
    )
    assert rows_by_id[1].text and all(
        list(row[5:]) == INTERNAL_COLUMN_NAMES for row in rows_by_id.values()
    )


@pytest.mark.parametrize("stage", FILTER_STAGES)
def test_filter_handles_empty_table(spark, no_documents_dir, stage):
    documents_df = read_table(spark, no_documents_dir, "documents")
    result_df = stage(spark, documents_df, no_documents_dir)
    assert (result_df.dtypes, result_df.collect()) == (documents_df.dtypes, [])


def test_language_filter_without_labels_rejects_only_texts_without_letters(spark):
    documents_df = corpus.documents(spark, ["some words", "42"])
    assert collect_by_key(
        stages.keep_identified_languages(spark, documents_df, "unused")
    ).keys() == {0}


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_id_and_handles_empty_table(
    spark, odd_dir, no_documents_dir, query
):
    result_df = query(spark, odd_dir)
    empty_df = query(spark, no_documents_dir)
    assert sorted(collect_by_key(result_df)) == list(range(8))
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])
