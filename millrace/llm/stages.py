"""Corpus pipeline stages. Each takes a SparkSession, the input documents and the data directory.

Every stage except ``pack_sequences`` preserves the input columns. As elsewhere in this package,
rows with a null id are dropped and the rest are deduplicated by id.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from millrace.llm import packing
from millrace.llm.decontamination import find_benchmark_occurrences
from millrace.llm.encoding import tokenizer_path
from millrace.llm.language import LanguageModel
from millrace.llm.line_dedup import apply_line_dedup
from millrace.llm.minhash import find_near_duplicates
from millrace.llm.tables import read_table, exclude_documents
from millrace.workspace import ScratchSpace, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop those it cannot identify.

    Null texts and texts with no letters are always dropped. If no document is labelled, there are
    no languages to distinguish, so nothing else is dropped.
    """
    model = LanguageModel.fit(docs)
    if not model.dictionaries:
        model = LanguageModel({"unlabelled": ""})
    rejected = model.predict(docs).where("rejected")
    return exclude_documents(docs, materialize(rejected.select("doc_id"), "rejected"))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines, and drop documents that lose all their words.

    ``n_chars`` is updated when the text changes. Null and blank texts pass through unchanged.
    """
    return apply_line_dedup(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, plus all null and blank texts."""
    return exclude_documents(docs, find_near_duplicates(docs).where(~col("kept")))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item. Null texts are kept."""
    matches = find_benchmark_occurrences(docs, read_table(spark, data_dir, "benchmark"))
    return exclude_documents(
        docs, materialize(matches.select("doc_id").distinct(), "leaks")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack them into training sequences. Null text yields only EOS.

    Returns one row per chunk, with a checksum in place of its token ids.
    """
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path(TRAINING_TOKENIZER), EOS_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages in order on ``documents``, materializing the output of each."""
    *upstream_stages, (final_name, final_stage) = stages
    docs = read_table(spark, data_dir, "documents")
    with ScratchSpace(spark, "pipeline") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir), final_name)
