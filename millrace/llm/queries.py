"""Queries that run each corpus operator with production settings on a full data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from millrace.llm import quality, stages
from millrace.llm.decontamination import build_contamination_report
from millrace.llm.embedding_dedup import find_near_duplicate_vectors
from millrace.llm.encoding import tokenizer_path
from millrace.llm.language import LanguageModel
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.minhash import find_near_duplicates
from millrace.llm.sharding import assign_shards
from millrace.llm.tables import read_table, text_or_empty
from millrace.llm.token_counts import count_tokens
from millrace.llm.token_store import TokenStore
from millrace.workspace import materialize, create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SHARDS = 40


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return build_contamination_report(_read_documents(spark, data_dir), benchmark)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level tokens per document, flagging those over a 1,024-token context."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels from training."""
    held_out = _in_fold(1, of=3)
    statistics = materialize(
        quality.compute_document_statistics(_read_documents(spark, data_dir)),
        "statistics",
    )
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = quality.score_quality(
        statistics, quality.fit_quality_model(statistics, labels)
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size.

    Byte-balanced assignments are not stable when the shard count changes, so ``grown_shard``, the
    document's assignment with 41 shards, is null.
    """
    checksum = crc32(text_or_empty()).alias("text_crc32")
    sharded = assign_shards(
        _read_documents(spark, data_dir).select("doc_id", "text", checksum), SHARDS
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = LanguageModel.fit(documents.where(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicates(_read_documents(spark, data_dir), shingle_words=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 4,096-token training sequences."""
    return stages.pack_sequences(spark, _read_documents(spark, data_dir), data_dir)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a word-level Jaccard similarity of at least 0.8 to an earlier line."""
    return remove_repeated_lines(_read_documents(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and cluster within its label, at a 0.98 cosine threshold."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a store, then read back each document's location and checksum."""
    store = TokenStore.write(
        _read_documents(spark, data_dir),
        create_scratch_folder(spark, "token-store"),
        tokenizer_path(stages.TRAINING_TOKENIZER),
        stages.EOS_TOKEN_ID,
    )
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
