"""Clean, deduplicate, measure, shard, pack and store a text corpus."""

from typing import Annotated

from pyspark.sql import SparkSession

from millrace.cli.options import Output
from millrace.llm import packing, quality
from millrace.llm.decontamination import build_contamination_report
from millrace.llm.embedding_dedup import find_near_duplicate_vectors
from millrace.llm.histogram_trees import FlatTrees
from millrace.llm.language import LanguageModel
from millrace.llm.line_dedup import apply_line_dedup
from millrace.llm.minhash import find_near_duplicates
from millrace.llm.projections import CollisionSearch
from millrace.llm.sharding import write_shards
from millrace.llm.token_counts import count_tokens
from millrace.llm.token_store import TokenStore
from millrace.sinks.folders import write_parquet
from millrace.workspace import materialize

Documents = Annotated[str, "Parquet table with doc_id and text"]
NewFolder = Annotated[str, "folder to create"]
ModelFile = Annotated[str, "JSON file of the model"]
TokenizerFile = Annotated[str, "JSON file of the tokenizers library"]
EosTokenId = Annotated[int, "token id that ends every document"]
Threshold = Annotated[float, "least similarity that counts (default: %(default)s)"]


def train_languages(
    spark: SparkSession,
    *,
    source: Annotated[str, "Parquet table with doc_id, text and lang"],
    model: ModelFile,
) -> None:
    """Train a compression dictionary for each labelled language."""
    LanguageModel.fit(spark.read.parquet(source)).save(spark, model)


def languages(
    spark: SparkSession, *, source: Documents, model: ModelFile, output: Output
) -> None:
    """Write each document's predicted language and flag low-confidence predictions."""
    write_parquet(
        LanguageModel.load(spark, model).predict(spark.read.parquet(source)), output
    )


def train_quality(
    spark: SparkSession,
    *,
    source: Documents,
    labels: Annotated[str, "Parquet table with doc_id and a quality of 0 or 1"],
    model: ModelFile,
) -> None:
    """Train the quality classifier on labelled documents."""
    labels_df = spark.read.parquet(labels)
    labelled_docs = spark.read.parquet(source).join(labels_df, "doc_id", "left_semi")
    statistics = materialize(
        quality.compute_document_statistics(labelled_docs), "statistics"
    )
    quality.fit_quality_model(statistics, labels_df).save(spark, model)


def score_quality(
    spark: SparkSession, *, source: Documents, model: ModelFile, output: Output
) -> None:
    """Write each document's quality score."""
    statistics = quality.compute_document_statistics(spark.read.parquet(source))
    write_parquet(
        quality.score_quality(statistics, FlatTrees.load(spark, model)), output
    )


def dedup_lines(
    spark: SparkSession,
    *,
    source: Documents,
    output: Output,
    threshold: Threshold = 0.8,
) -> None:
    """Write the documents with near-duplicate lines removed, keeping the first occurrence."""
    write_parquet(apply_line_dedup(spark.read.parquet(source), threshold), output)


def dedup_documents(
    spark: SparkSession,
    *,
    source: Documents,
    output: Output,
    threshold: Threshold = 0.8,
) -> None:
    """Write each document's near-duplicate cluster and flag the document to keep."""
    write_parquet(
        find_near_duplicates(spark.read.parquet(source), threshold=threshold), output
    )


def dedup_embeddings(
    spark: SparkSession,
    *,
    source: Annotated[str, "Parquet table with vec_id, embedding and label"],
    output: Output,
    threshold: Threshold = 0.98,
) -> None:
    """Write each vector's near-duplicate cluster and flag the vector to keep."""
    search = CollisionSearch(threshold)
    write_parquet(
        find_near_duplicate_vectors(spark.read.parquet(source), search), output
    )


def contamination(
    spark: SparkSession,
    *,
    source: Documents,
    benchmark: Annotated[str, "Parquet table with item_id and text"],
    output: Output,
) -> None:
    """Write the number of words in each document that overlap benchmark passages."""
    report = build_contamination_report(
        spark.read.parquet(source), spark.read.parquet(benchmark)
    )
    write_parquet(report, output)


def token_counts(
    spark: SparkSession, *, source: Documents, tokenizer: TokenizerFile, output: Output
) -> None:
    """Write each document's byte and token counts."""
    write_parquet(count_tokens(spark.read.parquet(source), tokenizer), output)


def shard(
    spark: SparkSession,
    *,
    source: Documents,
    shards: Annotated[int, "number of shards"],
    output: NewFolder,
) -> None:
    """Shuffle the documents and write them as shards of roughly equal byte size."""
    write_shards(spark.read.parquet(source), output, shards)


def pack(
    spark: SparkSession,
    *,
    source: Documents,
    tokenizer: TokenizerFile,
    end_id: EosTokenId,
    pad_id: Annotated[int, "token id that fills a sequence up"],
    output: Output,
    length: Annotated[
        int, "tokens per sequence (default: %(default)s)"
    ] = packing.SEQUENCE_TOKENS,
) -> None:
    """Write the documents' token ids as padded training sequences."""
    chunks = packing.tokenize_and_chunk(
        spark.read.parquet(source), tokenizer, end_id, length
    )
    write_parquet(
        packing.build_sequences(packing.pack_chunks(chunks, length), pad_id, length),
        output,
    )


def store_tokens(
    spark: SparkSession,
    *,
    source: Documents,
    tokenizer: TokenizerFile,
    end_id: EosTokenId,
    output: NewFolder,
) -> None:
    """Write all token ids to a store that supports counts and position lookups by id."""
    TokenStore.write(spark.read.parquet(source), output, tokenizer, end_id)


def find_token(
    spark: SparkSession,
    *,
    store: Annotated[str, "folder that store-tokens wrote"],
    token_id: Annotated[int, "the id to look for"],
    output: Output,
) -> None:
    """Write every position at which a token id occurs."""
    write_parquet(TokenStore.open(spark, store).occurrences(token_id), output)


JOBS = (
    train_languages,
    languages,
    train_quality,
    score_quality,
    dedup_lines,
    dedup_documents,
    dedup_embeddings,
    contamination,
    token_counts,
    shard,
    pack,
    store_tokens,
    find_token,
)
