"""Helpers for reading corpus tables and enforcing one row per document or vector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from millrace.operators.joins import broadcast_if_small
from millrace.sources.tables import get_table_path
from millrace.workspace import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the maximum ``content_col`` for each key.

    Duplicates are detected from the key column first, so only their rows are compared in full.
    """
    valid_df = df.where(col(key_col).isNotNull())
    duplicate_keys = (
        valid_df.groupBy(key_col).count().where(col("count") > 1).select(key_col)
    )
    if duplicate_keys.count() == 0:
        return valid_df
    duplicate_keys = materialize(duplicate_keys, "repeated-ids")
    max_row = max_by(struct("*"), struct(col(content_col), to_json(struct("*"))))
    deduped_df = (
        _filter_by_ids(valid_df, duplicate_keys, "left_semi")
        .groupBy(key_col)
        .agg(max_row.alias("row"))
    )
    return _filter_by_ids(valid_df, duplicate_keys, "left_anti").union(
        deduped_df.select("row.*")
    )


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id, with null text as an empty string."""
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return deduplicate_by_key(texts)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in the materialized ``excluded``, preserving columns."""
    return _filter_by_ids(
        deduplicate_by_key(documents), excluded.select("doc_id"), "left_anti"
    )


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Apply a semi or anti join that, unlike a join by column name, preserves column order."""
    [join_key] = ids.columns
    condition = col(f"all_rows.{join_key}") == col(f"listed_ids.{join_key}")
    return df.alias("all_rows").join(
        broadcast_if_small(ids).alias("listed_ids"), condition, how
    )
