"""Document quality scoring with gradient-boosted trees trained on text statistics."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from millrace.llm.batches import Columns, map_partitions, map_text_batches
from millrace.llm.histogram_trees import BoostingParams, FlatTrees
from millrace.llm.ragged import RaggedArray
from millrace.llm.tables import get_document_texts
from millrace.llm.text_statistics import compute_text_statistics
from millrace.operators.layout import repartition_small_scan

TRAINING_ROWS = 100_000
_SAMPLING_HASH_RANGE = 2**40


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text ``statistics`` per document, all zeros for null text.

    Materialize this small table if it is used for both training and scoring. Ids, duplicate rows
    and extra columns follow the package conventions.
    """
    schema = "doc_id bigint, statistics array<float>"
    return map_text_batches(
        repartition_small_scan(get_document_texts(documents)),
        _compute_batch_statistics,
        schema,
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> FlatTrees:
    """Fit a model to ``labels.quality`` on a hash sample of at most ``training_rows`` documents.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels. With no
    labels, the model scores every document 0.5.
    """
    labels_by_doc = labels.where(col("quality").isin(0, 1)).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(avg("quality").alias("label")).where(
        col("label").isin(0, 1)
    )
    examples = statistics.join(consistent_labels, "doc_id")

    # Downsample first so that the input to the final sort also stays close to the row limit.
    fraction = min(1.0, 1.1 * training_rows / max(examples.count(), 1))
    id_hash = pmod(xxhash64("doc_id"), lit(_SAMPLING_HASH_RANGE))
    sample = (
        examples.where(id_hash < fraction * _SAMPLING_HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(training_rows)
    )
    table = sample.toArrow()
    features = _to_matrix(table["statistics"].combine_chunks())
    return FlatTrees.fit(features, table["label"].to_numpy(), params)


def score_quality(statistics: DataFrame, model: FlatTrees) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if the score is >= 0.5)."""
    scores = map_partitions(
        statistics, partial(_score_batches, model), "doc_id bigint, score double"
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
    features = np.stack(
        list(compute_text_statistics(batch["text"]).values()), axis=1
    ).astype(np.float32)
    return {
        "doc_id": batch["doc_id"],
        "statistics": RaggedArray.of_matrix(features).to_lists(),
    }


def _score_batches(
    model: FlatTrees, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        scores = model.probabilities(_to_matrix(batch["statistics"]))
        yield {"doc_id": batch["doc_id"], "score": scores}


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))
