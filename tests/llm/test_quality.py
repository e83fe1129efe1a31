"""Test the quality classifier on held-out rows, and its trees against a reference traversal."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import quality, queries
from millrace.llm.histogram_trees import BoostingParams, FlatTrees
from millrace.llm.tables import read_table
from millrace.llm.text_statistics import compute_text_statistics
from millrace.operators.layout import create_local_dataframe
from tests.llm import corpus
from tests.support import collect_by_key


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


def test_classifies_held_out_sample_documents_accurately(spark, data_dir):
    scores_df = queries.quality_scores(spark, data_dir)
    rows = (
        scores_df.where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    accuracy = np.mean([row.predicted == row.quality for row in rows])
    assert accuracy > max(0.93, np.mean([row.quality for row in rows]) + 0.05)


def test_detects_low_quality_despite_invalid_labels_and_edge_case_texts(spark):
    rng = random.Random(3)
    texts = [corpus.generate_text(rng, rng.randint(20, 200)) + "." for _ in range(300)]
    texts[::2] = [text.replace(" ", "$$ ") for text in texts[::2]]
    label_rows = [(doc_id, doc_id % 2) for doc_id in [*range(200), 5, 5]]
    label_rows += [(None, 1), (201, None), (203, 7), (205, 0), (205, 1), (9999, 0)]
    stats_df = quality.compute_document_statistics(
        corpus.documents(spark, texts + corpus.EDGE_CASE_TEXTS)
    )
    model = quality.fit_quality_model(stats_df, labels(spark, label_rows))
    scores = collect_by_key(quality.score_quality(stats_df, model))
    assert [scores[doc_id].predicted for doc_id in range(200, 300)] == [0, 1] * 50
    assert len(scores) == 300 + len(corpus.EDGE_CASE_TEXTS)
    assert all(0 <= row.score <= 1 for row in scores.values())


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(FlatTrees, "fit", lambda rows, *_: rows.tolist())
    stats_df = quality.compute_document_statistics(
        corpus.documents(spark, ["x" * n for n in range(400)])
    )
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(400)])
    repartitioned_dfs = stats_df.repartition(1), stats_df.repartition(5)
    first, second = (
        quality.fit_quality_model(df, labels_df, 50) for df in repartitioned_dfs
    )
    assert first == second and 30 < len(first) <= 50


def test_scores_default_to_one_half_without_labels(spark):
    stats_df = quality.compute_document_statistics(
        corpus.documents(spark, ["a text", None])
    )
    model = quality.fit_quality_model(stats_df, labels(spark, []))
    assert {row.score for row in quality.score_quality(stats_df, model).collect()} == {
        0.5
    }


def test_statistics_cover_full_text():
    stats = compute_text_statistics(
        pa.array(["", "ab ab CD.\n\nab ab CD.\n12", "a" * 99_999 + "#"])
    )
    assert not any(values[0] for values in stats.values())
    assert (stats["words"][1], stats["lines"][1]) == (7, 3)
    assert stats["repeated_words"][1] == pytest.approx(4 / 7)
    assert stats["finished_lines"][1] == pytest.approx(2 / 3)
    assert stats["repeated_lines"][1] == pytest.approx(1 / 3)
    assert stats["symbols"][2] == pytest.approx(1e-5)


def test_flat_trees_learn_feature_interaction_and_match_reference_traversal(
    spark, tmp_path
):
    rows = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    targets = ((rows[:, 0] > 0.3) != (rows[:, 2] > -0.2)).astype(float)
    FlatTrees.fit(rows[:3000], targets[:3000], BoostingParams(trees=40)).save(
        spark, str(tmp_path / "m")
    )
    model = FlatTrees.load(spark, str(tmp_path / "m"))
    probabilities = model.probabilities(rows[3000:])
    assert np.mean((probabilities >= 0.5) == targets[3000:]) > 0.97

    for row, probability in zip(rows[3000:3050].tolist(), probabilities):
        margin = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))
