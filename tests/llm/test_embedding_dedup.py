"""Test embedding deduplication against brute force, and the calibration of the search."""

from collections import Counter

import numpy as np
import pytest

from millrace.llm import queries, tiles
from millrace.llm.embedding_dedup import find_near_duplicate_vectors
from millrace.llm.projections import CollisionSearch
from millrace.llm.tables import read_table
from millrace.operators.layout import create_local_dataframe
from tests.llm.brute_force import components
from tests.support import assert_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_deduplicate(rows) -> list[tuple]:
    valid_rows = [
        (vec_id, np.array(vector, float), label)
        for vec_id, vector, label in rows
        if label is not None and vector and None not in vector
        if np.isfinite(vector).all() and any(vector)
    ]
    edges = [
        (left_id, right_id)
        for left_id, left, left_label in valid_rows
        for right_id, right, right_label in valid_rows
        if left_id != right_id and left_label == right_label and len(left) == len(right)
        if left @ right / (np.linalg.norm(left) * np.linalg.norm(right)) >= 0.98
    ]
    degrees = Counter(left_id for left_id, _ in edges)
    roots = components([row[0] for row in rows], edges)
    return [(node, degrees[node], root, node == root) for node, root in roots.items()]


def make_clustered_rows() -> list[tuple]:
    """Build label-skewed rows with a cluster near the threshold, duplicates and invalid vectors."""
    rng = np.random.default_rng(12)
    centroids = rng.normal(size=(30, 16))
    cluster_ids = [0] * 90 + rng.integers(0, 30, 130).tolist()
    vectors = (centroids[cluster_ids] + rng.normal(size=(220, 16)) * 0.14).tolist()
    labelled = [
        (vector, 2 if index % 7 == 0 else 1) for index, vector in enumerate(vectors)
    ]
    labelled += [(vectors[1], 1)] * 20 + [
        (vectors[1], None),
        ([3 * x for x in vectors[1]], 1),
    ] * 2
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [None] + [1.0] * 15,
        [np.nan] * 16,
        [-np.inf] * 16,
        [1.0, 2.0],
    ]
    labelled += [(vector, 1) for vector in edge_cases * 2]
    ids = rng.permutation(len(labelled)).tolist()
    return [(vec_id, *fields) for vec_id, fields in zip(ids, labelled)]


def test_sample_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "embeddings")[
        "vec_id", "embedding", "label"
    ].collect()
    assert_rows(
        queries.near_duplicate_embeddings(spark, data_dir),
        brute_force_deduplicate(rows),
    )


@pytest.mark.parametrize("tile_rows", [1024, 40, 10])
def test_clusters_match_brute_force_with_single_tile_multiple_tiles_and_cells(
    spark, tile_rows
):
    rows = make_clustered_rows()
    result_df = find_near_duplicate_vectors(
        create_local_dataframe(spark, rows, EMBEDDING_SCHEMA), tile_rows=tile_rows
    )
    assert_rows(result_df, brute_force_deduplicate(rows))


def test_dense_cluster_is_counted_without_intra_cluster_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(20)
    non_probe_counts = []
    noise_scales = np.append(np.full(400, 0.001), rng.uniform(0, 0.4, 60))[:, None]
    vectors = (rng.normal(size=16) + rng.normal(size=(460, 16)) * noise_scales).tolist()
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(vectors + vectors[390:410])
    ]
    original_compare = tiles.compare_in_tiles

    def count_non_probes(members_df, *args):
        non_probe_counts.append(
            members_df.where("NOT is_probe").select("first").distinct().count()
        )
        return original_compare(members_df, *args)

    monkeypatch.setattr(tiles, "compare_in_tiles", count_non_probes)
    result_df = find_near_duplicate_vectors(
        create_local_dataframe(spark, rows, EMBEDDING_SCHEMA), tile_rows=20
    )
    assert_rows(result_df, brute_force_deduplicate(rows))
    assert non_probe_counts[0] >= 400


def test_handles_exact_threshold_extreme_magnitudes_duplicate_rows_and_extra_columns(
    spark,
):
    at_threshold = [(1, [1.0, 0.0, 0.0, 0.0], 1), (2, [49.0, 7.0, 7.0, 1.0], 1)]
    extreme = [(3, [1e300, 1e300], 1), (4, [1e-300, 1e-300], 1), (None, [1.0, 1.0], 1)]
    embeddings_df = create_local_dataframe(
        spark, (at_threshold + extreme) * 2, EMBEDDING_SCHEMA
    )
    embeddings_df = embeddings_df.selectExpr("*", "1 AS first", "2 AS kept")
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False)]
    assert_rows(find_near_duplicate_vectors(embeddings_df), expected)


def test_empty_table_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            create_local_dataframe(spark, [], EMBEDDING_SCHEMA)
        ).collect()
        == []
    )


def test_search_meets_calibrated_recall_at_threshold_with_few_false_positives():
    search = CollisionSearch(miss_rate=0.01)
    rng = np.random.default_rng(13)
    bases, _ = np.linalg.qr(rng.normal(size=(2000, 64, 2)))
    left = bases[..., 0]
    right = bases @ [0.98, np.sqrt(1 - 0.98**2)]
    is_candidate = search.collisions(left, right) >= search.collisions_needed
    shares_cell = (search.cells(left, 12) == search.cells(right, 12)).any(axis=1)
    assert (is_candidate.diagonal() & shares_cell).mean() > 0.985
    assert is_candidate.sum() - is_candidate.diagonal().sum() < 10
