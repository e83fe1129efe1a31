"""Test MinHash near-duplicate detection and connected components against brute force."""

import random

import numpy as np
import pytest

from millrace.llm import queries, tiles
from millrace.llm.components import connected_components, find_local_roots
from millrace.llm.minhash import MinMaxHash, find_near_duplicates
from millrace.llm.ragged import RaggedArray
from millrace.operators.layout import create_local_dataframe
from millrace.workspace import ScratchSpace
from tests.llm import brute_force, corpus
from tests.support import assert_rows


def make_near_duplicate_texts() -> list[str | None]:
    """Build duplicates, variants around the threshold, a transitive chain and shared boilerplate."""
    rng = random.Random(8)
    base_text, boilerplate, long_text = (
        corpus.generate_text(rng, size) for size in (120, 100, 30_000)
    )
    texts = [base_text] * 40 + [
        corpus.replace_random_words(rng, base_text, 1 + n % 9) for n in range(150)
    ]
    texts += [
        f"{boilerplate} {corpus.generate_text(rng, rng.randint(5, 60))}"
        for _ in range(80)
    ]
    texts += [
        long_text,
        corpus.replace_random_words(rng, long_text, 100),
        long_text[: len(long_text) // 2],
    ]
    texts.append(corpus.generate_text(rng, 150))
    for _ in range(25):
        texts.append(corpus.replace_random_words(rng, texts[-1], 3))
    texts += corpus.EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def test_sample_matches_brute_force(spark, data_dir, sample_texts):
    expected = brute_force.near_duplicate_rows(sample_texts, 2)
    assert_rows(queries.near_duplicate_documents(spark, data_dir), expected)


@pytest.mark.parametrize(("width", "tile_rows"), [(2, 512), (2, 16), (5, 16)])
def test_clusters_match_brute_force_across_tile_sizes(spark, width, tile_rows):
    texts = make_near_duplicate_texts()
    result_df = find_near_duplicates(
        corpus.documents(spark, texts), width, tile_rows=tile_rows
    )
    assert_rows(
        result_df, brute_force.near_duplicate_rows(dict(enumerate(texts)), width)
    )


def test_dense_cluster_and_shared_boilerplate_need_few_exhaustive_comparisons(
    spark, monkeypatch
):
    rng, probe_counts = random.Random(18), []
    base_text = corpus.generate_text(rng, 200)
    boilerplate = corpus.generate_text(rng, 200)
    texts = [corpus.replace_random_words(rng, base_text, 2) for _ in range(1500)]
    texts += [
        f"{boilerplate} {corpus.generate_text(rng, 40 + n % 30)}" for n in range(1500)
    ]
    original_compare = tiles.compare_in_tiles

    def count_probes(members_df, *args):
        probe_counts.append(members_df.where("is_probe").count())
        return original_compare(members_df, *args)

    monkeypatch.setattr(tiles, "compare_in_tiles", count_probes)
    result_df = find_near_duplicates(corpus.documents(spark, texts), tile_rows=32)
    assert_rows(
        result_df["doc_id", "component_id"], [(n, n * (n >= 1500)) for n in range(3000)]
    )
    assert probe_counts[0] < 30


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e", "A b\tc d e f", "p q r s", "p q r s t"]
    result_df = find_near_duplicates(corpus.documents(spark, texts), 2).select(
        "doc_id", "component_id"
    )
    assert_rows(result_df, [(0, 0), (1, 0), (2, 2), (3, 3)])


def test_signatures_estimate_jaccard_similarity_and_lsh_bands_meet_recall():
    elements = np.random.default_rng(0).integers(0, 2**64, (3000, 100), np.uint64)
    left = RaggedArray.of_matrix(elements[:, :90])
    right = RaggedArray.of_matrix(elements[:, 10:])
    hasher = MinMaxHash()
    similarity = (hasher.signatures(left) == hasher.signatures(right)).mean(axis=(0, 2))
    assert similarity.mean() == pytest.approx(0.8, abs=0.005)
    assert similarity.var() < 1.1 * 0.8 * 0.2 / 192
    same_bucket = hasher.buckets(left) == hasher.buckets(right)
    assert same_bucket.mean() == pytest.approx(0.8**6, abs=0.01)
    assert min(same_bucket.any(axis=1).mean(), hasher.recall(0.8)) > 0.999


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(9)
    chain = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randint(600, 700), rng.randint(600, 700)) for _ in range(70)]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    with ScratchSpace(spark, "links") as scratch:
        result_df = connected_components(
            create_local_dataframe(spark, edges * 2, "a bigint, b bigint"), scratch
        )
        assert_rows(
            result_df, [(node, root) for node, root in roots.items() if node != root]
        )


@pytest.mark.parametrize("seed", range(10))
def test_local_roots_match_union_find(seed):
    rng = np.random.default_rng(seed)
    left = rng.integers(0, 90, 60)
    right = rng.integers(0, 90, 50)
    adjacency = rng.random((60, 50)) < 0.015
    edges = [(left[row], right[column]) for row, column in np.argwhere(adjacency)]
    expected = brute_force.components({*left, *right}, edges)
    assert dict(zip(*find_local_roots(left, right, adjacency))) == expected
