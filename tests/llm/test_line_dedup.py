"""Test the line deduplication similarity join against a brute-force comparison of all pairs."""

import random

import pytest

from millrace.llm import queries
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.prefix_join import SearchLimits
from millrace.llm.tables import read_table
from tests.llm import brute_force, corpus
from tests.support import assert_rows


def make_repetitive_texts() -> list[str | None]:
    """Build texts with short and long lines, variants around the threshold and frequent words."""
    rng = random.Random(10)
    lines = ["the same footer"] * 150 + [""] * 30
    for size in (4, 5, 9, 10, 20, 47, 48, 53, 95, 100, 400):
        base_line = corpus.generate_text(rng, size)
        for _ in range(rng.choice([3, 6, 40])):
            words = corpus.replace_random_words(
                rng, base_line, rng.randint(0, size // 7 + 1)
            ).split()
            lines.append(" ".join(rng.sample(words, size - rng.randint(0, size // 5))))
    lines += [" ".join(rng.choices("abcdefGgHh", k=1 + n % 9)) for n in range(200)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    long_text = corpus.generate_text(rng, 30_000)
    return [
        *texts,
        *corpus.EDGE_CASE_TEXTS * 2,
        long_text,
        corpus.replace_random_words(rng, long_text, 200),
    ]


@pytest.mark.parametrize(
    ("threshold", "limits"),
    [
        (0.8, SearchLimits()),
        (0.8, SearchLimits(pairs_listed=1, tile_rows=16)),
        (0.8, SearchLimits(bucket_rows=4, partners_tried=3, tile_rows=16)),
        (0.5, SearchLimits()),
        (1.0, SearchLimits()),
    ],
)
def test_matches_brute_force_across_thresholds_and_search_limits(
    spark, threshold, limits
):
    texts = make_repetitive_texts()
    result_df = remove_repeated_lines(corpus.documents(spark, texts), threshold, limits)
    assert_rows(
        result_df, brute_force.deduplicated_line_rows(dict(enumerate(texts)), threshold)
    )


def test_smallest_sample_matches_brute_force(spark, smallest_dir):
    texts = dict(
        read_table(spark, smallest_dir, "documents")["doc_id", "text"].collect()
    )
    expected = brute_force.deduplicated_line_rows(texts)
    assert_rows(queries.deduplicated_lines(spark, smallest_dir), expected)


def test_deduplicates_against_removed_lines_and_preserves_blank_lines(spark):
    texts = ["a b c d\n\nown words", "A b c d e\n\nmore", "b c d e\n", "x\n" * 50_000]
    expected = [
        (0, texts[0], 3, 0, True),
        (1, "\nmore", 3, 1, True),
        (2, "", 2, 1, False),
        (3, "x\n", 50_001, 49_999, True),
    ]
    assert_rows(remove_repeated_lines(corpus.documents(spark, texts)), expected)
