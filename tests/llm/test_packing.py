"""Test sequence packing round trips, and the cutting-stock linear program on known cases."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import packing, queries
from millrace.llm.cutting_stock import solve_knapsack, plan_patterns, solve_relaxation
from millrace.llm.encoding import tokenizer_path
from millrace.operators.layout import create_local_dataframe
from tests.llm import corpus
from tests.llm.brute_force import serialize_token_ids, reference_token_ids
from tests.support import assert_rows

TOKENIZER = "word_bpe_49k.json"
CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint"


def check_packing_efficiency(chunks, capacity) -> float:
    """Assert that sequence ids and offsets are contiguous, and return the non-padding fraction."""
    spans_by_sequence = defaultdict(list)
    for chunk in chunks:
        spans_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        *expected, total = accumulate(lengths, initial=0)
        assert list(offsets) == expected and total <= capacity
    return sum(chunk.length for chunk in chunks) / (capacity * len(spans_by_sequence))


def test_sample_is_packed_losslessly_and_efficiently(spark, data_dir, sample_texts):
    chunks = queries.packed_sequences(spark, data_dir).collect()
    expected = []
    for doc_id, text in sample_texts.items():
        ids = [*reference_token_ids(TOKENIZER, text), 2]
        for start in range(0, len(ids), 4096):
            tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    start,
                    len(tokens),
                    zlib.crc32(serialize_token_ids(tokens)),
                    len(ids),
                )
            )
    assert_rows([chunk[:5] for chunk in chunks], expected)
    assert check_packing_efficiency(chunks, 4096) > 0.98


def test_edge_case_texts_round_trip_through_sequences(spark):
    documents_df = corpus.documents(spark, corpus.EDGE_CASE_TEXTS)
    packed_df = packing.pack_chunks(
        packing.tokenize_and_chunk(documents_df, tokenizer_path(TOKENIZER), 2, 50),
        50,
        16,
    )
    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(packed_df, 7, 50).collect()
    }
    restored = defaultdict(bytes)
    for chunk in sorted(packed_df.collect()):
        from_offset = sequences[chunk.sequence_id].ids[4 * chunk.offset :]
        restored[chunk.doc_id] += from_offset[: 4 * chunk.length]
    expected = [
        serialize_token_ids([*reference_token_ids(TOKENIZER, text), 2])
        for text in corpus.EDGE_CASE_TEXTS
    ]
    assert list(restored.values()) == expected
    for row in sequences.values():
        num_tokens = sum(row.lengths)
        assert row.ids[4 * num_tokens :] == serialize_token_ids(
            [] if num_tokens.bit_count() == 1 else [7] * (50 - num_tokens)
        )


def test_handles_skewed_chunk_lengths_and_internal_column_name_collisions(spark):
    rng = random.Random(11)
    rows = [(n, 0, 700 if n % 3 == 0 else rng.randint(1, 4096)) for n in range(9000)]
    extra_columns = [
        "'a' AS width",
        "'b' AS rank",
        "'c' AS piece",
        "'d' AS lane",
        "'e' AS offset",
    ]
    chunks_df = create_local_dataframe(spark, rows, CHUNK_SCHEMA).selectExpr(
        "*", *extra_columns
    )
    packed = packing.pack_chunks(chunks_df.repartition(2)).collect()
    assert_rows([chunk[:7] for chunk in packed], [(*row, *"abcd") for row in rows])
    assert check_packing_efficiency(packed, 4096) > 0.97
    assert_rows(packing.pack_chunks(chunks_df.repartition(5)), packed)


def test_rejects_chunk_longer_than_sequence(spark):
    with pytest.raises(ValueError, match="1 to 4096"):
        packing.pack_chunks(create_local_dataframe(spark, [(1, 0, 4097)], CHUNK_SCHEMA))


def test_lp_relaxation_reaches_known_optimum():
    widths = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    patterns, bin_counts = solve_relaxation(widths, demand, 100)
    assert bin_counts.sum() == pytest.approx(452.25)
    assert bin_counts @ patterns == pytest.approx(demand)
    assert sum(plan_patterns(dict(zip(widths, demand)), 100).values()) == 453


@given(st.lists(st.floats(-1, 1), min_size=3, max_size=3))
def test_knapsack_matches_brute_force(prices):
    widths = np.array([9, 5, 3])
    counts, value = solve_knapsack(widths, np.array(prices), 22)
    feasible = [
        pattern for pattern in product(range(8), repeat=3) if widths @ pattern <= 22
    ]
    assert tuple(counts) in feasible
    assert counts @ prices == pytest.approx(value) == max(np.array(feasible) @ prices)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 20) | st.integers(1, 10**11)))
def test_plans_meet_any_demand_exactly(demand):
    allocated = Counter()
    for pattern, num_bins in plan_patterns(demand, 32).items():
        assert 0 < sum(pattern) <= 32
        for width in pattern:
            allocated[width] += num_bins
    assert allocated == demand
