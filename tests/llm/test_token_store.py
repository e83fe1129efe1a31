"""Test the wavelet matrix against a plain list, and round-trip the token store."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.encoding import tokenizer_path
from millrace.llm.token_store import TokenStore
from millrace.llm.wavelet import WaveletMatrix
from tests.llm import corpus
from tests.llm.brute_force import serialize_token_ids, reference_token_ids
from tests.support import assert_rows

TOKENIZER = "word_bpe_49k.json"


def assert_index_matches_tokens(ids: np.ndarray, query_ids):
    matrix = WaveletMatrix.from_planes(WaveletMatrix.build(ids).to_planes(), len(ids))
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(ids))).tolist()
        == ids.tolist()
    )
    for token_id in query_ids:
        positions = np.flatnonzero(ids == token_id).tolist()
        assert matrix.count(token_id) == len(positions)
        assert matrix.occurrences(token_id).tolist() == positions


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), max_size=200))
def test_wavelet_matrix_decodes_counts_and_locates_arbitrary_ids(ids):
    assert_index_matches_tokens(np.array(ids, np.uint32), [*ids[:3], 0, 2, -1, 2**40])


@pytest.mark.parametrize("length", [63, 64, 65, 2**15, 100_001])
def test_lengths_at_word_and_block_boundaries(length):
    ids = (np.random.default_rng(length).zipf(1.3, length) % 50_000).astype(np.uint32)
    assert_index_matches_tokens(ids, [1, 2, int(ids[-1]), 49_999])


def test_sample_round_trips_through_token_store(spark, data_dir, sample_texts):
    encoded = {
        doc_id: [*reference_token_ids(TOKENIZER, sample_texts[doc_id]), 2]
        for doc_id in sorted(sample_texts)
    }
    starts = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(serialize_token_ids(ids)))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]
    assert_rows(queries.stored_token_ids(spark, data_dir), expected)


def test_sharded_store_queries_match_flat_token_list(spark, tmp_path):
    rng = random.Random(14)
    texts = corpus.EDGE_CASE_TEXTS + [corpus.generate_text(rng, 40) for _ in range(150)]
    source_df = corpus.documents(spark, texts)
    TokenStore.write(
        source_df, str(tmp_path), tokenizer_path(TOKENIZER), 2, shard_tokens=900
    )
    store = TokenStore.open(spark, str(tmp_path))
    assert (
        len(list(tmp_path.glob("shards/*.zstd.parquet"))) == store.shards.count() > 10
    )

    encoded = [[*reference_token_ids(TOKENIZER, text), 2] for text in texts]
    starts = list(accumulate(map(len, encoded), initial=0))
    flat_ids = [token_id for ids in encoded for token_id in ids]
    expected_documents = [
        (n, starts[n], len(ids), serialize_token_ids(ids))
        for n, ids in enumerate(encoded)
    ]
    assert_rows(store.documents(), expected_documents)
    assert_rows(store.tokens(2000, 6000), list(enumerate(flat_ids))[2000:6000])

    target_id = flat_ids[-2]
    query_ids = [2, target_id, 49_000]
    assert_rows(
        store.counts(query_ids),
        [(token_id, flat_ids.count(token_id)) for token_id in query_ids],
    )
    expected_occurrences = [
        (starts[doc_id] + offset, doc_id, offset)
        for doc_id, ids in enumerate(encoded)
        for offset, token_id in enumerate(ids)
        if token_id == target_id
    ]
    assert_rows(store.occurrences(target_id), expected_occurrences)
