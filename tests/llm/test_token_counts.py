"""Test token counts and IDs against the tokenizers library run on full texts."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from millrace.llm import encoding, queries
from millrace.llm.encoding import BroadcastTokenizer, tokenizer_path
from millrace.llm.token_counts import BROADCAST_VOCABULARY_BYTES, count_tokens
from tests.llm import corpus
from tests.llm.brute_force import reference_token_ids
from tests.support import assert_rows

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(2)
    symbols = [
        *sorted(set("".join(filter(None, corpus.EDGE_CASE_TEXTS)))),
        *[" "] * 30,
        "'s",
        "'ll",
    ]
    random_texts = [
        "".join(rng.choices(symbols, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    return [*corpus.EDGE_CASE_TEXTS, *random_texts, corpus.generate_text(rng, 30_000)]


def test_sample_token_counts_match_reference(spark, data_dir, sample_texts):
    counts = {
        doc_id: len(reference_token_ids(TOKENIZERS[0], text))
        for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), n, n > 1024)
        for doc_id, n in counts.items()
    ]
    assert_rows(queries.token_counts(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("tokenizer", "common_bytes"),
    [
        (TOKENIZERS[0], BROADCAST_VOCABULARY_BYTES),
        (TOKENIZERS[0], 5000),
        (TOKENIZERS[1], 0),
    ],
)
def test_edge_case_counts_match_reference_for_any_broadcast_size(
    spark, tokenizer, common_bytes
):
    texts = make_edge_case_texts()
    counts_df = count_tokens(
        corpus.documents(spark, texts), tokenizer_path(tokenizer), common_bytes
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(tokenizer, text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(counts_df, expected)


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE())
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(corpus.documents(spark, ["text"]), str(tmp_path / "other.json"))


@pytest.mark.parametrize("tokenizer", TOKENIZERS)
def test_token_ids_match_reference_across_word_cache_evictions(
    spark, monkeypatch, tokenizer
):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 20_000)
    broadcast_tokenizer = BroadcastTokenizer.read(spark, tokenizer_path(tokenizer))
    texts = [text or "" for text in make_edge_case_texts()]
    for start in range(0, len(texts), 100):
        batch = texts[start : start + 100]
        actual = broadcast_tokenizer.encode(pa.array(batch)).to_lists().to_pylist()
        assert actual == [reference_token_ids(tokenizer, text) for text in batch]
