"""Test language identification on held-out texts."""

import random

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.language import DICTIONARY_BYTES, LanguageModel
from tests.llm import corpus
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(5)
    langs = ["north", "north", "south", "east"] * 30
    texts = [corpus.generate_text(rng, 150, lang) for lang in langs]
    return corpus.documents(
        spark, [*texts, None, "123", "unlabelled"], [*langs, "lost", "lost"]
    )


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel.fit(training)


def test_identifies_language_of_held_out_sample_documents(
    spark, data_dir, sample_documents
):
    rows = [row for row in queries.languages(spark, data_dir).collect() if row.held_out]
    assert (
        np.mean([row.lang_pred == sample_documents[row.doc_id]["lang"] for row in rows])
        > 0.97
    )
    assert np.mean([row.rejected for row in rows]) < 0.03


def test_identifies_unseen_texts_regardless_of_case_and_punctuation(spark, model):
    rng = random.Random(6)
    langs = list(corpus.SYLLABLES) * 20
    texts = [corpus.generate_text(rng, 40, lang) for lang in langs]
    texts[::2] = [text.upper().replace(" ", "!! ") for text in texts[::2]]
    predictions = sorted(model.predict(corpus.documents(spark, texts)).collect())
    assert [row.lang_pred for row in predictions] == langs
    assert all(row.score > 0.5 and not row.rejected for row in predictions)


def test_identifies_most_two_word_texts(spark, model):
    rng = random.Random(19)
    langs = list(corpus.SYLLABLES) * 50
    texts = [corpus.generate_text(rng, 2, lang) for lang in langs]
    predictions = sorted(model.predict(corpus.documents(spark, texts)).collect())
    assert (
        np.mean([row.lang_pred == lang for row, lang in zip(predictions, langs)]) > 0.95
    )
    assert np.mean([row.rejected for row in predictions]) < 0.1


def test_predict_uses_full_text(spark, model):
    rng = random.Random(7)
    text = f"{corpus.generate_text(rng, 5000, 'north')} {corpus.generate_text(rng, 50_000, 'south')}"
    assert model.predict(corpus.documents(spark, [text])).first().lang_pred == "south"


def test_fit_does_not_truncate_long_text(spark):
    documents_df = corpus.documents(
        spark, [f"First {'la ' * 20_000}last!", "la"], ["north"] * 2
    )
    *rare_words, most_frequent = (
        LanguageModel.fit(documents_df).dictionaries["north"].split()
    )
    assert (sorted(rare_words), most_frequent) == (["first", "last"], "la")


def test_script_without_spaces_fills_dictionary_up_to_size_limit(spark):
    text = "".join(
        map(chr, random.Random(21).choices(range(0x4E00, 0x5000), k=100_000))
    )
    model = LanguageModel.fit(
        corpus.documents(spark, [text, "some words"], ["dense", "north"])
    )
    assert (
        DICTIONARY_BYTES - 100
        < len(model.dictionaries["dense"].encode())
        <= DICTIONARY_BYTES
    )
    assert (
        model.predict(corpus.documents(spark, [text[-900:]])).first().lang_pred
        == "dense"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_key(
        model.predict(corpus.documents(spark, corpus.EDGE_CASE_TEXTS))
    )
    for doc_id, text in enumerate(corpus.EDGE_CASE_TEXTS):
        row = predictions[doc_id]
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in corpus.SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_tie_resolves_to_most_frequent_language_and_is_rejected(spark, model):
    row = model.predict(corpus.documents(spark, ["漢字"])).first()
    assert (row.lang_pred, row.margin, row.rejected) == ("north", 0, True)


def test_model_is_unchanged_by_repartitioning_and_save_load(
    spark, training, model, tmp_path
):
    LanguageModel.fit(training.repartition(7)).save(
        spark, str(tmp_path / "languages.json")
    )
    loaded = LanguageModel.load(spark, str(tmp_path / "languages.json"))
    assert list(loaded.dictionaries.items()) == list(model.dictionaries.items())
    assert list(loaded.dictionaries) == ["north", "east", "south"]


@pytest.mark.parametrize(
    ("langs", "expected"), [([], ("und", True)), (["solo"], ("solo", False))]
)
def test_handles_zero_or_one_training_language(spark, langs, expected):
    documents_df = corpus.documents(spark, ["a"], langs)
    row = LanguageModel.fit(documents_df).predict(documents_df).first()
    assert (row.lang_pred, row.rejected) == expected
