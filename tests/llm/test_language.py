import math

import numpy as np
import pytest

from pagewise.llm import language

WORDS = {"aa": ["blom", "krat", "stov"], "bb": ["éluni", "çavoi", "mariè"]}


def corpus(spark, n=40):
    rows = [
        (i, " ".join(WORDS[lang][(i + k) % 3] for k in range(3 + i % 4)).capitalize(), lang)
        for i, lang in enumerate(["aa", "bb"] * n)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark):
    docs = corpus(spark)
    model = language.trained_on_documents(docs)
    held_out = docs.where(language.fold(docs.doc_id) == language.HELD_OUT_FOLD)
    found = language.identify_languages(held_out, model, ["doc_id", "lang"]).collect()
    assert len(found) > 10
    assert all(r.lang_pred == r.lang and r.score > 0.9 for r in found)


def test_log_probabilities_match_a_plain_count(spark):
    docs = spark.createDataFrame([("ab", "x"), ("b", "y")], "text string, lang string")
    model = language.fit_language_model(docs)
    assert model.languages == ("x", "y")
    # Windows of one, two and three characters that do not leave "ab " and "b ".
    shares = {
        lang: len(text) + 1 + len(text) + len(text) - 1 for text, lang in (("ab", "x"), ("b", "y"))
    }
    buckets = language._hashed_ngrams(["b"], np.array([False]))[0][0][0]
    for column, lang in enumerate(model.languages):
        expected = (1 + language.SMOOTHING) / (shares[lang] + language.SMOOTHING * (1 << language.BUCKET_BITS))
        assert abs(float(model.log_prob[buckets, column]) - math.log(expected)) < 1e-5


def plain_bucket(ngram):
    state = 0
    for i, character in enumerate(ngram, 1):
        state = ((state ^ (ord(character) + i)) * 2654435761) % 2**32
    return ((state ^ (state >> 15)) * 2654435761 % 2**32) >> (32 - language.BUCKET_BITS)


@pytest.mark.parametrize("piece", [5, 6, 1_000_000])
def test_predictions_equal_a_sum_over_all_ngrams(spark, monkeypatch, piece):
    model = language.trained_on_documents(corpus(spark))
    monkeypatch.setattr(language, "PIECE", piece)
    texts = ["blom", "Éluni çavoi blom, krat?", "x", "stov 12 mariè" * 3, "abcdefg", "abcdefgh", " a ", "..."]
    found = language._identify(model, texts)
    for text, lang, score in zip(texts, found["lang_pred"], found["score"]):
        plain = "".join(c if c.isalpha() else " " for c in text.lower()) + " "
        ngrams = [plain[i : i + n] for n in (1, 2, 3) for i in range(len(plain) - n + 1)]
        total = model.log_prior + sum(model.log_prob[plain_bucket(g)].astype(float) for g in ngrams)
        share = np.exp(total - total.max())
        if plain.strip():
            assert lang == model.languages[total.argmax()] and score == pytest.approx(share.max() / share.sum())
        else:
            assert (lang, score) == (language.UNDETERMINED, 0)


def test_texts_without_letters_long_texts_and_repeats(spark):
    model = language.trained_on_documents(corpus(spark))
    rows = [(1, None, 5), (2, "", 5), (3, "12 34 !", 5), (4, "blom krat " * 50_000, 5), (4, "blom krat " * 50_000, 5), (None, "É", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = sorted((r.doc_id or 0, r.lang_pred) for r in language.identify_languages(docs, model, ["doc_id"]).collect())
    assert found == [(0, "bb"), (1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa")]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    model = language.trained_on_documents(docs)
    assert [r.lang_pred for r in language.identify_languages(docs, model, ["doc_id"]).collect()] == ["und"]
    assert language.identify_languages(docs.limit(0), model, ["doc_id"]).collect() == []
