import math
import random
import re
from collections import Counter

import pytest

from pagewise.llm import ngram_scores


def plain_scores(texts, order):
    """``{key: (words, sum of log10 scores)}`` from plain counts of all n-grams."""
    words = {key: re.findall(r"\w+", (text or "").lower()) for key, text in texts}

    def count(found):
        return Counter(tuple(found[i : i + n]) for n in range(1, order + 1) for i in range(len(found) - n + 1))

    own = {key: count(found) for key, found in words.items()}
    corpus = sum(own.values(), Counter())
    size = sum(map(len, words.values()))
    out = {}
    for key, found in words.items():
        total = 0.0
        for i in range(len(found)):
            factor = 1.0
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(found[i - n + 1 : i + 1])
                n_gram, n_context = corpus[gram] - own[key][gram], corpus[gram[:-1]] - own[key][gram[:-1]]
                if n == 1:
                    total += math.log10(factor * max(n_gram, 0.5) / max(size - len(found), 1))
                elif n_gram > 0:
                    total += math.log10(factor * n_gram / n_context)
                    break
                factor *= ngram_scores.BACKOFF
        out[key] = (len(found), total if found else None)
    return out


@pytest.mark.parametrize("order, block_words", [(1, 100), (2, 100), (2, 1_000_000), (3, 150)])
def test_scores_equal_plain_counts(spark, order, block_words):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)] + ["É", "a_b"]
    texts = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 5, 30])))) for i in range(60)]
    texts += [(100, None), (101, ""), (102, "..."), (103, texts[0][1].upper()), (104, "alone")]
    docs = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, block int")
    found = ngram_scores.backoff_scores(docs, order=order, block_words=block_words).collect()
    expected = plain_scores(texts, order)
    assert len(found) == len(texts)
    for r in found:
        words, total = expected[r.doc_id]
        assert r.n_words == words and (r.log_score is None if total is None else abs(r.log_score - total) < 1e-6), r


def test_repeats_missing_keys_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c " * 200_000)], "doc_id long, text string")
    found = ngram_scores.backoff_scores(docs).collect()
    assert sorted(r.n_words for r in found) == [2, 2, 200_000]
    assert len({r.log_score for r in found if r.doc_id == 1}) == 1
    assert ngram_scores.backoff_scores(docs.limit(0)).collect() == []
