import hashlib
from collections import Counter

import numpy as np

from pagewise.llm import digests


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")


def test_levels_equal_a_count_per_window():
    rng = np.random.default_rng(1)
    data = np.concatenate([rng.integers(0, 4, 100), rng.integers(0, 256, 60), np.zeros(40)]).astype(np.uint8)
    level = digests.entropy_levels(data)
    for i in range(len(data) - digests.WINDOW_BYTES + 1):
        window = Counter(data[i : i + digests.WINDOW_BYTES].tolist())
        assert level[i] == sum(int(digests._WEIGHT[n]) for n in window.values())


def test_fingerprints_do_not_depend_on_neighbours():
    rank = np.arange(digests._LEVELS)
    texts = ["", "a", "some words here", "long text with many different words " * 400, "é" * 90]
    together = digests.fingerprints(texts, rank)
    assert len(together[0]) == 0 and all(len(f) for f in together[1:])
    for text, found in zip(texts, together):
        (alone,) = digests.fingerprints([text], rank)
        assert (found == alone).all() and digests.likeness(found, alone) == 1
    assert digests.likeness(together[0], together[1]) == 0


def test_each_text_meets_the_next_one(spark):
    rng = np.random.default_rng(2)
    words = ["".join(map(chr, rng.integers(97, 123, rng.integers(2, 9)))) for _ in range(900)]
    rows = [(int(i), " ".join(rng.choice(words, 120)), "x") for i in rng.permutation(5000)[:150]]
    rows += [(6000, None, "x"), (6001, "", "x"), (6002, "é", None), (6003, "long " * 100_000, "x")]
    docs = table(spark, rows)
    found = {r.doc_id: r for r in digests.compare_with_edits(docs, digests.rank_by_rarity(docs)).collect()}
    assert len(found) == len(rows)
    order = sorted(rows, reverse=True)
    for (key, text, _), (_, after, _) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert found[key].n_chars == len(text)
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if key < 5000:
            assert found[key].near_next < 0.2 < found[key].near_edited < 0.9


def test_repeated_and_missing_keys(spark):
    rows = [(1, "one two three four five", "x")] * 3 + [(None, "six seven eight nine", "x"), (None, "zero", "x")]
    docs = table(spark, rows)
    rank = digests.rank_by_rarity(docs)
    found = digests.compare_with_edits(docs, rank).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 0, 1, 1, 1]
    assert sorted(r.near_next for r in found if r.doc_id) == [0, 1, 1]
    (alone,) = digests.compare_with_edits(docs.where("text = 'zero'"), rank).collect()
    assert alone.near_next == 1
    assert digests.compare_with_edits(docs.limit(0), rank).collect() == []
