import random
import re

import numpy as np
import xxhash

from pagewise.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable by links of at most three bits, from ``{id: fingerprint}``."""
    root = {i: i for i in prints}
    for _ in prints:
        new = {
            a: min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= simhash.MAX_DISTANCE) for a in prints
        }
        if new == root:
            break
        root = new
    return root


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "ÀB", "c\x0bd", "e\xa0f"]
    texts = {i: " ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 40, 200]))) for i in range(60)}
    for i in range(60, 120):
        words = texts[i - 60].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts[i] = rng.choice([" ", "\n"]).join(words).upper()
    texts |= {200: None, 201: "", 202: " \t", 203: "long text " * 100_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    expected = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: f for i, (f, _) in found.items()} == expected
    assert {i: c for i, (_, c) in found.items()} == plain_components(expected)


def test_tree_search_misses_no_close_pair():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    flips = np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, (1200, 2), dtype=np.uint64), axis=1)
    points = np.unique(np.concatenate([centres, centres.repeat(3) ^ flips]))
    tree = simhash.fit_tree(points, 16)
    members, queries = {}, {}
    for leaf, chosen, is_query in simhash.visits(tree, points, 3):
        (queries if is_query else members)[leaf] = set(chosen.tolist())
    assert len(members) > 4
    assert sorted(i for m in members.values() for i in m) == list(range(len(points)))
    close = np.bitwise_count(points[:, None] ^ points) <= 3
    for a, b in zip(*np.nonzero(np.triu(close, 1))):
        assert any((a in m and b in queries[leaf]) or (b in m and a in queries[leaf]) for leaf, m in members.items())


def test_spanning_links_join_a_dense_group_once():
    points = np.arange(8, dtype=np.uint64)
    links = simhash.spanning_links(points, points, 3)
    assert len(links) == 7


def test_repeats_missing_ids_and_empty_table(spark):
    rows = [(5, "one two three", "x"), (5, "one two three", "x"), (None, "one two three", "y"), (None, "other words here now", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
