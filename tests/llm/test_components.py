import random

from pagewise.llm.components import connected_components


def test_components_equal_a_plain_search(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    links += [(1000 + i, 1001 + i) for i in range(40)] + [(2000, i) for i in range(2001, 2100)]
    links += [(7, 7), (None, 3), (3, None), (1000, 1001)]
    root = {n: n for pair in links for n in pair if n is not None}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a is not None and b is not None and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len({r.node for r in found}) == len(found)
    assert {r.node: r.root for r in found} == {n: root[n] for n in root if root[n] != n}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
