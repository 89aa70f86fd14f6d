"""Running-text demotion and repeat capping against a plain Python version of the rules."""

import math
import random
import re

from pagewise.operators import cleanup
from pagewise.operators.heuristic import HEADINGS
from pagewise.session import materialize

SCHEMA = (
    "doc_stem string, span_idx long, text string, page int, label string, "
    "is_near_top int, is_near_bottom int"
)


def _template(text):
    t = re.sub(r"\d+", "#NUM#", text)
    return re.sub(r"(?<!\w)[ivxlcdm]+(?!\w)", "#ROM#", t, flags=re.IGNORECASE)


def _expected(rows):
    """Demote running text, then keep the first cap headings of each text, per document."""
    out = {}
    for doc in {r[0] for r in rows}:
        part = sorted((r for r in rows if r[0] == doc), key=lambda r: r[1])
        heads = [r for r in part if r[4] in HEADINGS]
        running = set()
        by_text = {}
        for r in heads:
            by_text.setdefault(r[2], []).append(r)
        for text, rs in by_text.items():
            top = sum(r[5] for r in rs) / len(rs)
            bottom = sum(r[6] for r in rs) / len(rs)
            if len(rs) >= 2 and (top > 0.6 or bottom > 0.6):
                running.add(text)
        families = {}
        for r in heads:
            families.setdefault(_template(r[2]), []).append(r)
        for tpl, rs in families.items():
            texts = {r[2] for r in rs}
            pages = {r[3] for r in rs}
            margin = sum(r[5] + r[6] for r in rs) / len(rs)
            if ("#NUM#" in tpl or "#ROM#" in tpl) and len(texts) >= 2 and len(pages) >= 2 and margin > 0.5:
                running |= texts
        cap = max(3, math.floor(len({r[3] for r in part}) / 2))
        seen = {}
        for r in part:
            label = r[4]
            if label in HEADINGS and r[2] in running:
                label = "normal"
            elif label in HEADINGS:
                seen[r[2]] = seen.get(r[2], 0) + 1
                if seen[r[2]] > cap:
                    label = "normal"
            out[(r[0], r[1])] = label
    return out


def _check(spark, rows):
    got = cleanup.clean_labels(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {(r.doc_stem, r.span_idx): r.label for r in got} == _expected(rows)


def test_repeated_heading_across_position_bands(spark):
    # Made-up document: a heading text repeated far more often than its cap,
    # with positions spread over many numbering bands, plus a running header.
    rows = []
    for i in range(40):
        page = i % 10
        rows.append(("long", i * 3000, "Summary", page, "H2", 0, 0))
        rows.append(("long", i * 3000 + 1, "Fleet Handbook", page, "H3", 1, 0))
        rows.append(("long", i * 3000 + 2, "body text here", page, "normal", 0, 0))
    rows.append(("short", 0, "Summary", 0, "H1", 0, 0))
    _check(spark, rows)


def test_random_documents(spark):
    rnd = random.Random(11)
    texts = ["Summary", "Part 1", "Part 2", "Part II", "Notes", "Chapter 3", "intro", "Appendix"]
    labels = ["TITLE", "H1", "H2", "H3", "normal", "normal"]
    rows = []
    for d in range(8):
        n = rnd.randint(1, 60)
        positions = rnd.sample(range(0, 20000), n)
        for p in positions:
            rows.append(
                (f"doc{d}", p, rnd.choice(texts), rnd.randint(0, 7), rnd.choice(labels),
                 rnd.randint(0, 1), rnd.randint(0, 1))
            )
    _check(spark, rows)


def test_stored_headings_are_not_broadcast(spark):
    rows = [("d", i, f"Heading {i % 7}", i, "H1", 0, 0) for i in range(200)]
    levels = materialize(spark.createDataFrame(rows, SCHEMA))
    plan = cleanup.clean_labels(levels)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert not [line for line in joins if "text#" in line.split("Inner")[0].split("LeftOuter")[0]]
