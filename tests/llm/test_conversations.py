"""The conversations are made up for the test."""

import itertools
import random
import re

import pytest

from pagewise.llm import conversations
from pagewise.llm.conversations import cheapest_repair, paths

SOUND = re.compile("(s?(ua)+)?")


def plain_repair(codes):
    """Cost and audit of the cheapest of all edits, tried one by one."""
    turns = [codes[i : i + 2] for i in range(0, len(codes), 2)]
    inserts = [(2 * n, "I" * n, "".join(s)) for n in range(3 if len(turns) < 3 else 2) for s in itertools.product("ua", repeat=n)]
    choices = [inserts]
    for role, fault in turns:
        extra = int(fault == "t")
        kept = [(extra, "K", role), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        choices += [[(3, "D", ""), *(kept if fault != "d" else [])], inserts]
    found = (tuple("".join(p) if i else sum(p) for i, p in enumerate(zip(*picked))) for picked in itertools.product(*choices))
    return min((cost, audit) for cost, audit, roles in found if SOUND.fullmatch(roles))


def test_repair_equals_trying_all_edits():
    rng = random.Random(2)
    assert cheapest_repair([paths("")]) == (0, "")
    for length in (1, 2, 3, 4):
        for _ in range(25):
            codes = "".join(rng.choice("suuaaax") + rng.choice("...td") for _ in range(length))
            assert cheapest_repair([paths(codes)]) == plain_repair(codes), codes


def test_blocks_join_to_the_repair_of_the_whole():
    rng = random.Random(3)
    for _ in range(60):
        codes = "".join(rng.choice("suaax") + rng.choice("...td") for _ in range(40))
        cuts = sorted(2 * rng.randrange(41) for _ in range(4))
        blocks = [codes[a:b] for a, b in zip([0, *cuts], [*cuts, len(codes)])]
        assert cheapest_repair([paths(b) for b in blocks]) == cheapest_repair([paths(codes)])


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, symbol int")
    plans = conversations.plan_repairs(turns)
    left = conversations.repaired_turns(turns, plans).collect()
    found = {}
    for p in plans.collect():
        mine = sorted((t.position, t.role, t.text) for t in left if t.conv_id == p.conv_id)
        assert [t[0] for t in mine] == list(range(len(mine)))
        assert SOUND.fullmatch("".join(role[:1] for _, role, _ in mine))
        found[p.conv_id] = (tuple(p)[1:], [t[1:] for t in mine])
    return found


def test_faults_and_repaired_turns(spark):
    sound = [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")]
    rows = [(1, i, r, t, "x", 0) for i, (r, t) in enumerate(sound)]
    rows += [(2, 0, "user", "Hello?", None, 1), (2, 0, "user", "Hello?", None, 1), (2, 4, "user", "and then", None, 1)]
    rows += [(3, None, "tool", None, None, None), (3, 1, None, " \t", None, None)]
    rows += [(None, 1, "user", "Ends so. ", None, None), (None, 2, "assistant", "Fine.\x0b\n", None, None)]
    found = repaired(spark, rows)
    assert found[1] == ((0, 0, 0, 0, 0, 0, "KKK"), sound)
    # The repeat goes, the unfinished question gets the role of an answer.
    assert found[2] == ((3, 0, 1, 1, 2, 6, "KDR"), [("user", "Hello?"), ("assistant", "and then")])
    assert found[3] == ((0, 2, 0, 0, 1, 6, "DD"), [])
    assert found[None] == ((0, 0, 0, 1, 0, 1, "KK"), [("user", "Ends so. "), ("assistant", "Fine.\x0b\n")])


def test_long_conversation_with_long_texts_and_repeats(spark):
    rows = [(7, i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"Turn {i}.", None, None) for i in range(9000)]
    rows[5000] = (7, 5000, "user", "word " * 200_000, None, None)
    rows += [(7, 9000, "user", "Turn 0.", None, None)] * 3
    (counts, left) = repaired(spark, rows)[7]
    assert counts == (0, 0, 3, 1, 2, 10, "K" * 9000 + "DDD")
    assert len(left) == 9000 and left[5000] == ("user", "word " * 200_000)


@pytest.mark.parametrize("operator", [conversations.plan_repairs, lambda t: conversations.repaired_turns(t, conversations.plan_repairs(t))])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
