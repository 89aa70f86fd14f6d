"""Repair of the role structure of conversations, by a generalised LR parser.

A sound conversation is empty, or has an optional system turn and then one or
more pairs of a user turn and an assistant turn.  Damaged ones are mended with
the cheapest edits: keep a turn, give it another role, delete it, or insert an
empty turn.  The parser follows all edits at once on a graph-structured stack:
every stack is a state linked to the stack below it, and of stacks with equal
tops only the one with the least (cost, audit) goes on.  The audit names the edits
by their initials, ``K``, ``R``, ``D`` and ``I``.

A turn is blank if its text has no character but white space, a duplicate if an
earlier turn of the conversation has its role and text, and truncated if its last
character that is not white space ends no sentence.  The first of these counts.
Blank turns and duplicates have to go; keeping a truncated turn costs a little.

Long conversations are parsed in blocks, side by side: for every state that the
parser could be in before a block, the block's outcome is one cheapest path per
state after it, and these join in order.  What comes together for a conversation is
two characters per turn and the paths, never the texts.

Nulls in ``role`` and ``text`` stand for one space.  Turns without a number come
first; turns with equal numbers are ordered by role, then by a hash of the text, so
repeated rows are neighbours.  Rows without an id form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, LongType, StringType

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 2, 3, 2, 1
BLOCK_BITS = 12

# Conversation -> nothing | Turns;  Turns -> s Pair | Pair | Turns Pair;  Pair -> u a
_SHIFT = {(0, "s"): 1, (0, "u"): 3, (1, "u"): 3, (2, "u"): 3, (3, "a"): 4}
_REDUCE = {4: ("Pair", 2), 5: ("Turns", 1), 6: ("Turns", 2), 7: ("Turns", 2)}
_GOTO = {(0, "Pair"): 5, (1, "Pair"): 6, (2, "Pair"): 7, (0, "Turns"): 2}
_COMPLETE = (0, 2)
_START = (0, None)
_STACKS = {0: _START, 1: (1, _START), 2: (2, _START), 3: (3, _START)}
_LEGAL = ("su", "ua", "au")
_ROLES = {"u": "user", "a": "assistant"}


# Parser -----------------------------------------------------------------------


@lru_cache(maxsize=None)
def _push(stack: tuple, symbol: str) -> tuple | None:
    """The stack after a role, with every complete rule reduced; None if the role cannot follow."""
    state = _SHIFT.get((stack[0], symbol))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in _REDUCE:
        left, length = _REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (_GOTO[stack[0], left], stack)
    return stack


def _merge(tops: dict[int, tuple], stack: tuple | None, cost: int, audit: str) -> bool:
    """Put a stack among ``tops`` unless an equal top is as cheap; whether it was put."""
    if stack is None:
        return False
    known = tops.get(stack[0])
    if known is not None and (known[0], known[1]) <= (cost, audit):
        return False
    tops[stack[0]] = (cost, audit, stack)
    return True


def _insert(tops: dict[int, tuple]) -> dict[int, tuple]:
    """``tops`` with all that inserted turns can reach."""
    waiting = list(tops.values())
    while waiting:
        cost, audit, stack = waiting.pop()
        for symbol in "ua":
            after = _push(stack, symbol)
            if _merge(tops, after, cost + INSERT, audit + "I"):
                waiting.append(tops[after[0]])
    return tops


@lru_cache(maxsize=20_000)
def paths(codes: str) -> list[dict]:
    """Cheapest ``cost`` and ``audit`` through some turns from each state ``before`` them to each state ``after``.

    ``codes`` has two characters per turn: the initial of its role (``x`` for
    an unknown role), and ``d`` to delete it, ``t`` if it is truncated, or ``.``.
    """
    found = []
    for before, start in _STACKS.items():
        tops = _insert({before: (0, "", start)})
        for at in range(0, len(codes), 2):
            symbol, fault = codes[at], codes[at + 1]
            extra = KEEP_TRUNCATED if fault == "t" else 0
            following: dict[int, tuple] = {}
            for cost, audit, stack in tops.values():
                _merge(following, stack, cost + DELETE, audit + "D")
                if fault != "d":
                    _merge(following, _push(stack, symbol), cost + extra, audit + "K")
                    for other in "ua":
                        _merge(following, _push(stack, other), cost + extra + REROLE, audit + "R")
            tops = _insert(following)
        found += [{"before": before, "after": after, "cost": c, "audit": a} for after, (c, a, _) in tops.items()]
    return found


def cheapest_repair(blocks: list[list[dict]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, from the ``paths`` of consecutive blocks."""
    tops = {0: (0, "")}
    for block in blocks:
        following: dict[int, tuple[int, str]] = {}
        for path in block:
            if path["before"] in tops:
                cost, audit = tops[path["before"]]
                new = (cost + path["cost"], audit + path["audit"])
                following[path["after"]] = min(new, following.get(path["after"], new))
        tops = following
    return min(tops[state] for state in _COMPLETE if state in tops)


# Conversations ------------------------------------------------------------------


def _turns(turns: DataFrame, id_col: str) -> DataFrame:
    """The turns with their place in the order: ``conv``, ``turn``, ``role``, ``mark1``, ``mark2``; and ``text``."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        F.struct(F.col(id_col).alias("id")).alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        *[F.xxhash64(F.lit(salt), text).alias(f"mark{salt}") for salt in (1, 2)],
        text.alias("text"),
    )


_ORDER = ["conv", "turn", "role", "mark1", "mark2"]


def plan_repairs(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults and its cheapest repair.

    ``turns`` has ``id_col``, ``turn``, ``role`` and ``text``.  Returns the
    id, ``gaps`` (turn numbers missing between the first and the last), the numbers
    of ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbouring
    turns whose roles cannot follow each other), and ``cost`` and ``audit``.
    """
    rows = _turns(turns, id_col)
    stripped = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    # Texts stay behind here; equal rows travel as one with their number.
    light = rows.select(
        *_ORDER,
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("symbol"),
        (stripped == "").alias("is_blank"),
        (~F.right(stripped, F.lit(1)).isin(*SENTENCE_ENDS)).alias("cut"),
    )
    light = light.groupBy(*light.columns).agg(F.count("*").alias("n"))
    same = ["conv", "role", "mark1", "mark2"]
    # As a struct, a missing turn number is the smallest.
    first = light.groupBy(*same).agg(F.min(F.struct("turn")).alias("first"))
    new = ~F.col("is_blank") & (F.struct("turn") == F.col("first"))
    fault = F.when(~new, "d").when(F.col("cut"), "t").otherwise(".")
    code = F.concat("symbol", fault, F.repeat(F.concat("symbol", F.lit("d")), (F.col("n") - 1).cast("int")))
    coded = light.join(first, same).select(
        *_ORDER,
        code.alias("code"),
        F.when(F.col("is_blank"), F.col("n")).otherwise(0).alias("blank"),
        F.when(F.col("is_blank"), 0).when(new, F.col("n") - 1).otherwise(F.col("n")).alias("duplicate"),
        (new & F.col("cut")).cast("long").alias("truncated"),
    )
    # Ranges spread a long conversation over partitions; each block holds neighbouring turns of one partition.
    placed = coded.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).withColumn("place", F.monotonically_increasing_id())
    faults = ["blank", "duplicate", "truncated"]
    in_order = F.array_sort(F.collect_list(F.struct("place", "code")))
    blocks = placed.groupBy("conv", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.transform(in_order, lambda x: x["code"]), "").alias("codes"), *[F.sum(f).alias(f) for f in faults]
    )

    @F.pandas_udf("array<struct<before:int,after:int,cost:long,audit:string>>")
    def block_paths(codes: pd.Series) -> pd.Series:
        return codes.map(paths)

    @F.pandas_udf("cost long, audit string, illegal long")
    def repair(found: pd.Series) -> pd.DataFrame:
        out = []
        for conversation in found:
            symbols = "".join(block["codes"] for block in conversation)[::2]
            illegal = sum(a + b not in _LEGAL for a, b in zip(symbols, symbols[1:]))
            out.append((*cheapest_repair([block["paths"] for block in conversation]), illegal))
        return pd.DataFrame(out, columns=["cost", "audit", "illegal"])

    in_blocks = F.array_sort(F.collect_list(F.struct("block", "codes", "paths")))
    plans = (
        blocks.withColumn("paths", block_paths("codes"))
        .groupBy("conv")
        .agg(in_blocks.alias("found"), *[F.sum(f).alias(f) for f in faults])
        .withColumn("repair", repair("found"))
    )
    numbers = rows.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps")
    )
    return plans.join(numbers, "conv").select(
        F.col("conv.id").alias(id_col), "gaps", *faults, "repair.illegal", "repair.cost", "repair.audit"
    )


def repaired_turns(turns: DataFrame, plans: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns that ``plans`` leave: the id, ``position`` from 0, ``role`` and ``text``.

    The turns of a conversation follow each other in one partition, in order.
    They stream through it a batch at a time, so memory does not grow with texts.
    """
    rows = _turns(turns, id_col)
    audits = plans.select(F.struct(F.col(id_col).alias("id")).alias("conv"), F.col("audit"))
    both = audits.unionByName(rows, allowMissingColumns=True)
    ordered = both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *_ORDER[1:])

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, position, last = "", 0, 0, ""
        for batch in batches:
            ids, positions, roles, texts = [], [], [], []

            def add(conv, role: str, text: str) -> None:
                nonlocal position, last
                ids.append(conv)
                positions.append(position)
                roles.append(role)
                texts.append(text)
                position, last = position + 1, role[:1]

            columns = [batch.column(c).to_pylist() for c in ("id", "audit", "role", "text")]
            for conv, plan, role, text in zip(*columns):
                if plan is not None:
                    audit, at, position, last = plan, 0, 0, ""
                else:
                    edit, at = audit[at], at + 1
                    if edit == "K":
                        add(conv, role, text)
                    elif edit == "R":
                        add(conv, _ROLES["a" if last == "u" else "u"], text)
                while audit[at : at + 1] == "I":
                    add(conv, _ROLES["a" if last == "u" else "u"], "")
                    at += 1
            arrays = [pa.array(ids, batch.column("id").type), pa.array(positions, pa.int64()), pa.array(roles, pa.string())]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(texts, pa.string())], names=[id_col, "position", "role", "text"])

    schema = StructType(
        [turns.schema[id_col], StructField("position", LongType()), StructField("role", StringType()), StructField("text", StringType())]
    )
    return ordered.select(F.col("conv.id").alias("id"), "audit", "role", "text").mapInArrow(mend, schema)
