"""Personal data in texts: patterns, completed by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
They miss what is written differently the second time, such as a phone number
without its prefix or a card number run together with the next one.  So every
word with a digit or an at sign becomes a node of a random field over the labels
"nothing" and the four kinds.  Words that a pattern covers are known.  A node is
tied to its neighbour, and by skip edges to words of the document with the same
letters and digits, however far away.  Neighbouring groups of digits also form
one node if, read together, they end like a known phone or card number, to which
a skip edge ties them.  Loopy message passing spreads the known labels, and nodes
that end up with a kind are added as spans.

Null and empty texts have no spans.  Repeated rows each get a row.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.batches import bounded_sample, documents, map_texts

KINDS = ("email", "ip", "card", "phone")
MAX_TRAINING_ROWS = 10_000
MESSAGE_ROUNDS = 8
_NOTHING = len(KINDS)

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[@0-9]")
_SIGN_TO_END = re.compile(r"[@0-9]\S*+")
_BACK_TO_SPACE = re.compile(r"\S*+")
_SEPARATORS = str.maketrans("", "", " -")

Span = tuple[int, int, int]


# Patterns ---------------------------------------------------------------------


def _before(pattern: re.Pattern[str], text: str, at: int, floor: int) -> int:
    """Start of the longest run of ``pattern`` characters that ends at ``at`` and does not begin before ``floor``."""
    step = 64
    while True:
        low = max(floor, at - step)
        length = pattern.match(text[low:at][::-1]).end()
        if length < at - low or low == floor:
            return at - length
        step *= 4


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Every match has its at sign right after the local part, so at signs lead to all of them.
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = _before(_LOCAL, text, at, done) if domain else at
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _is_card(digits: str) -> bool:
    if not 13 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of the leftmost, non-overlapping matches of each kind, sorted."""
    if not _SIGN.search(text):
        return []
    found = [(0, start, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and _is_card(m[0].translate(_SEPARATORS)):
            found.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((3, *m.span()))
    return found


# Random field -----------------------------------------------------------------


@dataclass
class Words:
    """Nodes of one text: words that hold a digit or an at sign."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    shapes: list[str] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)  # of the covering pattern, or nothing
    neighbours: list[tuple[int, int]] = field(default_factory=list)
    repeats: list[tuple[int, int]] = field(default_factory=list)


_DIGITS, _LETTERS = re.compile(r"[0-9]"), re.compile(r"[^\W\d_]+")
_LEAST_KEY = 6
_LONG_SHAPE = 40


def _shape(word: str) -> str:
    """The word with its letters and digits levelled; a hash stands for a long one."""
    shape = _LETTERS.sub("a", _DIGITS.sub("9", word.strip(".,;:!?*#&%$|\"'")))
    return shape if len(shape) <= _LONG_SHAPE else f"#{xxhash.xxh64_hexdigest(shape.encode())}"


def words_of(text: str, known: list[Span]) -> Words:
    out = Words()
    cover = sorted((start, end, kind) for kind, start, end in known)
    same: dict[str, list[int]] = {}
    done = at = 0
    for m in _SIGN_TO_END.finditer(text):
        start, end = _before(_BACK_TO_SPACE, text, m.start(), done), m.end()
        adjacent = out.spans and not text[done:start].strip() and start - done <= 2
        done = end
        word = text[start:end]
        key = "".join(filter(str.isalnum, word)).lower()
        node = len(out.spans)
        while at < len(cover) and cover[at][1] <= start:
            at += 1
        label = cover[at][2] if at < len(cover) and cover[at][0] < end else _NOTHING
        out.spans.append((start, end))
        out.shapes.append(_shape(word))
        out.labels.append(label)
        if adjacent:
            out.neighbours.append((node - 1, node))
        if len(key) >= _LEAST_KEY:
            same.setdefault(key, []).append(node)
    for nodes in same.values():
        # All repeats are tied to one that a pattern covers, or else each to the one before it.
        known_ones = [n for n in nodes if out.labels[n] != _NOTHING]
        ends = known_ones[:1] * (len(nodes) - 1) or nodes[:-1]
        out.repeats += zip(ends, [n for n in nodes if n != known_ones[0]] if known_ones else nodes[1:])
    return out


_GROUP = re.compile(r"[0-9]+")
_GROUPS = re.compile(r"[0-9]++(?:[\s()./\u2010-\u2013-]{1,3}+[0-9]++)*+")
_NUMBERS = (KINDS.index("card"), KINDS.index("phone"))
_LEAST_ENDING, _MOST_DIGITS = 7, 19


def similar_numbers(text: str, known: list[Span]) -> list[tuple[int, int, int]]:
    """``(start, end, i)`` of numbers outside ``known`` that share an ending of seven or more digits with ``known[i]``.

    A number is any row of neighbouring groups of digits, however it is
    separated.  Endings of one repeated digit, as in round figures, say nothing.
    """
    endings: dict[str, int] = {}
    for i, (kind, start, end) in enumerate(known):
        if kind in _NUMBERS:
            digits = "".join(_GROUP.findall(text, start, end))
            for n in range(_LEAST_ENDING, len(digits) + 1):
                if len(set(digits[-n:])) > 1:
                    endings.setdefault(digits[-n:], i)
    if not endings:
        return []
    found, done = [], 0
    for low, high in [*sorted((start, end) for _, start, end in known), (len(text), len(text))]:
        if done < low:
            for run in _GROUPS.finditer(text, done, low):
                if run.end() - run.start() >= _LEAST_ENDING:
                    found += _alike(text, [m.span() for m in _GROUP.finditer(text, *run.span())], endings)
        done = max(done, high)
    return found


def _alike(text: str, groups: list[tuple[int, int]], endings: dict[str, int]) -> Iterator[tuple[int, int, int]]:
    digits = "".join(text[start:end] for start, end in groups)
    last, end = len(groups) - 1, len(digits)
    while last >= 0:
        lengths = range(min(end, _MOST_DIGITS), _LEAST_ENDING - 1, -1)
        shared = next((n for n in lengths if digits[end - n : end] in endings), 0)
        first, taken = last, groups[last][1] - groups[last][0]
        while shared > taken:
            size = groups[first - 1][1] - groups[first - 1][0]
            # A group that is shared in part belongs to the number if only zeros differ, as in 030 for +49 30.
            if taken >= _LEAST_ENDING and digits[end - taken - size : end - shared].strip("0"):
                break
            first, taken = first - 1, taken + size
        if shared:
            start = groups[first][0]
            yield start - (text[max(start - 1, 0) : start] in ("(", "+")), groups[last][1], endings[digits[end - shared : end]]
        last, end = first - 1, end - taken


@dataclass(frozen=True)
class FieldModel:
    """Log-potentials: per word shape and label, and for two tied words having the same label."""

    shapes: dict[str, tuple[float, ...]]
    neighbour: float
    repeat: float


# A word that no pattern covers starts with odds against a kind that its shape alone cannot
# outweigh; it takes a tie to a known word.  Neighbours only tip the balance.
_SHAPE_LIMIT, _AGAINST, _NEIGHBOUR_LIMIT, _REPEAT_LIMIT = 4.0, 4.5, 0.25, 6.0
# Numbers hardly share seven digits by chance, whatever the corpus, so this tie is not learnt.
_SIMILAR = 6.0


def _agreement(same: int, different: int, limit: float) -> float:
    return float(np.clip(np.log((same + 1) / (different + 1)), 0, limit))


def fit_field(docs: DataFrame, text_col: str = "text") -> FieldModel:
    """Learn each potential by itself from the words that patterns cover; give a bounded sample of documents.

    A word shape gets a potential for a kind if it occurs with it at least twice, so the
    table stays small; ties are counted however rare they are.
    """

    def make():
        def count(texts: list[str]) -> dict[str, object]:
            tallies = []
            for text in texts:
                tally: Counter[str] = Counter()
                if known := pattern_spans(text):
                    words = words_of(text, known)
                    tally.update(f"{label} {shape}" for label, shape in zip(words.labels, words.shapes))
                    for name, ties in (("neighbour", words.neighbours), ("repeat", words.repeats)):
                        for a, b in ties:
                            pair = {words.labels[a], words.labels[b]}
                            if pair != {_NOTHING}:
                                tally[f"{name} {len(pair)}"] += 1
                tallies.append(list(tally.elements()))
            return {"seen": pa.array(tallies, pa.list_(pa.string()))}

        return count

    seen = map_texts(docs, make, "seen array<string>", [], text_col).select(F.explode("seen").alias("seen"))
    kept = (F.col("count") > 1) | F.col("seen").rlike("^(neighbour|repeat) ")
    counts = {r["seen"]: r["count"] for r in seen.groupBy("seen").count().where(kept).toLocalIterator()}
    table: dict[str, np.ndarray] = {}
    for name, n in counts.items():
        label, shape = name.split(" ", 1)
        if label.isdigit():
            table.setdefault(shape, np.full(_NOTHING + 1, 0.1))[int(label)] += n
    shapes = {s: tuple(np.clip(np.log(n[:-1] / n[-1]), -_SHAPE_LIMIT, _SHAPE_LIMIT).tolist()) for s, n in table.items()}
    ties = [
        _agreement(counts.get(f"{name} 1", 0), counts.get(f"{name} 2", 0), limit)
        for name, limit in (("neighbour", _NEIGHBOUR_LIMIT), ("repeat", _REPEAT_LIMIT))
    ]
    return FieldModel(shapes, *ties)


def propagate(unary: np.ndarray, ties: np.ndarray, weights: np.ndarray, rounds: int = MESSAGE_ROUNDS) -> np.ndarray:
    """Label of each node after ``rounds`` of max-product messages along both directions of every tie.

    A message says how much a label of the receiver gains, at best, from the
    sender; ``weights`` is what two tied nodes gain by having the same label.
    """
    if not len(ties):
        return unary.argmax(axis=1)
    sender, receiver = np.concatenate([ties, ties[:, ::-1]]).T
    weight = np.concatenate([weights, weights])[:, None]
    back = np.concatenate([np.arange(len(ties), 2 * len(ties)), np.arange(len(ties))])
    messages = np.zeros((len(sender), unary.shape[1]))
    for _ in range(rounds):
        belief = unary.copy()
        np.add.at(belief, receiver, messages)
        told = belief[sender] - messages[back]
        told -= told.max(axis=1, keepdims=True)
        new = np.maximum(told + weight, 0)
        if np.allclose(new, messages):
            break
        messages = new
    belief = unary.copy()
    np.add.at(belief, receiver, messages)
    return belief.argmax(axis=1)


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return start, end


def _certain(label: int) -> list[float]:
    return [0.0 if k == label else -100.0 for k in range(_NOTHING + 1)]


def _merged(spans: list[Span]) -> list[Span]:
    """Spans in order, those that overlap as one."""
    out: list[Span] = []
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if out and start < out[-1][2]:
            out[-1] = (out[-1][0], out[-1][1], max(end, out[-1][2]))
        else:
            out.append((kind, start, end))
    return out


def added_spans(texts: list[str], known: list[list[Span]], model: FieldModel) -> list[list[Span]]:
    """Spans of each text that only the random field finds."""
    added: list[list[Span]] = [[] for _ in texts]
    nodes: list[tuple[int, int, int]] = []
    unary, ties, weights = [], [], []
    unknown_shape = (-_SHAPE_LIMIT,) * len(KINDS)
    for i, (text, spans) in enumerate(zip(texts, known)):
        # Without a known word every potential is best served by "nothing" throughout.
        if not spans:
            continue
        words = words_of(text, spans)
        similar = similar_numbers(text, spans)
        if _NOTHING not in words.labels and not similar:
            continue
        first = len(nodes)
        for (start, end), shape, label in zip(words.spans, words.shapes, words.labels):
            nodes.append((i, start, end) if label == _NOTHING else (-1, 0, 0))
            if label == _NOTHING:
                unary.append([x - _AGAINST for x in model.shapes.get(shape, unknown_shape)] + [0.0])
            else:
                unary.append(_certain(label))
        for pairs, weight in ((words.neighbours, model.neighbour), (words.repeats, model.repeat)):
            ties += [(first + a, first + b) for a, b in pairs]
            weights += [weight] * len(pairs)
        numbers: dict[int, int] = {}
        for start, end, source in similar:
            if source not in numbers:
                numbers[source] = len(nodes)
                nodes.append((-1, 0, 0))
                unary.append(_certain(spans[source][0]))
            ties.append((numbers[source], len(nodes)))
            weights.append(_SIMILAR)
            nodes.append((i, start, end))
            unary.append([-_AGAINST] * len(KINDS) + [0.0])
    if nodes:
        labels = propagate(np.array(unary), np.array(ties, dtype=np.int64).reshape(-1, 2), np.array(weights))
        for (i, start, end), label in zip(nodes, labels.tolist()):
            if i >= 0 and label != _NOTHING:
                added[i].append((label, *_trimmed(texts[i], start, end)))
    return [_merged(spans) for spans in added]


# Tables -----------------------------------------------------------------------

SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"
_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
)


def trained_on_documents(docs: DataFrame, key: str = "doc_id", max_rows: int = MAX_TRAINING_ROWS) -> FieldModel:
    """Model from a sample of about ``max_rows`` documents."""
    return fit_field(bounded_sample(docs, key, max_rows))


def find_personal_data(docs: DataFrame, model: FieldModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` with the ``spans`` of each whole text, by kind as in ``KINDS``, then start.

    Offsets count code points; ``end`` is exclusive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(texts: list[str]) -> dict[str, object]:
        known = [pattern_spans(text) for text in texts]
        rows = [
            [
                {"kind": KINDS[kind], "start": start, "end": end, "by_pattern": sure}
                for kind, start, end, sure in sorted([(*s, True) for s in spans] + [(*s, False) for s in more])
            ]
            for spans, more in zip(known, added_spans(texts, known, shared.value))
        ]
        return {"spans": pa.array(rows, _SPAN_TYPE)}

    return map_texts(docs, lambda: find, f"spans {SPANS}", keep, text_col)


def mask_texts(docs: DataFrame, model: FieldModel, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``[email]``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != text_col]

    def mask(texts: list[str]) -> dict[str, object]:
        known = [pattern_spans(text) for text in texts]
        return {"__masked": [_masked(*row) for row in zip(texts, known, added_spans(texts, known, shared.value))]}

    masked = map_texts(docs.withColumn("__null", F.col(text_col).isNull()), lambda: mask, "__masked string", [*others, "__null"], text_col)
    text = F.when(~F.col("__null"), F.col("__masked"))
    return masked.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])


def _masked(text: str, known: list[Span], added: list[Span]) -> str:
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in [*known, *added]):
        if end > done:
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind]}]"]
            done = end
    return "".join([*parts, text[done:]])


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of what patterns find, and all spans."""
    docs = documents(spark, data_dir)
    found = find_personal_data(docs, trained_on_documents(docs), ["doc_id"])
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(by_pattern), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
