"""Ratcliff/Obershelp similarity of normalised keys.

``ratio(a, b) = 2M / (len a + len b)``, where ``M`` is the length of the
longest common substring (earliest in ``a``, then earliest in ``b``) plus,
recursively, the matches left and right of it.  Two empty keys score 1.

The ratio needs a per-pair dynamic programme, which no built-in expression
computes, so it runs as an Arrow-batched pandas UDF.  Callers first discard
pairs natively with :func:`ratio_upper_bound`: since ``M <= min(len a,
len b)``, a pair whose bound is below the threshold can never qualify.
Two more bounds run on arrays of pairs before the full ratio.  Matched
characters pair equal characters one to one, so ``M`` is at most the multiset
overlap of the two keys; and they come in the same order in both, so it is at
most their longest common subsequence.  Few pairs that score lower are left.
"""

from __future__ import annotations

from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

MATCH_THRESHOLD = 0.7
# Characters count as equal here if their code points are equal modulo this number, which tells a-z and 0-9 apart.
_CLASSES = 39
_BITS = 64
_PAIRS_AT_ONCE = 20_000
_EXACT_AT_ONCE = 1_000
# Words whose lowest n bits are set.
_BELOW = np.array([2**n - 1 for n in range(_BITS + 1)], dtype=np.uint64)
_CELLS_AT_ONCE = 200_000
# Keeps the bounds above the ratio as it is rounded.
_ROUNDING = 1e-9


def ratio(a: str, b: str) -> float:
    """Similarity of two keys; ``a`` is the span key, ``b`` the annotation key."""
    if not a and not b:
        return 1.0
    # The automatic junk heuristic would discard frequent characters of long
    # keys; the ratio is defined on plain longest common substrings.
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


class _Keys:
    """Keys as arrays: their ``lengths``, and each character's class, which is its own for letters and digits of ASCII."""

    def __init__(self, keys: Sequence[str]):
        self.keys = keys
        self.lengths = np.array([len(k) for k in keys], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.frombuffer("".join(keys).encode("utf-32-le", "surrogatepass") or bytes(4), dtype=np.uint32)
        self.classes = self.codes[: self.lengths.sum()].astype(np.int64) % _CLASSES

    def counts(self, most: int) -> np.ndarray:
        """How often each class occurs in each key, up to ``most``; a row per class."""
        cells = self.classes * len(self.keys) + np.repeat(np.arange(len(self.keys)), self.lengths)
        found = np.bincount(cells, minlength=_CLASSES * len(self.keys)).reshape(_CLASSES, -1)
        return np.minimum(found, most).astype(np.min_scalar_type(most))

    def places(self) -> np.ndarray:
        """The places of each class in each key as bits, for the first ``_BITS`` places."""
        out = np.zeros((len(self.keys), _CLASSES + 1), dtype=np.uint64)
        for place in range(min(_BITS, self.lengths.max(initial=0))):
            longer = np.flatnonzero(self.lengths > place)
            out[longer, self.classes[self.starts[longer] + place]] |= np.uint64(1 << place)
        return out

    def by_place(self, most: int) -> np.ndarray:
        """The class at each of the first ``most`` places of each key, or one of its own past the end; a row per place."""
        place = np.arange(len(self.classes)) - np.repeat(self.starts, self.lengths)
        out = np.full((min(most, self.lengths.max(initial=0)), len(self.keys)), _CLASSES)
        inside = place < len(out)
        out[place[inside], np.repeat(np.arange(len(self.keys)), self.lengths)[inside]] = self.classes[inside]
        return out


def _reaches(matched: np.ndarray, total: np.ndarray, threshold: float) -> np.ndarray:
    return 2.0 * matched >= threshold * total - _ROUNDING * total


def _in_common_order(a: _Keys, b: _Keys, i: np.ndarray, j: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs can still reach ``threshold`` by the longest sequence of characters that both keys have in this order."""
    places, total = a.places().ravel(), a.lengths[i] + b.lengths[j]
    possible = np.ones(len(i), dtype=bool)
    short = np.flatnonzero((a.lengths[i] <= _BITS) & (b.lengths[j] <= 4 * _BITS))
    kinds = b.by_place(4 * _BITS)
    for start in range(0, len(short), _PAIRS_AT_ONCE):
        at = short[start : start + _PAIRS_AT_ONCE]
        own, other = i[at] * (_CLASSES + 1), j[at]
        free = np.full(len(at), ~np.uint64(0))
        for kind in kinds[: b.lengths[other].max(initial=0)]:
            hit = free & places.take(own + kind.take(other))
            free = (free + hit) | (free - hit)
        possible[at] = _reaches(np.bitwise_count(~free).astype(np.int64), total[at], threshold)
    return possible


def _shared_places(a: _Keys, b: _Keys, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Per pair and character of its first key, the places in the second key with the same character, as bits of one or more words."""
    own, other = a.lengths[i], b.lengths[j]
    place, most = np.arange(own.max(initial=0)), other.max(initial=0)
    inside = place < own[:, None]
    chars = a.codes[np.where(inside, a.starts[i][:, None] + place, 0)]
    out = np.zeros((*chars.shape, most // _BITS + 1), dtype=np.uint64)
    for n in range(most):
        here = np.flatnonzero(other > n)
        same = (chars[here] == b.codes[b.starts[j[here]] + n][:, None]) & inside[here]
        out[here, :, n // _BITS] |= same.astype(np.uint64) << np.uint64(n % _BITS)
    return out


def _next_places(places: np.ndarray) -> np.ndarray:
    """All places moved on by one."""
    out = places << np.uint64(1)
    out[..., 1:] |= places[..., :-1] >> np.uint64(_BITS - 1)
    return out


def _matched(places: np.ndarray) -> np.ndarray:
    """Number of matched characters of each pair, from its shared places.

    All pairs take each step together.  A part of a pair is a range of characters of each
    key.  Runs of equal characters grow by one until only the longest are left; the parts
    left and right of the first of these come next.
    """
    count, width, words = places.shape
    out, place, word = np.zeros(count, dtype=np.int64), np.arange(width), np.arange(words) * _BITS
    # Per part: its pair, and where it starts and stops in the first and in the second key.
    parts = np.stack([np.arange(count), *(np.full(count, n) for n in (0, width, 0, words * _BITS))])
    while parts.size:
        pair, start, stop, left, right = parts
        mask = _BELOW[np.clip(right[:, None] - word, 0, _BITS)] & ~_BELOW[np.clip(left[:, None] - word, 0, _BITS)]
        inside = (place >= start[:, None]) & (place < stop[:, None])
        single = np.where(inside[:, :, None], places[pair] & mask[:, None], np.uint64(0))
        at = np.flatnonzero(single.any(axis=(1, 2)))
        runs, size, found = single[at], 1, [np.zeros((5, 0), dtype=np.int64)]
        while len(at):
            longer = np.zeros_like(runs)
            longer[:, 1:] = single[at, 1:] & _next_places(runs[:, :-1])
            grows = longer.any(axis=(1, 2))
            done, ends = at[~grows], runs[~grows]
            end = ends.any(axis=2).argmax(axis=1)
            ends = ends[np.arange(len(done)), end]
            first = (ends != 0).argmax(axis=1)
            bits = ends[np.arange(len(done)), first]
            other = first * _BITS + np.bitwise_count(~bits & (bits - np.uint64(1)))
            np.add.at(out, pair[done], size)
            found.append(np.stack([pair[done], start[done], end - size + 1, left[done], other - size + 1]))
            found.append(np.stack([pair[done], end + 1, stop[done], other + 1, right[done]]))
            runs, at, size = longer[grows], at[grows], size + 1
        parts = np.concatenate(found, axis=1)
        parts = parts[:, (parts[1] < parts[2]) & (parts[3] < parts[4])]
    return out


def _exact_ratios(a: _Keys, b: _Keys, i: np.ndarray, j: np.ndarray, threshold: float) -> np.ndarray:
    """Ratios of the pairs of the ``i``-th and ``j``-th keys, NaN below ``threshold``."""
    out = np.full(len(i), np.nan)
    possible = np.flatnonzero(_in_common_order(a, b, i, j, threshold))
    short = np.maximum(a.lengths[i[possible]], b.lengths[j[possible]]) <= 4 * _BITS
    for n in possible[~short]:
        out[n] = ratio(a.keys[i[n]], b.keys[j[n]])
    few = possible[short]
    for start in range(0, len(few), _EXACT_AT_ONCE):
        at = few[start : start + _EXACT_AT_ONCE]
        total = a.lengths[i[at]] + b.lengths[j[at]]
        matched = _matched(_shared_places(a, b, i[at], j[at]))
        out[at] = np.where(total == 0, 1.0, 2.0 * matched / np.maximum(total, 1))
    out[out < threshold] = np.nan
    return out


def ratios_at_least(a: pd.Series, b: pd.Series, threshold: float) -> np.ndarray:
    """Exact ratios of the pairs, NaN where a pair scores below ``threshold``."""
    out = np.full(len(a), np.nan)
    (i, left), (j, right) = pd.factorize(a.to_numpy(dtype=object)), pd.factorize(b.to_numpy(dtype=object))
    known = np.flatnonzero((i >= 0) & (j >= 0))
    if len(known):
        left, right, i, j = _Keys(left), _Keys(right), i[known], j[known]
        most = int(min(left.lengths.max(), right.lengths.max()))
        shared = np.minimum(left.counts(most)[:, i], right.counts(most)[:, j]).sum(axis=0, dtype=np.int64)
        possible = np.flatnonzero(_reaches(shared, left.lengths[i] + right.lengths[j], threshold))
        out[known[possible]] = _exact_ratios(left, right, i[possible], j[possible], threshold)
    return out


def similar_pairs(a: Sequence[str], b: Sequence[str], threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all pairs of a key of ``a`` and one of ``b``, those that score at least ``threshold``: both positions and the ratio."""
    # Keys are taken by length, so that each part meets only keys of lengths that can be similar.
    orders = [np.argsort([len(k) for k in keys], kind="stable") for keys in (a, b)]
    left, right = (_Keys([keys[n] for n in order]) for keys, order in zip((a, b), orders))
    most = int(min(left.lengths.max(initial=0), right.lengths.max(initial=0)))
    counts, others = left.counts(most), right.counts(most)
    step = max(1, _CELLS_AT_ONCE // max(1, len(b)))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(a), step):
        lengths = left.lengths[start : start + step]
        first = np.count_nonzero(~_reaches(right.lengths, lengths[0] + right.lengths, threshold))
        last = np.count_nonzero(_reaches(lengths[-1], lengths[-1] + right.lengths, threshold))
        shared = np.zeros((len(lengths), max(0, last - first)), dtype=counts.dtype)
        least = np.empty_like(shared)
        for mine, other in zip(counts[:, start : start + step], others[:, first : first + shared.shape[1]]):
            shared += np.minimum(mine[:, None], other, out=least)
        # Few lengths occur, so the least overlap is found per length, and compared as a small number.
        different, which = np.unique(lengths, return_inverse=True)
        total = different[:, None] + right.lengths[first : first + shared.shape[1]]
        needed = np.minimum(np.ceil((threshold * total - _ROUNDING * total) / 2), most + 1).clip(0).astype(np.min_scalar_type(most + 1))
        i, j = np.nonzero(shared >= needed[which])
        found.append((i + start, j + first))
    i, j = (np.concatenate(part) for part in zip(*found))
    ratios = _exact_ratios(left, right, i, j, threshold)
    kept = ~np.isnan(ratios)
    return orders[0][i[kept]], orders[1][j[kept]], ratios[kept]


def _ratio_udf(threshold: float):
    @pandas_udf(T.DoubleType())
    def ratio_at_least(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(ratios_at_least(a, b, threshold), dtype="float64")

    # Else a filter on the result would be pushed below it and score every pair twice.
    return ratio_at_least.asNondeterministic()


def ratio_upper_bound(a: Column, b: Column) -> Column:
    """``2 * min(len) / (len a + len b)``: no pair scores above it; 1 for two empty keys."""
    la, lb = F.length(a), F.length(b)
    return F.when(la + lb == 0, F.lit(1.0)).otherwise(2.0 * F.least(la, lb) / (la + lb))


def similarity(a: Column, b: Column, threshold: float = 0.0) -> Column:
    """The ratio when it reaches ``threshold``, else null.

    Equal keys score 1 natively; the other pairs are scored in Python.
    """
    udf = _ratio_udf(float(threshold))
    scored = F.nanvl(udf(a, b), F.lit(None).cast("double"))
    return F.when(a == b, F.lit(1.0)).otherwise(scored)
