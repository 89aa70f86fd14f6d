"""Byte-level BPE encoding and decoding with a pair occurrence index.

Texts are cut into units (white space and the word after it) and those into the
vocabulary's pieces.  All pieces a task has not met before are merged together:
an index maps each mergeable pair to its positions in all of them, the ranks
that occur are applied in ascending order, each to all its positions at once,
and the lists of the pairs that a merge creates are extended.  A document's ids
are then gathered from the units' ids.

Null and empty texts have no ids and decode to an empty text.  Repeated rows each get a row.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from pagewise.llm.batches import documents, map_texts

TOKENIZER_FILE = "byte_bpe_50k.json"
# The characters that Unicode lists as white space.
_SPACES = r"\t-\r \x85\xa0  -     　"
_UNIT = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
# The split pattern of this family of vocabularies.
_PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^S\p{L}\p{N}]+|[S]+(?![^S])|[S]+".replace("S", _SPACES)
)
_KNOWN_UNITS = 500_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class _Units(dict):
    """Number of each unit of text; units met for the first time are numbered and listed in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, unit: str) -> int:
        number = self[unit] = len(self)
        self.new.append(unit)
        return number


class BytePairCodec:
    """Encoder and decoder for the vocabulary in ``spec``, the text of a tokenizer's JSON file."""

    def __init__(self, spec: str):
        loaded = json.loads(spec)
        vocab = loaded["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        characters = byte_characters()
        self._byte_id = np.array([vocab[c] for c in characters], dtype=np.int64)
        self._width = max([*vocab.values(), *self.special.values()]) + 1
        keys, made = [], []
        for merge in loaded["model"]["merges"]:
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            keys.append(vocab[a] * self._width + vocab[b])
            made.append(vocab[a + b])
        self._made = np.array(made, dtype=np.int64)
        order = np.argsort(keys)
        self._pair_keys, self._pair_ranks = np.array(keys, dtype=np.int64)[order], order
        to_byte = {c: b for b, c in enumerate(characters)}
        spelled = [b""] * self._width
        for token, i in vocab.items():
            spelled[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self._spelled = spelled
        self._units = _Units()
        self._unit_ids: list[bytes] = []

    # Merging ------------------------------------------------------------------

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where the pair never merges."""
        keys = left * self._width + right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == keys, self._pair_ranks[at], -1)

    def merge_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, merged within itself only, as little-endian unsigned 32-bit integers."""
        # A separator of id -1 follows each piece; it pairs with nothing.
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        raw = np.frombuffer(b"\0".join([*pieces, b""]), dtype=np.uint8)
        symbol = self._byte_id[raw]
        ends = np.cumsum(lengths + 1) - 1
        symbol[ends] = -1
        size = len(symbol)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        rank_at = np.full(size, -1)  # of the pair that starts at a position; -1 where none does
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            right = symbol[after[positions]]
            ranks = np.where(right >= 0, self._ranks(symbol[positions], right), -1)
            rank_at[positions] = ranks
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, found in zip(ranks[np.concatenate([[0], cuts])].tolist(), np.split(positions, cuts)):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(found)

        alive = np.ones(size, dtype=bool)
        add(np.flatnonzero(symbol >= 0))
        while active:
            rank = heapq.heappop(active)
            # A position may be listed twice, or have been merged away or got another neighbour by now.
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[(rank_at[at] == rank) & (np.diff(at, prepend=-1) > 0)]
            if len(at) > 1:
                # In a run such as "aaa" pairs overlap: from the left, every second one merges.
                chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
                if chained.any():
                    number = np.arange(len(at))
                    start = np.maximum.accumulate(np.where(chained, 0, number))
                    at = at[(number - start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at] = self._made[rank]
            alive[gone] = False
            rank_at[gone] = -1
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            add(np.concatenate([at, left[symbol[left] >= 0]]))
        kept = np.flatnonzero(alive)
        flat = symbol[kept].astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(kept, ends)).tolist()
        return [flat[start:end] for start, end in zip([0, *(c + 4 for c in cuts)], cuts)]

    def _learn(self, units: list[str]) -> None:
        """Append the ids of units not met before."""
        places: dict[str, int] = {}
        spans = [[places.setdefault(piece, len(places)) for piece in _PIECE.findall(unit)] for unit in units]
        merged = self.merge_pieces([piece.encode() for piece in places])
        self._unit_ids += [merged[s[0]] if len(s) == 1 else b"".join([merged[i] for i in s]) for s in spans]

    # Texts --------------------------------------------------------------------

    def _parts(self, text: str) -> list[str]:
        """The text cut at special tokens, which stand at the odd places."""
        if not self.special or not self._special.search(text):
            return [text]
        cut, at = [], 0
        for found in self._special.finditer(text):
            cut += [text[at : found.start()], found[0]]
            at = found.end()
        return [*cut, text[at:]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._units) > _KNOWN_UNITS:
            self._units, self._unit_ids = _Units(), []
        number = self._units.__getitem__
        # Special tokens stand at the odd places of a cut text.
        numbered = [
            [part if i % 2 else list(map(number, _UNIT.findall(part))) for i, part in enumerate(self._parts(text))]
            for text in texts
        ]
        if self._units.new:
            self._learn(self._units.new)
            self._units.new = []
        ids = self._unit_ids.__getitem__
        return [
            b"".join([
                self.special[part].to_bytes(4, "little") if i % 2 else b"".join(map(ids, part))
                for i, part in enumerate(parts)
            ])
            for parts in numbered
        ]

    def decode(self, ids: bytes) -> str:
        """Text of little-endian unsigned 32-bit ids; bytes that are not UTF-8 become U+FFFD."""
        spelled = self._spelled
        return b"".join([spelled[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(spec: str) -> BytePairCodec:
    """One codec per vocabulary and Python process; tasks that reuse the process share what it has learnt."""
    return BytePairCodec(spec)


def read_spec(tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Text of a tokenizer file; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def map_encoded(
    docs: DataFrame, spec: str, derive: Callable[[BytePairCodec, bytes], tuple], schema: str, keep: list[str], text_col: str = "text"
) -> DataFrame:
    """Columns ``keep`` with what ``derive`` makes of each text's ids, a value per column of ``schema``."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    names = [part.split()[0] for part in schema.split(",")]

    def make():
        coder = codec(shared.value)

        def run(texts: list[str]) -> dict[str, object]:
            rows = [derive(coder, ids) for ids in coder.encode(texts)]
            return dict(zip(names, zip(*rows)))

        return run

    return map_texts(docs, make, schema, keep, text_col)


def encode_texts(docs: DataFrame, spec: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` with the token ids ``ids`` (array<int>) of each whole text."""
    return map_encoded(docs, spec, lambda _, ids: (np.frombuffer(ids, dtype="<i4"),), "ids array<int>", keep, text_col)


def document_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text decoded from them."""

    def digests(coder: BytePairCodec, ids: bytes) -> tuple[int, str, str]:
        text = coder.decode(ids).encode("utf-8")
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_encoded(documents(spark, data_dir), read_spec(tokenizer_dir), digests, schema, ["doc_id"])
