"""Packing tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths).  Pieces come longest first, and each goes to the open
sequence that keeps the smallest weighted norm of what is left of all three, or
whose remaining capacities point most the same way as the piece, among those
that still fit it in every respect.

Pieces are dealt at random into groups of bounded size, and each group is packed
by itself; at most its last sequences stay partly empty.

Null and empty texts are packed as their end-of-document id alone.  Repeated rows are each packed.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagewise.llm.batches import documents, map_texts
from pagewise.llm.bpe import byte_characters, read_spec
from pagewise.session import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
GROUP_PIECES = 5_000
_KNOWN_WORDS = 800_000


# Tokens -----------------------------------------------------------------------


class WordEncoder(dict):
    """Ids of words, as little-endian unsigned 32-bit integers, remembered for the words met so far.

    For vocabularies that drop white space: a text's ids are those of its words.
    With ``special_as_text``, the strings of special tokens are ordinary text.
    """

    # Words of such letters are lower-cased and merged as they are.
    _PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
    # What str.split() takes for white space, but Unicode does not.
    _NO_SPACE = re.compile("[\x1c-\x1f]")

    def __init__(self, spec: str, special_as_text: bool = False):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._shown = dict(enumerate(byte_characters()))

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = self._PLAIN.fullmatch(word)
        if not plain:
            ids = self._encode(word)
        elif plain[2]:
            ids = self[plain[1]] + (self[plain[2]] if plain[2] in self else self._encode(plain[2]))
        else:
            letters = word.lower().encode().decode("latin-1").translate(self._shown)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(letters)])
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self._NO_SPACE.search(text):
            return self._encode(text)
        if len(self) > _KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_encoder(spec: str, special_as_text: bool = False) -> WordEncoder:
    """One encoder per vocabulary and Python process."""
    return WordEncoder(spec, special_as_text)


_PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
_PIECE_TYPE = pa.list_(
    pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
)


def cut_documents(
    docs: DataFrame, spec: str, keep: list[str], text_col: str = "text", most_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Columns ``keep`` with the pieces of each whole text, whose ids ``end_id`` closes.

    Documents of up to ``most_tokens`` are one piece; longer ones are cut into
    pieces of that length and a last one that may be shorter.  ``start`` counts
    the document's ids before the piece.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    closing = end_id.to_bytes(4, "little")

    def make():
        encoder = word_encoder(shared.value)

        def cut(texts: list[str]) -> dict[str, object]:
            rows = []
            for text in texts:
                ids = encoder.encode(text) + closing
                parts = [ids[at : at + 4 * most_tokens] for at in range(0, len(ids), 4 * most_tokens)]
                rows.append([(i, i * most_tokens, len(p) // 4, zlib.crc32(p)) for i, p in enumerate(parts)])
            return {"__pieces": pa.array(rows, _PIECE_TYPE)}

        return cut

    return map_texts(docs, make, f"__pieces {_PIECES}", keep, text_col).select(*keep, F.inline("__pieces"))


# Packing ----------------------------------------------------------------------


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds, and what each of tokens, documents and attention cost weighs in the choice."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    by_dot_product: bool = False


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence of each piece and its offset there; pieces may not exceed the capacities on their own."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.float64)
    demand = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2]) / limits[:, None]
    if len(lengths) and demand.max() > 1:
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    weights = np.array(capacity.weights)
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    used = np.zeros(len(lengths), dtype=np.int64)
    # Of the open sequences: what is left of each capacity, as a share, and their numbers.
    room, numbers = np.empty((3, len(lengths))), np.empty(len(lengths), dtype=np.int64)
    n_open = opened = 0
    order = np.argsort(-lengths, kind="stable")
    least = demand[:, order[-1]] if len(order) else None
    slack = 1e-9
    for step, i in enumerate(order):
        need = demand[:, i]
        if step % 128 == 0 and n_open:
            # Sequences that cannot take even the smallest piece are done.
            alive = np.flatnonzero((room[:, :n_open] + slack >= least[:, None]).all(axis=0))
            room[:, : len(alive)], numbers[: len(alive)] = room[:, alive], numbers[alive]
            n_open = len(alive)
        left = room[:, :n_open]
        fits = np.flatnonzero((left[0] + slack >= need[0]) & (left[1] + slack >= need[1]) & (left[2] + slack >= need[2]))
        if len(fits):
            candidates = left[:, fits]
            if capacity.by_dot_product:
                at = fits[(weights * need @ candidates).argmax()]
            else:
                at = fits[(weights @ (candidates - need[:, None]) ** 2).argmin()]
        else:
            at, numbers[n_open], room[:, n_open] = n_open, opened, 1.0
            n_open, opened = n_open + 1, opened + 1
        room[:, at] -= need
        chosen = numbers[at]
        sequence[i], offset[i] = chosen, used[chosen]
        used[chosen] += lengths[i]
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), length_col: str = "length", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    Offsets are gapless from 0.  Pieces need a length of at least one token.
    """
    stored = materialize(pieces)
    groups = max(-(-stored.count() // group_pieces), 1)
    # The stored table gives every row the same number whenever it is read.
    dealt = stored.withColumn("__group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("int"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group[length_col].to_numpy(dtype=np.int64), capacity)
        packed = group.drop(columns="__group")
        return packed.assign(sequence_id=(group["__group"].to_numpy(dtype=np.int64) << 32) + sequence, offset=offset)

    schema = stored.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")
    return dealt.drop("sequence_id", "offset").groupBy("__group").applyInPandas(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    spec = read_spec(tokenizer_dir, TOKENIZER_FILE)
    return pack_pieces(cut_documents(documents(spark, data_dir), spec, ["doc_id"]))
