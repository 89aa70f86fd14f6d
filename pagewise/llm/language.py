"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and everything else counts as one space.  Each text is
scored as the sum of log-probabilities of its n-grams of one to three
characters, looked up in a small matrix (buckets x languages) that every task
gets.  Texts are hashed and summed in numpy, long ones in pieces.

Texts that are null or have no letter get the language ``und`` and score 0.
Repeated rows each get a row; ties go to the first language in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.batches import bounded_sample, documents, fold, map_texts, slices

UNDETERMINED = "und"
BUCKET_BITS = 16
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
MAX_TRAINING_ROWS = 20_000
HELD_OUT_FOLD = 2
PIECE = 1_000_000

_MULTIPLIER = np.uint32(2654435761)
_SPACE = 32


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob`` has a row per bucket and a last one of zeros, a column per language."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _hashed_ngrams(texts: list[str], cut: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets per order and character, where each text starts, and whether it has a letter.

    A space follows every text.  N-grams that run into the next text get the
    bucket after the last one.  So do those that start in the last characters
    of a text that is ``cut``, as the next piece has them again.
    """
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts = np.concatenate([[0], ends[:-1]])
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = _letters()[codes]
    has_letter = np.logical_or.reduceat(is_letter, starts)
    codes = np.where(is_letter, codes, np.uint32(_SPACE))
    out, state = [], np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, max(ORDERS) + 1):
        ahead = np.full(len(codes), _SPACE, dtype=np.uint32)
        ahead[: len(codes) - n + 1] = codes[n - 1 :]
        state = (state ^ (ahead + np.uint32(n))) * _MULTIPLIER
        if n in ORDERS:
            buckets = ((state ^ (state >> np.uint32(15))) * _MULTIPLIER) >> np.uint32(32 - BUCKET_BITS)
            for back in range(1, n):
                buckets[np.maximum(ends - back, 0)] = 1 << BUCKET_BITS
            for back in range(1, max(ORDERS) + 1):
                buckets[ends[cut] - back] = 1 << BUCKET_BITS
            out.append(buckets)
    return out, starts, has_letter


def _ngrams_in_pieces(texts: list[str]) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]]:
    """The n-grams of all texts, about ``PIECE`` characters at a time; first, which text each piece is from.

    A piece of a long text overlaps the next, so that every n-gram is whole in one of them.
    """
    overlap = max(ORDERS) - 1
    pieces, owners, cut, size = [], [], [], 0
    for owner, text in enumerate(texts):
        text, start, more = text.lower(), 0, True
        while more:
            more = len(text) - start > PIECE + overlap
            pieces.append(text[start : start + PIECE + overlap])
            owners.append(owner)
            cut.append(more)
            start, size = start + PIECE, size + len(pieces[-1])
            if size >= PIECE:
                yield np.array(owners), *_hashed_ngrams(pieces, np.array(cut))
                pieces, owners, cut, size = [], [], [], 0
    if pieces:
        yield np.array(owners), *_hashed_ngrams(pieces, np.array(cut))


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of labelled ``docs`` per language; rows without a language are ignored.

    The counts have at most ``2 ** BUCKET_BITS`` rows per language, however
    many documents there are, so they fit on the driver.
    """
    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                langs = np.array(part.column("lang").to_pylist(), dtype=object)
                texts = np.array([t or "" for t in part.column("text").to_pylist()], dtype=object)
                for lang in set(langs):
                    chosen = list(texts[langs == lang])
                    rows[lang] = rows.get(lang, 0) + len(chosen)
                    total = totals.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, dtype=np.int64))
                    for _, orders, _, _ in _ngrams_in_pieces(chosen):
                        for buckets in orders:
                            total += np.bincount(buckets, minlength=len(total))
        for lang, total in totals.items():
            total[-1] = rows[lang]
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
                names=["lang", "bucket", "n"],
            )

    counts = labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    table = np.zeros(((1 << BUCKET_BITS) + 1, len(languages)))
    table[found["bucket"], np.searchsorted(np.array(languages, dtype=object), found["lang"])] = found["n"]
    prior = np.log(table[-1] / max(table[-1].sum(), 1)) if languages else np.zeros(0)
    smoothed = table[:-1] + SMOOTHING
    log_prob = np.vstack([np.log(smoothed / smoothed.sum(axis=0)), np.zeros(len(languages))])
    return LanguageModel(languages, prior, log_prob.astype(np.float32))


def _identify(model: LanguageModel, texts: list[str]) -> dict[str, object]:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    total = np.tile(model.log_prior, (len(texts), 1))
    has_letter = np.zeros(len(texts), dtype=bool)
    for owners, orders, starts, letters in _ngrams_in_pieces(texts):
        np.logical_or.at(has_letter, owners, letters)
        for buckets in orders:
            np.add.at(total, owners, np.add.reduceat(model.log_prob[buckets], starts, axis=0, dtype=np.float64))
    best = total.argmax(axis=1)
    share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    names = np.array(model.languages, dtype=object)[best]
    return {"lang_pred": list(np.where(has_letter, names, UNDETERMINED)), "score": np.where(has_letter, share, 0.0)}


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` with the likeliest language ``lang_pred`` and its posterior probability ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs, lambda: lambda texts: _identify(shared.value, texts), "lang_pred string, score double", keep, text_col
    )


def trained_on_documents(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Model from a sample of about ``max_rows`` labelled documents outside the held-out fold."""
    usable = docs.where(F.col("lang").isNotNull() & (fold(F.col("doc_id")) != HELD_OUT_FOLD))
    return fit_language_model(bounded_sample(usable, "doc_id", max_rows))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out fold."""
    docs = documents(spark, data_dir)
    found = identify_languages(docs, trained_on_documents(docs), ["doc_id"])
    held_out = F.coalesce(fold(F.col("doc_id")) == HELD_OUT_FOLD, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
