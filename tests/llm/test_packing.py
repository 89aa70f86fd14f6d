import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagewise.llm import packing


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder():
    return packing.WordEncoder(packing.read_spec(None, packing.TOKENIZER_FILE))


def ids(encoder, text):
    return np.frombuffer(encoder.encode(text), dtype="<u4").tolist()


def test_ids_equal_the_library_for_every_character(encoder, library):
    texts = [f"a{chr(c)}b {chr(c)}! É{chr(c)} Don't IT'S, x<|endoftext|>y." for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, e in zip(texts, expected) if ids(encoder, t) != e] == []


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet="abÉß e'sT\n.,!1-", max_size=60))
def test_ids_of_random_texts_equal_the_library(encoder, library, text):
    assert ids(encoder, text) == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=80), st.integers(1, 8), st.integers(5_000, 20_000), st.booleans())
def test_no_sequence_exceeds_any_capacity(lengths, most, attention, by_dot_product):
    lengths = np.array(lengths, dtype=np.int64)
    lengths = lengths[lengths**2 <= attention]
    capacity = packing.Capacity(100, most, attention, by_dot_product=by_dot_product)
    sequence, offset = packing.best_fit(lengths, capacity)
    for s in set(sequence.tolist()):
        own = sequence == s
        order = np.argsort(offset[own])
        assert offset[own][order].tolist() == [0, *np.cumsum(lengths[own][order])[:-1]]
        assert lengths[own].sum() <= 100 and own.sum() <= most and (lengths[own] ** 2).sum() <= attention


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=300), st.integers(1, 8), st.booleans())
def test_every_piece_goes_to_the_best_sequence_that_takes_it(lengths, most, by_dot_product):
    capacity = packing.Capacity(100, most, 12_000, by_dot_product=by_dot_product)
    sequence, _ = packing.best_fit(np.array(lengths, dtype=np.int64), capacity)
    rooms = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = [lengths[i] / 100, 1 / most, lengths[i] ** 2 / 12_000]
        badness = {}
        for s, room in enumerate(rooms):
            if all(r + 1e-9 >= n for r, n in zip(room, need)):
                terms = [-n * r if by_dot_product else (r - n) ** 2 for r, n in zip(room, need)]
                badness[s] = sum(w * t for w, t in zip(capacity.weights, terms))
        if badness:
            assert badness[sequence[i]] <= min(badness.values()) + 1e-9
        else:
            assert sequence[i] == len(rooms)
            rooms.append([1.0, 1.0, 1.0])
        rooms[sequence[i]] = [r - n for r, n in zip(rooms[sequence[i]], need)]


def test_sequences_are_nearly_full():
    lengths = np.random.default_rng(1).integers(1, 1500, 3000)
    sequence, _ = packing.best_fit(lengths, packing.Capacity())
    assert sequence.max() + 1 <= -(-lengths.sum() // packing.SEQUENCE_TOKENS) * 1.01 + 1


def test_a_piece_beyond_the_capacity_is_refused():
    with pytest.raises(ValueError):
        packing.best_fit(np.array([5000]), packing.Capacity())


def test_odd_rows(spark, library):
    long = "some words " * 5000
    rows = [(1, None, "a"), (2, "", "a"), (3, "Two words", "a"), (3, "Two words", "a"), (None, long, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    spec = packing.read_spec(None, packing.TOKENIZER_FILE)
    found = packing.pack_pieces(packing.cut_documents(docs, spec, ["doc_id", "offset"])).collect()
    whole = library.encode(long, add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
    pieces = sorted((r for r in found if r.doc_id is None), key=lambda r: r.piece)
    assert [r.start for r in pieces] == list(range(0, len(whole), packing.SEQUENCE_TOKENS))
    for r in pieces:
        assert r.ids_crc32 == zlib.crc32(np.array(whole[r.start : r.start + r.length], dtype="<u4").tobytes())
    assert sorted(r.length for r in found if r.doc_id is not None) == [1, 1, 3, 3]
    # The five short pieces and the rest of the long text share a sequence.
    assert len({r.sequence_id for r in found}) == -(-(len(whole) + 8) // packing.SEQUENCE_TOKENS)
    assert packing.pack_pieces(packing.cut_documents(docs.limit(0), spec, ["doc_id"])).collect() == []
