import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagewise.llm import bpe

TEXTS = [
    "",
    " ",
    "plain words, twice twice",
    "aaaaaaa aaa aa  a",
    "it's we'll  they'd\n\n\tTabs   and  spaces  ",
    "naïve Straße 北京 été 🙂🙂 ２３",
    "x<|endoftext|><|endoftext|> y <|endoftext",
    "a\x1cb !\x1c! c\x85d e ​ f",
    "1234567890" * 50,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def coder():
    return bpe.BytePairCodec(bpe.read_spec())


def ids(coder, texts):
    return [np.frombuffer(x, dtype="<u4").tolist() for x in coder.encode(texts)]


def test_ids_and_decoded_text_equal_the_library(coder, library):
    for text, found in zip(TEXTS, ids(coder, TEXTS)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert found == expected, text
        assert coder.decode(np.array(found, dtype="<u4").tobytes()) == library.decode(expected, skip_special_tokens=False)


def test_every_character_is_split_as_the_library_does(coder, library):
    texts = [f"a{chr(c)}b {chr(c)}! {chr(c)}{chr(c)} " for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, ids(coder, texts), expected) if a != b] == []


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet="ab e't\n.é1-", max_size=60))
def test_random_texts_equal_the_library(coder, library, text):
    assert ids(coder, [text])[0] == library.encode(text, add_special_tokens=False).ids


def test_a_cut_character_decodes_to_replacements(coder, library):
    cut = ids(coder, ["🙂"])[0][:-1]
    assert coder.decode(np.array(cut, dtype="<u4").tobytes()) == library.decode(cut, skip_special_tokens=False)


def test_table_with_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, "same", "x"), (1, "same", "x"), (2, None, "y"), (None, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = bpe.encode_texts(docs, bpe.read_spec(), ["doc_id"]).collect()
    assert sorted((r.doc_id or 0, len(r.ids)) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 0)]
    assert bpe.encode_texts(docs.limit(0), bpe.read_spec(), ["doc_id"]).collect() == []
