"""Encoding by marked words, against the sentencepiece library on whole texts. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from macroseries.llm import pieces, words

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  ", "a   b", "▁", "a▁b ▁", "tab\tand\nline  \n", "<s> </s> <unk> <0x41>", "ﬁ ｆｕｌｌ é 😀 \x00", "x" * 5000, "no-space" * 20_000, "ab cd " * 30_000]


def whole(library, text):
    ids = library.encode(text or "", add_bos=True, add_eos=True)
    return ids, library.decode(ids)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.default_model())


def test_documents_match_the_library(spark, library):
    rows = list(enumerate(ODD)) + [(None, "no id"), (1, "the same id")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, ids string, n_tokens int")
    found = pieces.decode_pieces(pieces.encode_pieces(docs)).collect()
    assert pieces.encode_and_decode(docs).collect() == found
    expected = [(i, len(ids), np.array(ids, "<u4").tobytes(), text) for i, t in rows for ids, text in [whole(library, t)]]
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(((r["doc_id"], r["n_tokens"], bytes(r["ids"]), r["text"]) for r in found), key=key) == sorted(expected, key=key)
    assert pieces.decode_pieces(pieces.encode_pieces(docs.limit(0))).count() == 0


def test_random_texts_match_the_library(library):
    draw = random.Random(3)
    texts = ["".join(draw.choice([" ", " ", "the", "un", "ing", "é", "\n", "▁", "1", "😀", "ß", "<", "\xa0"]) for _ in range(draw.randrange(40))) for _ in range(5000)]
    table = pieces.PieceTable(pieces.default_model())
    found = table.encode(next(words.slices(pa.array([t.replace("▁", " ") for t in texts]))))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found.to_pylist()] == [whole(library, t)[0] for t in texts]


def test_a_forgetful_table_gives_the_same_ids(library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 2)
    table = pieces.PieceTable(pieces.default_model())
    for text in ("one two three four", "five six one two", ""):
        ids = table.encode(next(words.slices(pa.array([text]))))[0].as_py()
        assert np.frombuffer(ids, "<u4").tolist() == whole(library, text)[0]
