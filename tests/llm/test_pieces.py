"""Piece ids against the SentencePiece library."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.llm.pieces import PieceCodec, codec, decode_pieces, default_model, encode_pieces


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=default_model())


def ids_of(texts):
    ids, at = codec(default_model()).encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "   ", "\n", "\t", "a", "aa", "the", "ing", "tion", "es", "ss", "lll", "é", "ß", "喜", "▁", "<s>", "<0x0A>", "0", "00", ".", "...", "Ａ", "==", "ation", "er", "st"]), max_size=25).map("".join))
def test_same_ids_as_the_library(library, text):
    assert ids_of([text, "b"]) == [library.encode(text), library.encode("b")]
    assert codec(default_model()).decode(np.array(library.encode(text), np.int32)) == text.replace("▁", " ")


def test_long_text_without_spaces(library):
    text = "internationalisationlyerestthe" * 400
    assert ids_of([text]) == [library.encode(text)]
    assert len(list(codec(default_model()).stream(text))) > 10  # committed in portions


def test_short_units_are_searched_together(library, monkeypatch):
    """Made-up words between spaces, some with characters that have no piece; only the long one is searched alone."""
    alone, stream = [], PieceCodec.stream
    monkeypatch.setattr(PieceCodec, "stream", lambda self, unit: alone.append(unit) or stream(self, unit))
    long = "erwhthattion" * 9
    texts = [f"shreonlyea, {long} 喜\U0001f9ff\U0001f9ff.\nEses", "", "onwhblere  $$$" + " tionoire\0a" * 3, None, long]
    assert ids_of(texts) == [library.encode(text or "") for text in texts]
    assert alone == ["▁" + long]


def test_whole_documents(spark, library):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text", "lang")
    for row in decode_pieces(encode_pieces(docs, default_model()), default_model()).collect():
        assert row.piece_ids == library.encode(row.text) and row.decoded == row.text


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (2, "a", None), (2, "a", None)], "doc_id long, text string, piece_ids int")
    rows = decode_pieces(encode_pieces(docs, default_model()), default_model()).collect()
    assert sorted((len(r.piece_ids), r.decoded) for r in rows) == [(0, ""), (0, ""), (1, "a"), (1, "a")]
    assert encode_pieces(docs.limit(0), default_model()).count() == 0
