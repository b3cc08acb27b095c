"""Piece ids against the SentencePiece library's own, and decoding back to the text."""

from __future__ import annotations

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kestrel.llm.piece_coding import PieceModel, decode_pieces, document_pieces, encode_documents, encode_pieces, model_path

#: Made up for the test: white space, marks, bytes, other scripts, one endless word.
ODD = ["", " ", "\n", "  a  b\n c\t", "▁", "a▁b", "<s> <0x0A> </s>", "a\x00b﻿​ é ½", "日本語 ü😀",
       "\r\n\r\nx", "     indented", "ab" * 30_000, "tail   "]


def test_same_ids_as_the_library(spark, sf0001):
    library = SentencePieceProcessor(model_file=model_path())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_pieces(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.pieces == library.encode(texts[r.doc_id]) and r.n_pieces == len(r.pieces) and r.restored


def test_odd_texts():
    library, model = SentencePieceProcessor(model_file=model_path()), PieceModel(model_path())
    for text, ids in zip(ODD, model.encode(ODD)):
        assert ids.tolist() == library.encode(text)
        assert model.decode(ids.tolist()) == library.decode(ids.tolist())


def test_null_repeated_and_clashing(spark):
    rows = [(1, None, 5), (1, "a b", 6), (1, "a b", 6), (None, "", 7)]
    got = encode_documents(spark.createDataFrame(rows, "doc_id bigint, text string, pieces int")).collect()
    assert [(r.n_pieces, r.restored) for r in got] == [(0, True), (2, True), (2, True), (0, True)]
    assert got[0].pieces is None and got[3].pieces == []
    frame = spark.createDataFrame([(None,), ("",), ("x  y\n",)], "t string").coalesce(1)
    ids = encode_pieces(frame.t, model_path())
    assert [r[0] for r in frame.select(ids.alias("ids")).select(decode_pieces(F.col("ids"), model_path())).collect()] == [None, "", "x  y\n"]
    assert encode_documents(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
