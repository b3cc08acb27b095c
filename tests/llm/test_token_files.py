"""Packed files against the tokenizer's own ids of whole texts."""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kestrel.llm.token_files import (BLOCK, TokenFile, document_token_files, load_tokenizer, pack_block, pack_file,
                                     read_token_files, tokenizer_path, unpack_block, write_token_files)


def expected(docs):
    tokenizer, start, rows = whole_text_tokenizer(), 0, []
    for i, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        rows.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return rows


def test_whole_table(spark, sf0001):
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect())
    assert sorted(map(tuple, document_token_files(spark, sf0001).collect())) == expected(docs)


def test_many_files_and_odd_rows(spark, scratch):
    docs = [(None, "first"), (-5, None), (2, ""), (2, ""), (7, "x " * 9000), (8, "A, b. <|ENDOFTEXT|>")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs][::-1], "doc_id bigint, text string, data int")
    write_token_files(frame, f"{scratch}/files", tokenizer_path(), file_ids=3)
    got = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    assert list(map(tuple, got)) == expected(docs)


def test_no_rows(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), f"{scratch}/files", tokenizer_path())
    assert read_token_files(spark, f"{scratch}/files").collect() == []


@given(st.lists(st.integers(0, 2 ** 32 - 1), min_size=1, max_size=300))
def test_block_round_trip(ids):
    assert unpack_block(memoryview(pack_block(np.array(ids, np.uint32)))).tolist() == ids


def test_random_access():
    ids = np.random.default_rng(1).integers(0, 50_000, 3 * BLOCK + 7).astype(np.uint32)
    file = TokenFile(pack_file(0, 0, [1, 2], [ids[:5000], ids[5000:]]) + b"\n")
    for a, b in [(0, 1), (BLOCK - 1, BLOCK + 1), (5000, len(ids)), (9, 9), (100, 2 * BLOCK)]:
        assert (file.read(a, b) == ids[a:b]).all()


@settings(deadline=None, max_examples=500)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aAñß#.,'s \n<|é\u0301")), max_size=40))
def test_words_give_the_ids_of_the_text(text):
    ids = load_tokenizer(tokenizer_path()).encode(pa.array(["", text, "a"]))[1].tolist()
    assert ids == whole_text_tokenizer().encode(text, add_special_tokens=False).ids


@cache
def whole_text_tokenizer():
    return Tokenizer.from_file(tokenizer_path())
