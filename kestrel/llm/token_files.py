"""Token ids of a corpus in packed binary files.

A file holds the ids of successive documents, in blocks of 4096.  Little-endian:

======================  =====================================================
``PFR1``                4 bytes
part, number            2 x uint32, the file's place in the corpus order
documents, blocks       2 x uint32
document ids            int64 each
document ends           uint64 each, in ids from the file's start
block starts            uint64 each, in bytes from the first block, and its end
blocks                  see below
======================  =====================================================

A block is patched frame-of-reference: ``minimum`` uint32, ``width`` uint8,
``n`` uint16 (ids), ``exceptions`` uint16, the ids less the minimum in
``width`` bits each, then the exceptions' places (uint16) and full differences
(uint32).  The width fits nine tenths of the block's ids; the rest are exceptions.  With the
block starts, any range of ids can be read without unpacking the others.

Files are written and listed by Spark, so they can lie on any storage it
reaches.  Its text writer ends each with one line feed, which readers ignore.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from kestrel.llm.word_hashing import chunks
from kestrel.session import cut_lineage, fresh_path
from kestrel.sources.tables import read_table

MAGIC = b"PFR1"
BLOCK = 4096
#: Words whose ids a worker keeps between texts; beyond it, it starts again with an empty store.
KEPT_WORDS = 300_000
_BLOCK_HEAD = struct.Struct("<IBHH")
_FILE_HEAD = struct.Struct("<4sIIII")
#: Small Latin letters, which no normalization changes, then other signs than the apostrophe and digits.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def pack_block(ids: np.ndarray, percentile: float = 90) -> bytes:
    """One block of up to 65,535 ids."""
    low = int(ids.min())
    rest = (ids - low).astype(np.uint32)
    width = int(np.percentile(rest, percentile, method="higher")).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, int)
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join([_BLOCK_HEAD.pack(low, width, len(ids), len(over)), np.packbits(bits, bitorder="little").tobytes(),
                     over.astype("<u2").tobytes(), rest[over].astype("<u4").tobytes()])


def unpack_block(data: memoryview) -> np.ndarray:
    """The ids of a block."""
    low, width, n, exceptions = _BLOCK_HEAD.unpack_from(data)
    at = _BLOCK_HEAD.size + (n * width + 7) // 8
    packed = np.frombuffer(data[_BLOCK_HEAD.size:at], np.uint8)
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    rest = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(n).copy()
    places = np.frombuffer(data[at:at + 2 * exceptions], "<u2")
    rest[places] = np.frombuffer(data[at + 2 * exceptions:at + 6 * exceptions], "<u4")
    return rest + np.uint32(low)


def pack_file(part: int, number: int, doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """A file with these documents' ids.  A missing document id is stored as the smallest int64."""
    ids = np.concatenate(documents)
    blocks = [pack_block(ids[a:a + BLOCK]) for a in range(0, len(ids), BLOCK)]
    names = np.array([-2 ** 63 if i is None else i for i in doc_ids], "<i8")
    return b"".join([_FILE_HEAD.pack(MAGIC, part, number, len(doc_ids), len(blocks)), names.tobytes(),
                     np.cumsum([len(d) for d in documents]).astype("<u8").tobytes(),
                     np.cumsum([0, *map(len, blocks)]).astype("<u8").tobytes(), *blocks])


class TokenFile:
    """Random access to the ids of one file's bytes."""

    def __init__(self, data: bytes) -> None:
        magic, self.part, self.number, docs, blocks = _FILE_HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        view, at = memoryview(data), _FILE_HEAD.size
        self.doc_ids = np.frombuffer(view[at:at + 8 * docs], "<i8")
        self.ends = np.frombuffer(view[at + 8 * docs:at + 16 * docs], "<u8").astype(np.int64)
        at += 16 * docs
        self.starts = np.frombuffer(view[at:at + 8 * blocks + 8], "<u8").astype(np.int64)
        self.blocks = view[at + 8 * blocks + 8:]

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (excluded), unpacking only the blocks that hold them."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first = start // BLOCK
        ids = [unpack_block(self.blocks[self.starts[b]:self.starts[b + 1]]) for b in range(first, (end - 1) // BLOCK + 1)]
        return np.concatenate(ids)[start - first * BLOCK:end - first * BLOCK]

    def documents(self) -> Iterator[bytes]:
        """Every document's ids as 32-bit integers, in order; each block is unpacked once."""
        held, first = b"", 0
        blocks = iter(range(len(self.starts) - 1))
        for end in self.ends * 4:
            parts = [held]
            reached = first + len(held)
            while reached < end:
                b = next(blocks)
                parts.append(unpack_block(self.blocks[self.starts[b]:self.starts[b + 1]]).astype("<u4").tobytes())
                reached += len(parts[-1])
            held = b"".join(parts)
            yield held[:end - first]
            held, first = held[end - first:], end


class WordTokens:
    """A tokenizer that remembers words.

    The vocabularies used here split texts at white space before anything
    else, and letters from the signs after them, so a text's ids are those of
    its words in order.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.words = {"": b""}
        # For words of small Latin letters, without normalizing; each ends with an id of a piece marked so.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text."""
        # Lower-case A-Z only, and not where that could turn plain text into a special token.
        lower = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.split_pattern(pc.replace_substring(lower, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        found = self.look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<u4")).take(words.indices)
        bounds = ids.offsets.to_numpy()[split.offsets.to_numpy()]
        return np.split(ids.flatten().to_numpy(), bounds[1:-1])

    def look_up(self, words: list[str]) -> list[bytes]:
        """The ids of every word as 32-bit integers."""
        new = set(words).difference(self.words)
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words = {"": b""}
            new = set(words) - {""}
        plain = {match[0]: match.groups() for match in map(_PLAIN.fullmatch, new) if match}
        self.add(self.encode_plain, {letters for letters, _ in plain.values()})
        self.add(self.encode_any, new.difference(plain).union(signs for _, signs in plain.values()))
        for word, (letters, signs) in plain.items():
            if signs:
                self.words[word] = self.words[letters] + self.words[signs]
        return [self.words[word] for word in words]

    def add(self, encode: Callable[[list[str]], Iterable[bytes]], words: set[str]) -> None:
        missing = list(words.difference(self.words))
        self.words.update(zip(missing, encode(missing)))

    def encode_plain(self, words: list[str]) -> Iterator[bytes]:
        ids = np.array(self.plain.encode_batch_fast([" ".join(words)])[0].ids, "<u4")
        ends = (np.flatnonzero(self.last[ids]) + 1) * 4
        data = ids.tobytes()
        return (data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))

    def encode_any(self, words: list[str]) -> Iterator[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return (np.array(f.ids, "<u4").tobytes() for f in found)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokens:
    """The tokenizer at ``path``, read once in each worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def tokenizer_path() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, file_ids: int = 4_000_000,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending document order.

    A file is closed at the first document end after ``file_ids`` ids.  Null
    texts count as empty; documents without an id come first; rows that repeat
    an id are all written.  Other columns are ignored.  ``path`` must be new.
    """
    end = np.array([end_id], "<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = load_tokenizer(tokenizer), TaskContext.get().partitionId()
        names, documents, held, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pack_file(part, number, names, documents)], pa.binary())], ["data"])

        for batch in batches:
            for first, last in chunks(batch.column(1)):
                texts = batch.column(1).slice(first, last - first).fill_null("")
                for name, ids in zip(batch.column(0).slice(first, last - first).to_pylist(), coder.encode(texts)):
                    names.append(name)
                    documents.append(np.append(ids, end))
                    held += len(documents[-1])
                    if held >= file_ids:
                        yield close()
                        names, documents, held, number = [], [], 0, number + 1
        if names:
            yield close()

    ordered = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    packed = ordered.mapInArrow(pack, "data binary")
    # A string column carries the bytes as they are; one record makes one file.
    packed.select(F.col("data").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                file = TokenFile(data.as_py())
                begins = np.concatenate([[0], file.ends[:-1]])
                sums = [zlib.crc32(ids) for ids in file.documents()]
                names = pa.array(file.doc_ids, mask=file.doc_ids == -2 ** 63)
                n = len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, file.part)), pa.array(np.full(n, file.number)), names, pa.array(begins),
                     pa.array(file.ends - begins), pa.array(sums, pa.int64())],
                    ["part", "number", "doc_id", "begin", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    rows = cut_lineage(files.mapInArrow(read, "part bigint, number bigint, doc_id bigint, begin bigint, n_tokens bigint, ids_crc32 bigint"))
    # One row per file.
    sizes = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", "number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    return rows.join(offsets, ["part", "number"]).select(
        "doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all ``documents`` to packed files in the shared folder and list them as read back."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path())
    return read_token_files(spark, path)
