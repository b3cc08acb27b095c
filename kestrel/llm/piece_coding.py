"""SentencePiece encoding and decoding of whole texts.

A model file's pieces never reach beyond a marked word (a word with the space
marks before it), so a text's ids are those of its words.  The distinct marked
words of many texts are sorted, which lays them out as a depth-first walk of
their prefix tree; a Viterbi pass over that walk keeps the forward scores of
the prefix that a word shares with the one before and goes on from there.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kestrel.llm.word_hashing import chunks
from kestrel.sources.tables import read_table

MARK = "▁"
#: Words whose ids a worker keeps between texts; beyond it, it starts again with an empty store.
KEPT_WORDS = 100_000
#: Bytes of text that are coded together.
CHUNK = 1_000_000


class PieceModel:
    """A byte-pair model with byte fallback, read from a SentencePiece model file."""

    def __init__(self, path: str) -> None:
        self.processor = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces = model.id_to_piece(list(ids))
        self.ids = {p: i for i, p in zip(ids, pieces)
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if any(MARK in p.lstrip(MARK) or "\n" in p for p in self.ids):
            raise ValueError(f"{path} has pieces that reach beyond a marked word")
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.scores = model.get_score(list(ids))
        self.sizes = list(map(len, pieces))
        # A state is a text that some piece begins with: the longest such end of what was read.
        self.states = {"": 0}
        for piece in self.ids:
            for end in range(1, len(piece) + 1):
                self.states.setdefault(piece[:end], len(self.states))
        self.state_texts = list(self.states)
        #: For each state the pieces that end there, longest first: id, length, score.
        self.ending = [[(self.ids[x], len(x), self.scores[self.ids[x]]) for x in (text[k:] for k in range(len(text)))
                        if x in self.ids] for text in self.state_texts]
        self.next_state: dict[tuple[int, str], int] = {}
        self.texts = [b"" if model.is_control(i) else p.replace(MARK, " ").encode() for i, p in zip(ids, pieces)]
        for byte, i in enumerate(self.bytes):
            self.texts[i] = bytes([byte])
        self.apart: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces that byte-pair merging makes of a short text: always join the best pair, the first of equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                piece = self.ids.get(parts[k] + parts[k + 1])
                if piece is not None and (best is None or self.scores[piece] > best):
                    best, at = self.scores[piece], k
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces as neighbours.  A sequence is the merged one if all its neighbours do."""
        if len(self.apart) > 3 * KEPT_WORDS:
            self.apart.clear()
        pair = [self.processor.id_to_piece(left), self.processor.id_to_piece(right)]
        known = self.apart[left << 32 | right] = self.merge("".join(pair)) == pair
        return known

    def read_on(self, state: int, char: str) -> int:
        """The state after one more character."""
        text = self.state_texts[state] + char
        while text not in self.states:
            text = text[1:]
        found = self.next_state[state, char] = self.states[text]
        return found

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids (as 32-bit integers) of distinct marked words.

        ``best[i]`` is the forward score of a word's first i characters: the
        sum of piece scores of the best way to cut them into pieces whose
        neighbours merging would leave apart; ``last[i]`` is that cut's last
        piece.  Merging has one outcome, so the first piece that may follow is
        the best one.  A character without a piece (-1) becomes bytes.
        """
        found: dict[str, bytes] = {}
        next_state, ending, apart, sizes = self.next_state, self.ending, self.apart, self.sizes
        before, best, last, states = "", [0.0], [-1], [0]
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1:], last[shared + 1:], states[shared + 1:]
            state = states[shared]
            for end, char in enumerate(word[shared:], shared + 1):
                known = next_state.get((state, char))
                state = self.read_on(state, char) if known is None else known
                score, chosen = best[end - 1], -1
                for piece, size, value in ending[state]:
                    left = last[end - size]
                    if left >= 0:
                        fits = apart.get(left << 32 | piece)
                        if not (self.stay_apart(left, piece) if fits is None else fits):
                            continue
                    score, chosen = best[end - size] + value, piece
                    break
                best.append(score)
                last.append(chosen)
                states.append(state)
            before, end, ids = word, len(word), []
            while end:
                piece = last[end]
                if piece >= 0:
                    ids.append(piece)
                    end -= sizes[piece]
                else:
                    ids.extend(self.bytes[b] for b in reversed(word[end - 1].encode()))
                    end -= 1
            ids.reverse()
            found[word] = array("i", ids).tobytes()
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        marked = [re.findall(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+", self.processor.normalize(t)) for t in texts]
        new = set().union(*marked).difference(self.words)
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words.clear()
            new = set().union(*marked)
        self.words.update(self.encode_words(new))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, m)), dtype=np.int32) for m in marked]

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """The model at ``path``, read once in each worker."""
    return PieceModel(path)


def encode_pieces(text: Column, model: str) -> Column:
    """The ids of a text column's pieces as an integer array; null for null, empty for an empty text."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = load_model(model)
        for batch in batches:
            for a, b in chunks(batch, CHUNK):
                part = batch.slice(a, b - a)
                yield _lists(coder.encode(part.fill_null("").to_pylist()), part)

    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """The text of an array column of piece ids; null for null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = load_model(model)
        for batch in batches:
            yield pa.array([None if x is None else coder.decode(x) for x in batch.to_pylist()], pa.string())

    return decode(ids)


def encode_and_check(text: Column, model: str) -> Column:
    """``pieces`` as from ``encode_pieces``, and whether they decode to the text (``restored``), in one pass."""

    @F.arrow_udf("pieces array<int>, restored boolean")
    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = load_model(model)
        for batch in batches:
            for a, b in chunks(batch, CHUNK):
                part = batch.slice(a, b - a)
                texts = part.fill_null("").to_pylist()
                ids = coder.encode(texts)
                restored = pa.array([coder.decode(x.tolist()) == t for x, t in zip(ids, texts)], pa.bool_())
                yield pa.StructArray.from_arrays([_lists(ids, part), restored], ["pieces", "restored"])

    return check(text)


def _lists(ids: list[np.ndarray], texts: pa.Array) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=texts.is_null())


def model_path() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, pieces, n_pieces, restored)`` of every row: its ids, their number, and whether they decode to the text.

    A null text has null ids.  A text that holds the mark U+2581 itself is not
    restored, since marks decode to spaces.  Other columns are ignored.
    """
    model = model or model_path()
    coded = docs.select(F.col(id_col), encode_and_check(F.col(text_col), model).alias("coded"))
    return coded.select(id_col, "coded.pieces", F.coalesce(F.size("coded.pieces"), F.lit(0)).alias("n_pieces"), "coded.restored")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of all ``documents``, each checked by decoding them."""
    return encode_documents(read_table(spark, folder, "documents"))
