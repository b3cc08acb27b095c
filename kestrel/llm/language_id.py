"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads every word of a text byte by byte in both directions and
gives each position a probability for each language; a document's
probabilities are the mean over its letters.  State starts afresh with each
word, so a task reads a repeated word only once.

Training runs on the driver, in numpy, by backpropagation through time over a
bounded sample of labelled documents.  Prediction runs in the tasks, over all
rows and whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.word_hashing import chunks, word_hashes
from kestrel.sources.tables import read_table

UNKNOWN = "und"
#: Longest run of bytes that the network reads at once; longer words are read in parts.
SPAN = 24
#: Words that a task remembers between batches of texts; beyond it, it starts again.
KEPT_WORDS = 500_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, np.float32)
_LETTER[97:123] = _LETTER[128:] = 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteNetwork:
    """Two gated recurrent layers, one for each direction, and a softmax over the languages at every position."""

    def __init__(self, languages: list[str], hidden: int = 16, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.languages, self.hidden = languages, hidden
        # Words read before, by hash, and what they add to a text.
        self.known, self.totals = np.zeros(0, np.uint64), np.zeros((0, len(languages) + 1), np.float32)
        self.weights = {"out": normal(2 * hidden, len(languages)), "bias": np.zeros(len(languages), np.float32)}
        for way in "fb":
            # Gates side by side: reset, update, candidate.
            self.weights |= {f"in_{way}": normal(256, 3 * hidden), f"state_{way}": normal(hidden, 3 * hidden)}

    def _read(self, words: np.ndarray, way: str, keep: bool) -> tuple[list, list]:
        """States after each byte of equally long ``words``, in reading order; with ``keep``, what learning needs."""
        h, H = np.zeros((len(words), self.hidden), np.float32), self.hidden
        states, steps = [], []
        for t in range(words.shape[1]) if way == "f" else reversed(range(words.shape[1])):
            x, s = self.weights[f"in_{way}"][words[:, t]], h @ self.weights[f"state_{way}"]
            gates = _sigmoid(x[:, :2 * H] + s[:, :2 * H])
            reset, update = gates[:, :H], gates[:, H:]
            new = np.tanh(x[:, 2 * H:] + reset * s[:, 2 * H:])
            if keep:
                steps.append((words[:, t], h, reset, update, new, s[:, 2 * H:]))
            h = new + update * (h - new)
            states.append(h)
        return states, steps

    def _probabilities(self, forward: list, backward: list) -> tuple[np.ndarray, np.ndarray]:
        both = np.concatenate([np.stack(forward, 1), np.stack(backward[::-1], 1)], axis=2)
        scores = both @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return both, scores / scores.sum(axis=2, keepdims=True)

    def label(self, words: np.ndarray) -> np.ndarray:
        """Language probabilities of every position of equally long words (words x positions x languages)."""
        return self._probabilities(self._read(words, "f", False)[0], self._read(words, "b", False)[0])[1]

    def gradients(self, words: np.ndarray, language: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient by backpropagation through time."""
        forward, kept_f = self._read(words, "f", True)
        backward, kept_b = self._read(words, "b", True)
        both, p = self._probabilities(forward, backward)
        n, length, H = len(words), words.shape[1], self.hidden
        rows = np.arange(n)
        loss = float(-np.log(p[rows, :, language] + 1e-9).mean())
        p[rows, :, language] -= 1
        p /= n * length
        grads = {"out": np.einsum("ijk,ijl->kl", both, p), "bias": p.sum(axis=(0, 1))}
        upper = p @ self.weights["out"].T
        for way, steps, part in (("f", kept_f, upper[:, :, :H]), ("b", kept_b, upper[:, ::-1, H:])):
            into, state = np.zeros((256, 3 * H), np.float32), np.zeros((H, 3 * H), np.float32)
            down = np.zeros((n, H), np.float32)
            for t in reversed(range(length)):
                byte, h, reset, update, new, s = steps[t]
                down = down + part[:, t]
                d_new = down * (1 - update) * (1 - new * new)
                d_update = down * (h - new) * update * (1 - update)
                d_reset = d_new * s * reset * (1 - reset)
                np.add.at(into, byte, np.concatenate([d_reset, d_update, d_new], axis=1))
                d_state = np.concatenate([d_reset, d_update, d_new * reset], axis=1)
                state += h.T @ d_state
                down = down * update + d_state @ self.weights[f"state_{way}"].T
            grads |= {f"in_{way}": into, f"state_{way}": state}
        return loss, grads

    def fit(self, words: list[bytes], language: np.ndarray, steps: int = 800, batch: int = 256, rate: float = 0.01,
            seed: int = 0) -> None:
        """Adam steps on batches of equally long words, languages drawn equally often."""
        rng = np.random.default_rng(seed)
        sizes = np.array([len(w) for w in words])
        share = 1 / np.bincount(language, minlength=len(self.languages))[language]
        groups = {n: np.flatnonzero(sizes == n) for n in np.unique(sizes)}
        chance = np.array([share[g].sum() * n for n, g in groups.items()])
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            group = groups[rng.choice(list(groups), p=chance / chance.sum())]
            picked = rng.choice(group, batch, p=share[group] / share[group].sum())
            data = np.frombuffer(b"".join([words[i] for i in picked]), np.uint8).reshape(batch, -1)
            _, grads = self.gradients(data, language[picked])
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                scale = np.sqrt(second / (1 - 0.99 ** step)) + 1e-8
                self.weights[k] -= (pace * first / (1 - 0.9 ** step) / scale).astype(np.float32)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean language probabilities over the letters of every text; zeros for a text without letters."""
        hashes, rows, starts, ends, data = word_hashes(texts)
        data = _LOWER[data]
        names, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.zeros((len(names), len(self.languages) + 1), np.float32)
        at = np.minimum(np.searchsorted(self.known, names), max(len(self.known) - 1, 0))
        seen = self.known[at] == names if len(self.known) else np.zeros(len(names), bool)
        total[seen] = self.totals[at[seen]]
        total[~seen] = self._sum_letters(data, starts[first[~seen]], ends[first[~seen]])
        if len(self.known) > KEPT_WORDS:
            self.known, self.totals = self.known[:0], self.totals[:0]
        known, totals = np.concatenate([self.known, names[~seen]]), np.concatenate([self.totals.reshape(-1, total.shape[1]), total[~seen]])
        order = np.argsort(known)
        self.known, self.totals = known[order], totals[order]
        pooled = np.stack([np.bincount(rows, total[word, k], len(texts)) for k in range(total.shape[1])], axis=1)
        has_letters = pooled[:, -1] > 0
        # Bytes beyond ASCII may also be signs: look again where no plain letter stands.
        plain = np.bincount(rows, _plain(data, starts, ends), len(texts)) > 0
        for i in np.flatnonzero(has_letters & ~plain):
            has_letters[i] = any(map(str.isalpha, texts[int(i)].as_py()))
        return np.where(has_letters[:, None], pooled[:, :-1] / np.maximum(pooled[:, -1:], 1), 0)

    def _sum_letters(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For every word in ``data`` the language probabilities summed over its letters, and their number."""
        # Words longer than SPAN are read in parts.
        parts = (ends - starts + SPAN - 1) // SPAN
        owner = np.repeat(np.arange(len(starts)), parts)
        offset = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * SPAN
        begin = starts[owner] + offset
        size = np.minimum(ends[owner] - begin, SPAN)
        total = np.zeros((len(starts), len(self.languages) + 1), np.float32)
        for n in np.unique(size):
            for some in np.array_split(same := np.flatnonzero(size == n), len(same) // 20_000 + 1):
                bytes_ = data[begin[some][:, None] + np.arange(n)]
                letters = _LETTER[bytes_]
                sums = np.einsum("ij,ijk->ik", letters, self.label(bytes_))
                np.add.at(total, owner[some], np.concatenate([sums, letters.sum(1, keepdims=True)], axis=1))
        return total


def _plain(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of letters a-z in each word."""
    sums = np.concatenate([[0], np.cumsum((data >= 97) & (data < 123))])
    return sums[ends] - sums[starts]


def held_out(id_column: Column) -> Column:
    """Whether a document is kept out of training: the CRC-32 of its id's digits leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 4 == 2, F.lit(False))


def train_network(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  docs_per_language: int = 300, words_per_doc: int = 100) -> ByteNetwork | None:
    """A network fitted to a bounded sample of labelled documents that are not held out; None without any.

    The sample takes up to ``docs_per_language`` documents of each language, in
    the order of a hash of their ids, and up to ``words_per_doc`` words of
    each, spread over the whole text.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = labelled.filter(F.col("id").isNotNull() & ~held_out(F.col("id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.select("id", "lang").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= docs_per_language)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = []
            for text in batch.column(2).to_pylist():
                all_words = text.encode().translate(_LOWER.tobytes()).split()
                words.append([all_words[i][:SPAN] for i in np.unique(np.linspace(0, len(all_words) - 1, words_per_doc).astype(int))]
                             if all_words else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(words, pa.list_(pa.binary()))],
                                             ["id", "lang", "words"])

    sample = labelled.join(chosen.select("id", "lang").distinct(), ["id", "lang"], "left_semi").select("id", "lang", "text")
    rows = sorted(sample.mapInArrow(pick, "id bigint, lang string, words array<binary>").collect(),
                  key=lambda r: (r.id, r.lang, r.words))
    pairs = [(bytes(w), r.lang) for r in rows for w in r.words if any(_LETTER[b] for b in w)]
    if not pairs:
        return None
    languages = sorted({lang for _, lang in pairs})
    network = ByteNetwork(languages)
    network.fit([w for w, _ in pairs], np.array([languages.index(lang) for _, lang in pairs]))
    return network


def language_of(text: Column, network: ByteNetwork | None) -> Column:
    """``lang_pred`` and ``score``, the mean probability of that language, of a text column.

    Only the text is looked at, all of it.  A null text, one without letters,
    and every text if there is no network get the language ``und`` and score 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names = [*(network.languages if network else []), UNKNOWN]
            pooled = [network.pool(batch.slice(a, b - a)) for a, b in chunks(batch)] if network else []
            pooled = np.concatenate(pooled) if pooled else np.zeros((len(batch), 1))
            score = pooled.max(axis=1)
            best = np.where(score > 0, pooled.argmax(axis=1), len(names) - 1)
            yield pa.StructArray.from_arrays([pa.array(names).take(pa.array(best)), pa.array(np.minimum(score, 1.0).astype(float))],
                                             ["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and what ``language_of`` finds.  Other columns are ignored."""
    found = docs.select(F.col(id_col), language_of(F.col(text_col), network).alias("found"))
    return found.select(id_col, "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``, predicted from their texts, with the held-out ones marked."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, train_network(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
