"""Set-similarity joins over items that carry a set (array) of tokens.

No join forms the Cartesian product, and items with equal sets are compared
as one.  Tokens are ranked by global frequency, rarest first.  Two sets whose
Jaccard similarity exceeds ``t`` share at least ``t`` times the larger one's
tokens, so their first three common tokens lie near the start of both, and the
exact join pairs sets that agree on such a triple.  Triples are rare even
where every single token is common, so work stays in proportion to the number
of similar sets while the vocabulary stays the same.  No qualifying pair is
lost, and every candidate is verified exactly.  The idea extends prefix
filtering: Chaudhuri et al. (ICDE 2006), Bayardo et al. (WWW 2007).

Pairs are scored as ``common > union * t`` in double arithmetic, so for
``t = 0.7`` seven of ten fails while 63 of 90 passes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ranking import dense_row_ids
from kestrel.session import cut_lineage

_EPS = 1e-9
# Up to so many different tokens, their ranks are broadcast.
_SMALL_VOCABULARY = 100_000
# Tokens per key, and how many tokens a set may lack in its partner for keys of that length.
# Larger sets take shorter keys, as the number of combinations would run away.
_KEY_LENGTHS = ((3, 12), (2, 30), (1, math.inf))


def tag_overlap(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Add ``n_common``, ``n_union`` and ``similarity`` (0.0 when both sets are empty)."""
    common = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return pairs.withColumns({
        "n_common": common, "n_union": union,
        "similarity": F.coalesce(F.try_divide(common.cast("double"), union.cast("double")), F.lit(0.0)),
    })


def _named(items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Items that have tokens, with the 128-bit digest of their set as ``set``."""
    name = F.unhex(F.md5(F.to_json(F.sort_array("tags"))))
    return cut_lineage(items.filter((F.size("tags") > 0) & F.col("id").isNotNull())
                            .select("id", "tags", *columns, name.alias("set")))


def _distinct_sets(named: DataFrame) -> DataFrame:
    """Every distinct set once: ``(row, set, n, codes, bits, several)``.

    ``row`` is a short name for joins, ``codes`` its tokens' ranks, rarest
    first, ``bits`` a 64-bit summary of them, and ``several`` tells whether more than one item has the set.
    A small vocabulary is sent to the sets; with a large one, tokens and ranks are shuffled.
    """
    counts = named.select(F.explode("tags").alias("tok")).groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    ranks = dense_row_ids(counts, "code", [F.col("df"), F.col("tok")]).select("tok", "code")
    if ranks.count() <= _SMALL_VOCABULARY:
        ranks = F.broadcast(ranks)
    once = named.groupBy("set").agg(F.first("tags").alias("tags"), (F.count(F.lit(1)) > 1).alias("several"))
    sets = once.select("set", "several", F.explode("tags").alias("tok")).join(ranks, "tok").groupBy("set").agg(
        F.sort_array(F.collect_set("code")).alias("codes"),
        F.bit_or(F.expr("shiftleft(1L, CAST(code % 64 AS INT))")).alias("bits"),
        F.first("several").alias("several"))
    return cut_lineage(sets.select(F.monotonically_increasing_id().alias("row"), "set", F.size("codes").alias("n"),
                                   "codes", "bits", "several"))


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _with_keys(sets: DataFrame, hashed: Callable[[np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """``(row, n, bits, key)`` with a row for every key that ``hashed`` gives a set.

    ``hashed`` takes the codes of many sets, one after the other, and where
    each begins and the last ends; it yields sets' places and a matrix of their keys.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(3)
            bounds = codes.offsets.to_numpy().astype(np.int64)
            for places, keys in hashed(codes.flatten().to_numpy().astype(np.uint64), bounds - bounds[0]):
                ends = np.arange(len(places) + 1, dtype=np.int32) * np.int32(keys.shape[1])
                chosen = batch.take(pa.array(places))
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([*chosen.columns[:3], lists], ["row", "n", "bits", "keys"])

    return (sets.select("row", "n", "bits", "codes").mapInArrow(scan, "row bigint, n int, bits bigint, keys array<bigint>")
                .select("row", "n", "bits", F.explode("keys").alias("key")))


def _prefix_keys(sets: DataFrame, t: float) -> DataFrame:
    """Keys of which any two sets with similarity above ``t`` share one.

    Sets that have ``c`` tokens in common agree on their first ``k`` common
    ones, which lie among the first ``n - c + k`` tokens of each.  Fillers
    after the last token stand in where sets are too small to share ``k``.
    The larger set of a pair decides on ``k``, so a set also has the keys that
    a larger partner would use.
    """

    def hashed(codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = np.diff(bounds)
        for n in np.unique(sizes).tolist():
            above = 0.0
            for k, spare in _KEY_LENGTHS:
                upto = spare / (1 - t) if t < 1 else math.inf
                length = min(n - math.floor(n * t) - 1 + k, n + k - 1)
                if above * t < n <= upto and length >= k:
                    picks = np.array(list(itertools.combinations(range(length), k)))
                    places = np.flatnonzero(sizes == n)
                    for some in np.array_split(places, len(places) * len(picks) // 500_000 + 1):
                        tokens = np.zeros((len(some), n + k - 1), np.uint64)
                        tokens[:, :n] = codes[bounds[some][:, None] + np.arange(n)] + np.uint64(k)
                        tokens[:, n:] = np.arange(k - 1)
                        keys = np.zeros((len(some), len(picks)), np.uint64)
                        for column in picks.T:
                            keys = _scramble(keys + tokens[:, column] + np.uint64(1))
                        yield some, keys
                above = upto

    return _with_keys(sets, hashed)


def _minhash_keys(sets: DataFrame, bands: int, rows_per_band: int, seed: int) -> DataFrame:
    """One key for each band of a set's MinHash values."""
    salts = np.random.default_rng(seed).integers(0, 2 ** 64, (bands, rows_per_band), np.uint64)

    def hashed(codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(codes):
            tokens = _scramble(codes + np.uint64(1))
            keys = np.zeros((len(bounds) - 1, bands), np.uint64)
            for band in range(bands):
                for salt in salts[band]:
                    least = np.minimum.reduceat(_scramble(tokens ^ salt), bounds[:-1])
                    keys[:, band] = _scramble(keys[:, band] + least + salt)
            yield np.arange(len(keys)), keys

    return _with_keys(sets, hashed)


def _similar_sets(sets: DataFrame, keyed: DataFrame, t: float) -> DataFrame:
    """``(a, b, similarity)`` of sets above ``t`` that share a key, once a pair; a set of several items pairs with itself.

    Sizes and bit summaries rule out most other pairs where the join produces them.
    """
    a, b = (keyed.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("row", "n", "bits")]) for side in "ab")
    na, nb = F.col("n_a"), F.col("n_b")
    # common > t * union, i.e. common > t (na + nb) / (1 + t); every differing bit is a token that is not common.
    need = (na + nb).cast("double") * F.lit(t / (1.0 + t)) - F.lit(_EPS)
    most = (na + nb - F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))) / 2
    cands = (a.join(b, "key")
              .filter((F.col("row_a") < F.col("row_b")) & (F.least(na, nb) >= need) & (most >= need))
              .select("row_a", "row_b").distinct()
              .union(sets.filter("several").select("row", "row")))
    left, right = (sets.select(F.col("row").alias(f"row_{c}"), F.col("set").alias(c), F.col("codes").alias(f"codes_{c}")) for c in "ab")
    common = F.size(F.array_intersect("codes_a", "codes_b"))
    scored = (cands.join(left, "row_a").join(right, "row_b").withColumn("_c", common)
                   .withColumn("_u", F.size("codes_a") + F.size("codes_b") - F.col("_c")))
    return (scored.filter(F.col("_c") > F.col("_u").cast("double") * F.lit(t))
                  .select("a", "b", (F.col("_c").cast("double") / F.col("_u").cast("double")).alias("similarity")))


def _item_pairs(alike: DataFrame, named: DataFrame, identity: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Ordered pairs of the items that have the sets of ``alike``, unless equal on all ``identity`` columns."""
    attrs = list(dict.fromkeys([*identity, *keep]))
    src, dst = (named.select(F.col("set").alias(c), F.col("id").alias(side), *[F.col(x).alias(f"{side}_{x}") for x in attrs])
                for c, side in (("a", "src"), ("b", "dst")))
    one, other = F.struct("a", "b", "similarity"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "similarity")
    ways = F.when(F.col("a") == F.col("b"), F.array(one)).otherwise(F.array(one, other))
    same = F.lit(True)
    for c in identity:
        same = same & F.col(f"src_{c}").eqNullSafe(F.col(f"dst_{c}"))
    return (alike.select(F.inline(ways)).join(src, "a").join(dst, "b")
                 .filter((F.col("src") != F.col("dst")) & ~same)
                 .select("src", *[f"src_{c}" for c in keep], "dst", *[f"dst_{c}" for c in keep], "similarity"))


def jaccard_join(items: DataFrame, threshold: float = 0.7,
                 identity: Sequence[str] = ("title", "artist"),
                 keep: Sequence[str] = (), both_directions: bool = True) -> DataFrame:
    """All ordered pairs ``(src, dst, similarity)`` of items with Jaccard similarity above ``threshold``.

    ``items`` has ``id`` and ``tags`` (a set: no repeated token) plus the
    ``identity`` columns; pairs equal on all identity columns (NULL equals
    NULL) are not reported.  ``keep`` columns are returned per side as
    ``src_<c>`` and ``dst_<c>``.  Both directions of every pair are returned
    unless ``both_directions`` is False (then only ``src < dst``).

    Distinct sets are joined first and their items attached to the result.
    The items and the distinct sets are kept in the shared checkpoint folder.
    """
    t = float(threshold)
    named = _named(items, list(dict.fromkeys([*identity, *keep])))
    sets = _distinct_sets(named)
    pairs = _item_pairs(_similar_sets(sets, _prefix_keys(sets, t), t), named, identity, keep)
    return pairs if both_directions else pairs.filter("src < dst")


def jaccard_links(items: DataFrame, threshold: float = 0.7,
                  identity: Sequence[str] = ("title", "artist")) -> DataFrame:
    """Edges ``(src, dst)`` that connect the same items as the pairs of ``jaccard_join``, but far fewer.

    All items of a set hang on its smallest id, and similar sets are linked
    once.  Items of one identity have no pair among them, so a set that holds
    a single identity needs a similar set with another one.
    """
    t = float(threshold)
    named = _named(items, identity)
    sets = _distinct_sets(named)
    who = F.struct(*identity)
    groups = named.groupBy("set").agg(F.min("id").alias("first"), F.min(who).alias("low"), F.max(who).alias("high"))
    a, b = (groups.select(F.col("set").alias(c), *[F.col(x).alias(f"{x}_{c}") for x in ("first", "low", "high")]) for c in "ab")
    one_identity = (F.col("low_a").eqNullSafe(F.col("high_a")) & F.col("low_b").eqNullSafe(F.col("high_b"))
                    & F.col("low_a").eqNullSafe(F.col("low_b")))
    links = cut_lineage(_similar_sets(sets, _prefix_keys(sets, t), t).join(a, "a").join(b, "b").filter(~one_identity)
                        .select("a", "b", "first_a", "first_b"))
    ends = F.inline(F.array(F.struct(F.col("a").alias("set"), F.col("first_a").alias("first")),
                            F.struct(F.col("b").alias("set"), F.col("first_b").alias("first"))))
    members = named.select("set", "id").join(links.select(ends).distinct(), "set").filter("id != first")
    return links.filter("a != b").select("first_a", "first_b").union(members.select("first", "id")).toDF("src", "dst")


def minhash_join(items: DataFrame, threshold: float = 0.7,
                 identity: Sequence[str] = ("title", "artist"),
                 bands: int = 20, rows_per_band: int = 5, seed: int = 17) -> DataFrame:
    """Approximate version of ``jaccard_join`` by MinHash banding (locality-sensitive hashing).

    Each distinct set gets ``bands * rows_per_band`` MinHash values; two sets
    become candidates when all values of some band agree.  A pair with
    similarity s is found with probability ``1 - (1 - s**r)**b`` (about 0.97
    at s = 0.7 with the defaults, higher above; 1 for equal sets).  Candidates
    are verified exactly, so every returned pair and score is exact; only
    recall is traded for keys whose number does not depend on the sets' sizes.
    """
    t = float(threshold)
    named = _named(items, identity)
    sets = _distinct_sets(named)
    keyed = _minhash_keys(sets, bands, rows_per_band, seed)
    return _item_pairs(_similar_sets(sets, keyed, t), named, identity, ())
