"""Fingerprints of document versions that tell how much two versions differ.

A text is the set of its paragraphs' digests; long paragraphs are cut after
certain words, wherever these stand, so that a change leaves the rest of them
alone even if it moves it.  The set goes
into an invertible Bloom lookup table: every digest is added to one cell in each
of three rows of cells, and a cell keeps a count and combined digests.
Subtracting one version's table from another's removes what they share.  A
cell that is then left with a single digest gives it away; taking that digest out
of its other cells frees more, until all differing digests are known.  If cells
remain, the table was too small and the pair is tried again with a larger one.

Everything here is DataFrame operations.  Texts are shuffled once, to meet the
next document's; so are the digests, and all steps that compare a document's
run in the partition that they are sent to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import cut_lineage
from kestrel.sources.tables import read_table

#: Cells per row of a printed fingerprint.
PRINTED = 8
#: Documents whose ids agree but for their last digits (to this base) are sent to one task, to see who follows whom.
NEIGHBOURS = 256
#: A word with the space before it; in scripts written without spaces, a character.
WORD = (r"[ \t\r\n]*(?:[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]|[^ \t\r\n\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]{1,96})"
        r"|[ \t\r\n]+")
#: One word in so many ends a piece.
PIECE_WORDS = 16


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs, cut after words whose checksum says so, or else after 768 characters."""
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
                        lambda w: F.when(F.crc32(w) % PIECE_WORDS == 0, F.concat(w, F.lit("\n"))).otherwise(w))
    return F.array_distinct(F.transform(F.regexp_extract_all(F.array_join(words, ""), F.lit("(.{1,768})"), F.lit(0)), lambda p: F.xxhash64(p)))


def _place(digest: Column, row: int, cells: Column | int, salt: int = 0) -> Column:
    """A digest's cell in one row of the table."""
    return F.pmod(F.xxhash64(digest, F.lit(10 * salt + row)), F.lit(cells) if isinstance(cells, int) else cells)


def _check(digest: Column) -> Column:
    return F.xxhash64(F.lit(1), digest)


def fingerprint(digests: Column) -> Column:
    """A table of 3 x 8 cells as text: for each cell the count and the combined digests, in hexadecimal."""

    def cell(row: int, at: Column) -> Column:
        inside = F.filter(digests, lambda d: _place(d, row, PRINTED) == at)
        combined = F.aggregate(inside, F.lit(0).cast("bigint"), lambda a, d: a.bitwiseXOR(d))
        return F.concat_ws("-", F.hex(F.size(inside)), F.lpad(F.hex(combined), 16, "0"))

    places = F.sequence(F.lit(0), F.lit(PRINTED - 1))
    return F.concat_ws(".", *[F.array_join(F.transform(places, lambda at, row=row: cell(row, at)), ".") for row in range(3)])


def _peel(sets: DataFrame, changes: dict[str, float], attempt: int, rounds: int = 4) -> DataFrame:
    """``sets`` as in ``likeness``, with ``<name>_only_own, <name>_only_other, <name>_left``: differing digests found, cells that remain.

    The first attempt has twice as many cells as the part of all digests that is
    expected to change, each further one four times more.  Cells are rows here;
    the counts of digests found are kept in two more, -1 and -2.
    """
    # Rows multiply below: an explicit number of partitions keeps adaptive execution from joining small ones beforehand.
    partitions = 4 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = sets.repartition(partitions, "id")
    pairs = sent.select("id", F.inline(F.array(*[F.struct(F.lit(name).alias("kind"), F.col("own").alias("a"), F.col(name).alias("b"),
                                                          F.lit(change).alias("change")) for name, change in changes.items()])))
    width = F.ceil((F.size("a") + F.size("b")) * F.col("change") * F.lit(4.0 ** attempt * 2 / 3)) + 8
    signed = F.explode(F.concat(F.transform("a", lambda d: F.struct(F.lit(1).cast("bigint").alias("n"), d.alias("digest"))),
                                F.transform("b", lambda d: F.struct(F.lit(-1).cast("bigint").alias("n"), d.alias("digest")))))
    rows = pairs.select("id", "kind", width.alias("width"), signed.alias("s")).select("id", "kind", "width", "s.*")

    def cells(n: Column, digest: Column) -> list[Column]:
        return [F.struct((_place(digest, row, F.col("width"), attempt) * 3 + row).alias("cell"), n.alias("n"), digest.alias("digest"),
                         _check(digest).alias("checked")) for row in range(3)]

    def combine(frame: DataFrame) -> DataFrame:
        return (frame.groupBy("id", "kind", "width", "cell")
                .agg(F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("checked").alias("checked"))
                .filter("n <> 0 OR digest <> 0 OR checked <> 0"))

    table = combine(rows.select("id", "kind", "width", F.inline(F.array(*cells(F.col("n"), F.col("digest"))))))
    zero = F.lit(0).cast("bigint")
    for step in range(3 * rounds):
        # One row of cells at a time, so that no digest is taken out twice.
        single = ((F.col("cell") >= 0) & (F.col("cell") % 3 == step % 3) & (F.abs("n") == 1) & (F.col("checked") == _check(F.col("digest"))))
        own = F.struct("cell", "n", "digest", "checked")
        found = F.struct(F.when(F.col("n") > 0, -1).otherwise(-2).cast("bigint").alias("cell"), F.lit(1).cast("bigint").alias("n"),
                         zero.alias("digest"), zero.alias("checked"))
        out = F.when(single, F.array(own, found, *cells(-F.col("n"), F.col("digest")))).otherwise(F.array(own))
        table = combine(table.select("id", "kind", "width", F.inline(out)))

    def counts(name: str) -> list[Column]:
        here, cell = F.col("kind") == name, F.col("cell")
        return [F.sum(F.when(here & (cell == -1), F.col("n"))).alias(f"{name}_only_own"),
                F.sum(F.when(here & (cell == -2), F.col("n"))).alias(f"{name}_only_other"),
                F.count(F.when(here & (cell >= 0), 1)).alias(f"{name}_left")]

    counted = table.groupBy("id").agg(*[c for name in changes for c in counts(name)])
    # Both sides lie where the sets were sent.  The hash table gets one short row for each id, far fewer than there were cells.
    # Equal sets leave no cells at all.
    return sent.join(counted.hint("shuffle_hash"), "id", "left").na.fill(0, counted.columns[1:])


def likeness(sets: DataFrame, changes: dict[str, float]) -> DataFrame:
    """``(id, <name>...)`` for ``sets(id, own, <name>...)`` of digests: what ``own`` shares with each other set, as a part of all in both, 0 to 1.

    ``changes`` names the other sets, each with the part of both sets' digests
    that is expected to differ; it sets only the size of the first table.
    ``id`` must be unique and never null.  Two empty sets are alike (1).
    """
    def alike(name: str) -> Column:
        every = F.size("own") + F.col(f"{name}_only_other")
        return F.when(every == 0, 1.0).otherwise((F.size("own") - F.col(f"{name}_only_own")) / every)

    solved = F.lit(True)
    for name in changes:
        solved = solved & (F.col(f"{name}_left") == 0)
    # Only sets to try again are kept.
    kept = [F.when(~solved, F.col(c)).alias(c) for c in ("own", *changes)]
    open_sets, done, attempt = sets, None, 0
    while True:
        tried = cut_lineage(_peel(open_sets, changes, attempt)
                            .select("id", solved.alias("solved"), *kept, *[alike(name).alias(f"{name}_alike") for name in changes]))
        found = tried.filter("solved").select("id", *[F.col(f"{name}_alike").alias(name) for name in changes])
        done = done.union(found) if done else found
        open_sets, attempt = tried.filter("NOT solved").select("id", "own", *changes), attempt + 1
        if open_sets.isEmpty():
            return done


def with_next(docs: DataFrame) -> DataFrame:
    """``docs(id, text)`` with ``next_text``, the text of the next greater id; after the last comes the first.

    Rows are compared in groups of neighbouring ids; only the group's last row
    takes its next text from a join.  Equal ids follow one another by text.
    """
    group = F.coalesce(F.floor(F.col("id") / NEIGHBOURS), F.lit(-2 ** 62)).cast("bigint")
    # An explicit shuffle, so that the groups' first texts are read from it too.
    grouped = docs.select("id", "text", group.alias("group")).repartition("group")
    # One row per group.
    order = Window.orderBy("before")
    start = F.first("before").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    following = cut_lineage(docs.select(group.alias("before")).distinct()
                            .select("before", F.coalesce(F.lead("before").over(order), start).alias("group")))
    firsts = (grouped.groupBy("group").agg(F.min(F.struct("id", "text"))["text"].alias("first_text"))
              .join(following, "group").select("before", "first_text"))
    inside = Window.partitionBy("group").orderBy("id", "text")
    led = grouped.withColumn("next_text", F.lead("text").over(inside))
    return (led.join(firsts, led["group"] == firsts["before"], "left")
            .select("id", "text", F.coalesce("next_text", "first_text").alias("next_text")))


def edited_text(text: Column, next_text: Column) -> Column:
    """``text`` with its last quarter replaced by as much of the beginning of ``next_text``."""
    changed = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - changed), F.substring(next_text, F.lit(1), changed))


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its fingerprint, that of an edited version, and how alike it is to that and to the next document.

    The edited version has the last quarter of the text replaced by the
    beginning of the next document's.  Null texts count as empty.  Rows that
    repeat an id are compared one by one.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    edited = with_next(texts).withColumn("edited", edited_text(F.col("text"), F.col("next_text")))
    digests = cut_lineage(edited.select(
        F.monotonically_increasing_id().alias("row"), "id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *[paragraph_digests(F.col(c)).alias(f"{c}_digests") for c in ("text", "edited", "next_text")]))
    sets = digests.select(F.col("row").alias("id"), F.col("text_digests").alias("own"), F.col("edited_digests").alias("near_edited"),
                          F.col("next_text_digests").alias("near_next"))
    near = likeness(sets, {"near_edited": 0.25, "near_next": 1.0}).withColumnRenamed("id", "row")
    return digests.join(near, "row").select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", fingerprint(F.col("text_digests")).alias("fingerprint"),
        fingerprint(F.col("edited_digests")).alias("edited_fingerprint"), "near_edited", "near_next")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of edited versions, with what they say about the difference."""
    return compare_edits(read_table(spark, folder, "documents"))
