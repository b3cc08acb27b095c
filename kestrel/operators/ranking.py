"""Order statistics and running totals over whole tables, spread across tasks.

A global rank or running sum normally funnels every row through one task
(a window without ``partitionBy``).  Here the rows are range-partitioned by
the ordering key and sorted within each partition, every partition counts
or sums its own rows, and the per-partition totals (one small row per
partition) give each partition its starting offset.  Each row's global
rank is then its partition's offset plus its place inside the partition.

The ordered, tagged rows are checkpointed to the shared folder before they
are read twice, so partition membership cannot change between the two
reads (and a lost executor does not force a re-sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.session import cut_lineage

_PART = "_part"
_MID = "_mid"


def _ordered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, tagged with partition and position ids.

    A per-row tie-breaker joins the range key, so a long run of equal values
    (one value can hold a large share of a column) is split over several
    partitions instead of landing in one.
    """
    with_tie = df.select("*", F.monotonically_increasing_id().alias("_tie"))
    key = [*order, F.col("_tie")]
    ranged = with_tie.repartitionByRange(*key).sortWithinPartitions(*key)
    tagged = ranged.select(*df.columns, F.spark_partition_id().alias(_PART),
                           F.monotonically_increasing_id().alias(_MID))
    return cut_lineage(tagged)


def dense_row_ids(df: DataFrame, name: str = "row_id",
                  order: Sequence[Column] | None = None) -> DataFrame:
    """Attach ids 0..N-1, one per row, without funnelling rows through one task.

    With ``order`` the ids follow that order; without it they follow the
    stored partition order.
    """
    if order:
        tagged = _ordered(df, order)
    else:
        tagged = cut_lineage(df.select("*", F.spark_partition_id().alias(_PART),
                                       F.monotonically_increasing_id().alias(_MID)))
    parts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"), F.min(_MID).alias("_m0"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(_PART, "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = tagged.join(offsets, _PART)
    return out.select(*df.columns, (F.col("_off") + F.col(_MID) - F.col("_m0")).alias(name))


def dense_ids_by_position(df: DataFrame, file_col: str = "_file", row_col: str = "_row",
                          name: str = "row_id") -> DataFrame:
    """Ids 0..N-1 from stored positions: a file's offset plus the row's index in that file.

    Needs the file name and row index columns of the scan (see
    ``read_table_with_position``) and one row per file (``row_col`` must
    still count from 0 without gaps, so apply it before any filter).
    Per-file counts come from one aggregate, their running offsets are one
    small row per file, and the data itself is neither sorted
    nor copied; ids are the same on every run because positions are stored.
    """
    files = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(file_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = df.join(offsets, file_col)
    return out.select(*[c for c in df.columns if c not in (file_col, row_col)],
                      (F.col("_off") + F.col(row_col)).alias(name))


def exact_quantiles(long: DataFrame, key: str, value: str, probs: Sequence[float]) -> DataFrame:
    """``(key, q, value)``: quantiles with linear interpolation at position (n - 1) * q.

    ``long`` holds one value per row and group ``key``; NULL values must be
    removed first.  Exact, and no task holds more than its range partition.
    """
    tagged = _ordered(long.select(key, value), [F.col(key), F.col(value)])
    parts = tagged.groupBy(_PART, key).agg(F.count(F.lit(1)).alias("_n"), F.min(_MID).alias("_m0"))
    before = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(_PART, key, "_m0", "_n",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    counts = parts.groupBy(key).agg(F.sum("_n").alias("_count"))
    q = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q")
    targets = counts.select(key, "_count", q).withColumn(
        "_pos", (F.col("_count") - 1).cast("double") * F.col("q"))
    targets = targets.withColumns({"_lo": F.floor("_pos").cast("bigint"),
                                   "_hi": F.ceil("_pos").cast("bigint")})
    wanted = targets.select(key, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rank"))
    # wanted has two rows per group and quantile.
    ranked = (tagged.join(offsets.select(_PART, key, "_m0", "_off"), [_PART, key])
                    .select(key, value, (F.col("_off") + F.col(_MID) - F.col("_m0")).alias("_rank")))
    picked = ranked.join(F.broadcast(wanted.distinct()), [key, "_rank"])
    lo = picked.select(key, F.col("_rank").alias("_lo"), F.col(value).alias("_vlo"))
    hi = picked.select(key, F.col("_rank").alias("_hi"), F.col(value).alias("_vhi"))
    res = targets.join(lo, [key, "_lo"], "left").join(hi, [key, "_hi"], "left")
    frac = F.col("_pos") - F.col("_lo")
    return res.select(key, "q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac).alias(value))


def running_totals(df: DataFrame, order: Sequence[Column], cols: Sequence[str],
                   prefix: str = "cum_", partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows up to and including this one in ``order``.

    With ``partition_by`` the sums restart for every key.  Rows are
    range-partitioned on (keys, order), so one very common key is spread
    over several tasks; each (partition, key) slice adds the totals of the
    same key in earlier partitions.  ``order`` must be a total order within
    a key (for example it ends with a unique id).  Rows that come from
    ``_ordered``, by keys and order, are taken as they lie.
    """
    keys = [F.col(k) for k in partition_by]
    tagged = df if _PART in df.columns else _ordered(df, [*keys, *order])
    parts = tagged.groupBy(_PART, *partition_by).agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.partitionBy(*partition_by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(_PART, *partition_by,
                           *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                             for c in cols])
    within = (Window.partitionBy(_PART, *partition_by).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0))
    if not partition_by:
        out = tagged.join(offsets, _PART)
    else:
        o = offsets.select(F.col(_PART).alias("_op"), *[F.col(k).alias(f"_ok_{k}") for k in partition_by],
                           *[f"_o_{c}" for c in cols])
        cond = F.col(_PART) == F.col("_op")
        for k in partition_by:
            # Plain equality, where no key is null, lets the sums below use the join's shuffle.
            own, other = F.col(k), F.col(f"_ok_{k}")
            cond = cond & (own.eqNullSafe(other) if tagged.schema[k].nullable else own == other)
        out = tagged.join(o, cond)
    return out.select(*df.columns, *[(F.sum(c).over(within) + F.col(f"_o_{c}")).alias(f"{prefix}{c}")
                                     for c in cols])
