"""Column profiling and sampling as Spark jobs that return tables.

Per-column statistics are computed in one pass with one aggregate
expression per column (no per-column jobs).  Quartiles are exact (see
``ranking.exact_quantiles``); ``approx_quantiles`` trades exactness for a
fixed-size sketch per column.  Sampling draws are seeded functions of a
per-row key, so a sample does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import seeded_uniform
from kestrel.operators.ranking import _ordered, exact_quantiles, running_totals


def _value(c: str, dtype: str) -> Column:
    """The column as a number, with NaN turned into NULL (only doubles can hold NaN)."""
    col = F.col(c)
    if dtype in ("double", "float"):
        return F.when(~F.isnan(col), col)
    return col.cast("double")


def _dtypes(df: DataFrame) -> dict[str, str]:
    return dict(df.dtypes)


def missing_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column, n_missing)``: rows where the column is NULL or NaN."""
    cols = list(cols or df.columns)
    types = _dtypes(df)
    counts = df.agg(*[F.count_if(_value(c, types[c]).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column", "n_missing")


def long_values(df: DataFrame, cols: Sequence[str], key: str = "column", value: str = "value") -> DataFrame:
    """One row per (column, value) with NULL and NaN values dropped."""
    types = _dtypes(df)
    packed = F.explode(F.array(*[F.struct(F.lit(c).alias(key), _value(c, types[c]).alias(value))
                                 for c in cols]))
    return df.select(packed.alias("_kv")).select(f"_kv.{key}", f"_kv.{value}").filter(F.col(value).isNotNull())


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact p25/p50/p75 and max of each column (NULL/NaN skipped)."""
    cols = list(cols or df.columns)
    types = _dtypes(df)
    aggs = []
    for c in cols:
        v = _value(c, types[c])
        aggs.append(F.struct(F.lit(c).alias("column"), F.count(v).alias("count"), F.avg(v).alias("mean"),
                             F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                             F.max(v).alias("max")).alias(c))
    stats = df.agg(*aggs).select(F.explode(F.array(*cols)).alias("s")).select("s.*")
    quant = exact_quantiles(long_values(df, cols), "column", "value", [0.25, 0.5, 0.75])
    wide = quant.groupBy("column").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("value"))
    wide = wide.toDF("column", "p25", "p50", "p75")
    return (stats.join(wide, "column", "left")
                 .select("column", "count", "mean",
                         F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                         "min", "p25", "p50", "p75", "max"))


def approx_quantiles(df: DataFrame, cols: Sequence[str] | None = None,
                     probs: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """``(column, q, value)`` from Greenwald-Khanna sketches: rank error at most n / ``accuracy``."""
    cols = list(cols or df.columns)
    types = _dtypes(df)
    ps = [float(p) for p in probs]
    sketches = df.agg(*[F.percentile_approx(_value(c, types[c]), ps, accuracy).alias(c) for c in cols])
    rows = sketches.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("vals")) for c in cols])).alias("s"))
    return rows.select("s.column", F.posexplode_outer(F.lit(ps)).alias("_i", "q"), "s.vals").select(
        "column", "q", F.get(F.col("vals"), F.col("_i")).alias("value"))


def class_counts(df: DataFrame, label: str = "class") -> DataFrame:
    """Rows per class value."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def class_imbalance(df: DataFrame, label: str = "class") -> DataFrame:
    """positives, negatives and ``100 * positives / negatives`` (NULL with no negatives)."""
    c = df.agg(F.count_if(F.col(label) == 1).alias("positives"),
               F.count_if(F.col(label) == 0).alias("negatives"))
    return c.select("positives", "negatives",
                    F.try_divide(F.col("positives") * F.lit(100.0), F.col("negatives")).alias("ratio_pct"))


_MOMENT_SCHEMA = ("i int, j int, n double, sx double, sxx double, sxy double, "
                  "xmin double, xmax double")


def _pair_moments(cols: Sequence[str], shift: Sequence[float]):
    """Per-task co-moments of every ordered column pair over rows where both are present.

    With masks m and shifted values z (0 where missing): n = M'M,
    sx[a, b] = sum z_a over rows where b is present, sxx likewise with z_a^2,
    sxy = Z'Z; and the least and greatest raw a over those rows.  Matrix
    products keep the per-row work vectorised; one small table per task.
    """
    k = len(cols)
    shift_arr = np.asarray(shift, dtype=float)

    def fn(batches):
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        lo = np.full((k, k), np.inf)
        hi = np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=float)
            m = ~np.isnan(x)
            z = np.where(m, x - shift_arr, 0.0)
            mf = m.astype(float)
            n += mf.T @ mf
            sx += z.T @ mf
            sxx += (z * z).T @ mf
            sxy += z.T @ z
            for b in range(k):
                rows = m[:, b]
                if rows.any():
                    sub_m, sub_x = m[rows], x[rows]
                    lo[:, b] = np.minimum(lo[:, b], np.where(sub_m, sub_x, np.inf).min(axis=0))
                    hi[:, b] = np.maximum(hi[:, b], np.where(sub_m, sub_x, -np.inf).max(axis=0))
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"), "n": n.ravel(),
            "sx": sx.ravel(), "sxx": sxx.ravel(), "sxy": sxy.ravel(),
            "xmin": np.where(np.isinf(lo), np.nan, lo).ravel(),
            "xmax": np.where(np.isinf(hi), np.nan, hi).ravel()})

    return fn


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered column pair over rows where both are present.

    NULL when fewer than two such rows or when either column is constant
    over them.  Two passes: column means (used as shifts, so the moment sums
    stay well conditioned), then per-task pair moments summed by pair.  The
    result has one row per pair of columns, so it is bounded by the schema,
    not the data.
    """
    cols = list(cols or df.columns)
    types = _dtypes(df)
    vals = df.select(*[_value(c, types[c]).alias(f"c{i}") for i, c in enumerate(cols)])
    names = [f"c{i}" for i in range(len(cols))]
    means = vals.agg(*[F.avg(c).alias(c) for c in names]).first()
    shift = [float(means[c]) if means[c] is not None else 0.0 for c in names]
    per_task = vals.mapInPandas(_pair_moments(names, shift), _MOMENT_SCHEMA)
    tot = per_task.groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sxx").alias("sxx"), F.sum("sxy").alias("sxy"),
        F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"))
    other = tot.select(F.col("j").alias("i"), F.col("i").alias("j"), F.col("sx").alias("sy"),
                       F.col("sxx").alias("syy"), F.col("xmin").alias("ymin"), F.col("xmax").alias("ymax"))
    both = tot.join(other, ["i", "j"])
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    ok = (n >= 2) & (F.col("xmin") < F.col("xmax")) & (F.col("ymin") < F.col("ymax")) & (vx > 0) & (vy > 0)
    r = F.when(ok, F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0)))
    r = F.when(F.col("i") == F.col("j"), F.when(ok, F.lit(1.0))).otherwise(r)
    name_of = F.array(*[F.lit(c) for c in cols])
    return both.select(F.get(name_of, F.col("i")).alias("a"), F.get(name_of, F.col("j")).alias("b"), r.alias("r"))


def _grouped_values(df: DataFrame, groups: Sequence[tuple[str, str, Column | None]]) -> DataFrame:
    """``(column, grp, v)`` for each (column, group name, row filter) with NULL/NaN dropped."""
    types = _dtypes(df)
    parts = []
    for col, grp, cond in groups:
        v = _value(col, types[col])
        keep = v if cond is None else F.when(cond, v)
        parts.append(F.struct(F.lit(col).alias("column"), F.lit(grp).alias("grp"), keep.alias("v")))
    return (df.select(F.explode(F.array(*parts)).alias("_g")).select("_g.*")
              .filter(F.col("v").isNotNull()))


def class_groups(label: str = "class") -> list[tuple[str, str, Column | None]]:
    """time and amount over all rows, time within class 0 and within class 1."""
    return [("time", "all", None), ("amount", "all", None),
            ("time", "class=0", F.col(label) == 0), ("time", "class=1", F.col(label) == 1)]


def histogram(df: DataFrame, groups: Sequence[tuple[str, str, Column | None]], max_bins: int = 50) -> DataFrame:
    """Equal-width histograms with a Freedman-Diaconis bin count, empty bins included.

    Per group of N values: h = 2 * IQR * N^(-1/3) (IQR from exact
    interpolated quartiles), bins = ceil((max - min) / h) within [1,
    ``max_bins``]; when IQR or max - min is 0, bins = min(``max_bins``,
    ceil(sqrt(N))).  Bin b covers [lo, hi); the last also holds max.
    density = n / (N * (hi - lo)), NULL when hi = lo.
    """
    vals = _grouped_values(df, groups)
    keyed = vals.select(F.concat_ws("|", "column", "grp").alias("_k"), "column", "grp", "v")
    quart = (exact_quantiles(keyed.select("_k", "v"), "_k", "v", [0.25, 0.75])
             .groupBy("_k").agg(F.max_by("v", "q").alias("_p75"), F.min_by("v", "q").alias("_p25")))
    stats = keyed.groupBy("_k", "column", "grp").agg(
        F.count(F.lit(1)).alias("_n"), F.min("v").alias("_min"), F.max("v").alias("_max"))
    params = stats.join(quart, "_k")
    iqr = F.col("_p75") - F.col("_p25")
    span = F.col("_max") - F.col("_min")
    h = F.lit(2.0) * iqr * F.pow(F.col("_n").cast("double"), F.lit(-1.0 / 3.0))
    fd = F.least(F.greatest(F.ceil(span / h), F.lit(1)), F.lit(max_bins))
    fallback = F.least(F.ceil(F.sqrt(F.col("_n").cast("double"))), F.lit(max_bins))
    params = params.withColumn("_bins", F.when((iqr == 0) | (span == 0), fallback).otherwise(fd).cast("int"))
    params = params.withColumn("_w", span / F.col("_bins"))
    # params has one row per group: a bounded table.
    p = F.broadcast(params.select("_k", "_n", "_min", "_max", "_bins", "_w"))
    b0 = F.floor((F.col("v") - F.col("_min")) / F.col("_w")).cast("int") + 1

    def lo_of(b: Column) -> Column:
        return F.col("_min") + (b - 1).cast("double") * F.col("_w")

    binned = keyed.join(p, "_k").withColumn(
        "_b", F.when((F.col("_w") == 0) | (F.col("v") >= F.col("_max")), F.col("_bins"))
               .otherwise(F.least(F.greatest(b0, F.lit(1)), F.col("_bins"))))
    # Move a value across a boundary when rounding put it on the wrong side of [lo, hi).
    binned = binned.withColumn(
        "_b", F.when((F.col("_b") > 1) & (F.col("v") < lo_of(F.col("_b"))), F.col("_b") - 1)
               .when((F.col("_b") < F.col("_bins")) & (F.col("v") >= lo_of(F.col("_b") + 1)), F.col("_b") + 1)
               .otherwise(F.col("_b")))
    counts = binned.groupBy("_k", "_b").agg(F.count(F.lit(1)).alias("n"))
    bins = params.select("_k", "column", "grp", "_n", "_min", "_w", "_bins",
                         F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("_b"))
    out = bins.join(counts, ["_k", "_b"], "left").select(
        "column", "grp", F.col("_b").alias("bin"),
        lo_of(F.col("_b")).alias("lo"), lo_of(F.col("_b") + 1).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "_n")
    width = F.col("hi") - F.col("lo")
    return out.select("column", "grp", "bin", "lo", "hi", "n",
                      F.when(width != 0, F.col("n") / (F.col("_n") * width)).alias("density"))


def kernel_density(df: DataFrame, groups: Sequence[tuple[str, str, Column | None]],
                   points: int = 100) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced x from min to max of each group.

    Bandwidth h = s * N^(-1/5) with s the sample standard deviation.
    Each value contributes to the fixed grid of its group, and the sums are
    combined map-side, so the work is linear in the data and the grid.
    density is NULL when h is 0 or NULL.
    """
    vals = _grouped_values(df, groups)
    params = vals.groupBy("column", "grp").agg(
        F.count(F.lit(1)).alias("_n"), F.min("v").alias("_min"), F.max("v").alias("_max"),
        F.stddev_samp("v").alias("_s"))
    params = params.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    step = (F.col("_max") - F.col("_min")) / F.lit(float(points - 1))
    grid = F.transform(F.sequence(F.lit(0), F.lit(points - 1)),
                       lambda j: F.col("_min") + j.cast("double") * step)
    # params has one row per group: a bounded table.
    p = F.broadcast(params.select("column", "grp", "_h", grid.alias("_xs")))
    norm = F.lit(1.0 / math.sqrt(2.0 * math.pi))
    contrib = F.transform("_xs", lambda x: F.exp(-F.pow((x - F.col("v")) / F.col("_h"), 2) / 2.0))
    rows = vals.join(p, ["column", "grp"]).filter(F.col("_h") > 0).select(
        "column", "grp", F.posexplode(contrib).alias("j", "k"))
    sums = rows.groupBy("column", "grp", "j").agg(F.sum("k").alias("_sum"))
    full = params.select("column", "grp", "_n", "_h",
                         F.posexplode(grid).alias("j", "x"))
    out = full.join(sums, ["column", "grp", "j"], "left")
    dens = F.when(F.col("_h") > 0, F.coalesce("_sum", F.lit(0.0)) * norm / (F.col("_n") * F.col("_h")))
    return out.select("column", "grp", F.col("j").cast("int").alias("j"), "x", dens.alias("density"))


def sample_rows(df: DataFrame, n: int, key: Sequence[str] | str, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) rows without replacement, every row equally likely.

    Rows are ranked by a seeded draw of their key (ties broken by the key),
    so the sample is the same on every run and cluster.  The final top-n is
    a bounded two-phase selection (each task keeps at most n rows).
    """
    keys = [key] if isinstance(key, str) else list(key)
    u = seeded_uniform(seed, *keys)
    return df.withColumn("_u", u).orderBy("_u", *keys).limit(n).drop("_u")


def inspection_sample(df: DataFrame, key: Sequence[str] | str, label: str = "class",
                      negatives: int = 2000, seed: int = 42) -> DataFrame:
    """Every row with label 1 plus ``negatives`` label-0 rows drawn without replacement."""
    pos = df.filter(F.col(label) == 1)
    neg = sample_rows(df.filter(F.col(label) == 0), negatives, key, seed)
    return pos.unionByName(neg)


def daily_class_rate(df: DataFrame, time_col: str = "time", label: str = "class",
                     day_seconds: int = 86400) -> DataFrame:
    """Per day since the first payment (``time`` in seconds): rows, positives and their share."""
    day = F.floor(F.col(time_col) / F.lit(day_seconds)).cast("int")
    per = (df.filter(F.col(time_col).isNotNull() & ~F.isnan(F.col(time_col)))
             .groupBy(day.alias("day"))
             .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col(label) == 1).alias("frauds")))
    return per.withColumn("fraud_share", F.col("frauds") / F.col("transactions"))


def distribution_drift(old: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(feature, old_median, new_median, distance)`` per column: how far its values in ``new`` lie from those in ``old``.

    ``distance`` is the greatest difference, over all numbers x, between the shares of values up to x (the
    Kolmogorov-Smirnov statistic).  A median is the smallest value that half of a side's values don't exceed.
    NULL and NaN values are left out; a side without values has a NULL median and no distance.

    Equal values are counted first, and the counts are summed up in order over range partitions.
    Columns go by number until the end, so that rows stay short.
    """
    def values(df: DataFrame, side: str) -> DataFrame:
        cells = F.inline(F.array(*[F.struct(F.lit(n).alias("number"), F.col(c).cast("double").alias("value")) for n, c in enumerate(cols)]))
        kept = df.select(cells).filter(F.col("value").isNotNull() & ~F.isnan("value"))
        return kept.select("*", *[F.lit(int(s == side)).cast("bigint").alias(s) for s in ("old", "new")])

    counted = values(old, "old").unionByName(values(new, "new")).groupBy("number", "value").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    placed = _ordered(counted, [F.col("number"), F.col("value")])
    summed = running_totals(placed, [F.col("value")], ["old", "new"], partition_by=["number"])
    # One row per column.
    totals = F.broadcast(placed.groupBy("number").agg(F.sum("old").alias("n_old"), F.sum("new").alias("n_new")))
    share = lambda s: F.try_divide(F.col(f"cum_{s}").cast("double"), F.col(f"n_{s}").cast("double"))
    median = lambda s: F.min(F.when((F.col(f"n_{s}") > 0) & (2 * F.col(f"cum_{s}") >= F.col(f"n_{s}")), F.col("value"))).alias(f"{s}_median")
    drift = summed.join(totals, "number").groupBy("number").agg(
        median("old"), median("new"), F.max(F.abs(share("old") - share("new"))).alias("distance"))
    names = old.sparkSession.createDataFrame([*enumerate(cols)], "number int, feature string")
    return names.join(drift, "number", "left").drop("number")
