"""Fraud-classifier preparation, training, scoring and evaluation on Spark ML.

Card transactions carry ``time``, ``v1``..``v28``, ``amount`` and ``class``
(1 = fraud).  Rows keep a stable ``row_key`` through every step so that
the seeded split and sampling draws never depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import seeded_uniform
from kestrel.operators.ranking import running_totals
from kestrel.session import cut_lineage

V_COLUMNS = [f"v{i}" for i in range(1, 29)]
CARD_COLUMNS = ["time", *V_COLUMNS, "amount", "class"]
FEATURES = [*V_COLUMNS, "amount_scaled", "time_scaled"]


def _present(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def scaling_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column (NULL and NaN skipped).

    One aggregate; only two numbers per column come back to the driver.
    """
    aggs = []
    for c in cols:
        v = F.when(_present(c), F.col(c))
        aggs += [F.avg(v).alias(f"{c}_m"), F.stddev_pop(v).alias(f"{c}_s")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}_m"], row[f"{c}_s"]) for c in cols}


def standardize(df: DataFrame, cols: Sequence[str] = ("amount", "time"),
                stats: dict[str, tuple[float | None, float | None]] | None = None,
                suffix: str = "_scaled") -> DataFrame:
    """Replace each column by its z-score ``(x - mean) / population std``.

    ``stats`` defaults to statistics of ``df`` itself; pass training-set
    statistics to scale other data the same way.  A constant column scales
    to 0; NULL stays NULL and NaN stays NaN.
    """
    stats = stats or scaling_stats(df, cols)
    out = df
    for c in cols:
        m, s = stats[c]
        x = F.col(c)
        if m is None:
            scaled = F.when(F.isnan(x), x).cast("double")
        elif not s:
            scaled = F.when(F.isnan(x), x).when(x.isNotNull(), F.lit(0.0))
        else:
            scaled = (x - F.lit(m)) / F.lit(s)
        out = out.withColumn(f"{c}{suffix}", scaled).drop(c)
    return out


def assemble_features(df: DataFrame, cols: Sequence[str] = FEATURES, label: str = "class",
                      keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(features, label, *keep)`` for complete rows, and the rows set aside.

    A row is complete when every feature is present and not NaN and the
    label is present.  Features are assembled in ``cols`` order.
    """
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.coalesce(_present(c), F.lit(False))
    complete = complete & F.col(label).isNotNull()
    flagged = df.withColumn("_complete", complete)
    good = flagged.filter("_complete")
    assembler = VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="keep")
    vectors = assembler.transform(good).select(
        "features", F.col(label).cast("double").alias("label"), *keep)
    rejected = flagged.filter(~F.col("_complete")).drop("_complete")
    return vectors, rejected


def unpack_features(df: DataFrame, names: Sequence[str] = FEATURES, keep: Sequence[str] = ("label",)) -> DataFrame:
    """Vector column ``features`` back to one double column per name."""
    arr = vector_to_array(F.col("features"))
    return df.select(*[arr[i].alias(n) for i, n in enumerate(names)], *keep)


def pack_features(df: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """Named columns to a ``features`` vector (the inverse of ``unpack_features``)."""
    return df.withColumn("features", array_to_vector(F.array(*[F.col(n).cast("double") for n in names])))


def train_test_split(df: DataFrame, key: str = "row_key", train_share: float = 0.8,
                     seed: int = 1234) -> DataFrame:
    """Add ``split`` ('train' or 'test'): each row independently, train with chance ``train_share``."""
    u = seeded_uniform(seed, key)
    return df.withColumn("split", F.when(u < F.lit(float(train_share)), "train").otherwise("test"))


def undersample(df: DataFrame, key: str = "row_key", label: str = "label", seed: int = 4321) -> DataFrame:
    """All label-1 rows plus each label-0 row with probability positives / negatives."""
    counts = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("q")).first()
    rate = min(1.0, counts.p / counts.q) if counts.q else 1.0
    keep = (F.col(label) == 1) | ((F.col(label) == 0) & (seeded_uniform(seed, key) < F.lit(float(rate))))
    return df.filter(keep)


def train_classifier(df: DataFrame, max_iter: int = 30, reg: float = 0.3,
                     elastic_net: float = 0.8) -> LogisticRegressionModel:
    """Binary elastic-net logistic regression on ``features`` and ``label``.

    Raises ``ValueError`` on an empty training set (for example when no
    fraud row has complete features, so undersampling keeps nothing).
    """
    if df.limit(1).count() == 0:
        raise ValueError("the training set is empty: no labelled rows with complete features "
                         "to fit the classifier on")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=reg, elasticNetParam=elastic_net)
    return lr.fit(df)


@dataclass(frozen=True)
class Candidate:
    """A penalty of the classifier and its mean score over the folds (None when no fold could be scored)."""

    reg: float
    elastic_net: float
    auc: float | None


def assign_folds(df: DataFrame, folds: int = 3, key: str = "row_key", label: str = "label", seed: int = 77) -> DataFrame:
    """Add ``fold`` (0 to ``folds`` - 1): rows are dealt out in a seeded order, class by class, so classes are spread evenly."""
    drawn = df.withColumns({"draw": seeded_uniform(seed, key), "one": F.lit(1)})
    dealt = running_totals(drawn, [F.col("draw"), F.col(key)], ["one"], partition_by=[label])
    return dealt.withColumn("fold", ((F.col("cum_one") - 1) % folds).cast("int")).drop("draw", "one", "cum_one")


def tune_classifier(df: DataFrame, regs: Sequence[float] = (0.01, 0.1, 0.3), elastic_nets: Sequence[float] = (0.0, 0.5, 0.8),
                    folds: int = 3, key: str = "row_key", seed: int = 77, at_once: int = 2) -> list[Candidate]:
    """Every pair of penalties, the best first, by the area under the ROC curve on rows that the fit did not see.

    A fold is left out when it, or the others together, lack a class.  Ties go to the greater
    ``reg``, then to the greater ``elastic_net``.  Up to ``at_once`` fits run side by side.
    """
    dealt = cut_lineage(assign_folds(df, folds, key, seed=seed))
    # Two numbers per fold.
    held = {r.fold: (r.frauds, r.others) for r in dealt.groupBy("fold").agg(
        F.count_if(F.col("label") == 1).alias("frauds"), F.count_if(F.col("label") == 0).alias("others")).collect()}
    total = [sum(n[i] for n in held.values()) for i in (0, 1)]
    usable = sorted(f for f, n in held.items() if all(0 < n[i] < total[i] for i in (0, 1)))
    judge = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0)

    def area(task: tuple[float, float, int]) -> float:
        reg, elastic_net, fold = task
        model = train_classifier(dealt.filter(F.col("fold") != fold), reg=reg, elastic_net=elastic_net)
        return judge.evaluate(model.transform(dealt.filter(F.col("fold") == fold)))

    pairs = [(reg, net) for reg in regs for net in elastic_nets]
    with ThreadPool(at_once) as pool:
        areas = pool.map(inheritable_thread_target(df.sparkSession)(area), [(*pair, fold) for pair in pairs for fold in usable], 1)
    means = [sum(areas[i * len(usable):(i + 1) * len(usable)]) / len(usable) if usable else None for i in range(len(pairs))]
    found = [Candidate(*pair, mean) for pair, mean in zip(pairs, means)]
    return sorted(found, key=lambda c: (-1.0 if c.auc is None else c.auc, c.reg, c.elastic_net), reverse=True)


def coefficients(spark: SparkSession, model: LogisticRegressionModel,
                 names: Sequence[str] = FEATURES) -> DataFrame:
    """The fitted model as a table: one row per feature plus the intercept."""
    rows = [(n, float(w)) for n, w in zip(names, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def score(model: LogisticRegressionModel | PipelineModel, df: DataFrame, keep: Sequence[str] = ("label",)) -> DataFrame:
    """``(*keep, raw_score, probability, prediction)`` with fraud probability threshold 0.5."""
    scored = model.transform(df)
    return scored.select(
        *keep,
        vector_to_array("rawPrediction")[1].alias("raw_score"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction"))


def _confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return scored.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                      F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def hard_label_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """weighted_f1, area_roc_hard and area_pr_hard from 0/1 predictions.

    Weighted F1 sums each label's F1 times that label's share of rows (F1 is
    0 when precision + recall is 0).  area_roc_hard = (tpr + tnr) / 2 and
    area_pr_hard = r * p + (1 - r) * (p + prevalence) / 2 for label 1, or the
    prevalence when nothing is predicted 1.
    """
    c = _confusion(scored, label, prediction)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)

    def f1(p, r):
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    prevalence = _ratio(tp + fn, n)
    weighted = _ratio(tp + fn, n) * f1(p1, r1) + _ratio(tn + fp, n) * f1(p0, r0)
    roc = (r1 + r0) / 2
    pr = F.when(tp + fp == 0, prevalence).otherwise(r1 * p1 + (1 - r1) * (p1 + prevalence) / 2)
    return c.select(weighted.alias("weighted_f1"), roc.alias("area_roc_hard"), pr.alias("area_pr_hard"))


def _threshold_counts(scored: DataFrame, score_col: str, label: str) -> DataFrame:
    per = scored.groupBy(F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos"))
    return running_totals(per, [F.col("threshold").desc()], ["neg", "pos"])


def roc_curve(scored: DataFrame, score_col: str = "probability", label: str = "label") -> DataFrame:
    """``(threshold, fpr, tpr)``: one point per distinct score plus (0, 0) and (1, 1).

    fpr and tpr at t are the shares of label-0 and label-1 rows scoring at
    least t.  Counts per distinct score are aggregated first and the running
    totals are computed across tasks (no single-task window).
    """
    tot = scored.agg(F.count_if(F.col(label) == 0).alias("N"), F.count_if(F.col(label) == 1).alias("P")).first()
    pts = _threshold_counts(scored, score_col, label).select(
        "threshold",
        _ratio(F.col("cum_neg"), F.lit(tot.N)).alias("fpr"),
        _ratio(F.col("cum_pos"), F.lit(tot.P)).alias("tpr"))
    spark = scored.sparkSession
    ends = spark.createDataFrame([(None, 0.0, 0.0), (None, 1.0, 1.0)], "threshold double, fpr double, tpr double")
    return pts.unionByName(ends)


def area_under_roc(scored: DataFrame, score_col: str = "probability", label: str = "label") -> DataFrame:
    """Trapezoid area under ``roc_curve``.

    Each distinct score moves the curve from its previous point (running
    totals minus this score's counts) to the next, so the area is a plain
    sum with no ordered pass over the points.
    """
    tot = scored.agg(F.count_if(F.col(label) == 0).alias("N"), F.count_if(F.col(label) == 1).alias("P")).first()
    if not tot.N or not tot.P:
        # With one class the curve has only its upper or its right edge.
        only = None if tot.N == tot.P else 0.0 if tot.N else 1.0
        return scored.sparkSession.createDataFrame([(only,)], "auc double")
    pts = _threshold_counts(scored, score_col, label)
    area = F.sum(F.col("neg").cast("double") * (2 * F.col("cum_pos") - F.col("pos")).cast("double"))
    return pts.agg((area / F.lit(2.0 * tot.N * tot.P)).alias("auc"))


def save_model(model: LogisticRegressionModel, path: str) -> None:
    """Save a fitted classifier; fails when ``path`` already exists."""
    model.write().save(path)


def load_model(path: str) -> LogisticRegressionModel:
    """Load a classifier saved by ``save_model``."""
    return LogisticRegressionModel.load(path)
