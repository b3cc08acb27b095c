"""Card-transaction profiling, model preparation, training and evaluation."""

from __future__ import annotations

import collections
import math
import os

import numpy as np
import pytest
from conftest import assert_same_rows, duck, rows_of_spark
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from kestrel.operators import fraud as M
from kestrel.operators import profiling as E
from kestrel.operators.ranking import dense_row_ids, exact_quantiles, running_totals
from kestrel.plans import fraud as PF
from kestrel.sources.messages import read_message_stream
from kestrel.streaming.fraud_scoring import scored_table, start_fraud_scoring

SQL_QUERIES = ["missing_values", "describe_transactions", "class_counts", "class_imbalance",
               "correlation_matrix", "standardize_transactions", "unpack_features",
               "transaction_histograms", "transaction_density", "daily_fraud_rate"]


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    con = duck(base, ["card_transactions"])
    assert_same_rows(getattr(PF, name)(spark, base), con, getattr(PF, name.upper() + "_SQL"), digits=6)


def test_approx_quantiles_rank_bounds(spark, sf001):
    df = spark.read.parquet(f"{sf001}/card_transactions.parquet")
    got = {(r.column, r.q): r.value for r in PF.approx_quantiles(spark, sf001).collect()}
    pdf = df.toPandas()
    for c in ["time", "v1", "amount", "class"]:
        vals = np.sort(pdf[c].dropna().astype(float).to_numpy())
        n = len(vals)
        for q in (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99):
            v = got[(c, q)]
            ranks = np.nonzero(vals == v)[0] + 1
            assert ranks.size and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(3)
    rows = [("a", float(x)) for x in rnd.normal(size=501)] + [("b", float(x)) for x in [5.0, 1.0]] + [("c", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {(r.k, r.q): r.v for r in exact_quantiles(df, "k", "v", [0.1, 0.25, 0.5, 0.9]).collect()}
    for k in "abc":
        vals = np.array([v for kk, v in rows if kk == k])
        for q in (0.1, 0.25, 0.5, 0.9):
            assert got[(k, q)] == pytest.approx(np.quantile(vals, q), abs=1e-12)


def test_running_totals_and_row_ids(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(200)], "k long, x long").repartition(5)
    tot = {r.k: r.cum_x for r in running_totals(df, [F.col("k").desc()], ["x"]).collect()}
    xs = {i: i % 3 for i in range(200)}
    for k in (0, 57, 199):
        assert tot[k] == sum(v for kk, v in xs.items() if kk >= k)
    ids = sorted(r.row_id for r in dense_row_ids(df).collect())
    assert ids == list(range(200))


def test_standardize_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0), (float("nan"), None)], "amount double, time double")
    got = [(r.amount_scaled, r.time_scaled) for r in M.standardize(df, ["amount", "time"]).collect()]
    assert got[0] == (-1.0, 0.0) and got[1] == (1.0, 0.0)
    assert got[2][0] is None and got[2][1] == 0.0
    assert math.isnan(got[3][0]) and got[3][1] is None


def test_split_and_balance_laws(spark, sf001):
    split = PF.train_test_split(spark, sf001)
    n = split.count()
    train = split.filter("split = 'train'").count()
    assert abs(train - 0.8 * n) <= 4 * math.sqrt(0.16 * n)
    again = PF.train_test_split(spark, sf001)
    assert split.groupBy("split").count().collect() == again.groupBy("split").count().collect()
    bal = PF.undersample_negatives(spark, sf001)
    tr = split.filter("split = 'train'")
    p = tr.filter("label = 1").count()
    q = tr.filter("label = 0").count()
    assert bal.filter("label = 1").count() == p
    kept = bal.filter("label = 0").count()
    assert abs(kept - p) <= 4 * math.sqrt(p * (1 - p / q)) + 1


def test_split_does_not_depend_on_partitioning(spark, sf001):
    vec = PF._vectors(spark, sf001)
    a = M.train_test_split(vec, "row_key").select("row_key", "split")
    b = M.train_test_split(vec.repartition(13), "row_key").select("row_key", "split")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_model_scores_and_evaluation(spark, sf001):
    t = PF.fit(spark, sf001)
    assert any(abs(w) > 0 for w in t.model.coefficients.toArray())
    test = M.score(t.model, t.split.filter("split = 'test'"))
    for r in test.collect():
        assert r.probability == pytest.approx(1 / (1 + math.exp(-r.raw_score)), abs=1e-9)
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
    train = M.score(t.model, t.balanced)
    auc = M.area_under_roc(train).first().auc
    ev = BinaryClassificationEvaluator(rawPredictionCol="raw_score", labelCol="label")
    assert auc == pytest.approx(ev.evaluate(train), abs=1e-9)
    (m,) = PF.evaluate(t).collect()
    assert all(0 <= x <= 1 for x in m)
    roc = M.roc_curve(train).collect()
    pts = sorted((r.fpr, r.tpr) for r in roc)
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    inner = sorted(((r.threshold, r.fpr, r.tpr) for r in roc if r.threshold is not None), reverse=True)
    assert all(a[1] <= b[1] and a[2] <= b[2] for a, b in zip(inner, inner[1:]))


def test_hard_label_metrics_by_hand(spark):
    rows = [(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 1.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    (m,) = M.hard_label_metrics(df).collect()
    p1, r1, p0, r0 = 0.5, 0.5, 2 / 3, 2 / 3
    f1 = 0.4 * (2 * p1 * r1 / (p1 + r1)) + 0.6 * (2 * p0 * r0 / (p0 + r0))
    assert m.weighted_f1 == pytest.approx(f1)
    assert m.area_roc_hard == pytest.approx((r1 + r0) / 2)
    assert m.area_pr_hard == pytest.approx(r1 * p1 + (1 - r1) * (p1 + 0.4) / 2)
    none = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    assert M.hard_label_metrics(none).first().area_pr_hard == pytest.approx(0.5)


def test_training_job_counts_and_save(spark, sf001, scratch):
    path = os.path.join(scratch, "model")
    assert PF.run_training(spark, sf001, path) is None
    rep = PF.run_training(spark, sf001, os.path.join(scratch, "reported"), os.path.join(scratch, "reports"))
    counts = {(r.set, r.label): r.n for r in rep.class_counts.collect()}
    # Only labels present in a set get a row; a small table may leave a set without frauds.
    for lab in (0.0, 1.0):
        assert counts.get(("train", lab), 0) + counts.get(("test", lab), 0) == counts[("full", lab)]
    assert counts.get(("balanced", 1.0), 0) == counts.get(("train", 1.0), 0)
    assert all(n > 0 for n in counts.values())
    with pytest.raises(Exception):
        PF.run_training(spark, sf001, path)


def test_unpack_round_trip(spark, sf001):
    vec = PF.fraud_feature_vectors(spark, sf001)
    back = M.pack_features(M.unpack_features(vec))
    a = sorted(tuple(r.features.toArray()) for r in vec.collect())
    b = sorted(tuple(r.features.toArray()) for r in back.collect())
    assert a == b


def test_feed_round_trip(spark, sf001):
    feed = PF.transaction_feed(spark, sf001)
    msgs = feed.collect()
    assert sorted(int(m.msg_key) for m in msgs) == list(range(len(msgs)))
    for m in msgs:
        assert m.body.split(",")[0] == str(float(m.msg_key))
    scaled = PF.standardize_transactions(spark, sf001)

    def parse(body):
        return tuple("NULL" if f == "" else ("NaN" if f == "NaN" else float(f)) for f in body.split(",")[1:])

    def norm(r):
        return tuple("NULL" if v is None else ("NaN" if isinstance(v, float) and math.isnan(v) else float(v))
                     for v in r)
    assert sorted(map(parse, (m.body for m in msgs)), key=repr) == sorted(map(norm, scaled.collect()), key=repr)


def test_samples(spark, sf001):
    full = spark.read.parquet(f"{sf001}/card_transactions.parquet")
    s1 = PF.sample_transactions(spark, sf001, n=100, seed=7)
    s2 = PF.sample_transactions(spark, sf001, n=100, seed=7)
    assert s1.count() == 100
    assert rows_of_spark(s1) == rows_of_spark(s2)
    assert s1.exceptAll(full).count() == 0
    insp = PF.inspection_sample(spark, sf001)
    pos = full.filter("class = 1").count()
    neg = full.filter("class = 0").count()
    assert insp.filter("class = 1").count() == pos
    assert insp.filter("class = 0").count() == min(2000, neg)
    assert insp.exceptAll(full).count() == 0


def test_correlation_small(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (float("nan"), 1.0, 5.0)],
                               "a double, b double, c double")
    got = {(r.a, r.b): r.r for r in E.correlation_matrix(df).collect()}
    assert got[("a", "b")] == pytest.approx(1.0) and got[("b", "a")] == pytest.approx(1.0)
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "a")] == pytest.approx(1.0)


def test_range_split_spreads_a_dominant_value(spark):
    from kestrel.operators.ranking import _ordered
    rows = [("k", 0.0)] * 20000 + [("k", float(i)) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(8)
    # Keep adaptive execution from merging the small partitions back together.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tagged = _ordered(df, [F.col("k"), F.col("v")])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in tagged.groupBy("_part").count().collect()]
    assert len(sizes) > 1 and max(sizes) < 0.6 * sum(sizes)
    got = {r.q: r.v for r in exact_quantiles(df, "k", "v", [0.5, 0.999]).collect()}
    vals = np.array(sorted(v for _, v in rows))
    assert got[0.5] == np.quantile(vals, 0.5) and got[0.999] == pytest.approx(np.quantile(vals, 0.999))


def test_dense_ids_by_position_over_several_files(spark, scratch):
    from kestrel.operators.ranking import dense_ids_by_position
    from kestrel.sources.tables import read_table_with_position
    df = spark.range(0, 1000).withColumn("x", F.col("id") % 7)
    df.repartition(3).write.parquet(os.path.join(scratch, "t.parquet"))
    rows = read_table_with_position(spark, scratch, "t")
    ids = [r.row_id for r in dense_ids_by_position(rows).collect()]
    assert sorted(ids) == list(range(1000))
    again = {r.id: r.row_id for r in dense_ids_by_position(read_table_with_position(spark, scratch, "t")).collect()}
    assert again == {r.id: r.row_id for r in dense_ids_by_position(rows).collect()}


def test_training_report_tables(spark, sf001, scratch):
    rep = PF.run_training(spark, sf001, os.path.join(scratch, "model"), os.path.join(scratch, "report"))
    assert rep.missing.count() == 31
    (imb,) = rep.imbalance.collect()
    assert imb.positives > 0 and imb.negatives > 0
    (m,) = rep.metrics.collect()
    assert all(0 <= x <= 1 for x in m)
    assert sorted(os.listdir(os.path.join(scratch, "report"))) == [
        "class_counts", "class_imbalance", "evaluation", "missing_values"]


def test_training_without_complete_frauds_fails_clearly(spark, odd):
    # The odd tables hold fraud rows, but none with all thirty features present.
    split = PF._split(spark, odd)
    assert split.filter("label = 1").count() == 0
    with pytest.raises(ValueError, match="training set is empty"):
        PF.fit(spark, odd)


def _rows_to_tune(spark, frauds, others):
    """Labelled vectors made up for the test: the first feature tells most frauds, the second is noise."""
    rnd = np.random.default_rng(6)
    rows = [(f"k{i}", Vectors.dense(float(rnd.normal(2 * (i < frauds))), float(rnd.normal())), float(i < frauds)) for i in range(frauds + others)]
    return spark.createDataFrame(rows, ["row_key", "features", "label"])


def test_folds_are_even_and_repeatable(spark):
    df = _rows_to_tune(spark, 31, 50)
    folds = {r.row_key: (r.fold, r.label) for r in M.assign_folds(df).collect()}
    assert folds == {r.row_key: (r.fold, r.label) for r in M.assign_folds(df.repartition(7)).collect()} and len(folds) == 81
    counts = collections.Counter(folds.values())
    assert sorted(counts[f, 1.0] for f in range(3)) == [10, 10, 11] and sorted(counts[f, 0.0] for f in range(3)) == [16, 17, 17]


def test_tuning_equals_separate_fits(spark):
    df = _rows_to_tune(spark, 30, 40)
    ranked = M.tune_classifier(df, (0.01, 5.0), (0.0, 1.0))
    dealt = M.assign_folds(df).cache()
    for c in ranked:
        areas = []
        for fold in range(3):
            model = M.train_classifier(dealt.filter(f"fold != {fold}"), reg=c.reg, elastic_net=c.elastic_net)
            rows = M.score(model, dealt.filter(f"fold = {fold}")).collect()
            pairs = [(a.probability > b.probability) + 0.5 * (a.probability == b.probability)
                     for a in rows for b in rows if a.label == 1 and b.label == 0]
            areas.append(sum(pairs) / len(pairs))
        assert c.auc == pytest.approx(sum(areas) / 3)
    assert [c.auc for c in ranked] == sorted((c.auc for c in ranked), reverse=True)
    # With the greatest penalty no feature is left, so all rows score alike.
    assert (ranked[-1].reg, ranked[-1].elastic_net, ranked[-1].auc) == (5.0, 1.0, 0.5)


def test_tuning_without_a_class(spark):
    ranked = M.tune_classifier(_rows_to_tune(spark, 0, 9), (0.1, 0.2), (0.0, 0.5))
    assert [(c.reg, c.elastic_net, c.auc) for c in ranked] == [(0.2, 0.5, None), (0.2, 0.0, None), (0.1, 0.5, None), (0.1, 0.0, None)]


def test_tuned_classifier_serves_the_scoring_stream(spark, sf0001, scratch):
    rows = PF.run_tuning(spark, sf0001, f"{scratch}/model").collect()
    assert len(rows) == 9 and sum(r.chosen for r in rows) == 1 and all(r.auc is None or 0 <= r.auc <= 1 for r in rows)
    stream = read_message_stream(spark, "parquet", f"{sf0001}/transaction_messages.parquet*")
    start_fraud_scoring(stream, f"{scratch}/model", f"{scratch}/scores", f"{scratch}/rejected", f"{scratch}/ck", {"availableNow": True}).await_all()
    assert scored_table(spark, f"{scratch}/scores").count() > 0
