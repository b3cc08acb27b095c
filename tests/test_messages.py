"""Message parsing, running averages (batch and stream) and live fraud scoring."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from kestrel.operators.fraud import FEATURES
from kestrel.operators.profiling import distribution_drift
from kestrel.plans import fraud as PF
from kestrel.plans import messages as PM
from kestrel.sources.keyed import read_latest
from kestrel.sources.messages import (MESSAGE_SCHEMA, parse_transaction_messages, read_message_stream,
                                      tag_word_messages)
from kestrel.streaming.fraud_scoring import monitor_counts
from kestrel.streaming.running_average import read_averages, read_trace, start_running_average

SQL_QUERIES = ["parse_word_messages", "running_average_trace", "running_average_stream",
               "parse_transaction_messages", "rejected_word_messages"]


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    con = duck(base, ["word_messages", "transaction_messages"])
    assert_same_rows(getattr(PM, name)(spark, base), con, getattr(PM, name.upper() + "_SQL"), digits=6)


def _msgs(spark, rows):
    import datetime as dt
    t0 = dt.datetime(2025, 7, 1)
    return spark.createDataFrame(
        [(p, o, None, b, t0 + dt.timedelta(seconds=s)) for p, o, b, s in rows], MESSAGE_SCHEMA)


def test_word_body_edge_cases(spark):
    # Message bodies made up for the test, several deliberately malformed.
    rows = [(0, 0, "a,1", 0), (0, 1, "a", 1), (0, 2, "a,x", 2), (0, 3, "", 3), (0, 4, " a , 2.5 ,z", 4),
            (0, 5, "A,3", 5)]
    got = {r.kafka_offset: (r.key, r.value, r.is_valid) for r in tag_word_messages(_msgs(spark, rows)).collect()}
    assert got[0] == ("a", 1.0, True)
    assert not got[1][2] and not got[2][2] and not got[3][2]
    assert got[4] == (" a ", 2.5, True)
    assert got[5] == ("A", 3.0, True)


def test_transaction_body_edge_cases(spark):
    # Transaction bodies made up for the test, several deliberately malformed.
    good = ",".join(["1.0"] * 32)
    rows = [(0, 0, good, 0), (0, 1, ",".join(["1.0"] * 31), 1), (0, 2, good.replace("1.0", "NaN", 1), 2),
            (0, 3, good.replace("1.0", "", 1), 3), (0, 4, good.replace("1.0", "n/a", 1), 4),
            (0, 5, good.replace("1.0", " 2.0E-3 ", 1), 5)]
    got = {r.kafka_offset: r.id for r in parse_transaction_messages(_msgs(spark, rows)).collect()}
    assert got == {0: 1.0, 5: 0.002}


def _stage(folder, df):
    df.write.mode("append").parquet(folder)


def test_stream_equals_batch_across_restart(spark, sf001, scratch):
    """Feed the topic in three files with a restart in between; replayed copies count once."""
    msgs = spark.read.parquet(f"{sf001}/word_messages.parquet")
    parts = msgs.randomSplit([1.0, 1.0, 1.0], seed=3)
    src = os.path.join(scratch, "src")
    table, rej, ckpt = (os.path.join(scratch, x) for x in ("table", "rej", "ckpt"))
    _stage(src, parts[0])
    stream = read_message_stream(spark, "parquet", src)
    start_running_average(stream, table, rej, ckpt, {"availableNow": True}).awaitTermination()
    _stage(src, parts[1])
    _stage(src, parts[2].unionByName(parts[0].limit(50)))   # re-delivered copies
    stream = read_message_stream(spark, "parquet", src)
    start_running_average(stream, table, rej, ckpt, {"availableNow": True}).awaitTermination()
    got = {r.key: r.avg for r in read_latest(spark, table, "key").collect()}
    want = {r.key: r.avg for r in PM.running_average_stream(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)
    assert spark.read.parquet(rej).count() > 0


def test_fraud_stream_and_monitor(spark, sf001):
    scored = PM.fraud_scoring_stream(spark, sf001)
    rows = scored.collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    parsed = PM.parse_transaction_messages(spark, sf001)
    assert set(ids) == {r.id for r in parsed.select("id").distinct().collect()}
    arrived = spark.read.parquet(f"{sf001}/transaction_messages.parquet").select("kafka_partition", "kafka_offset", "arrived").distinct()
    latest_label = {r.id: r.label for r in parsed.join(arrived, ["kafka_partition", "kafka_offset"]).groupBy("id").agg(
        F.max_by("label", F.struct("arrived", "kafka_partition", "kafka_offset")).alias("label")).collect()}
    for r in rows:
        assert r.prediction in (0.0, 1.0)
    (c,) = monitor_counts(scored).collect()
    assert c.labelled_fraud == sum(1 for r in rows if r.label == 1.0)
    assert c.predicted_fraud + c.predicted_normal == len(rows)
    assert c.correct + c.incorrect == len(rows)
    assert {r.id: r.label for r in rows} == latest_label


def test_trace_across_restarts(spark, sf0001, scratch):
    """Twenty batches with restarts and re-delivered copies: each message counts once, in order, and its row stays."""
    msgs = spark.read.parquet(f"{sf0001}/word_messages.parquet").distinct()
    paths = [os.path.join(scratch, x) for x in ("table", "rejected", "checkpoint")]
    src, trace, seen = os.path.join(scratch, "src"), os.path.join(scratch, "trace"), {}
    parts = msgs.randomSplit([1.0] * 20, seed=5)
    for first, last in [(0, 3), (3, 18), (18, 20)]:
        for i in range(first, last):
            copies = parts[max(i - 4, 0)].limit(20) if i else parts[1].limit(20)
            parts[i].unionByName(copies).coalesce(1).write.parquet(os.path.join(src, f"{i:02}"))
        stream = (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src))
        start_running_average(stream, *paths, {"availableNow": True}, trace).awaitTermination()
        rows = {(r.kafka_partition, r.kafka_offset): tuple(r) for r in read_trace(spark, trace).collect()}
        assert seen.items() <= rows.items() and read_trace(spark, trace).count() == len(rows)
        seen = rows
    want = {(r.kafka_partition, r.kafka_offset): (r.key, r.value) for r in PM.parse_word_messages(spark, sf0001).collect()}
    assert {i: r[2:4] for i, r in seen.items()} == want
    averages, by_word = {r.key: (r.n, r.avg) for r in read_averages(spark, paths[0]).collect()}, {}
    for r in sorted(seen.values(), key=lambda r: r[4]):
        by_word.setdefault(r[2], []).append(r)
    for word, rows in by_word.items():
        assert [r[4] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[5] for r in rows] == pytest.approx([sum(r[3] for r in rows[:k + 1]) / (k + 1) for k in range(len(rows))])
        assert averages[word] == (len(rows), pytest.approx(rows[-1][5]))
    assert averages.keys() == by_word.keys()
    # However many batches there were, a read touches few of them.
    assert {f.split("batch_id=")[1].split("/")[0] for f in read_averages(spark, paths[0]).inputFiles()} == {"16", "17", "18", "19"}
    bad = spark.read.parquet(paths[1])
    assert bad.count() == bad.select("kafka_partition", "kafka_offset").distinct().count() == PM.rejected_word_messages(spark, sf0001).count()


def test_updates_of_one_batch(spark, sf001):
    """One batch counts the messages of a topic partition in the order of their offsets."""
    rows = PM.running_average_updates(spark, sf001)
    assert rows.columns == ["kafka_partition", "kafka_offset", "key", "value", "n", "avg"]
    last = {}
    for r in rows.orderBy("key", "n").collect():
        assert r.n == last.get(r.key, (0,))[0] + 1 and (r.kafka_partition, r.kafka_offset) > last.get(r.key, (0, -1, -1))[1:]
        last[r.key] = (r.n, r.kafka_partition, r.kafka_offset)


def test_topic_without_valid_messages(spark, scratch):
    """The only body is malformed on purpose."""
    _msgs(spark, [(0, 0, "no number", 0)]).write.parquet(f"{scratch}/word_messages.parquet")
    assert PM.running_average_stream(spark, scratch).collect() == [] and PM.running_average_updates(spark, scratch).collect() == []


def _drift(old, new):
    """Medians and Kolmogorov-Smirnov distance of two lists of numbers."""
    if not old or not new:
        return tuple(sorted(x)[(len(x) - 1) // 2] if x else None for x in (old, new)) + (None,)
    at = np.unique([*old, *new])
    share = [np.searchsorted(np.sort(x), at, side="right") / len(x) for x in (old, new)]
    return sorted(old)[(len(old) - 1) // 2], sorted(new)[(len(new) - 1) // 2], float(np.abs(share[0] - share[1]).max())


def test_drift_equals_numpy(spark):
    rnd = np.random.default_rng(8)
    old = [(float(a), float(b), None, 1.0) for a, b in zip(rnd.integers(0, 20, 400), rnd.normal(size=400))]
    new = [(float(a), float(b) if b < 1 else None, 2.0, float("nan")) for a, b in zip(rnd.integers(5, 30, 301), rnd.normal(1, 2, 301))]
    schema = "a double, b double, c double, d double"
    frames = [spark.createDataFrame(x, schema).repartition(4) for x in (old, new)]
    kept = lambda rows, i: [r[i] for r in rows if r[i] is not None and r[i] == r[i]]
    got = {r.feature: tuple(r)[1:] for r in distribution_drift(*frames, "abcd").collect()}
    back = {r.feature: r.distance for r in distribution_drift(*frames[::-1], "abcd").collect()}
    for i, c in enumerate("abcd"):
        assert got[c] == pytest.approx(_drift(kept(old, i), kept(new, i))) and back[c] == pytest.approx(got[c][2])


def test_drift_shuffles_the_placed_values_once(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = distribution_drift(*[spark.range(99).selectExpr("id % 7 AS a", f"id * {n} AS b") for n in (1, 2)], "ab")
        assert {r.feature: r.old_median for r in frame.collect()} == {"a": 3, "b": 49}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    plan = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The shuffles whose rows still have a value.
    assert len([x for x in re.findall(r"Exchange hashpartitioning.*\n.*", plan) if "value#" in x and "min(" not in x]) == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scoring_drift(spark, request, which):
    base = request.getfixturevalue(which)
    train = np.array([r.features.toArray() for r in PF.fraud_feature_vectors(spark, base).collect()]).reshape(-1, 30)
    sent = spark.read.parquet(f"{base}/transaction_messages.parquet").select("kafka_partition", "kafka_offset", "arrived").distinct()
    live = {}
    for r in PM.parse_transaction_messages(spark, base).join(sent, ["kafka_partition", "kafka_offset"]).collect():
        order = (r.arrived, r.kafka_partition, r.kafka_offset)
        live[r.id] = max(live.get(r.id, (order, r)), (order, r), key=lambda x: x[0])
    got = {r.feature: tuple(r)[1:] for r in PM.scoring_drift(spark, base).collect()}
    assert list(got.keys() - set(FEATURES)) == [] and len(got) == 30
    for i, c in enumerate(FEATURES):
        assert got[c] == pytest.approx(_drift(train[:, i].tolist(), [r[c] for _, r in live.values()]))
