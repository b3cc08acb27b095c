"""Results do not depend on how a table is stored: one file, several files, copies, or no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from kestrel.functions.columns import decimal_number
from kestrel.operators import fraud as M
from kestrel.plans import fraud, graph, messages, weblog
from kestrel.sources.elections import read_election_records
from kestrel.sources.keyed import compact, create_table, read_latest, upsert_by_key
from kestrel.sources.messages import MESSAGE_SCHEMA


def as_text(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def split_tables(spark, sf0001, scratch):
    """The message and card tables of the smallest data set, each stored as a folder of several files."""
    for name in ("card_transactions", "word_messages", "transaction_messages"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job", [fraud.sample_transactions, fraud.inspection_sample, fraud.train_test_split])
def test_draws(spark, sf0001, split_tables, job):
    assert as_text(job(spark, sf0001)) == as_text(job(spark, split_tables))


def test_streams(spark, sf0001, split_tables):
    got = {r.key: r.avg for r in messages.running_average_stream(spark, split_tables).collect()}
    want = {r.key: r.avg for r in messages.running_average_stream(spark, sf0001).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_no_valid_message(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/card_transactions.parquet").write.parquet(f"{scratch}/card_transactions.parquet")
    spark.createDataFrame([(0, 0, "k", "bad", None)], MESSAGE_SCHEMA).write.parquet(f"{scratch}/transaction_messages.parquet")
    assert [tuple(r) for r in messages.fraud_monitor_counts(spark, scratch).collect()] == [(0,) * 6]


def test_empty_log(spark, scratch):
    spark.createDataFrame([], "line string").write.parquet(f"{scratch}/weblog_lines.parquet")
    assert weblog.access_log_ingest(spark, scratch).collect() == []


def test_compacted_table(spark, scratch):
    schema = "id int, sent int, value string"
    path, small = f"{scratch}/table", f"{scratch}/compacted"
    create_table(spark, path, spark.createDataFrame([], schema).schema)
    assert read_latest(spark, path, "id", ["sent"]).collect() == []
    # The older message of id 1 arrives in the later batch.
    for n, rows in enumerate([[(1, 9, "new"), (2, 1, "a")], [(1, 5, "old"), (3, 1, "b")]]):
        upsert_by_key(spark.createDataFrame(rows, schema), n, path, "id", ["sent"])
    current = as_text(read_latest(spark, path, "id", ["sent"]))
    assert "Row(id=1, sent=9, value='new')" in current
    compact(spark, path, "id", small, ["sent"])
    assert as_text(read_latest(spark, small, "id", ["sent"])) == current
    upsert_by_key(spark.createDataFrame([(2, 1, "later")], schema), 2, small, "id", ["sent"])
    assert {r.id: r.value for r in read_latest(spark, small, "id", ["sent"]).collect()} == {1: "new", 2: "later", 3: "b"}


def test_only_json_objects_are_records(spark):
    # Records made up for the test; only the first and the last are objects.
    texts = ['{"candidate_name":"x"}', "{'candidate_name':'x'}", '{"candidate_name":"x"} xyz', '{"candidate_name":"x"},{}', '["x"]', "", None,
             ' {"null":["a"]}\n']
    got = read_election_records(spark.createDataFrame([(t,) for t in texts], "record string")).collect()
    assert sorted((r.candidate_name or "", r["null"] or []) for r in got) == [("", ["a"]), ("x", [])]


def test_numbers_beyond_doubles(spark):
    frame = spark.createDataFrame([("1e400",), ("-1e999",), (" 1e300",), ("2.5",)], "t string")
    assert [r[0] for r in frame.select(decimal_number("t")).collect()] == [None, None, 1e300, 2.5]


def test_one_class_and_nothing_but_nan(spark):
    scored = spark.createDataFrame([(0.2, 1.0), (0.7, 1.0)], "probability double, label double")
    assert M.area_under_roc(scored).first().auc == 1.0
    only_nan = spark.createDataFrame([(float("nan"), 1.0), (None, 3.0)], "amount double, time double")
    assert [str(r.amount_scaled) for r in M.standardize(only_nan).coalesce(1).collect()] == ["nan", "None"]


def test_likes_and_rejected_messages(spark, sf001):
    con = duck(sf001, ["people", "follows", "transaction_messages"])
    assert_same_rows(graph.likes_by_age_band(spark, sf001), con, graph.LIKES_BY_AGE_BAND_SQL)
    rejected = messages.rejected_transaction_messages(spark, sf001)
    assert_same_rows(rejected, con, messages.REJECTED_TRANSACTION_MESSAGES_SQL)
    total = con.execute("SELECT sum(likes) FROM follows").fetchall()[0][0]
    assert graph.likes_by_age_band(spark, sf001).agg(F.sum("likes_given")).first()[0] == total


def test_reasons(spark, scratch):
    # Bodies made up for the test.
    good = ",".join(["1"] * 31)
    bodies = [f"{good}, 0.0 ", good, f"{good},", f"{good},NaN", f"{good},1e999", "", f"{good},1,"]
    rows = [(0, i, "k", b, None) for i, b in enumerate(bodies)] + [(0, 1, "k", good, None)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/transaction_messages.parquet")
    got = {r.kafka_offset: r.reason for r in messages.rejected_transaction_messages(spark, scratch).collect()}
    assert got == {1: "field count", 2: "unreadable field", 3: "unreadable field", 4: "unreadable field", 5: "field count", 6: "field count"}
