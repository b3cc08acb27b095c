"""Named jobs over the message topics ``word_messages`` and ``transaction_messages``.

The stream jobs read the topic table's files as a file stream, run with an
``availableNow`` trigger (process what is there, then stop) and return the
keyed table they maintain.  Their checkpoints and tables go to a fresh
folder under the shared checkpoint folder.  ``*_SQL`` constants state the
exactly defined results in DuckDB SQL over views of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.fraud import FEATURES
from kestrel.operators.profiling import distribution_drift
from kestrel.operators.ranking import running_totals
from kestrel.plans.fraud import run_training, training_features
from kestrel.session import fresh_path
from kestrel.sources.keyed import latest_per_key
from kestrel.sources.messages import (MESSAGE_ID, TRANSACTION_FIELDS, distinct_messages,
                                      parse_transaction_messages as parse_tx,
                                      parse_word_messages as parse_words, read_message_stream,
                                      tag_transaction_messages, tag_word_messages)
from kestrel.sources.tables import read_table, table_path
from kestrel.streaming.fraud_scoring import monitor_counts, scored_table, start_fraud_scoring
from kestrel.streaming.running_average import read_averages, read_trace, start_running_average

ONCE = {"availableNow": True}


def parse_word_messages(spark: SparkSession, base: str) -> DataFrame:
    """Word messages split into key and value, each message once."""
    msgs = distinct_messages(read_table(spark, base, "word_messages"))
    return parse_words(msgs).select(*MESSAGE_ID, "key", "value")


def rejected_word_messages(spark: SparkSession, base: str) -> DataFrame:
    """Word messages set aside as malformed, each message once, with its raw body."""
    msgs = distinct_messages(read_table(spark, base, "word_messages"))
    return tag_word_messages(msgs).filter(~F.col("is_valid")).select(*MESSAGE_ID, "body")


def running_average_trace(spark: SparkSession, base: str) -> DataFrame:
    """For every message, its word's mean value so far in arrival order.

    Running sums per word are computed across tasks (see
    ``ranking.running_totals``), so a word that carries a large share of
    the messages is not funnelled through one task.
    """
    msgs = parse_words(distinct_messages(read_table(spark, base, "word_messages")))
    order = [F.col("arrived"), F.col("kafka_partition"), F.col("kafka_offset")]
    sums = running_totals(msgs.withColumn("one", F.lit(1)), order, ["value", "one"], partition_by=["key"])
    return sums.select(*MESSAGE_ID, "key", (F.col("cum_value") / F.col("cum_one")).alias("avg"))


def run_running_average(spark: SparkSession, base: str, work: str, trace: str | None = None) -> str:
    """Run the running-average stream once over the topic table; returns the path of its averages."""
    stream = read_message_stream(spark, "parquet", f"{table_path(base, 'word_messages')}*")
    table = f"{work}/averages"
    start_running_average(stream, table, f"{work}/rejected", f"{work}/checkpoint", ONCE, trace).awaitTermination()
    return table


def running_average_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per word, the mean of all numbers received, from the stream-maintained table."""
    return read_averages(spark, run_running_average(spark, base, fresh_path(spark, "running_average"))).select("key", "avg")


def running_average_updates(spark: SparkSession, base: str) -> DataFrame:
    """Per message, its word's mean so far, as the stream wrote it when it counted the message."""
    work = fresh_path(spark, "running_average")
    run_running_average(spark, base, work, f"{work}/trace")
    return read_trace(spark, f"{work}/trace")


def parse_transaction_messages(spark: SparkSession, base: str) -> DataFrame:
    """Scoring-topic messages parsed into id, thirty features and label, each message once."""
    msgs = distinct_messages(read_table(spark, base, "transaction_messages"))
    return parse_tx(msgs).select(*MESSAGE_ID, *TRANSACTION_FIELDS)


def scoring_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per feature, how far the streamed transactions lie from the training data; a repeated id counts with its latest message."""
    live = latest_per_key(parse_tx(distinct_messages(read_table(spark, base, "transaction_messages"))), "id", ["arrived", *MESSAGE_ID])
    drift = distribution_drift(training_features(spark, base), live, FEATURES)
    return drift.select("feature", F.col("old_median").alias("train_median"), F.col("new_median").alias("live_median"), "distance")


def rejected_transaction_messages(spark: SparkSession, base: str) -> DataFrame:
    """Scoring-topic messages set aside as malformed, each once, with their raw body and the reason."""
    msgs = distinct_messages(read_table(spark, base, "transaction_messages"))
    fields = F.size(F.split("body", ",", -1))
    reason = F.when(fields != len(TRANSACTION_FIELDS), "field count").otherwise("unreadable field")
    return tag_transaction_messages(msgs).filter(~F.col("is_valid")).select(*MESSAGE_ID, "body", reason.alias("reason"))


def run_fraud_scoring(spark: SparkSession, base: str, work: str) -> str:
    """Train and save the classifier, then score the topic once; returns the keyed table path."""
    model_path = f"{work}/model"
    run_training(spark, base, model_path)
    stream = read_message_stream(spark, "parquet", f"{table_path(base, 'transaction_messages')}*")
    table = f"{work}/scores"
    start_fraud_scoring(stream, model_path, table, f"{work}/rejected", f"{work}/checkpoint", ONCE).await_all()
    return table


def fraud_scoring_stream(spark: SparkSession, base: str) -> DataFrame:
    """One scored row per transaction id."""
    return scored_table(spark, run_fraud_scoring(spark, base, fresh_path(spark, "fraud_scoring")))


def fraud_monitor_counts(spark: SparkSession, base: str) -> DataFrame:
    """Prediction, label and correctness counts over the scored-transaction table."""
    return monitor_counts(fraud_scoring_stream(spark, base))


_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

PARSE_WORD_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, arrived,
                  string_split(body, ',') AS p
           FROM word_messages)
SELECT kafka_partition, kafka_offset, p[1] AS key, CAST(trim(p[2]) AS DOUBLE) AS value
FROM m WHERE len(p) >= 2 AND regexp_matches(trim(p[2]), {_DEC})
"""

RUNNING_AVERAGE_TRACE_SQL = f"""
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, arrived,
                  string_split(body, ',') AS p
           FROM word_messages),
w AS (SELECT kafka_partition, kafka_offset, arrived, p[1] AS key, CAST(trim(p[2]) AS DOUBLE) AS value
      FROM m WHERE len(p) >= 2 AND regexp_matches(trim(p[2]), {_DEC}))
SELECT kafka_partition, kafka_offset, key,
       avg(value) OVER (PARTITION BY key ORDER BY arrived, kafka_partition, kafka_offset
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg
FROM w
"""

RUNNING_AVERAGE_STREAM_SQL = f"""
SELECT key, avg(value) AS avg FROM ({PARSE_WORD_MESSAGES_SQL}) GROUP BY key
"""

_TX_COLS = ",\n       ".join(f"CAST(trim(p[{i + 1}]) AS DOUBLE) AS {n}" for i, n in enumerate(TRANSACTION_FIELDS))
_TX_OK = " AND ".join(f"regexp_matches(trim(p[{i + 1}]), {_DEC})" for i in range(len(TRANSACTION_FIELDS)))

PARSE_TRANSACTION_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset,
                  string_split(body, ',') AS p
           FROM transaction_messages)
SELECT kafka_partition, kafka_offset,
       {_TX_COLS}
FROM m WHERE len(p) = {len(TRANSACTION_FIELDS)} AND {_TX_OK}
"""

REJECTED_TRANSACTION_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, body,
                  string_split(body, ',') AS p
           FROM transaction_messages)
SELECT kafka_partition, kafka_offset, body,
       CASE WHEN len(p) <> {len(TRANSACTION_FIELDS)} THEN 'field count' ELSE 'unreadable field' END AS reason
FROM m WHERE NOT (len(p) = {len(TRANSACTION_FIELDS)} AND coalesce({_TX_OK}, false))
"""

REJECTED_WORD_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, body,
                  string_split(body, ',') AS p
           FROM word_messages)
SELECT kafka_partition, kafka_offset, body
FROM m WHERE NOT (len(p) >= 2 AND coalesce(regexp_matches(trim(p[2]), {_DEC}), false))
"""
