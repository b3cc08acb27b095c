"""Message topics: reading them as streams (Kafka or files) and parsing their bodies.

A message has ``kafka_partition``, ``kafka_offset`` (together its identity),
``msg_key``, ``body`` (text) and ``arrived`` (timestamp).  A re-delivered
copy carries the same identity and counts once.  Malformed bodies are not
dropped silently: the ``tag_*`` functions keep them with an ``is_valid``
flag so a job can store them aside with their raw body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import decimal_number
from kestrel.operators.relational import evaluate_once

MESSAGE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("arrived", T.TimestampType()),
])

MESSAGE_ID = ["kafka_partition", "kafka_offset"]

TRANSACTION_FIELDS = ["id", *[f"v{i}" for i in range(1, 29)], "amount_scaled", "time_scaled", "label"]


def read_message_stream(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                        file_glob: str | None = None, **options: str) -> DataFrame:
    """A streaming DataFrame of messages.

    ``fmt='kafka'`` subscribes through the Kafka connector (pass
    ``kafka.bootstrap.servers`` and ``subscribe``); any file format reads new
    files appearing under the folder ``path`` (``file_glob`` picks files).
    """
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                          F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("body"),
                          F.col("timestamp").alias("arrived"))
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA).options(**options)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(path)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity (re-delivered copies removed)."""
    return messages.dropDuplicates(MESSAGE_ID)


def tag_word_messages(messages: DataFrame) -> DataFrame:
    """``word,number`` bodies to ``key`` (first field, exact) and ``value``; flags the rest.

    Valid when the body has at least two comma-separated fields and the
    second, blanks trimmed, is a decimal number.  Later fields are ignored.
    """
    parts = F.split(F.col("body"), ",")
    value = decimal_number(F.get(parts, 1))
    staged = evaluate_once(messages, *[F.col(c) for c in MESSAGE_ID], F.col("arrived"), F.col("body"),
                           F.get(parts, 0).alias("key"), value.alias("value"), F.size(parts).alias("_n"))
    valid = F.coalesce((F.col("_n") >= 2) & F.col("value").isNotNull(), F.lit(False))
    return staged.withColumn("is_valid", valid).drop("_n")


def parse_word_messages(messages: DataFrame) -> DataFrame:
    """Valid word messages as ``(kafka_partition, kafka_offset, arrived, key, value)``."""
    return tag_word_messages(messages).filter("is_valid").select(*MESSAGE_ID, "arrived", "key", "value")


def tag_transaction_messages(messages: DataFrame) -> DataFrame:
    """CSV bodies of exactly 32 finite decimals to id, 30 features and label; flags the rest."""
    parts = F.split(F.col("body"), ",")
    fields = [decimal_number(F.get(parts, i)).alias(name) for i, name in enumerate(TRANSACTION_FIELDS)]
    staged = evaluate_once(messages, *[F.col(c) for c in MESSAGE_ID], F.col("arrived"), F.col("body"),
                           F.size(parts).alias("_n"), *fields)
    ok = F.col("_n") == len(TRANSACTION_FIELDS)
    for name in TRANSACTION_FIELDS:
        ok = ok & F.col(name).isNotNull()
    return staged.withColumn("is_valid", F.coalesce(ok, F.lit(False))).drop("_n")


def parse_transaction_messages(messages: DataFrame) -> DataFrame:
    """Valid transaction messages with identity, arrival time and the 32 fields."""
    return (tag_transaction_messages(messages).filter("is_valid")
            .select(*MESSAGE_ID, "arrived", *TRANSACTION_FIELDS))
