"""Running averages of a ``word,number`` topic, as tables that a stream keeps.

Every batch of messages adds to three tables in the shared storage:

* the averages, one row per word (``key, total, n, avg``);
* the trace, if asked for: one row per message with its word's mean so far;
* the messages set aside as malformed, with their raw body.

A message counts whenever it arrives, and once however often it is
delivered.  Which messages have been counted is kept as bitmaps of their
offsets, one of 4 KB for each block of 32,768 offsets of a topic partition,
so this memory grows with blocks instead of messages.

A batch reads the tables as the batches before it left them and writes only
its own part, so repeating one after a failure or a restart changes nothing.
Sums within a batch are spread over range partitions: a word that most messages carry does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kestrel.operators.ranking import running_totals
from kestrel.session import cut_lineage
from kestrel.sources.keyed import BATCH, create_table, read_batches, write_batch
from kestrel.sources.messages import MESSAGE_ID, distinct_messages, tag_word_messages

#: Offsets per bitmap.
BLOCK = 32_768
_AVERAGES = "key string, total double, n bigint, avg double"
_TRACE = "kafka_partition int, kafka_offset bigint, key string, value double, n bigint, avg double"
_REJECTED = "kafka_partition int, kafka_offset bigint, arrived timestamp, body string"
_COUNTED = "kafka_partition int, block bigint, bits binary"
_BLOCK_KEY = ["kafka_partition", "block"]


def _is_set(bits: Column, place: Column) -> Column:
    """Whether a bitmap of ``bitmap_construct_agg`` holds ``place``; false without a bitmap."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))


def _uncounted(messages: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The messages that no earlier batch counted; notes them in the bitmaps at ``path``."""
    place = F.col("kafka_offset") % BLOCK
    seen = read_batches(messages.sparkSession, path, _BLOCK_KEY, before=batch_id)
    blocks = messages.withColumn("block", F.floor(F.col("kafka_offset") / BLOCK))
    new = cut_lineage(blocks.join(seen, _BLOCK_KEY, "left").filter(~_is_set(F.col("bits"), place)).drop("bits"))
    added = new.groupBy(*_BLOCK_KEY).agg(F.bitmap_construct_agg(place).alias("bits"))
    kept = seen.join(added.select(*_BLOCK_KEY), _BLOCK_KEY, "left_semi")
    write_batch(added.unionByName(kept).groupBy(*_BLOCK_KEY).agg(F.bitmap_or_agg("bits").alias("bits")), batch_id, path, _BLOCK_KEY)
    return new


def start_running_average(messages: DataFrame, table_path: str, rejected_path: str, checkpoint: str,
                          trigger: dict | None = None, trace_path: str | None = None) -> StreamingQuery:
    """Start the stream that keeps the averages at ``table_path`` (see ``read_averages``).

    With ``trace_path``, every message's row ``(kafka_partition, kafka_offset, key, value, n, avg)`` is written there as
    soon as the message is counted, and never changes: ``n`` is its place among the messages of its word, ``avg``
    their mean up to it.  Within a batch, messages are counted by topic partition and offset.

    ``trigger`` defaults to every 3 seconds; pass ``{"availableNow": True}`` to process what is there and stop.
    ``checkpoint`` is a folder on shared storage, which the stream resumes from; keep it together with the tables.
    """
    spark, counted = messages.sparkSession, f"{checkpoint}/counted"
    tables = {table_path: _AVERAGES, rejected_path: _REJECTED, counted: _COUNTED} | ({trace_path: _TRACE} if trace_path else {})
    for path, schema in tables.items():
        create_table(spark, path, StructType.fromDDL(schema))

    def count(batch: DataFrame, batch_id: int) -> None:
        new = _uncounted(tag_word_messages(distinct_messages(batch)), batch_id, counted)
        new.filter(~F.col("is_valid")).select(*MESSAGE_ID, "arrived", "body").write.mode("overwrite").parquet(
            f"{rejected_path}/{BATCH}={batch_id}")
        valid = new.filter("is_valid").select(*MESSAGE_ID, "key", "value")
        before = read_batches(batch.sparkSession, table_path, "key", before=batch_id).select(
            "key", F.col("total").alias("old_total"), F.col("n").alias("old_n"))
        total, n = F.coalesce("old_total", F.lit(0.0)), F.coalesce("old_n", F.lit(0))
        if trace_path:
            sums = running_totals(valid.withColumn("one", F.lit(1)), [F.col(c) for c in MESSAGE_ID], ["value", "one"], partition_by=["key"])
            trace = sums.join(before, "key", "left").withColumn("n", n + F.col("cum_one"))
            trace.select(*MESSAGE_ID, "key", "value", "n", ((total + F.col("cum_value")) / F.col("n")).alias("avg")).write.mode(
                "overwrite").parquet(f"{trace_path}/{BATCH}={batch_id}")
        sums = valid.groupBy("key").agg(F.sum("value").alias("new_total"), F.count(F.lit(1)).alias("new_n")).join(before, "key", "left")
        sums = sums.select("key", (total + F.col("new_total")).alias("total"), (n + F.col("new_n")).alias("n"))
        write_batch(sums.withColumn("avg", F.col("total") / F.col("n")), batch_id, table_path, "key")

    return (messages.writeStream.foreachBatch(count).option("checkpointLocation", f"{checkpoint}/stream")
            .trigger(**(trigger or {"processingTime": "3 seconds"})).start())


def read_averages(spark: SparkSession, table_path: str) -> DataFrame:
    """``(key, total, n, avg)`` of every word so far."""
    return read_batches(spark, table_path, "key")


def read_trace(spark: SparkSession, trace_path: str) -> DataFrame:
    """One row per counted message, with its word's mean up to it."""
    return spark.read.parquet(trace_path).drop(BATCH)
